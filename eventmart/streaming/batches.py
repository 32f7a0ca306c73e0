"""Write-once folders per micro-batch, the building block of idempotent ``foreachBatch`` sinks.

A batch's output goes to ``<root>/batch_id=<n>``. Spark writes a ``_SUCCESS``
marker only when the write job commits, so a batch folder with the marker is
complete; a batch replayed after a failure finds it and skips the write.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventmart.operators.sinks import filesystem, path_exists


def batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return path_exists(spark, os.path.join(batch_dir(root, batch_id), "_SUCCESS"))


def write_once(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` under ``root`` unless that batch already committed."""
    if not committed(df.sparkSession, root, batch_id):
        df.write.mode("overwrite").parquet(batch_dir(root, batch_id))


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the committed batches under ``root``, ascending."""
    fs, p = filesystem(spark, root)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and committed(spark, root, int(name.split("=", 1)[1])):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All committed batches under ``root`` (only those with id below ``before`` when given)."""
    ids = [i for i in committed_batches(spark, root) if before is None or i < before]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_dir(root, i) for i in ids])
