"""Session settings and the shared folder where loads keep their tables.

Tables written by loads live under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage on a cluster), never on a machine-local
temporary path. The setting is read from the session; callers set it only
where it is unset, as tests do.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings this library is tuned for; applied by :func:`tune` where a value is unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Late events spread over hundreds of days, and one task for each of their folders would take longer than any load.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.sql.parquet.compression.codec": "zstd",
}


# Most properties one application loads side by side; the rest wait for a free slot.
# Each load is itself a set of cluster-wide Spark jobs, so a few at once keep the
# executors busy without flooding the scheduler when there are thousands of games.
MAX_PARALLEL_LOADS = 8


def load_slots(properties: int) -> int:
    """Worker threads for loading ``properties`` independent properties."""
    return max(1, min(properties, MAX_PARALLEL_LOADS))


def tune(spark: SparkSession) -> SparkSession:
    for k, v in RECOMMENDED_CONF.items():
        if spark.conf.get(k, None) is None:
            spark.conf.set(k, v)
    return spark


def folder_writer(spark: SparkSession) -> SparkSession:
    """A session for writing whole events into a few folders, such as one for each shard.

    Its tasks keep a file open for each folder. Otherwise Spark sorts the rows by folder first, which spills many times
    their stored size to disk. Rows that are sorted anyway, or go to hundreds of folders, are better written without it.
    """
    own = tune(spark.newSession())
    own.conf.set("spark.sql.maxConcurrentOutputFileWriters", "64")
    return own


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder configured for the session.

    On a cluster it must be configured (``spark.checkpoint.dir``). A single-machine
    ``local[...]`` session without one gets a fresh folder under the system
    temporary directory, since there the local disk is the only storage.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventmart-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's tables under the shared folder, in a session tuned for them."""
    tune(spark)
    return os.path.join(shared_dir(spark), "eventmart", f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str = "stored") -> DataFrame:
    """``df`` computed once, written to the shared folder and read from there, so that lost executors cost nothing."""
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
