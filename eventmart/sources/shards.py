"""Scanning date-sharded raw events.

The export writes one shard per day; every row carries its shard's ``yyyyMMdd``
suffix in ``shard_suffix``. A load selects shards by comparing that text with
literals, which Spark pushes into the Parquet scan (row-group skipping, or
partition pruning when the export is laid out by ``shard_suffix``).
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions.dates import day_suffix
from eventmart.operators.sinks import filesystem
from eventmart.schema import RAW_EVENTS
from eventmart.session import folder_writer


# Name prefix of daily shard folders in an export kept as one folder per day.
SHARD_PREFIX = "events_intraday_"


def read_events(
    spark: SparkSession, path: str, stream_ids: Sequence[str] | None = None, since: str | None = None
) -> DataFrame:
    """Read raw events with the declared nested schema, optionally only some streams and shards from ``since`` on.

    The stream filter is an ``IN`` list of literals so it reaches the scan as a
    pushed filter instead of a join. A ``path`` to daily shard folders is read by
    :func:`read_shard_folders`.
    """
    root, name = os.path.split(path)
    if name == f"{SHARD_PREFIX}*":
        df = read_shard_folders(spark, root, since=since)
    else:
        df = spark.read.schema(RAW_EVENTS).parquet(path)
        df = df if since is None else df.where(F.col("shard_suffix") >= F.lit(since))
    if stream_ids is not None:
        df = df.where(F.col("stream_id").isin(list(stream_ids)))
    return df


def read_shard_folders(spark: SparkSession, root: str, prefix: str = SHARD_PREFIX, since: str | None = None) -> DataFrame:
    """Read the ``<prefix>YYYYMMDD`` shard folders under ``root``, from ``since`` on, as one table.

    Folders are chosen by name before any file in them is listed, so a load over years of
    shards costs no more than its window. The shard suffix is taken from each file's path
    (``_metadata.file_path``), so a filter on ``shard_suffix`` prunes whole files before they are opened.
    """
    fields = T.StructType([f for f in RAW_EVENTS.fields if f.name != "shard_suffix"])
    fs, folder = filesystem(spark, root)
    names = sorted(status.getPath().getName() for status in fs.listStatus(folder))
    chosen = [n for n in names if n.startswith(prefix) and n.removeprefix(prefix) >= (since or "")]
    if not chosen:
        return spark.createDataFrame([], RAW_EVENTS)
    df = spark.read.schema(fields).parquet(*(os.path.join(root, n) for n in chosen))
    suffix = F.regexp_extract(F.col("_metadata.file_path"), rf"{prefix}([0-9]{{8}})", 1)
    return df.withColumn("shard_suffix", suffix).select(*RAW_EVENTS.fieldNames())


def split_by_shard(spark: SparkSession, events_path: str, stream_ids: Sequence[str], path: str) -> DataFrame:
    """Write the raw events of some streams to ``path`` with a folder for each shard, and read them from there.

    Many loads over one export then each open only the shards of their window, instead of the whole export.
    """
    read_events(folder_writer(spark), events_path, stream_ids).write.partitionBy("shard_suffix").parquet(path)
    return spark.read.schema(RAW_EVENTS).parquet(path).select(*RAW_EVENTS.fieldNames())


def shard_bounds(as_of: dt.date, oldest: int, newest: int | None) -> tuple[str, str | None]:
    """Suffix bounds of the shards ``as_of - oldest`` .. ``as_of - newest`` (``None``: unbounded)."""
    return day_suffix(as_of, oldest), (None if newest is None else day_suffix(as_of, newest))


def select_shards(df: DataFrame, as_of: dt.date, oldest: int, newest: int | None) -> DataFrame:
    """Keep rows of shards from ``as_of - oldest`` to ``as_of - newest`` days, bounds included."""
    lo, hi = shard_bounds(as_of, oldest, newest)
    if hi is None:
        return df.where(F.col("shard_suffix") >= F.lit(lo))
    if hi == lo:
        return df.where(F.col("shard_suffix") == F.lit(lo))
    return df.where((F.col("shard_suffix") >= F.lit(lo)) & (F.col("shard_suffix") <= F.lit(hi)))
