"""Writing day-partitioned tables: replace, append and merge by key, each counting as a whole or not at all.

A table is a folder with one ordinary Parquet folder per load, partitioned by a date
column, with rows clustered inside each partition. Spark puts a ``_SUCCESS`` file
there when a load is complete; loads without one are never read, so a write that stops
early changes nothing. Load folders are numbered and named for what they do: readers begin with
the newest complete ``replace`` and add the loads after it. Rows of a ``merge`` take the place
of earlier rows with the same key when the table is read. :func:`replaced_loads` lists what no
reader needs any more. A table has one writer at a time.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.operators.dedup import one_per_key
from eventmart.operators.keys import fits


class LoadInterrupted(RuntimeError):
    """An append stopped after writing its data, before committing it."""


@dataclass(frozen=True)
class Layout:
    partition_by: str = "event_date"
    cluster_by: Sequence[str] = ()
    tiebreak: Sequence[str] = ("event_timestamp",)

    def sort_columns(self, df: DataFrame) -> list[str]:
        cols = [self.partition_by, *self.cluster_by, *self.tiebreak]
        return [c for c in dict.fromkeys(cols) if c in df.columns]


def laid_out(df: DataFrame, layout: Layout) -> DataFrame:
    """Group rows by table partition and sort them, so each task writes few, clustered files.

    The rebalance hint shuffles by the partition column and lets adaptive
    execution coalesce small output partitions and split a skewed one (a hot
    day) over several tasks, without a separate sampling pass. Sorting by the
    partition column, the cluster columns and a tie-breaker clusters each file.
    """
    cols = layout.sort_columns(df)
    return df.hint("rebalance", layout.partition_by).sortWithinPartitions(*cols)


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path itself (metadata calls only)."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def _loads(spark: SparkSession, path: str) -> list[str]:
    """Names of all load folders of a table, complete or not, oldest first."""
    fs, p = filesystem(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(name for name in names if name.startswith("load="))


def live_loads(spark: SparkSession, path: str) -> list[str]:
    """The loads that make up the table now: the newest complete replacement and what was loaded after it."""
    complete = [name for name in _loads(spark, path) if path_exists(spark, os.path.join(path, name, "_SUCCESS"))]
    newest = max((i for i, name in enumerate(complete) if name.endswith("-replace")), default=0)
    return complete[newest:]


def replaced_loads(spark: SparkSession, path: str) -> list[str]:
    """Folders that no reader needs any more: replaced loads, and writes that stopped early.

    They may be deleted once running jobs that opened them have ended, and have to be
    where data must not just be hidden but gone.
    """
    live = set(live_loads(spark, path))
    return [os.path.join(path, name) for name in _loads(spark, path) if name not in live]


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(live_loads(spark, path))


def _write_load(df: DataFrame, path: str, kind: str, layout: Layout, finish: bool = True) -> str:
    """Write ``df`` as a load of its own; without ``finish`` it lacks the mark that makes it count."""
    before = _loads(df.sparkSession, path)
    number = int(before[-1].removeprefix("load=").split("-")[0]) + 1 if before else 1
    name = f"load={number:08d}-{kind}"
    writer = laid_out(df, layout).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", str(finish).lower())
    writer.partitionBy(layout.partition_by).parquet(os.path.join(path, name))
    return name


def _read_loads(spark: SparkSession, path: str, loads: Sequence[str], schema: T.StructType) -> DataFrame:
    """Rows of some loads, with the name of each row's load in ``_load``."""
    paths = [os.path.join(path, name) for name in loads]
    rows = spark.read.schema(schema).option("basePath", path).parquet(*paths)
    name = F.regexp_extract("_metadata.file_path", "/load=([^/]+)/", 1)
    return rows.select(*schema.fieldNames(), name.alias("_load"))


def read_load(spark: SparkSession, path: str, load: str, schema: T.StructType) -> DataFrame:
    """Just the rows that one load wrote."""
    return _read_loads(spark, path, [load], schema).drop("_load")


def read_table(spark: SparkSession, path: str, schema: T.StructType, key: str | None = None) -> DataFrame:
    """Read a stored table with its declared schema (an existing empty table reads as empty).

    A table with merged loads needs their ``key``: each merged key is read from its newest merge.
    Merged keys are broadcast past the other rows while they are few.
    """
    loads = live_loads(spark, path)
    if not loads:
        raise FileNotFoundError(f"no table at {path}")
    merges = [name for name in loads if name.endswith("-merge")]
    if not merges:
        return _read_loads(spark, path, loads, schema).drop("_load")
    if key is None:
        raise ValueError(f"rows of {path} were merged by a key; name it to read them")
    merged = _read_loads(spark, path, merges, schema)
    if len(merges) > 1:
        merged = one_per_key(merged, [key], [F.col("_load").desc()])
    # One merge holds each key once, so its rows need no sorting.
    merged = merged.drop("_load")
    keys = merged.select(key)
    rest = _read_loads(spark, path, [name for name in loads if name not in merges], schema).drop("_load")
    return rest.join(F.broadcast(keys) if fits(keys) else keys.hint("shuffle_hash"), key, "left_anti").select(*schema.fieldNames()).unionByName(merged)


def replace_table(df: DataFrame, path: str, layout: Layout) -> None:
    """Replace the whole table at ``path`` with ``df``, which may have been read from it."""
    _write_load(df, path, "replace", layout)


@dataclass(frozen=True)
class Appended:
    rows: int
    load: str


def append(df: DataFrame, path: str, layout: Layout, interrupt: bool = False) -> Appended:
    """Append ``df`` to the table at ``path``; returns what was appended.

    ``interrupt`` raises :class:`LoadInterrupted` when all rows are written but the load is
    not yet marked as complete, which is how a crash is rehearsed.
    """
    load = _write_load(df, path, "append", layout, finish=not interrupt)
    rows = read_load(df.sparkSession, path, load, df.schema).count()
    if interrupt:
        raise LoadInterrupted(f"stopped before {rows} rows of {path} counted")
    return Appended(rows, load)


def merge_by_key(batch: DataFrame, path: str, key: str, layout: Layout, schema: T.StructType) -> Appended:
    """Upsert ``batch`` (one row per non-NULL key) into the table at ``path``.

    Batch rows replace stored rows with the same key, wherever those are stored, and the
    rest are inserted. Only the batch is written; the stored table is neither read nor
    rewritten. Repeating the merge changes nothing.
    """
    rows = batch.where(F.col(key).isNotNull()).select(*schema.fieldNames())
    load = _write_load(rows, path, "merge", layout)
    return Appended(read_load(batch.sparkSession, path, load, schema).count(), load)
