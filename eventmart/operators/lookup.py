"""Joining a large table with a table of unique keys, where many rows may share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators.keys import fits

BROADCAST_ROWS = 500_000
# A key with more rows than this is common. There is at most one such key for so many rows, so they can always be broadcast.
COMMON_ROWS = 1_000_000


def look_up(rows: DataFrame, table: DataFrame, key: str, how: str = "left", small: bool | None = None) -> DataFrame:
    """Add the other columns of ``table`` to ``rows`` by ``key``; NULL counts as a key.

    ``table`` has each key once. It is broadcast if it has at most ``BROADCAST_ROWS`` rows (``small`` says so
    without counting). Otherwise only the entries of common keys are broadcast and the rest is
    shuffled, so that no task gets all rows of a common key; ``rows`` is then read three times.
    """
    named = table.withColumnRenamed(key, "_key")
    same = F.col(key).eqNullSafe(F.col("_key"))
    if fits(named, BROADCAST_ROWS) if small is None else small:
        return rows.join(F.broadcast(named), same, how).drop("_key")
    common = F.broadcast(rows.groupBy(F.col(key).alias("_common")).count().where(F.col("count") > COMMON_ROWS).select("_common"))
    is_common = F.col(key).eqNullSafe(F.col("_common"))
    entries = named.join(common, F.col("_key").eqNullSafe(F.col("_common")), "left_semi")
    spread = rows.join(common, is_common, "left_semi").join(F.broadcast(entries), same, how)
    return rows.join(common, is_common, "left_anti").join(named, same, how).unionByName(spread).drop("_key")
