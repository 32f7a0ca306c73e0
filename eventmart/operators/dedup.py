"""Keeping one row per key.

Both helpers rank rows inside a window partitioned by the key and keep rank 1.
Spark plans this as a partial top-1 per key before the shuffle and a final one
after it, so exact copies collapse map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def one_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One whole row per value of ``keys`` (NULLs equal), the first by ``order_by``."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def latest_per_identity(df: DataFrame, identity: Sequence[str], landed: str = "landed_at") -> DataFrame:
    """One row per identity (NULLs equal), the one with the latest ``landed`` time.

    Ties are broken by a hash of the row, so recomputing a task keeps the same row.
    """
    return one_per_key(df, identity, [F.col(landed).desc(), F.xxhash64(*df.columns)])
