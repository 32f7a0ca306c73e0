"""Validating raw shards on read.

Rows that would break a load (no timestamp, or an ``event_date`` that is missing
or not a real ``yyyyMMdd`` day) are set aside unchanged in a quarantine folder
and counted per property, shard and reason; every other row passes on
untouched. A row can fail for several reasons at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions.dates import is_bad_day

# Failure reasons checked on every raw row.
REASONS = ("event_timestamp_null", "event_date_null", "event_date_invalid")


def reason_conditions() -> dict[str, Column]:
    """Each failure reason with the condition that triggers it."""
    return {
        "event_timestamp_null": F.col("event_timestamp").isNull(),
        "event_date_null": F.col("event_date").isNull(),
        "event_date_invalid": is_bad_day("event_date"),
    }


def failure_reasons() -> Column:
    """Array of the reasons a raw row fails; empty for a good row."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in reason_conditions().items()])
    return F.filter(flagged, lambda r: r.isNotNull())


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, failing)``: rows that pass every check, and rows that fail at least one, columns unchanged."""
    bad = F.exists(failure_reasons(), lambda r: F.lit(True))
    return raw.where(~bad), raw.where(bad)


def quarantine(raw: DataFrame, path: str) -> DataFrame:
    """Write failing rows unchanged to ``path`` (partitioned by shard) and return the valid rows."""
    valid, failing = split_valid(raw)
    failing.write.mode("append").partitionBy("shard_suffix").parquet(path)
    return valid


def failure_counts(failing: DataFrame) -> DataFrame:
    """Failing rows per ``property_id``, ``shard_suffix`` and reason (``failing`` must carry ``property_id``)."""
    return (
        failing.select("property_id", "shard_suffix", F.explode(failure_reasons()).alias("reason"))
        .groupBy("property_id", "shard_suffix", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
