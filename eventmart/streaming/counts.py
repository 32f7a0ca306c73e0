"""Hourly event counts from the landing stream, accepting rows up to a day late.

A row counts in the UTC hour holding its event time when it landed no later
than 24 hours after that hour ended. Since the stream arrives in landing order,
the latest landing time seen so far is the stream's clock, and a window whose
deadline (end + 24 h) is before the clock can no longer change: it is emitted
then, once. Open windows are carried from batch to batch as a small state
table (only the last day or so of hours); each micro-batch writes its emitted
windows and its new state as write-once folders keyed by batch id, so a replayed
batch recomputes the same state from the same input and skips writes that had
committed. Partial counts are aggregated per batch before they meet the state.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.session import shared_dir
from eventmart.sources.catalog import guarded_broadcast
from eventmart.streaming.batches import batch_dir, committed_batches, read_batches, write_once

KEYS = ["property_id", "window_start", "event_name"]
WINDOW_SCHEMA = "property_id string, window_start timestamp, event_name string, events bigint, deadline timestamp"
CLOCK_SCHEMA = "clock bigint"
# Lateness accepted after a window's end.
LATENESS_HOURS = 24
HOUR_MICROS = 3_600_000_000


def _paths(root: str) -> tuple[str, str, str]:
    return os.path.join(root, "closed"), os.path.join(root, "open"), os.path.join(root, "clock")


def _previous(spark: SparkSession, root: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    _, open_root, clock_root = _paths(root)
    done = [i for i in committed_batches(spark, open_root) if i < batch_id]
    if not done:
        return spark.createDataFrame([], WINDOW_SCHEMA), spark.createDataFrame([], CLOCK_SCHEMA)
    last = done[-1]
    return (
        spark.read.schema(WINDOW_SCHEMA).parquet(batch_dir(open_root, last)),
        spark.read.schema(CLOCK_SCHEMA).parquet(batch_dir(clock_root, last)),
    )


def count_batch(batch: DataFrame, batch_id: int, streams: DataFrame, root: str) -> None:
    """Fold one micro-batch into the open windows and emit the windows that closed."""
    spark = batch.sparkSession
    shared_dir(spark)
    closed_root, open_root, clock_root = _paths(root)
    prev_open, prev_clock = _previous(spark, root, batch_id)
    rows = batch.where(F.col("event_timestamp").isNotNull()).join(
        guarded_broadcast(streams.select("stream_id", "property_id")), "stream_id"
    )
    start = F.timestamp_seconds(F.floor(F.col("event_timestamp") / F.lit(HOUR_MICROS)) * 3600)
    deadline = start + F.expr(f"INTERVAL {LATENESS_HOURS + 1} HOURS")
    partial = (
        rows.select("property_id", start.alias("window_start"), "event_name", "landed_at", deadline.alias("deadline"))
        .where(F.col("landed_at") <= F.col("deadline"))
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("events"), F.max("deadline").alias("deadline"))
    )
    # The clock is one number: the latest landing time (epoch microseconds) seen so far.
    clock = (
        prev_clock.select("clock")
        .unionByName(batch.select(F.unix_micros("landed_at").alias("clock")))
        .agg(F.max("clock").alias("clock"))
        .first()
        .clock
    )
    merged = (
        prev_open.unionByName(partial)
        .groupBy(*KEYS)
        .agg(F.sum("events").cast("long").alias("events"), F.max("deadline").alias("deadline"))
    ).checkpoint()
    is_closed = F.lit(clock is not None) & (F.unix_micros("deadline") < F.lit(clock if clock is not None else 0))
    write_once(merged.where(is_closed), closed_root, batch_id)
    write_once(merged.where(~is_closed), open_root, batch_id)
    write_once(spark.createDataFrame([(clock,)], CLOCK_SCHEMA), clock_root, batch_id)


def start_hourly_counts(
    stream: DataFrame, streams: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the hourly count stream; emitted windows and state live under ``root``."""
    writer = stream.writeStream.foreachBatch(lambda df, bid: count_batch(df, bid, streams, root)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_counts(spark: SparkSession, root: str, include_open: bool = True) -> DataFrame:
    """Emitted windows, plus (at the end of a stream) those still open: ``property_id, window_start, event_name, events``."""
    closed_root, open_root, _ = _paths(root)
    out = read_batches(spark, closed_root, WINDOW_SCHEMA)
    if include_open:
        done = committed_batches(spark, open_root)
        if done:
            out = out.unionByName(spark.read.schema(WINDOW_SCHEMA).parquet(batch_dir(open_root, done[-1])))
    return out.select("property_id", "window_start", "event_name", "events")
