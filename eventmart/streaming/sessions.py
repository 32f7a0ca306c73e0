"""Session windows per install: maximal runs of events at most thirty minutes apart.

The stream side appends each micro-batch's events as a write-once folder, so
nothing is dropped as late and a replayed batch writes nothing twice. Repeats are
removed where sessions are read, over everything appended, so an event counts once
however late its repeat lands. Sessions are then derived from the distinct events
in two steps that keep a very active install from landing
in one task: events are first sessionized within (install, UTC hour) slices,
and the resulting partial sessions (few per install-hour) are merged across
slices wherever the gap between them is at most thirty minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.sources.catalog import guarded_broadcast
from eventmart.streaming.batches import read_batches, write_once

# Largest gap inside one session, in microseconds (thirty minutes).
SESSION_GAP_MICROS = 1_800_000_000
SLICE_MICROS = 3_600_000_000
IDENTITY = ["property_id", "user_pseudo_id", "event_timestamp", "event_name"]
EVENT_SCHEMA = "property_id string, user_pseudo_id string, event_timestamp bigint, event_name string"


def session_events(stream: DataFrame, streams: DataFrame) -> DataFrame:
    """Landed events with a timestamp and an install, repeats included, tagged with their property."""
    rows = stream.where(F.col("event_timestamp").isNotNull() & F.col("user_pseudo_id").isNotNull()).join(
        guarded_broadcast(streams.select("stream_id", "property_id")), "stream_id"
    )
    return rows.select(*IDENTITY)


def start_session_events(
    stream: DataFrame, streams: DataFrame, events_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start appending events, one write-once folder per micro-batch, under ``events_root``."""
    writer = session_events(stream, streams).writeStream.foreachBatch(
        lambda df, bid: write_once(df, events_root, bid)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _runs(df: DataFrame, keys: list[str], start: str, end: str, count: str) -> DataFrame:
    """Merge ``[start, end]`` intervals per ``keys`` whose gap to everything before is at most the session gap."""
    w = Window.partitionBy(*keys).orderBy(start, end)
    before = Window.partitionBy(*keys).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    flagged = df.withColumn(
        "new_run",
        F.when(F.max(end).over(before).isNull() | (F.col(start) - F.max(end).over(before) > SESSION_GAP_MICROS), 1).otherwise(0),
    ).withColumn("run", F.sum("new_run").over(w))
    return flagged.groupBy(*keys, "run").agg(
        F.min(start).alias(start), F.max(end).alias(end), F.sum(count).cast("long").alias(count)
    )


def sessionize(events: DataFrame) -> DataFrame:
    """Sessions (``property_id, user_pseudo_id, session_start, session_end, events``) of deduplicated events."""
    keys = ["property_id", "user_pseudo_id"]
    sliced = events.select(
        *keys,
        F.floor(F.col("event_timestamp") / F.lit(SLICE_MICROS)).alias("slice"),
        F.col("event_timestamp").alias("session_start"),
        F.col("event_timestamp").alias("session_end"),
        F.lit(1).alias("events"),
    )
    partial = _runs(sliced, [*keys, "slice"], "session_start", "session_end", "events").drop("slice", "run")
    return _runs(partial, keys, "session_start", "session_end", "events").drop("run")


def session_windows(spark: SparkSession, events_root: str) -> DataFrame:
    """Sessions over the distinct events appended so far under ``events_root``."""
    return sessionize(read_batches(spark, events_root, EVENT_SCHEMA).distinct()).select(
        "property_id", "user_pseudo_id", "session_start", "session_end", "events"
    )
