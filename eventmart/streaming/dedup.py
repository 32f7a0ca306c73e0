"""Dropping repeated events from the landing stream, keeping the first arrival.

Each micro-batch is compared with the rows kept before it. Of the rows of one micro-batch
the earliest landed comes first, in whatever files and order they were read, and a row is
kept if none of its identity was kept in the seven days before it. The kept rows themselves
are the state: those that landed more than seven days before the batch are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.operators.keys import computed_once
from eventmart.sources.catalog import guarded_broadcast
from eventmart.streaming.batches import committed, read_batches, write_once

IDENTITY = ["property_id", "user_pseudo_id", "event_timestamp", "event_name"]
HORIZON_MICROS = 7 * 86_400_000_000
OUTPUT = "property_id string, user_pseudo_id string, event_timestamp bigint, event_name string, shard_suffix string, landed_at timestamp"


def dedup_landing(stream: DataFrame, streams: DataFrame) -> DataFrame:
    """Landed rows with a timestamp, tagged with their property, as :func:`start_dedup` takes them.

    ``streams`` is the static stream catalogue, broadcast after a size check.
    """
    tagged = stream.where(F.col("event_timestamp").isNotNull()).join(
        guarded_broadcast(streams.select("stream_id", "property_id")), "stream_id"
    )
    return tagged.select(*IDENTITY, "shard_suffix", "landed_at")


def first_arrivals(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The ``rows`` that landed more than the horizon after the last kept one of their identity (NULLs equal)."""
    both = rows.withColumn("old", F.lit(False)).unionByName(kept.withColumn("old", F.lit(True)))
    landing = F.struct("landed_at", "shard_suffix")
    groups = both.groupBy(*IDENTITY).agg(
        F.max(F.when(F.col("old"), F.col("landed_at"))).alias("last"),
        F.array_sort(F.collect_set(F.when(~F.col("old"), landing))).alias("landings"),
    )

    def keep(state, row):
        due = state["last"].isNull() | (F.unix_micros(row["landed_at"]) - F.unix_micros(state["last"]) > HORIZON_MICROS)
        return F.when(due, F.struct(row["landed_at"].alias("last"), F.concat(state["rows"], F.array(row)).alias("rows"))).otherwise(state)

    none = F.array().cast("array<struct<landed_at:timestamp,shard_suffix:string>>")
    chosen = F.aggregate("landings", F.struct("last", none.alias("rows")), keep, lambda state: state["rows"])
    return groups.select(*IDENTITY, F.explode(chosen).alias("row")).select(*IDENTITY, "row.shard_suffix", "row.landed_at")


def keep_first_arrivals(batch: DataFrame, table_path: str, batch_id: int) -> None:
    """Append the first arrivals of one micro-batch to the table, once however often the batch is replayed."""
    spark = batch.sparkSession
    if committed(spark, table_path, batch_id):
        return
    with computed_once(batch) as rows:
        begin = rows.agg((F.unix_micros(F.min("landed_at")) - HORIZON_MICROS).alias("begin")).first().begin
        kept = read_batches(spark, table_path, OUTPUT, before=batch_id)
        write_once(first_arrivals(rows, kept.where(F.col("landed_at") >= F.timestamp_micros(F.lit(begin)))), table_path, batch_id)


def start_dedup(tagged: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append first arrivals to a table with one write-once folder per micro-batch. Batches must come in landing order."""
    writer = tagged.writeStream.foreachBatch(lambda df, bid: keep_first_arrivals(df, table_path, bid)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
