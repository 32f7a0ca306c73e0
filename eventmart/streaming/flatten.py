"""Streaming keyed flatten: each newly landed event whose surrogate key is not stored yet is inserted.

Per micro-batch, rows of keyed streams get their key, NULL keys are dropped,
keys already stored are removed by the same anti join as the batch loader,
and one row per remaining key (the earliest landed) is flattened and appended.
Because stored keys are skipped, replaying a batch after a failure inserts
nothing twice, and a stored row is never changed by a later arrival.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.functions import surrogate_key
from eventmart.operators.sinks import Layout, append, read_table, table_exists
from eventmart.plans.flatten import event_fields, flatten_schema
from eventmart.plans.loads import unseen_arrivals
from eventmart.plans.profiles import KEYED


def insert_new_keys(batch: DataFrame, stream_ids: Sequence[str], table_path: str) -> int:
    """Insert one micro-batch into the keyed flatten table at ``table_path``; returns rows inserted."""
    spark = batch.sparkSession
    rows = batch.where(F.col("stream_id").isin(list(stream_ids))).withColumn("surrogate_key", surrogate_key())
    stored = read_table(spark, table_path, flatten_schema(spark, KEYED)) if table_exists(spark, table_path) else None
    fresh = unseen_arrivals(rows, stored)
    layout = Layout("event_date", tuple(KEYED.flatten_cluster))
    return append(event_fields(fresh, KEYED), table_path, layout).rows


def start_keyed_flatten(
    stream: DataFrame, stream_ids: Sequence[str], table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the streaming keyed flatten of ``stream_ids``' rows into ``table_path``."""
    ids = list(stream_ids)
    writer = (
        stream.writeStream.foreachBatch(lambda df, _batch_id: insert_new_keys(df, ids, table_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
