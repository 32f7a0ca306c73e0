"""Continuous raw ingest: newly landed rows appended to a landing table, each exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_raw_ingest(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every landed row, columns unchanged, to a table partitioned by ``shard_suffix``.

    The file sink records each committed batch in its own log next to the data,
    and the checkpoint records the source offsets, so a restart neither skips nor
    rereads a committed batch. Repeated rows are data and are kept. With a ``stream`` of
    :func:`eventmart.session.folder_writer` batches are written without sorting them by shard.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy("shard_suffix")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
