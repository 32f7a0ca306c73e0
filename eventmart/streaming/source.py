"""The landing folder as a stream source, and running a query over what has landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventmart.schema import RAW_EVENTS


def landing_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows of the Parquet files landing in ``landing_path``, read with the declared schema.

    Files are taken oldest first; each micro-batch reads at most
    ``max_files_per_trigger`` new files when given.
    """
    reader = spark.readStream.schema(RAW_EVENTS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish the data present at its start, then surface errors."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
