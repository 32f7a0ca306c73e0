"""The stream catalogue and run log that come with the export.

``app_streams`` maps each data stream to its game property, load profile and
reporting zone; ``run_schedule`` lists loader invocations. Both grow with the
number of apps and days, not with event volume. The catalogue is joined to
events by broadcast only after its row count has been checked.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.sinks import path_exists
from eventmart.schema import APP_STREAMS, RUN_SCHEDULE
from eventmart.sources.shards import SHARD_PREFIX

# Largest catalogue broadcast to every task; above it the join falls back to a shuffle.
BROADCAST_MAX_ROWS = 100_000


def guarded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows, else leave it to the planner."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


@dataclass
class Catalog:
    """Paths of one export: ``app_events``, ``app_streams`` and ``run_schedule`` under ``root``.

    Lookups filter in Spark and bring back only what they answer: one property's
    stream ids, or the loaded properties.
    """

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return os.path.join(self.root, f"{table}.parquet")

    @property
    def events_path(self) -> str:
        """The ``app_events`` table, or the daily shard folders of an export that has no such table."""
        table = self.path("app_events")
        return table if path_exists(self.spark, table) else os.path.join(self.root, f"{SHARD_PREFIX}*")

    def streams(self) -> DataFrame:
        return self.spark.read.schema(APP_STREAMS).parquet(self.path("app_streams"))

    def schedule(self) -> DataFrame:
        return self.spark.read.schema(RUN_SCHEDULE).parquet(self.path("run_schedule"))

    def streams_for_join(self, *cols: str) -> DataFrame:
        """The catalogue columns ``stream_id`` plus ``cols``, size-checked for broadcast."""
        return guarded_broadcast(self.streams().select("stream_id", *cols))

    def with_property(self, events: DataFrame, *extra: str) -> DataFrame:
        """Attach ``property_id`` (and catalogue columns ``extra``) to events; unknown streams drop out."""
        return events.join(self.streams_for_join("property_id", *extra), "stream_id", "inner")

    def stream_ids(self, property_id: str) -> list[str]:
        """Stream ids of one property (a handful per game), for a pushed-down scan filter."""
        rows = self.streams().where(F.col("property_id") == property_id).select("stream_id").distinct().collect()
        return sorted(r.stream_id for r in rows)

    def properties(self, profile: str) -> list[str]:
        """Properties loaded by ``profile``, in id order."""
        return [pid for pid, name in self.loaded_properties() if name == profile]

    def loaded_properties(self) -> list[tuple[str, str]]:
        """``(property_id, load_profile)`` for every property that has a profile."""
        rows = self.streams().where(F.col("load_profile").isNotNull()).select("property_id", "load_profile").distinct().collect()
        return sorted((r.property_id, r.load_profile) for r in rows)

    def default_property(self, profile: str) -> str:
        first = self.streams().where(F.col("load_profile") == profile).agg(F.min("property_id")).first()[0]
        if first is None:
            raise ValueError(f"no property is loaded with the {profile!r} profile")
        return first

    def run_dates(self, property_id: str) -> list[dt.date]:
        """Distinct run dates scheduled for ``command = 'run'`` of one property, ascending."""
        rows = (
            self.schedule()
            .where((F.col("property_id") == property_id) & (F.col("command") == "run"))
            .select("as_of")
            .distinct()
            .collect()
        )
        return sorted(r.as_of for r in rows)

    def last_run_date(self, *property_ids: str) -> dt.date:
        """Latest run date scheduled for any of the properties; today at UTC+7 for an export without a run log."""
        if not path_exists(self.spark, self.path("run_schedule")):
            return dt.datetime.now(dt.timezone(dt.timedelta(hours=7))).date()
        runs = self.schedule().where(F.col("property_id").isin(*property_ids) & (F.col("command") == "run"))
        last = runs.agg(F.max("as_of")).first()[0]
        if last is None:
            raise ValueError(f"no run is scheduled for {', '.join(property_ids)}")
        return last
