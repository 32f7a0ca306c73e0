"""Loading the flatten and base tables of one game property, run by run.

Keyed profile: the flatten table takes events whose surrogate key it lacks
(first load: two shards; later runs: every shard from ``as_of - 2`` on, so a
skipped day is recovered), and the base table copies recent flatten rows whose
key it lacks. Daily profile: yesterday's shard is deduplicated within itself
and appended, and the base table is rebuilt from the whole flatten table.

The only load state is the tables themselves; a run is fixed to one ``as_of``
date chosen by the caller, never read from the wall clock mid-run.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions import surrogate_key
from eventmart.functions.dates import is_bad_day
from eventmart.operators.dedup import one_per_key
from eventmart.operators.keys import fits, only_new_null_safe, unseen_keys, with_keys
from eventmart.operators.project import project
from eventmart.operators.sinks import Layout, append, live_loads, read_load, read_table, replace_table, table_exists
from eventmart.plans.flatten import base_schema, event_fields, flatten_schema
from eventmart.plans.profiles import DAILY, KEYED, Profile
from eventmart.sources.shards import select_shards


ERASED = T.StructType([T.StructField("user_pseudo_id", T.StringType()), T.StructField("erased_on", T.DateType())])


class DailyLoadFailed(RuntimeError):
    """The daily shard holds an ``event_date`` that is not a real ``yyyyMMdd`` day."""


@dataclass(frozen=True)
class LoadResult:
    table: str
    mode: str
    rows_added: int
    failed: bool = False
    load: str | None = None


@dataclass
class PropertyTables:
    """The flatten and base tables of one property under a warehouse folder."""

    spark: SparkSession
    root: str
    property_id: str
    profile: Profile
    _opened: dict[str, tuple[list, DataFrame]] = field(default_factory=dict, repr=False, compare=False)
    _flatten_then: DataFrame | None = field(default=None, repr=False, compare=False)

    def _open(self, path: str, schema: T.StructType) -> DataFrame:
        """The table at ``path``, whose files are listed again only after a load has changed it."""
        loads = live_loads(self.spark, path)
        if path not in self._opened or self._opened[path][0] != [loads, schema]:
            self._opened[path] = [loads, schema], read_table(self.spark, path, schema, self.profile.key)
        return self._opened[path][1]

    @property
    def flatten_path(self) -> str:
        return os.path.join(self.root, self.property_id, "flatten")

    @property
    def base_path(self) -> str:
        return os.path.join(self.root, self.property_id, "base")

    @property
    def erased_path(self) -> str:
        """Installs whose players asked for erasure; no load lets their events in again."""
        return os.path.join(self.root, self.property_id, "erased")

    @property
    def set_aside_path(self) -> str:
        """Raw rows that a repair of the flatten table could not read."""
        return os.path.join(self.root, self.property_id, "set_aside")

    @property
    def flatten_layout(self) -> Layout:
        return Layout("event_date", tuple(self.profile.flatten_cluster))

    @property
    def base_layout(self) -> Layout:
        return Layout("event_date", tuple(self.profile.base_cluster))

    def has_flatten(self) -> bool:
        return table_exists(self.spark, self.flatten_path)

    def has_base(self) -> bool:
        return table_exists(self.spark, self.base_path)

    def as_now(self) -> PropertyTables:
        """These tables with the flatten table as it is now, so that work on it can go on beside later flatten loads."""
        return replace(self, _opened={}, _flatten_then=self.flatten() if self.has_flatten() else None)

    def flatten(self) -> DataFrame:
        if self._flatten_then is not None:
            return self._flatten_then
        return self._open(self.flatten_path, flatten_schema(self.spark, self.profile))

    def base(self) -> DataFrame:
        return self._open(self.base_path, base_schema(self.spark, self.profile))

    def added_rows(self, result: LoadResult) -> DataFrame:
        """The rows one append wrote (none for a load that failed or replaced the table)."""
        flat = result.table == "flatten"
        path, schema = (self.flatten_path, flatten_schema) if flat else (self.base_path, base_schema)
        schema = schema(self.spark, self.profile)
        return read_load(self.spark, path, result.load, schema) if result.load else self.spark.createDataFrame([], schema)

    def without_erased(self, rows: DataFrame) -> DataFrame:
        """``rows`` (with ``user_pseudo_id``) without those of erased installs."""
        if not table_exists(self.spark, self.erased_path):
            return rows
        erased = read_table(self.spark, self.erased_path, ERASED).select("user_pseudo_id").distinct()
        # Too many to broadcast, they are still few beside whole events, which a hash join need not sort.
        erased = F.broadcast(erased) if fits(erased) else erased.hint("shuffle_hash")
        return rows.join(erased, "user_pseudo_id", "left_anti").select(*rows.columns)

    def row_counts(self) -> tuple[int, int]:
        f = self.flatten().count() if self.has_flatten() else 0
        b = self.base().count() if self.has_base() else 0
        return f, b


def flatten_of_all(tables: Sequence[PropertyTables]) -> DataFrame:
    """The flatten tables of several properties of one profile, with ``property_id``, as one scan however many they are.

    Only tables with merged rows are read one by one.
    """
    spark, profile = tables[0].spark, tables[0].profile
    schema = flatten_schema(spark, profile)
    folders, merged = [], []
    for t in tables:
        loads = live_loads(spark, t.flatten_path)
        if any(name.endswith("-merge") for name in loads):
            merged.append(t.flatten().withColumn("property_id", F.lit(t.property_id)))
        else:
            folders += [os.path.join(t.flatten_path, name) for name in loads]
    written = T.StructType([f for f in schema if f.name != "event_date"])
    files = spark.read.schema(written).option("recursiveFileLookup", "true").parquet(*folders) if folders else spark.createDataFrame([], written)
    path = F.col("_metadata.file_path") if folders else F.lit("")
    day = F.try_to_date(F.regexp_extract(path, "/event_date=([^/]+)/", 1), "yyyy-MM-dd")
    property_id = F.regexp_extract(path, "/([^/]+)/flatten/load=", 1)
    rows = files.select("*", day.alias("event_date"), property_id.alias("property_id")).select(*schema.fieldNames(), "property_id")
    return reduce(DataFrame.unionByName, merged, rows)


def first_arrival(df: DataFrame, keys: list[str]) -> DataFrame:
    """One whole row per key: the earliest landed one.

    Remaining ties go to the earliest event time and then to a hash of the row's
    content, so the survivor is the same however often a task is recomputed.
    """
    order = [F.col("landed_at").asc(), F.col("event_timestamp").asc(), F.xxhash64(*df.columns).asc()]
    return one_per_key(df, keys, order)


def keyed_window(raw: DataFrame, as_of: dt.date, first: bool) -> DataFrame:
    """The raw rows a keyed flatten run reads, with their surrogate keys."""
    w = KEYED.first_window if first else KEYED.incremental_window
    return select_shards(raw, as_of, w.oldest, w.newest).withColumn("surrogate_key", surrogate_key())


def keyed_batch(rows: DataFrame, first: bool, stored: DataFrame | None = None, profile: Profile = KEYED) -> DataFrame:
    """What a keyed flatten run writes of its window: one row per key, unseen ones only unless it is the first load."""
    batch = unseen_arrivals(rows, stored)
    if first:
        # The surrogate key is NULL exactly when the event timestamp is, which lets the scan skip files without such rows.
        # They all share one key, so each task that reads them passes on a single row.
        batch = batch.unionByName(first_arrival(rows.where("event_timestamp IS NULL"), ["surrogate_key"]))
    return event_fields(batch, profile)


def unseen_arrivals(rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The first arrival of each non-NULL surrogate key in ``rows`` that ``stored`` lacks.

    Whole events are read and shuffled once and never held: the check for stored keys and the first arrival both find
    them grouped by key. They are not sorted before that, since a task may read millions of them from one well-compressed file.
    """
    grouped = rows.where("surrogate_key IS NOT NULL").repartition("surrogate_key")
    if stored is not None:
        grouped = grouped.join(stored.select("surrogate_key").hint("shuffle_hash"), "surrogate_key", "left_anti")
    return first_arrival(grouped, ["surrogate_key"])


def flatten_keyed(
    tables: PropertyTables,
    raw: DataFrame,
    as_of: dt.date,
    full_refresh: bool = False,
    interrupt: bool = False,
    keys_first: bool = False,
) -> LoadResult:
    """Keyed flatten run: first load (or forced refresh) replaces the table, later runs insert unseen keys.

    ``keys_first`` looks for unseen keys before any whole event is read. It suits runs that may find nothing
    new, and reads the keys of the others twice.
    """
    raw = tables.without_erased(raw)
    if full_refresh or not tables.has_flatten():
        first = keyed_batch(keyed_window(raw, as_of, first=True), first=True, profile=tables.profile)
        replace_table(first, tables.flatten_path, tables.flatten_layout)
        return LoadResult("flatten", "replace", tables.flatten().count())
    rows = keyed_window(raw, as_of, first=False)
    if keys_first:
        with unseen_keys(rows, tables.flatten(), "surrogate_key") as (_, n):
            if not n and not interrupt:
                return LoadResult("flatten", "insert", 0)
    batch = event_fields(unseen_arrivals(rows, tables.flatten()), tables.profile)
    added = append(batch, tables.flatten_path, tables.flatten_layout, interrupt)
    return LoadResult("flatten", "insert", added.rows, load=added.load)


def recent_for_base(flat: DataFrame, as_of: dt.date) -> DataFrame:
    """Base columns of the flatten rows from ``as_of - lookback`` on."""
    cutoff = as_of - dt.timedelta(days=KEYED.base_lookback_days)
    return project(flat.where(F.col("event_date") >= F.lit(cutoff)), KEYED.base)


def base_keyed(tables: PropertyTables, as_of: dt.date, full_refresh: bool = False) -> LoadResult:
    """Keyed base run: copy the flatten table on a first load, else recent unseen keys only."""
    if full_refresh or not tables.has_base():
        replace_table(project(tables.flatten(), KEYED.base), tables.base_path, tables.base_layout)
        return LoadResult("base", "replace", tables.base().count())
    recent = recent_for_base(tables.flatten(), as_of)
    with unseen_keys(recent, tables.base(), "surrogate_key") as (keys, n):
        if not n:
            return LoadResult("base", "insert", 0)
        added = append(with_keys(recent, keys, "surrogate_key", n), tables.base_path, tables.base_layout)
    return LoadResult("base", "insert", added.rows, load=added.load)


def daily_batch(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Yesterday's shard, one whole row per natural identity (NULLs equal), flattened.

    Raises :class:`DailyLoadFailed` when a row carries a malformed ``event_date``,
    before anything is written.
    """
    w = DAILY.first_window
    shard = select_shards(raw, as_of, w.oldest, w.newest)
    if shard.where(is_bad_day("event_date")).limit(1).count() > 0:
        raise DailyLoadFailed(f"shard for {as_of - dt.timedelta(days=1)} holds a malformed event_date")
    return event_fields(first_arrival(shard, list(DAILY.identity)), DAILY)


def flatten_daily(
    tables: PropertyTables, raw: DataFrame, as_of: dt.date, full_refresh: bool = False, guarded: bool = False
) -> LoadResult:
    """Daily flatten run: append yesterday's deduplicated shard (a forced refresh replaces the table).

    With ``guarded`` only events whose natural key the stored table lacks are appended,
    which makes a rerun of the same day safe.
    """
    try:
        batch = daily_batch(tables.without_erased(raw), as_of)
    except DailyLoadFailed:
        return LoadResult("flatten", "failed", 0, failed=True)
    if full_refresh:
        replace_table(batch, tables.flatten_path, tables.flatten_layout)
        return LoadResult("flatten", "replace", tables.flatten().count())
    if guarded and tables.has_flatten():
        batch = only_new_null_safe(batch, tables.flatten(), list(DAILY.identity))
    added = append(batch, tables.flatten_path, tables.flatten_layout)
    return LoadResult("flatten", "append", added.rows, load=added.load)


def base_daily(tables: PropertyTables) -> LoadResult:
    """Daily base run: rebuild the whole base table from the whole flatten table."""
    if not tables.has_flatten():
        return LoadResult("base", "skipped", 0)
    replace_table(project(tables.flatten(), DAILY.base), tables.base_path, tables.base_layout)
    return LoadResult("base", "replace", tables.base().count())


def load_property(tables: PropertyTables, raw: DataFrame, as_of: dt.date, full_refresh: bool = False) -> list[LoadResult]:
    """One scheduled run for one property: flatten, then base, by its profile."""
    if tables.profile.key:
        first = full_refresh or not tables.has_flatten()
        f = flatten_keyed(tables, raw, as_of, full_refresh=first)
        b = base_keyed(tables, as_of, full_refresh=first or not tables.has_base())
        return [f, b]
    f = flatten_daily(tables, raw, as_of, full_refresh=full_refresh)
    if f.failed:
        return [f, LoadResult("base", "skipped", 0, failed=True)]
    return [f, base_daily(tables)]

