"""Ready-to-run load jobs over one export folder.

Each job takes a session and the folder holding ``app_events``, ``app_streams``
and ``run_schedule``. Where a job needs a property or run date and none is
given, it takes them from the export itself: the property is the first one
(by id) loaded by the job's profile, and the run date is that property's latest
scheduled run in ``run_schedule`` (today at UTC+7 if there is no run log). Tables are written to a fresh folder under
the session's shared checkpoint folder and the result is read back from them.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.sinks import LoadInterrupted, merge_by_key
from eventmart.plans.flatten import base_schema, event_fields, flatten_schema
from eventmart.plans.loads import (
    PropertyTables,
    base_daily,
    base_keyed,
    flatten_daily,
    flatten_keyed,
    keyed_batch,
    keyed_window,
    load_property,
    unseen_arrivals,
)
from eventmart.plans.profiles import DAILY, KEYED, PROFILES, Profile
from eventmart.functions import surrogate_key
from eventmart.functions.dates import day_suffix
from eventmart.session import load_slots, new_workspace
from eventmart.sources.catalog import Catalog
from eventmart.sources.shards import read_events, select_shards

ONE_DAY = dt.timedelta(days=1)


class PropertyRun:
    """One property's raw rows and a fresh warehouse folder for its tables."""

    def __init__(self, spark: SparkSession, root: str, profile: Profile, property_id: str | None = None, name: str = "run"):
        self.spark = spark
        self.catalog = Catalog(spark, root)
        self.profile = profile
        self.property_id = property_id or self.catalog.default_property(profile.name)
        self.streams = self.catalog.stream_ids(self.property_id)
        self.raw = self.raw_since()
        self.warehouse = new_workspace(spark, name)
        self.tables = PropertyTables(spark, self.warehouse, self.property_id, profile)

    def raw_since(self, first_run: dt.date | None = None) -> DataFrame:
        """Raw rows of the shards that runs from ``first_run`` on read (all without one)."""
        since = None if first_run is None else day_suffix(first_run, max(w.oldest for w in (self.profile.first_window, self.profile.incremental_window)))
        return read_events(self.spark, self.catalog.events_path, self.streams, since)

    def run_date(self, as_of: dt.date | None = None) -> dt.date:
        return as_of or self.catalog.last_run_date(self.property_id)


def keyed_event_fields(spark: SparkSession, root: str, property_id: str | None = None) -> DataFrame:
    """Keyed flatten columns for every raw row of one keyed property, repeats kept."""
    cat = Catalog(spark, root)
    pid = property_id or cat.default_property("keyed")
    return event_fields(read_events(spark, cat.events_path, cat.stream_ids(pid)), KEYED)


def daily_event_fields(spark: SparkSession, root: str, property_id: str | None = None) -> DataFrame:
    """Daily flatten columns for every raw row of one daily property, repeats kept."""
    cat = Catalog(spark, root)
    pid = property_id or cat.default_property("daily")
    return event_fields(read_events(spark, cat.events_path, cat.stream_ids(pid)), DAILY)


def flatten_keyed_first_load(spark: SparkSession, root: str, property_id: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """First load (or forced refresh) of a keyed flatten table: shards D-2 and D-1, one row per key."""
    run = PropertyRun(spark, root, KEYED, property_id, "flatten-keyed-first")
    d = run.run_date(as_of)
    flatten_keyed(run.tables, run.raw_since(d), d, full_refresh=True)
    return run.tables.flatten()


def flatten_keyed_incremental(spark: SparkSession, root: str, property_id: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Incremental keyed run at D over a first load at D-1; returns the inserted rows."""
    run = PropertyRun(spark, root, KEYED, property_id, "flatten-keyed-incremental")
    d = run.run_date(as_of)
    raw = run.raw_since(d - ONE_DAY)
    flatten_keyed(run.tables, raw, d - ONE_DAY, full_refresh=True)
    return run.tables.added_rows(flatten_keyed(run.tables, raw, d))


def base_keyed_first_load(spark: SparkSession, root: str, property_id: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Keyed base table from a first-loaded flatten table at D; returns the base table."""
    run = PropertyRun(spark, root, KEYED, property_id, "base-keyed-first")
    d = run.run_date(as_of)
    flatten_keyed(run.tables, run.raw, d, full_refresh=True)
    base_keyed(run.tables, d, full_refresh=True)
    return run.tables.base()


def base_keyed_incremental(spark: SparkSession, root: str, property_id: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Keyed base insert at D after loads at D-1 and the flatten insert at D; returns the inserted rows."""
    run = PropertyRun(spark, root, KEYED, property_id, "base-keyed-incremental")
    d = run.run_date(as_of)
    flatten_keyed(run.tables, run.raw, d - ONE_DAY, full_refresh=True)
    base_keyed(run.tables, d - ONE_DAY, full_refresh=True)
    flatten_keyed(run.tables, run.raw, d)
    return run.tables.added_rows(base_keyed(run.tables, d))


def late_events_outside_base(spark: SparkSession, root: str, property_id: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Events a keyed incremental run at D adds to flatten but that base never receives (dated before D-2).

    Computed from the batches themselves, without writing tables: the stored
    table at D-1 is exactly the first-load batch at D-1.
    """
    cat = Catalog(spark, root)
    pid = property_id or cat.default_property("keyed")
    d = as_of or cat.last_run_date(pid)
    raw = read_events(spark, cat.events_path, cat.stream_ids(pid))
    stored = keyed_batch(keyed_window(raw, d - ONE_DAY, first=True), first=True)
    inserted = keyed_batch(keyed_window(raw, d, first=False), first=False, stored=stored)
    cutoff = d - dt.timedelta(days=KEYED.base_lookback_days)
    late = inserted.where(F.col("event_date").isNull() | (F.col("event_date") < F.lit(cutoff)))
    return late.select("surrogate_key", "event_date", "event_timestamp", "event_name", "user_pseudo_id")


def flatten_daily_load(spark: SparkSession, root: str, property_id: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Daily load of shard D-1 into a new daily flatten table; returns the appended rows (none if it fails)."""
    run = PropertyRun(spark, root, DAILY, property_id, "flatten-daily")
    d = run.run_date(as_of)
    return run.tables.added_rows(flatten_daily(run.tables, run.raw_since(d), d))


def base_daily_rebuild(spark: SparkSession, root: str, property_id: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Daily loads at D-1 and D, then the base table rebuilt from all flatten rows; returns the base table."""
    run = PropertyRun(spark, root, DAILY, property_id, "base-daily")
    d = run.run_date(as_of)
    flatten_daily(run.tables, run.raw, d - ONE_DAY)
    flatten_daily(run.tables, run.raw, d)
    base_daily(run.tables)
    if not run.tables.has_base():
        return spark.createDataFrame([], base_schema(spark, DAILY))
    return run.tables.base()


def daily_rerun_guarded(spark: SparkSession, root: str, property_id: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Daily load at D-1, then a guarded load at D that skips natural keys already stored; returns the appended rows."""
    run = PropertyRun(spark, root, DAILY, property_id, "flatten-daily-guarded")
    d = run.run_date(as_of)
    flatten_daily(run.tables, run.raw, d - ONE_DAY)
    return run.tables.added_rows(flatten_daily(run.tables, run.raw, d, guarded=True))


def gap_dates(dates: list[dt.date]) -> tuple[dt.date, dt.date]:
    """The first pair of consecutive scheduled run dates with at least one missed day between them; raises without one."""
    for a, b in zip(dates, dates[1:]):
        if b > a + ONE_DAY:
            return a, b
    raise ValueError("the run schedule has no gap; pass both run dates")


def keyed_catch_up_after_gap(
    spark: SparkSession, root: str, property_id: str | None = None, d1: dt.date | None = None, d2: dt.date | None = None
) -> DataFrame:
    """First load at D1, then the first incremental run after a stop, at D2; returns the flatten table.

    Without explicit dates, D1 and D2 are the first gap in the property's run schedule.
    """
    run = PropertyRun(spark, root, KEYED, property_id, "keyed-catch-up")
    if d1 is None or d2 is None:
        d1, d2 = gap_dates(run.catalog.run_dates(run.property_id))
    flatten_keyed(run.tables, run.raw, d1)
    flatten_keyed(run.tables, run.raw, d2)
    return run.tables.flatten()


def resume_interrupted_keyed_load(spark: SparkSession, root: str, property_id: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """An incremental keyed run at D stops after writing its rows, before committing them, and is run again.

    Nothing of the stopped attempt counts, so the table ends as one successful run
    would leave it.
    """
    run = PropertyRun(spark, root, KEYED, property_id, "keyed-resume")
    d = run.run_date(as_of)
    flatten_keyed(run.tables, run.raw, d - ONE_DAY, full_refresh=True)
    try:
        flatten_keyed(run.tables, run.raw, d, interrupt=True)
    except LoadInterrupted:
        pass
    flatten_keyed(run.tables, run.raw, d)
    return run.tables.flatten()


def backfill_keyed_dates(
    spark: SparkSession, root: str, property_id: str | None = None, d1: dt.date | None = None, d2: dt.date | None = None
) -> DataFrame:
    """Run the keyed loads day after day from D1 to D2 (default: the property's scheduled span); returns flatten."""
    run = PropertyRun(spark, root, KEYED, property_id, "keyed-backfill")
    dates = run.catalog.run_dates(run.property_id)
    d1 = d1 or dates[0]
    d2 = d2 or dates[-1]
    day = d1
    while day <= d2:
        first = day == d1
        flatten_keyed(run.tables, run.raw, day, full_refresh=first, keys_first=True)
        base_keyed(run.tables, day, full_refresh=first)
        day += ONE_DAY
    return run.tables.flatten()


def upsert_flat_by_key(spark: SparkSession, root: str, property_id: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Merge shards from D-2 on into a first load at D-1: batch rows replace same-key rows, others are inserted."""
    run = PropertyRun(spark, root, KEYED, property_id, "keyed-upsert")
    d = run.run_date(as_of)
    flatten_keyed(run.tables, run.raw, d - ONE_DAY, full_refresh=True)
    w = KEYED.incremental_window
    rows = select_shards(run.raw, d, w.oldest, w.newest).withColumn("surrogate_key", surrogate_key())
    batch = event_fields(unseen_arrivals(rows, None), KEYED)
    merge_by_key(batch, run.tables.flatten_path, "surrogate_key", run.tables.flatten_layout, flatten_schema(spark, KEYED))
    return run.tables.flatten()


def refresh_all_apps(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """One scheduled day for every loaded property, each starting from its loads at D-1.

    Properties never share tables, so they load concurrently (flatten then base
    within each). Returns one row per property and table with the rows that day's
    run added and the table's row count afterwards.
    """
    cat = Catalog(spark, root)
    loaded = cat.loaded_properties()
    d = as_of or cat.last_run_date(*(pid for pid, _ in loaded))
    warehouse = new_workspace(spark, "refresh-all")

    def one(pid: str, profile: str) -> list[tuple]:
        tables = PropertyTables(spark, warehouse, pid, PROFILES[profile])
        # No profile's window begins more than two days before its run.
        raw = read_events(spark, cat.events_path, cat.stream_ids(pid), since=day_suffix(d, 3))
        load_property(tables, raw, d - ONE_DAY, full_refresh=True)
        results = load_property(tables, raw, d)
        totals = dict(zip(("flatten", "base"), tables.row_counts()))
        return [(pid, r.table, r.rows_added, totals[r.table]) for r in results]

    with ThreadPoolExecutor(max_workers=load_slots(len(loaded))) as pool:
        rows = [row for part in pool.map(lambda p: one(*p), loaded) for row in part]
    return spark.createDataFrame(rows, "property_id string, table_name string, rows_added bigint, rows_total bigint")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables) for the load jobs above, with the
# same defaults: the first property of the profile and its latest run date.
# Where rows share a key, the earliest-landed row is the one kept.


def sql_text(name: str) -> str:
    """A reference SQL file kept beside this module."""
    with open(os.path.join(os.path.dirname(__file__), f"{name}.sql")) as f:
        return f.read()


def with_landing_columns(sql: str) -> str:
    """A flatten-fields SQL text that also returns landing time, shard and raw event_date text."""
    return sql.replace("\nFROM m\n", ",\n    m.landed_at AS _landed,\n    m.shard_suffix AS _shard,\n    m.event_date AS _raw_date\nFROM m\n")


def _params(profile: str) -> str:
    return f"""prm AS (
    SELECT (SELECT max(as_of) FROM run_schedule r WHERE r.property_id = p.property_id AND r.command = 'run') AS d
    FROM (SELECT min(property_id) AS property_id FROM app_streams WHERE load_profile = '{profile}') p
)"""


def _day(days_back: int, var: str = "(SELECT d FROM prm)") -> str:
    return f"strftime({var} - {days_back}, '%Y%m%d')"


_FIRST = "QUALIFY row_number() OVER (PARTITION BY surrogate_key ORDER BY _landed, event_timestamp) = 1"
_DROP = "EXCLUDE (_landed, _shard, _raw_date)"

# Keyed rows of the first keyed property with landing time and shard, plus the run date.
KEYED_ROWS_CTE = f"""WITH k AS ({with_landing_columns(sql_text("keyed_event_fields"))}),
{_params("keyed")},
first_prev AS (SELECT * FROM k WHERE _shard BETWEEN {_day(3)} AND {_day(2)} {_FIRST}),
inc AS (
    SELECT * FROM k WHERE _shard >= {_day(2)} AND surrogate_key IS NOT NULL
      AND surrogate_key NOT IN (SELECT surrogate_key FROM first_prev WHERE surrogate_key IS NOT NULL)
    {_FIRST}
)
"""

FLATTEN_KEYED_FIRST_LOAD_SQL = KEYED_ROWS_CTE + f"""
SELECT * {_DROP} FROM k WHERE _shard BETWEEN {_day(2)} AND {_day(1)} {_FIRST}
"""

FLATTEN_KEYED_INCREMENTAL_SQL = KEYED_ROWS_CTE + f"SELECT * {_DROP} FROM inc"

_KEYED_BASE_COLUMNS = """surrogate_key, event_name, event_timestamp, event_date, user_pseudo_id, ga_session_number, ga_session_id,
    app_version, mobile_marketing_name AS device_mobile_marketing_name, mobile_model_name AS device_mobile_model_name,
    operating_system_version AS device_operating_system_version, language, country, city, continent, first_open_date,
    current_level, campaign, adset, current_screen, firebase_exp"""

BASE_KEYED_FIRST_LOAD_SQL = KEYED_ROWS_CTE + f"""
SELECT {_KEYED_BASE_COLUMNS} FROM (SELECT * FROM k WHERE _shard BETWEEN {_day(2)} AND {_day(1)} {_FIRST})
"""

BASE_KEYED_INCREMENTAL_SQL = KEYED_ROWS_CTE + f"""
SELECT {_KEYED_BASE_COLUMNS} FROM inc
WHERE event_date >= (SELECT d FROM prm) - 2
"""

LATE_EVENTS_OUTSIDE_BASE_SQL = KEYED_ROWS_CTE + """
SELECT surrogate_key, event_date, event_timestamp, event_name, user_pseudo_id FROM inc
WHERE event_date IS NULL OR event_date < (SELECT d FROM prm) - 2
"""

RESUME_INTERRUPTED_KEYED_LOAD_SQL = KEYED_ROWS_CTE + f"""
SELECT * {_DROP} FROM first_prev UNION ALL SELECT * {_DROP} FROM inc
"""

UPSERT_FLAT_BY_KEY_SQL = KEYED_ROWS_CTE + f"""
, batch AS (SELECT * FROM k WHERE _shard >= {_day(2)} AND surrogate_key IS NOT NULL {_FIRST})
SELECT * {_DROP} FROM batch
UNION ALL
SELECT * {_DROP} FROM first_prev
WHERE surrogate_key IS NULL OR surrogate_key NOT IN (SELECT surrogate_key FROM batch)
"""

# First gap in the keyed property's run dates, and the loads around it.
KEYED_CATCH_UP_AFTER_GAP_SQL = f"""WITH k AS ({with_landing_columns(sql_text("keyed_event_fields"))}),
runs AS (
    SELECT DISTINCT as_of FROM run_schedule
    WHERE command = 'run' AND property_id = (SELECT min(property_id) FROM app_streams WHERE load_profile = 'keyed')
),
gaps AS (SELECT lag(as_of) OVER (ORDER BY as_of) AS d1, as_of AS d2 FROM runs),
g AS (SELECT d1, d2 FROM gaps WHERE d2 > d1 + 1 ORDER BY d1 LIMIT 1),
first AS (SELECT * FROM k WHERE _shard BETWEEN {_day(2, "(SELECT d1 FROM g)")} AND {_day(1, "(SELECT d1 FROM g)")} {_FIRST}),
inc AS (
    SELECT * FROM k WHERE _shard >= {_day(2, "(SELECT d2 FROM g)")} AND surrogate_key IS NOT NULL
      AND surrogate_key NOT IN (SELECT surrogate_key FROM first WHERE surrogate_key IS NOT NULL)
    {_FIRST}
)
SELECT * {_DROP} FROM first UNION ALL SELECT * {_DROP} FROM inc
"""

# Backfill from the first to the last scheduled run date: the first load reads D1-2..D1-1 and the
# run at D1+1 already reads every later shard, so later runs add nothing new.
BACKFILL_KEYED_DATES_SQL = f"""WITH k AS ({with_landing_columns(sql_text("keyed_event_fields"))}),
prm AS (
    SELECT min(as_of) AS d FROM run_schedule
    WHERE command = 'run' AND property_id = (SELECT min(property_id) FROM app_streams WHERE load_profile = 'keyed')
),
first AS (SELECT * FROM k WHERE _shard BETWEEN {_day(2)} AND {_day(1)} {_FIRST}),
later AS (
    SELECT * FROM k WHERE _shard >= {_day(1)} AND surrogate_key IS NOT NULL
      AND surrogate_key NOT IN (SELECT surrogate_key FROM first WHERE surrogate_key IS NOT NULL)
    {_FIRST}
)
SELECT * {_DROP} FROM first UNION ALL SELECT * {_DROP} FROM later
"""

_NATURAL_FIRST = "QUALIFY row_number() OVER (PARTITION BY user_pseudo_id, event_name, event_timestamp ORDER BY _landed) = 1"


def _daily_load(var: str) -> str:
    shard = f"strftime({var} - 1, '%Y%m%d')"
    return f"""(
    SELECT * FROM k WHERE _shard = {shard}
      AND NOT EXISTS (SELECT 1 FROM k b WHERE b._shard = {shard} AND b._raw_date IS NOT NULL
                      AND NOT (regexp_full_match(b._raw_date, '[0-9]{{8}}') AND try_strptime(b._raw_date, '%Y%m%d') IS NOT NULL))
    {_NATURAL_FIRST}
)"""


DAILY_ROWS_CTE = f"""WITH k AS ({with_landing_columns(sql_text("daily_event_fields"))}),
{_params("daily")},
load_prev AS {_daily_load("(SELECT d FROM prm) - 1")},
load_now AS {_daily_load("(SELECT d FROM prm)")}
"""

FLATTEN_DAILY_LOAD_SQL = DAILY_ROWS_CTE + f"SELECT * {_DROP} FROM load_now"

BASE_DAILY_REBUILD_SQL = DAILY_ROWS_CTE + """
SELECT event_name, event_timestamp, event_date, user_pseudo_id, ga_session_number, ga_session_id, app_version,
       mobile_marketing_name, mobile_model_name, operating_system_version, advertising_id, language, country, city,
       continent, first_open_date, current_level, campaign, adset, current_screen, firebase_exp
FROM (SELECT * FROM load_prev UNION ALL SELECT * FROM load_now)
"""

DAILY_RERUN_GUARDED_SQL = DAILY_ROWS_CTE + f"""
SELECT * {_DROP} FROM load_now n
WHERE NOT EXISTS (
    SELECT 1 FROM load_prev p
    WHERE p.user_pseudo_id IS NOT DISTINCT FROM n.user_pseudo_id AND p.event_name IS NOT DISTINCT FROM n.event_name
      AND p.event_timestamp IS NOT DISTINCT FROM n.event_timestamp)
"""

_ALL_PARAMS = """prm AS (
    SELECT max(as_of) AS d FROM run_schedule r
    JOIN (SELECT DISTINCT property_id FROM app_streams WHERE load_profile IS NOT NULL) p ON r.property_id = p.property_id
    WHERE r.command = 'run'
)"""

# Both profiles' loads at D-1 then D, with D the latest run date over loaded properties.
REFRESH_ALL_APPS_SQL = f"""WITH k AS ({with_landing_columns(sql_text("keyed_event_fields"))}),
dk AS ({with_landing_columns(sql_text("daily_event_fields"))}),
{_ALL_PARAMS},
kprop AS (SELECT min(property_id) AS p FROM app_streams WHERE load_profile = 'keyed'),
dprop AS (SELECT min(property_id) AS p FROM app_streams WHERE load_profile = 'daily'),
first_prev AS (SELECT * FROM k WHERE _shard BETWEEN {_day(3)} AND {_day(2)} {_FIRST}),
inc AS (
    SELECT * FROM k WHERE _shard >= {_day(2)} AND surrogate_key IS NOT NULL
      AND surrogate_key NOT IN (SELECT surrogate_key FROM first_prev WHERE surrogate_key IS NOT NULL)
    {_FIRST}
),
base_inc AS (SELECT * FROM inc WHERE event_date >= (SELECT d FROM prm) - 2),
load_prev AS {_daily_load("(SELECT d FROM prm) - 1").replace("FROM k", "FROM dk")},
load_now AS {_daily_load("(SELECT d FROM prm)").replace("FROM k", "FROM dk")},
dfail AS (
    SELECT count(*) > 0 AS failed FROM dk
    WHERE _shard = strftime((SELECT d FROM prm) - 1, '%Y%m%d') AND _raw_date IS NOT NULL
      AND NOT (regexp_full_match(_raw_date, '[0-9]{{8}}') AND try_strptime(_raw_date, '%Y%m%d') IS NOT NULL)
)
SELECT (SELECT p FROM kprop) AS property_id, 'flatten' AS table_name, (SELECT count(*) FROM inc) AS rows_added,
       (SELECT count(*) FROM first_prev) + (SELECT count(*) FROM inc) AS rows_total
UNION ALL
SELECT (SELECT p FROM kprop), 'base', (SELECT count(*) FROM base_inc),
       (SELECT count(*) FROM first_prev) + (SELECT count(*) FROM base_inc)
UNION ALL
SELECT (SELECT p FROM dprop), 'flatten', (SELECT count(*) FROM load_now),
       (SELECT count(*) FROM load_prev) + (SELECT count(*) FROM load_now)
UNION ALL
SELECT (SELECT p FROM dprop), 'base',
       CASE WHEN (SELECT failed FROM dfail) THEN 0 ELSE (SELECT count(*) FROM load_prev) + (SELECT count(*) FROM load_now) END,
       (SELECT count(*) FROM load_prev) + (SELECT count(*) FROM load_now)
"""
