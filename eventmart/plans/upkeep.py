"""Changing tables that are already stored: repairing missed days, erasing players, adding columns.

Each job leaves a table that later loads carry on with. Where it replaces a whole table, the
old files stay until someone deletes what ``operators.sinks.replaced_loads`` lists; after an erasure
that has to be done.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions.dates import is_bad_day
from eventmart.operators.dedup import one_per_key
from eventmart.operators.keys import only_new_null_safe
from eventmart.operators.sinks import Layout, append, replace_table
from eventmart.plans.flatten import event_fields
from eventmart.plans.loads import LoadResult, PropertyTables, base_keyed, first_arrival, flatten_daily, flatten_keyed
from eventmart.plans.profiles import DAILY, KEYED, with_params
from eventmart.plans.runs import ONE_DAY, PropertyRun
from eventmart.sources.shards import split_by_shard

# Event parameters that got no column at first, and the slot that holds their values.
FURTHER_PARAMS = {
    "product_id": "string_value",
    "firebase_screen_class": "string_value",
    "price": "double_value",
    "quantity": "int_value",
    "fatal": "int_value",
    "tutorial_step": "int_value",
}


def repair_daily(tables: PropertyTables, raw: DataFrame) -> LoadResult:
    """Make a daily flatten table hold each event of the whole export once; returns what was added.

    Events are the same if install, name and timestamp are, NULLs equal. A stored row stays as
    it is. Rows with an unreadable ``event_date`` are set aside unchanged and don't stop the
    repair. Repeating it changes nothing. The steps are ordered so that a stopped repair can be run again.
    """
    identity = list(DAILY.identity)
    unreadable = is_bad_day("event_date")
    replace_table(raw.where(unreadable), tables.set_aside_path, Layout("shard_suffix"))
    readable = raw.where(~unreadable)
    if tables.has_flatten():
        stored = tables.flatten()
        if not stored.groupBy(*identity).count().where("count > 1").isEmpty():
            once = one_per_key(stored, identity, [F.xxhash64(*stored.columns)])
            replace_table(once, tables.flatten_path, tables.flatten_layout)
        readable = only_new_null_safe(readable, tables.flatten(), identity)
    added = append(event_fields(first_arrival(readable, identity), DAILY), tables.flatten_path, tables.flatten_layout)
    return LoadResult("flatten", "repair", added.rows, load=added.load)


def repair_daily_history(spark: SparkSession, root: str, property_id: str | None = None) -> DataFrame:
    """Run every scheduled daily load, with its failures and repeats, then repair the table.

    Returns one row per event then stored; ``recovered`` marks those that no scheduled load brought in.
    """
    run = PropertyRun(spark, root, DAILY, property_id, "repair-daily")
    scheduled = run.catalog.schedule().where((F.col("property_id") == run.property_id) & (F.col("command") == "run"))
    events = split_by_shard(spark, run.catalog.events_path, run.streams, os.path.join(run.warehouse, "shards"))
    for r in scheduled.orderBy("started_at", "run_id").collect():
        landed = events.where(F.col("landed_at") <= F.lit(r.started_at))
        flatten_daily(run.tables, landed, r.as_of, full_refresh=bool(r.full_refresh))
    identity = list(DAILY.identity)
    added = run.tables.added_rows(repair_daily(run.tables, run.raw)).select(*identity)
    # Each event is stored once now, so those that were not added had been there.
    every = run.tables.flatten().select(*identity)
    return only_new_null_safe(every, added, identity).withColumn("recovered", F.lit(False)).unionByName(
        added.withColumn("recovered", F.lit(True))
    )


def erase_installs(tables: PropertyTables, raw: DataFrame, user_ids: DataFrame, on: dt.date) -> None:
    """Remove all rows of the players in ``user_ids`` (column ``user_id``) from the stored tables, for good.

    A player's installs are all that ever logged in with one of the ids, in any shard. They are listed first, so
    that every later load leaves them out, also if this job stops halfway.
    """
    named = F.col("user_pseudo_id").isNotNull() & (F.col("user_pseudo_id") != "null")
    installs = raw.where(named).join(user_ids.select("user_id"), "user_id", "left_semi").select("user_pseudo_id").distinct()
    append(installs.withColumn("erased_on", F.lit(on)), tables.erased_path, Layout("erased_on"))
    if tables.has_flatten():
        replace_table(tables.without_erased(tables.flatten()), tables.flatten_path, tables.flatten_layout)
    if tables.has_base():
        replace_table(tables.without_erased(tables.base()), tables.base_path, tables.base_layout)


def erase_players(
    spark: SparkSession, root: str, user_ids: DataFrame, property_id: str | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """Load a keyed game at D, erase the players in ``user_ids``, and load the next day.

    Returns the keys then stored, by ``table_name`` (``flatten`` or ``base``).
    """
    run = PropertyRun(spark, root, KEYED, property_id, "erase-players")
    day = run.run_date(as_of)
    flatten_keyed(run.tables, run.raw, day)
    base_keyed(run.tables, day)
    erase_installs(run.tables, run.raw, user_ids, day)
    flatten_keyed(run.tables, run.raw, day + ONE_DAY)
    base_keyed(run.tables, day + ONE_DAY)
    stored = {"flatten": run.tables.flatten(), "base": run.tables.base()}
    flat, base = (t.where("surrogate_key IS NOT NULL").select(F.lit(n).alias("table_name"), "surrogate_key") for n, t in stored.items())
    return flat.unionByName(base)


def promote_params(tables: PropertyTables, slots: Mapping[str, str]) -> PropertyTables:
    """Give the flatten table a column for each event parameter in ``slots``, filled for all its history.

    Values come from the parameters the table itself keeps (``event_params_json``): the greatest one in
    the named slot. Returns the tables with a profile that goes on filling the new columns.
    """

    def greatest(key: str, slot: str):
        entries = F.filter("event_params_json", lambda e: e["key"] == key)
        return F.array_max(F.transform(entries, lambda e: e[slot])).alias(key)

    wide = tables.flatten().select("*", *(greatest(key, slot) for key, slot in slots.items()))
    replace_table(wide, tables.flatten_path, tables.flatten_layout)
    return replace(tables, profile=with_params(tables.profile, slots))


def promote_event_params(spark: SparkSession, root: str, property_id: str | None = None) -> DataFrame:
    """Store a keyed game's whole history, then add columns for the parameters in ``FURTHER_PARAMS``; returns the wide table."""
    run = PropertyRun(spark, root, KEYED, property_id, "promote-params")
    replace_table(event_fields(run.raw, KEYED), run.tables.flatten_path, run.tables.flatten_layout)
    return promote_params(run.tables, FURTHER_PARAMS).flatten()
