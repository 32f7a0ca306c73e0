"""Deduplicated events across every property, the common input of the reports.

Every report counts an event once: rows with a timestamp, each tagged with its
game property through the stream catalogue, one row per (property, install,
timestamp, name) with NULLs equal, keeping the copy that landed last.

Fields a report needs are derived from the bags *before* deduplication. That is
row-local, so the result is the same, but the shuffle then moves a handful of
scalars per event instead of whole parameter arrays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import (
    bag_max_like_sql,
    bag_max_sql,
    bag_min_sql,
    local_date,
    recode_arm_sql,
    round_int_sql,
    safe_int_sql,
)
from eventmart.functions.arms import FOUR_WAY_ARMS, TWO_WAY_ARMS
from eventmart.operators.dedup import latest_per_identity
from eventmart.plans.profiles import EP, EXPERIMENT_PATTERN, LOCAL_ZONE, UP
from eventmart.sources.catalog import Catalog
from eventmart.sources.shards import read_events

IDENTITY = ["property_id", "user_pseudo_id", "event_timestamp", "event_name"]
IS_KEYED = "load_profile = 'keyed'"


def ep_str(key: str) -> Column:
    return F.expr(bag_max_sql(EP, key, "string_value"))


def ep_int(key: str) -> Column:
    return F.expr(bag_max_sql(EP, key, "int_value"))


def up_str(key: str) -> Column:
    return F.expr(bag_max_sql(UP, key, "string_value"))


def level() -> Column:
    """Level number by the property's profile: keyed reads the text slot, the others the integer slot."""
    keyed = bag_max_sql(EP, "level", "string_value", after=safe_int_sql)
    return F.expr(f"CASE WHEN {IS_KEYED} THEN {keyed} ELSE {bag_max_sql(EP, 'level', 'int_value')} END")


def play_seconds() -> Column:
    """Play time of a finished level: keyed ``play_duration`` (integer), else ``play_time`` rounded."""
    daily = bag_max_sql(EP, "play_time", "double_value", after=round_int_sql)
    return F.expr(f"CASE WHEN {IS_KEYED} THEN {bag_max_sql(EP, 'play_duration', 'int_value')} ELSE {daily} END")


def arm() -> Column:
    """Experiment arm by the property's recoding rule (four arms when keyed, two otherwise)."""
    raw = bag_max_like_sql(UP, EXPERIMENT_PATTERN, "string_value")
    return F.expr(
        f"CASE WHEN {IS_KEYED} THEN {recode_arm_sql(raw, FOUR_WAY_ARMS)} ELSE {recode_arm_sql(raw, TWO_WAY_ARMS)} END"
    )


def first_open_millis() -> Column:
    """Least ``first_open_time`` (epoch milliseconds) among an event's user properties."""
    return F.expr(bag_min_sql(UP, "first_open_time", "int_value"))


def dedup_events(spark: SparkSession, root: str, landed_before: dt.datetime | None = None, **fields: Column) -> DataFrame:
    """Deduplicated events with ``property_id``, ``load_profile``, identity, ``day`` and ``fields``.

    ``day`` is the event's calendar day at UTC+7. With ``landed_before``, rows that landed then or later don't exist.
    """
    cat = Catalog(spark, root)
    raw = read_events(spark, cat.events_path).where(F.col("event_timestamp").isNotNull())
    if landed_before is not None:
        raw = raw.where(F.col("landed_at") < F.lit(landed_before))
    tagged = cat.with_property(raw, "load_profile")
    slim = tagged.select(
        "property_id",
        "load_profile",
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        "landed_at",
        *[c.alias(n) for n, c in fields.items()],
    )
    return latest_per_identity(slim, IDENTITY).withColumn("day", local_date("event_timestamp", LOCAL_ZONE))
