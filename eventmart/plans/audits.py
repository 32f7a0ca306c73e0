"""Audits of the raw export: nulls, keys, duplicates, late rows, shard inventory, rule differences.

These read every raw row (repeats kept) and answer questions a loader owner
asks before trusting a load: which fields are missing, which keyed-profile keys
repeat or collide, how the two profiles' rules disagree, how many rows land
late. All are single-pass grouped aggregations; catalogue attributes reach the
events through a size-checked broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import concat_keys, concat_like, has_key_like, local_date, local_date_in_zone, parse_day, surrogate_key
from eventmart.functions.arms import FOUR_WAY_ARMS, TWO_WAY_ARMS, recode_arm
from eventmart.operators.project import CONTEXT_LEAVES, lift_fields
from eventmart.plans.profiles import ACTION_KEYS, ACTION_PATTERN, DAILY, EP, EXPERIMENT_PATTERN, KEYED, LOCAL_ZONE, UP
from eventmart.schema import RAW_EVENTS
from eventmart.session import new_workspace
from eventmart.sources.catalog import Catalog
from eventmart.sources.shards import read_events
from eventmart.sources.validate import failure_counts, quarantine


def _tagged(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    cat = Catalog(spark, root)
    return cat.with_property(read_events(spark, cat.events_path), *extra)


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and NULL rows per property and top-level raw column (the not-null check on the source)."""
    names = RAW_EVENTS.fieldNames()
    ev = _tagged(spark, root)
    wide = ev.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{i}") for i, c in enumerate(names)]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("null_rows")) for i, c in enumerate(names)])
    )
    return wide.select("property_id", "rows", stacked.alias("c")).select(
        "property_id", "c.column_name", "rows", "c.null_rows"
    )


COLUMN_NULL_PROFILE_SQL = """
WITH ev AS (SELECT s.property_id, e.* FROM app_events e JOIN app_streams s ON e.stream_id = s.stream_id)
UNPIVOT (
    SELECT property_id, count(*) AS rows,
        """ + ",\n        ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in RAW_EVENTS.fieldNames()) + """
    FROM ev GROUP BY property_id
) ON """ + ", ".join(RAW_EVENTS.fieldNames()) + """ INTO NAME column_name VALUE null_rows
"""
COLUMN_NULL_PROFILE_SQL = f"SELECT property_id, column_name, rows, null_rows FROM ({COLUMN_NULL_PROFILE_SQL})"


def repeated_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keyed-profile keys found on more than one raw row, with row and shard counts."""
    ev = _tagged(spark, root, "load_profile").where(F.col("load_profile") == "keyed")
    keyed = ev.select(surrogate_key().alias("surrogate_key"), "shard_suffix").where(F.col("surrogate_key").isNotNull())
    return (
        keyed.groupBy("surrogate_key")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("shard_suffix").alias("shards"))
        .where(F.col("occurrences") > 1)
    )


REPEATED_SURROGATE_KEYS_SQL = """
SELECT surrogate_key, count(*) AS occurrences, count(DISTINCT shard_suffix) AS shards FROM (
    SELECT CASE WHEN event_timestamp IS NOT NULL THEN
               md5(coalesce(user_pseudo_id, 'null') || CAST(event_timestamp AS VARCHAR) || coalesce(event_name, 'null')) END AS surrogate_key,
           shard_suffix
    FROM app_events e JOIN app_streams s ON e.stream_id = s.stream_id WHERE s.load_profile = 'keyed'
) WHERE surrogate_key IS NOT NULL GROUP BY surrogate_key HAVING count(*) > 1
"""


def shared_flatten_columns() -> list[str]:
    """Columns both profiles derive, except the parameter copy."""
    daily = set(DAILY.flatten_names)
    return [c for c in KEYED.flatten_names if c in daily and c != "event_params_json"]


def profile_divergence_report(spark: SparkSession, root: str, property_id: str | None = None) -> DataFrame:
    """Per shared column, how many of one property's rows the two profiles' rules answer differently.

    Without a property, the first loaded property (by id) is used.
    """
    cat = Catalog(spark, root)
    pid = property_id or cat.loaded_properties()[0][0]
    raw = read_events(spark, cat.events_path, cat.stream_ids(pid))
    cols = shared_flatten_columns()
    keyed = {n: F.expr(b()) for n, b in KEYED.flatten if n in cols}
    daily = {n: F.expr(b()) for n, b in DAILY.flatten if n in cols}
    wide = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(~keyed[c].eqNullSafe(daily[c]), 1)).alias(f"d_{i}") for i, c in enumerate(cols)],
    )
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"d_{i}").alias("differing")) for i, c in enumerate(cols)]))
    return wide.select("rows", stacked.alias("c")).select("c.column_name", "rows", "c.differing")


def lift_context_fields(spark: SparkSession, root: str, property_id: str | None = None) -> DataFrame:
    """App, device and location leaves of one property's raw rows as flat columns.

    Without a property, the first daily-profile property (by id) is used.
    """
    cat = Catalog(spark, root)
    pid = property_id or cat.default_property("daily")
    raw = read_events(spark, cat.events_path, cat.stream_ids(pid))
    return lift_fields(raw, CONTEXT_LEAVES, keep=("event_timestamp", "event_name", "user_pseudo_id"))


LIFT_CONTEXT_FIELDS_SQL = """
SELECT event_timestamp, event_name, user_pseudo_id, app_info.version AS app_version,
       device.mobile_marketing_name AS mobile_marketing_name, device.mobile_model_name AS mobile_model_name,
       device.operating_system_version AS operating_system_version, device.advertising_id AS advertising_id,
       device.language AS language, geo.country AS country, geo.city AS city, geo.continent AS continent
FROM app_events
WHERE stream_id IN (SELECT stream_id FROM app_streams
                    WHERE property_id = (SELECT min(property_id) FROM app_streams WHERE load_profile = 'daily'))
"""

_IDS = ["stream_id", "shard_suffix", "user_pseudo_id", "event_timestamp", "event_name"]


def explode_event_params(spark: SparkSession, root: str) -> DataFrame:
    """One row per event parameter entry (0-based position); an event with an empty or NULL bag gives one NULL row."""
    ev = read_events(spark, Catalog(spark, root).events_path)
    return ev.select(*_IDS, F.posexplode_outer(EP).alias("position", "e")).select(
        *_IDS,
        "position",
        F.col("e.key").alias("key"),
        *[F.col(f"e.value.{s}").alias(s) for s in ("string_value", "int_value", "float_value", "double_value")],
    )


EXPLODE_EVENT_PARAMS_SQL = """
SELECT stream_id, shard_suffix, user_pseudo_id, event_timestamp, event_name,
       CAST(p - 1 AS INTEGER) AS position, x.key AS key, x.value.string_value AS string_value, x.value.int_value AS int_value,
       x.value.float_value AS float_value, x.value.double_value AS double_value
FROM app_events, LATERAL (SELECT unnest(event_params) AS x, generate_subscripts(event_params, 1) AS p)
UNION ALL
SELECT stream_id, shard_suffix, user_pseudo_id, event_timestamp, event_name, NULL, NULL, NULL, NULL, NULL, NULL
FROM app_events WHERE event_params IS NULL OR len(event_params) = 0
"""


def explode_user_properties(spark: SparkSession, root: str) -> DataFrame:
    """One row per user property entry (0-based position); an event with an empty or NULL bag gives one NULL row."""
    ev = read_events(spark, Catalog(spark, root).events_path)
    slots = ("string_value", "int_value", "float_value", "double_value", "set_timestamp_micros")
    return ev.select(*_IDS, F.posexplode_outer(UP).alias("position", "e")).select(
        *_IDS, "position", F.col("e.key").alias("key"), *[F.col(f"e.value.{s}").alias(s) for s in slots]
    )


EXPLODE_USER_PROPERTIES_SQL = """
SELECT stream_id, shard_suffix, user_pseudo_id, event_timestamp, event_name,
       CAST(p - 1 AS INTEGER) AS position, x.key AS key, x.value.string_value AS string_value, x.value.int_value AS int_value,
       x.value.float_value AS float_value, x.value.double_value AS double_value,
       x.value.set_timestamp_micros AS set_timestamp_micros
FROM app_events, LATERAL (SELECT unnest(user_properties) AS x, generate_subscripts(user_properties, 1) AS p)
UNION ALL
SELECT stream_id, shard_suffix, user_pseudo_id, event_timestamp, event_name, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM app_events WHERE user_properties IS NULL OR len(user_properties) = 0
"""


def experiment_property_entries(spark: SparkSession, root: str) -> DataFrame:
    """User property entries whose key matches ``firebase_exp_%`` as SQL LIKE, one row each."""
    ev = read_events(spark, Catalog(spark, root).events_path)
    picked = F.explode(F.filter(UP, lambda e: e["key"].like(EXPERIMENT_PATTERN)))
    return ev.select("stream_id", "user_pseudo_id", "event_timestamp", "event_name", picked.alias("e")).select(
        "stream_id", "user_pseudo_id", "event_timestamp", "event_name", F.col("e.key").alias("key"), F.col("e.value.string_value").alias("string_value")
    )


EXPERIMENT_PROPERTY_ENTRIES_SQL = """
SELECT stream_id, user_pseudo_id, event_timestamp, event_name, x.key AS key, x.value.string_value AS string_value
FROM (SELECT *, unnest(user_properties) AS x FROM app_events)
WHERE x.key LIKE 'firebase_exp_%'
"""


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """The keyed-profile identity hash of every raw row."""
    ev = read_events(spark, Catalog(spark, root).events_path)
    return ev.select("user_pseudo_id", "event_timestamp", "event_name", surrogate_key().alias("surrogate_key"))


SURROGATE_KEYS_SQL = """
SELECT user_pseudo_id, event_timestamp, event_name,
       CASE WHEN event_timestamp IS NOT NULL THEN
           md5(coalesce(user_pseudo_id, 'null') || CAST(event_timestamp AS VARCHAR) || coalesce(event_name, 'null')) END AS surrogate_key
FROM app_events
"""


def surrogate_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Keys shared by two or more distinct identities (NULL differs from the text ``'null'``)."""
    ev = read_events(spark, Catalog(spark, root).events_path).where(F.col("event_timestamp").isNotNull())
    ids = ev.select(surrogate_key().alias("surrogate_key"), "user_pseudo_id", "event_timestamp", "event_name").distinct()
    return ids.groupBy("surrogate_key").agg(F.count(F.lit(1)).alias("identities")).where(F.col("identities") >= 2)


SURROGATE_KEY_COLLISIONS_SQL = """
SELECT surrogate_key, count(*) AS identities FROM (
    SELECT DISTINCT md5(coalesce(user_pseudo_id, 'null') || CAST(event_timestamp AS VARCHAR) || coalesce(event_name, 'null')) AS surrogate_key,
           user_pseudo_id, event_timestamp, event_name
    FROM app_events WHERE event_timestamp IS NOT NULL
) GROUP BY surrogate_key HAVING count(*) >= 2
"""


def event_date_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Per property and shard: rows, and rows whose keyed and daily event days differ."""
    ev = _tagged(spark, root)
    keyed_day = local_date("event_timestamp", LOCAL_ZONE)
    daily_day = parse_day("event_date")
    return ev.groupBy("property_id", "shard_suffix").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(~keyed_day.eqNullSafe(daily_day), 1)).alias("differing")
    )


EVENT_DATE_DISAGREEMENT_SQL = """
SELECT property_id, shard_suffix, count(*) AS rows,
       count(*) FILTER (WHERE CAST(make_timestamp(event_timestamp) + INTERVAL 7 HOUR AS DATE) IS DISTINCT FROM
           CASE WHEN regexp_full_match(event_date, '[0-9]{8}') THEN CAST(try_strptime(event_date, '%Y%m%d') AS DATE) END) AS differing
FROM app_events e JOIN app_streams s ON e.stream_id = s.stream_id
GROUP BY ALL
"""


def experiment_arm_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw experiment value with its keyed and daily arm label and entry count."""
    ev = read_events(spark, Catalog(spark, root).events_path)
    values = ev.select(F.explode(values_like_nonnull()).alias("raw_value"))
    return (
        values.groupBy("raw_value")
        .agg(F.count(F.lit(1)).alias("entries"))
        .select(
            "raw_value",
            recode_arm(F.col("raw_value"), FOUR_WAY_ARMS).alias("keyed_arm"),
            recode_arm(F.col("raw_value"), TWO_WAY_ARMS).alias("daily_arm"),
            "entries",
        )
    )


def values_like_nonnull() -> Column:
    return F.filter(
        F.transform(F.filter(UP, lambda e: e["key"].like(EXPERIMENT_PATTERN)), lambda e: e["value"]["string_value"]),
        lambda v: v.isNotNull(),
    )


EXPERIMENT_ARM_LABELS_SQL = """
SELECT raw_value,
       CASE WHEN lower(raw_value) IN ('1', 'true', 't') THEN 'B' WHEN lower(raw_value) IN ('0', 'false', 'f') THEN 'A'
            WHEN lower(raw_value) = '2' THEN 'C' WHEN lower(raw_value) = '3' THEN 'D' ELSE raw_value END AS keyed_arm,
       CASE WHEN lower(raw_value) IN ('1', 'true', 't') THEN 'B' WHEN lower(raw_value) IN ('0', 'false', 'f') THEN 'A'
            ELSE raw_value END AS daily_arm,
       count(*) AS entries
FROM (SELECT x.value.string_value AS raw_value FROM (SELECT unnest(user_properties) AS x FROM app_events)
      WHERE x.key LIKE 'firebase_exp_%' AND x.value.string_value IS NOT NULL)
GROUP BY raw_value
"""


def action_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The in-level action sequence by both profiles' rules, for every row carrying an action key."""
    ev = read_events(spark, Catalog(spark, root).events_path).where(has_key_like(EP, ACTION_PATTERN))
    return ev.select(
        "stream_id",
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        concat_keys(EP, ACTION_KEYS).alias("keyed_sequence"),
        concat_like(EP, ACTION_PATTERN).alias("daily_sequence"),
    )


ACTION_SEQUENCES_SQL = """
SELECT stream_id, user_pseudo_id, event_timestamp, event_name,
    concat_ws('|',
        list_max([x.value.string_value FOR x IN event_params IF x.key = 'action_seq_1']),
        list_max([x.value.string_value FOR x IN event_params IF x.key = 'action_seq_2']),
        list_max([x.value.string_value FOR x IN event_params IF x.key = 'action_seq_3']),
        list_max([x.value.string_value FOR x IN event_params IF x.key = 'action_seq_4']),
        list_max([x.value.string_value FOR x IN event_params IF x.key = 'action_seq_5'])) AS keyed_sequence,
    CASE WHEN len(acts) > 0 THEN array_to_string(acts, '|') END AS daily_sequence
FROM (SELECT *, [y.v FOR y IN list_sort([{'k': x.key, 'v': x.value.string_value} FOR x IN event_params
                 IF x.key LIKE 'action_seq_%' AND x.value.string_value IS NOT NULL])] AS acts
      FROM app_events WHERE len([x FOR x IN event_params IF x.key LIKE 'action_seq_%']) > 0)
"""


def param_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per property, event name and parameter key: entries, events holding it, filled slots, events repeating it.

    Each event first summarises its own bag per distinct key (inside the row), so
    no row identity or second shuffle is needed.
    """
    ev = _tagged(spark, root)
    # For each distinct key of the bag, one pass over its entries counts them and their filled slots.
    zero = "named_struct('n', 0L, 's', 0L, 'i', 0L, 'f', 0L, 'd', 0L)"
    step = (
        "(acc, e) -> named_struct('n', acc.n + 1, "
        "'s', acc.s + IF(e.value.string_value IS NULL, 0, 1), 'i', acc.i + IF(e.value.int_value IS NULL, 0, 1), "
        "'f', acc.f + IF(e.value.float_value IS NULL, 0, 1), 'd', acc.d + IF(e.value.double_value IS NULL, 0, 1))"
    )
    per_key = (
        f"k -> struct(k AS key, aggregate(filter({EP}, e -> e.key <=> k), {zero}, {step}) AS c)"
    )
    summary = F.expr(f"transform(array_distinct(transform({EP}, e -> e.key)), {per_key})")
    summary = F.transform(summary, lambda x: F.struct(
        x["key"].alias("key"), x["c"]["n"].alias("n"), x["c"]["s"].alias("s"), x["c"]["i"].alias("i"),
        x["c"]["f"].alias("f"), x["c"]["d"].alias("d"),
    ))
    rows = ev.select("property_id", "event_name", F.explode(summary).alias("k"))
    return rows.groupBy("property_id", "event_name", F.col("k.key").alias("key")).agg(
        F.sum("k.n").alias("entries"),
        F.count(F.lit(1)).alias("events"),
        F.sum("k.s").alias("string_entries"),
        F.sum("k.i").alias("int_entries"),
        F.sum("k.f").alias("float_entries"),
        F.sum("k.d").alias("double_entries"),
        F.count(F.when(F.col("k.n") > 1, 1)).alias("repeated_events"),
    ).select(
        "property_id",
        "event_name",
        "key",
        *[F.col(c).cast("long").alias(c) for c in ("entries", "events", "string_entries", "int_entries", "float_entries", "double_entries", "repeated_events")],
    )


PARAM_KEY_PROFILE_SQL = """
WITH ev AS (SELECT row_number() OVER () AS rid, s.property_id, e.event_name, e.event_params
            FROM app_events e JOIN app_streams s ON e.stream_id = s.stream_id),
x AS (SELECT rid, property_id, event_name, unnest(event_params) AS p FROM ev),
per_row AS (
    SELECT rid, property_id, event_name, p.key AS key, count(*) AS n,
           count(p.value.string_value) AS s, count(p.value.int_value) AS i,
           count(p.value.float_value) AS f, count(p.value.double_value) AS d
    FROM x GROUP BY rid, property_id, event_name, p.key
)
SELECT property_id, event_name, key, CAST(sum(n) AS BIGINT) AS entries, count(*) AS events,
       CAST(sum(s) AS BIGINT) AS string_entries, CAST(sum(i) AS BIGINT) AS int_entries,
       CAST(sum(f) AS BIGINT) AS float_entries, CAST(sum(d) AS BIGINT) AS double_entries,
       count(*) FILTER (WHERE n > 1) AS repeated_events
FROM per_row GROUP BY property_id, event_name, key
"""


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per property: rows, distinct rows, identities, identities in several shards, identities with differing rows.

    Rows are compared on every column except ``shard_suffix`` and ``landed_at``, by a
    digest of the row written out with its NULLs, so a NULL bag differs from an empty
    one and a value in one slot from the same value in another. Spreading over shards
    shows as a least and a greatest shard that differ, which leaves one distinct count.
    """
    ev = _tagged(spark, root)
    content = [c for c in RAW_EVENTS.fieldNames() if c not in ("shard_suffix", "landed_at")]
    digest = F.md5(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}))
    ident = ["property_id", "user_pseudo_id", "event_timestamp", "event_name"]
    per_identity = ev.select(*ident, "shard_suffix", digest.alias("content")).groupBy(*ident).agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("content").alias("contents"),
        (F.min("shard_suffix") < F.max("shard_suffix")).alias("several_shards"),
    )
    return per_identity.groupBy("property_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum("contents").cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("identities"),
        F.count(F.when(F.col("several_shards"), 1)).alias("multi_shard_identities"),
        F.count(F.when(F.col("contents") > 1, 1)).alias("conflicting_identities"),
    )


DUPLICATE_EVENT_REPORT_SQL = """
WITH ev AS (SELECT s.property_id, e.* FROM app_events e JOIN app_streams s ON e.stream_id = s.stream_id),
c AS (
    SELECT property_id, user_pseudo_id, event_timestamp, event_name, count(*) AS n,
           count(DISTINCT (event_date, event_timestamp, event_name, event_params, event_previous_timestamp, event_value_in_usd,
                           user_id, user_pseudo_id, user_properties, user_first_touch_timestamp, device, geo, app_info,
                           traffic_source, stream_id, platform)) AS contents,
           count(DISTINCT shard_suffix) AS shards
    FROM ev GROUP BY property_id, user_pseudo_id, event_timestamp, event_name
)
SELECT property_id, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(contents) AS BIGINT) AS distinct_rows, count(*) AS identities,
       count(*) FILTER (WHERE shards > 1) AS multi_shard_identities,
       count(*) FILTER (WHERE contents > 1) AS conflicting_identities
FROM c GROUP BY property_id
"""


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per shard: rows, events dated before the shard day, rows written after the shard day ended (reporting zone)."""
    ev = _tagged(spark, root, "reporting_zone")
    shard_day = F.try_to_date(F.col("shard_suffix"), "yyyyMMdd")
    zone = F.col("reporting_zone")
    event_day = local_date_in_zone("event_timestamp", zone)
    landed_day = F.to_date(F.convert_timezone(None, zone, F.col("landed_at")))
    return ev.groupBy("property_id", "shard_suffix").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(event_day < shard_day, 1)).alias("old_events"),
        F.count(F.when(landed_day > shard_day, 1)).alias("late_writes"),
    )


LATE_ARRIVAL_REPORT_SQL = """
SELECT property_id, shard_suffix, count(*) AS rows,
       count(*) FILTER (WHERE CAST(timezone(reporting_zone, make_timestamptz(event_timestamp)) AS DATE)
                              < CAST(strptime(shard_suffix, '%Y%m%d') AS DATE)) AS old_events,
       count(*) FILTER (WHERE CAST(timezone(reporting_zone, landed_at) AS DATE)
                              > CAST(strptime(shard_suffix, '%Y%m%d') AS DATE)) AS late_writes
FROM app_events e JOIN app_streams s ON e.stream_id = s.stream_id
GROUP BY ALL
"""


def shard_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per shard: rows, distinct installs, and the span of event and landing times."""
    ev = _tagged(spark, root)
    return ev.groupBy("property_id", "shard_suffix").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("user_pseudo_id").alias("users"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


SHARD_INVENTORY_SQL = """
SELECT property_id, shard_suffix, count(*) AS rows, count(DISTINCT user_pseudo_id) AS users,
       min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM app_events e JOIN app_streams s ON e.stream_id = s.stream_id
GROUP BY ALL
"""


def validate_raw_shards(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine raw rows that would break a load and count them per property, shard and reason.

    The failing rows are written once, unchanged, to a quarantine folder under the
    session's shared folder; the counts are then computed from that (small)
    quarantine rather than from a second pass over the export.
    """
    cat = Catalog(spark, root)
    path = new_workspace(spark, "quarantine")
    quarantine(read_events(spark, cat.events_path), path)
    failing = spark.read.schema(RAW_EVENTS).parquet(path)
    return failure_counts(cat.with_property(failing))


VALIDATE_RAW_SHARDS_SQL = """
WITH ev AS (SELECT s.property_id, e.* FROM app_events e JOIN app_streams s ON e.stream_id = s.stream_id),
r AS (
    SELECT property_id, shard_suffix, 'event_timestamp_null' AS reason FROM ev WHERE event_timestamp IS NULL
    UNION ALL SELECT property_id, shard_suffix, 'event_date_null' FROM ev WHERE event_date IS NULL
    UNION ALL SELECT property_id, shard_suffix, 'event_date_invalid' FROM ev
    WHERE event_date IS NOT NULL AND NOT (regexp_full_match(event_date, '[0-9]{8}') AND try_strptime(event_date, '%Y%m%d') IS NOT NULL)
)
SELECT property_id, shard_suffix, reason, count(*) AS rows FROM r GROUP BY ALL
"""
