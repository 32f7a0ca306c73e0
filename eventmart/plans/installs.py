"""What happens to an install over time: the state it was in, how far it got, and what its experiments earned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.functions import recode_arm
from eventmart.functions.arms import FOUR_WAY_ARMS, TWO_WAY_ARMS
from eventmart.functions.dates import local_date
from eventmart.plans.events import dedup_events, ep_str, up_str
from eventmart.plans.profiles import LOCAL_ZONE
from eventmart.sources.catalog import Catalog
from eventmart.sources.shards import read_events

INSTALL = ["property_id", "user_pseudo_id"]
STATE = ["app_version", "country", "campaign"]
HOUR_US = 3_600_000_000

EXPERIMENT_PREFIX = "firebase_exp"


def _install_events(spark: SparkSession, root: str, **fields: Column) -> DataFrame:
    """Every raw row with an install and a timestamp, repeats included, with ``fields``."""
    cat = Catalog(spark, root)
    raw = read_events(spark, cat.events_path).where("event_timestamp IS NOT NULL AND user_pseudo_id IS NOT NULL")
    return cat.with_property(raw).select(*INSTALL, "event_timestamp", *(c.alias(n) for n, c in fields.items()))


def _changes(rows: DataFrame, part: list[str]) -> DataFrame:
    """Rows that bring a value other than the last one known within ``part``, and the first row of each part."""
    before = Window.partitionBy(*part).orderBy("event_timestamp").rowsBetween(Window.unboundedPreceding, -1)
    place = F.row_number().over(Window.partitionBy(*part).orderBy("event_timestamp"))
    known = rows.select("*", place.alias("_place"), *(F.last(c, ignorenulls=True).over(before).alias(f"_{c}") for c in STATE))
    changed = F.lit(False)
    for c in STATE:
        changed |= F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_{c}"))
    return known.where(changed | (F.col("_place") == 1))


def install_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which an install's app version, country and campaign stayed the same, to join events to the state of their time.

    A field without a value keeps its last one; of several at one time the greatest counts.
    ``valid_to`` is the start of the next period, NULL for the last. Each install's hours are first
    reduced to their changes side by side, so that a very active install is not one long task.
    """
    fields = {"app_version": F.col("app_info.version"), "country": F.col("geo.country"), "campaign": up_str("campaign")}
    rows = _install_events(spark, root, **fields)
    states = rows.groupBy(*INSTALL, "event_timestamp").agg(*(F.max(c).alias(c) for c in STATE))
    states = states.withColumn("_hour", F.expr(f"event_timestamp div {HOUR_US}"))
    reduced = _changes(states, [*INSTALL, "_hour"]).select(*INSTALL, "event_timestamp", *STATE)
    changes = _changes(reduced, INSTALL)
    own = Window.partitionBy(*INSTALL).orderBy("event_timestamp")
    return changes.select(
        *INSTALL,
        F.col("event_timestamp").alias("valid_from"),
        F.lead("event_timestamp").over(own).alias("valid_to"),
        *(F.coalesce(c, f"_{c}").alias(c) for c in STATE),
    )


INSTALL_STATE_HISTORY_SQL = """
WITH r AS (
    SELECT s.property_id, e.user_pseudo_id, e.event_timestamp AS ts, max(e.app_info.version) AS v, max(e.geo.country) AS c,
           max(list_max([x.value.string_value FOR x IN e.user_properties IF x.key = 'campaign'])) AS k
    FROM app_events e JOIN app_streams s USING (stream_id)
    WHERE e.event_timestamp IS NOT NULL AND e.user_pseudo_id IS NOT NULL GROUP BY ALL
), f AS (
    SELECT property_id, user_pseudo_id, ts, last_value(v IGNORE NULLS) OVER w AS v, last_value(c IGNORE NULLS) OVER w AS c,
           last_value(k IGNORE NULLS) OVER w AS k
    FROM r WINDOW w AS (PARTITION BY property_id, user_pseudo_id ORDER BY ts ROWS UNBOUNDED PRECEDING)
), g AS (
    SELECT *, row_number() OVER w AS n, lag(v) OVER w AS pv, lag(c) OVER w AS pc, lag(k) OVER w AS pk
    FROM f WINDOW w AS (PARTITION BY property_id, user_pseudo_id ORDER BY ts)
)
SELECT property_id, user_pseudo_id, ts AS valid_from, lead(ts) OVER (PARTITION BY property_id, user_pseudo_id ORDER BY ts) AS valid_to,
       v AS app_version, c AS country, k AS campaign
FROM g WHERE n = 1 OR v IS DISTINCT FROM pv OR c IS DISTINCT FROM pc OR k IS DISTINCT FROM pk
"""


# Steps of a new player, in order: the event that reaches each.
ONBOARDING = ("first_open", "tutorial_begin", "tutorial_complete", "level_start", "level_end")


def onboarding_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per day of first opening and step: installs that got there, and their mean time since the first opening.

    The steps are ``ONBOARDING``; the last one needs a won level. Each counts at its first event at or after the step
    before. Every step reads only its own events and joins them to the one row each install has
    from the step before, so the events of a very active install can be split over tasks.
    """
    reached = None
    for number, name in enumerate(ONBOARDING, 1):
        events = _install_events(spark, root, event_name=F.col("event_name"), result=ep_str("result")).where(F.col("event_name") == name)
        if name == "level_end":
            events = events.where(F.col("result") == "win")
        time = F.min("event_timestamp").alias(f"t{number}")
        if reached is None:
            reached = events.groupBy(*INSTALL).agg(time)
            continue
        before = F.col(f"t{number - 1}")
        next_ = events.join(reached, INSTALL).where(F.col("event_timestamp") >= before).groupBy(*INSTALL).agg(time)
        reached = reached.join(next_, INSTALL, "left")
    steps = range(1, len(ONBOARDING) + 1)
    cohorts = reached.groupBy("property_id", local_date("t1", LOCAL_ZONE).alias("cohort_date")).agg(
        *(F.count(f"t{n}").alias(f"n{n}") for n in steps), *(F.avg((F.col(f"t{n}") - F.col("t1")) / 1e6).alias(f"s{n}") for n in steps)
    )
    rows = [F.struct(F.lit(n).alias("step"), F.col(f"n{n}").alias("installs"), F.col(f"s{n}").alias("mean_seconds")) for n in steps]
    return cohorts.select("property_id", "cohort_date", F.inline(F.array(*rows)))


ONBOARDING_FUNNEL_SQL = """
WITH e AS (
    SELECT DISTINCT s.property_id AS p, e.user_pseudo_id AS u, e.event_timestamp AS ts, e.event_name AS name,
           list_max([x.value.string_value FOR x IN e.event_params IF x.key = 'result']) AS result
    FROM app_events e JOIN app_streams s USING (stream_id) WHERE e.event_timestamp IS NOT NULL AND e.user_pseudo_id IS NOT NULL
), a AS (SELECT p, u, min(ts) AS t FROM e WHERE name = 'first_open' GROUP BY ALL),
b AS (SELECT p, u, min(e.ts) AS t FROM e JOIN a USING (p, u) WHERE name = 'tutorial_begin' AND e.ts >= a.t GROUP BY ALL),
c AS (SELECT p, u, min(e.ts) AS t FROM e JOIN b USING (p, u) WHERE name = 'tutorial_complete' AND e.ts >= b.t GROUP BY ALL),
d AS (SELECT p, u, min(e.ts) AS t FROM e JOIN c USING (p, u) WHERE name = 'level_start' AND e.ts >= c.t GROUP BY ALL),
f AS (SELECT p, u, min(e.ts) AS t FROM e JOIN d USING (p, u) WHERE name = 'level_end' AND result = 'win' AND e.ts >= d.t GROUP BY ALL),
r AS (
    SELECT p, u, 1 AS step, t FROM a UNION ALL SELECT p, u, 2, t FROM b UNION ALL SELECT p, u, 3, t FROM c
    UNION ALL SELECT p, u, 4, t FROM d UNION ALL SELECT p, u, 5, t FROM f
), i AS (SELECT p, u, t AS t1, CAST(make_timestamp(t) + INTERVAL 7 HOUR AS DATE) AS day FROM a)
SELECT g.p AS property_id, g.day AS cohort_date, g.step, count(r.t) AS installs, avg((r.t - i.t1) / 1e6) AS mean_seconds
FROM (SELECT DISTINCT p, day, unnest([1, 2, 3, 4, 5]) AS step FROM i) g JOIN i USING (p, day) LEFT JOIN r ON r.p = i.p AND r.u = i.u AND r.step = g.step
GROUP BY ALL
"""


def experiment_revenue_test(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment and arm: revenue per install, its difference from arm A, and the standard error of that difference.

    Installs that were in several arms of an experiment are left out of it. Every install is reduced to its
    revenue and its different arms before anything is spread by experiment.
    """

    def arm(value: Column) -> Column:
        return F.when(F.col("load_profile") == "keyed", recode_arm(value, FOUR_WAY_ARMS)).otherwise(recode_arm(value, TWO_WAY_ARMS))

    def taken(entry: Column) -> Column:
        return entry["key"].startswith(EXPERIMENT_PREFIX) & (F.length(entry["key"]) > len(EXPERIMENT_PREFIX)) & entry["value"]["string_value"].isNotNull()

    arms = F.transform(
        F.filter("user_properties", taken),
        lambda e: F.struct(e["key"].alias("experiment"), arm(e["value"]["string_value"]).alias("arm")),
    )
    events = dedup_events(spark, root, revenue=F.col("event_value_in_usd"), arms=F.array_sort(F.array_distinct(arms)))
    installs = (
        events.where(F.col("user_pseudo_id").isNotNull())
        .groupBy(*INSTALL)
        .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"), F.flatten(F.collect_set("arms")).alias("arms"))
    )
    one_arm = (
        installs.select(*INSTALL, "revenue", F.inline("arms"))
        .groupBy(*INSTALL, "experiment", "revenue")
        .agg(F.min("arm").alias("arm"), F.max("arm").alias("_other"))
        .where(F.col("arm") == F.col("_other"))
    )
    results = one_arm.groupBy("property_id", "experiment", "arm").agg(
        F.count(F.lit(1)).alias("users"), F.avg("revenue").alias("mean_revenue"), F.var_samp("revenue").alias("var_revenue")
    )
    is_a, test = F.col("arm") == "A", Window.partitionBy("property_id", "experiment")
    error = F.col("var_revenue") / F.col("users")
    mean_a, error_a = (F.max(F.when(is_a, c)).over(test) for c in (F.col("mean_revenue"), error))
    return results.select(
        "*", F.when(~is_a, F.col("mean_revenue") - mean_a).alias("diff_from_a"), F.when(~is_a, F.sqrt(error + error_a)).alias("diff_error")
    )


EXPERIMENT_REVENUE_TEST_SQL = """
WITH e AS (
    SELECT s.property_id AS p, s.load_profile, e.* FROM app_events e JOIN app_streams s USING (stream_id)
    WHERE e.event_timestamp IS NOT NULL AND e.user_pseudo_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY s.property_id, user_pseudo_id, event_timestamp, event_name ORDER BY landed_at DESC) = 1
), r AS (SELECT p, user_pseudo_id AS u, sum(coalesce(event_value_in_usd, 0)) AS revenue FROM e GROUP BY ALL),
x AS (SELECT p, user_pseudo_id AS u, load_profile, unnest(user_properties) AS q FROM e),
m AS (
    SELECT DISTINCT p, u, q.key AS experiment,
        CASE WHEN lower(q.value.string_value) IN ('1', 'true', 't') THEN 'B' WHEN lower(q.value.string_value) IN ('0', 'false', 'f') THEN 'A'
             WHEN load_profile = 'keyed' AND q.value.string_value = '2' THEN 'C'
             WHEN load_profile = 'keyed' AND q.value.string_value = '3' THEN 'D' ELSE q.value.string_value END AS arm
    FROM x WHERE q.key LIKE 'firebase\\_exp_%' ESCAPE '\\' AND q.value.string_value IS NOT NULL
), o AS (SELECT p, u, experiment, min(arm) AS arm FROM m GROUP BY ALL HAVING count(*) = 1),
g AS (
    SELECT p, experiment, arm, count(*) AS users, avg(revenue) AS mean, var_samp(revenue) AS var
    FROM o JOIN r USING (p, u) GROUP BY ALL
)
SELECT g.p AS property_id, g.experiment, g.arm, g.users, g.mean AS mean_revenue, g.var AS var_revenue,
       CASE WHEN g.arm <> 'A' THEN g.mean - a.mean END AS diff_from_a,
       CASE WHEN g.arm <> 'A' THEN sqrt(g.var / g.users + a.var / a.users) END AS diff_error
FROM g LEFT JOIN g a ON a.p = g.p AND a.experiment = g.experiment AND a.arm = 'A'
"""
