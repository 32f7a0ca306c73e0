"""Game analytics over deduplicated events: activity, levels, ads, revenue, retention.

Each report is one declarative Spark plan over :func:`dedup_events`: the fields
it needs are derived row-locally, events are deduplicated by identity, and the
result is a grouped aggregation (partial aggregation map-side, one shuffle on
the group keys). Distinct-install counts aggregate per (group, install) first,
so a very active install collapses to one row per group before the final
shuffle. The SQL constants beside each report state the same result for DuckDB
over the raw tables and serve as its test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.functions import bag_max_sql, local_date, safe_int_sql
from eventmart.plans.events import arm, dedup_events, ep_int, ep_str, first_open_millis, level, play_seconds, up_str
from eventmart.plans.profiles import LOCAL_ZONE, UP
from eventmart.sources.catalog import Catalog
from eventmart.sources.shards import read_events

USER_COL = "user_pseudo_id"
USD_COL = "event_value_in_usd"


def _user() -> Column:
    return F.col(USER_COL)


def _usd() -> Column:
    return F.col(USD_COL)


def _users() -> Column:
    return F.countDistinct(_user())


def _revenue_or_zero() -> Column:
    return F.coalesce(F.sum(_usd()), F.lit(0.0))


# Deduplicated events with property, profile and UTC+7 day, as a DuckDB prefix for the report SQL below.
EVENTS_CTE = """
WITH ev AS (
    SELECT s.property_id, s.load_profile, e.*
    FROM app_events e JOIN app_streams s ON e.stream_id = s.stream_id
    WHERE e.event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY s.property_id, e.user_pseudo_id, e.event_timestamp, e.event_name
        ORDER BY e.landed_at DESC) = 1
),
d AS (
    SELECT *,
        CAST(make_timestamp(event_timestamp) + INTERVAL 7 HOUR AS DATE) AS day,
        CASE WHEN load_profile = 'keyed'
             THEN CASE WHEN regexp_full_match(trim(list_max([x.value.string_value FOR x IN event_params IF x.key = 'level'])), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(list_max([x.value.string_value FOR x IN event_params IF x.key = 'level'])) AS BIGINT) END
             ELSE list_max([x.value.int_value FOR x IN event_params IF x.key = 'level'])
        END AS lvl,
        list_max([x.value.string_value FOR x IN event_params IF x.key = 'result']) AS result,
        list_max([x.value.string_value FOR x IN user_properties IF x.key LIKE 'firebase_exp_%']) AS exp_raw
    FROM ev
),
a AS (
    SELECT *,
        CASE
            WHEN lower(exp_raw) IN ('1', 'true', 't') THEN 'B'
            WHEN lower(exp_raw) IN ('0', 'false', 'f') THEN 'A'
            WHEN load_profile = 'keyed' AND lower(exp_raw) = '2' THEN 'C'
            WHEN load_profile = 'keyed' AND lower(exp_raw) = '3' THEN 'D'
            ELSE exp_raw
        END AS arm
    FROM d
)
"""


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct installs and events per property, UTC+7 day and platform."""
    ev = dedup_events(spark, root, platform=F.col("platform"))
    return ev.groupBy("property_id", "day", "platform").agg(
        _users().alias("active_users"), F.count(F.lit(1)).alias("events")
    )


DAILY_ACTIVE_USERS_SQL = EVENTS_CTE + """
SELECT property_id, day, platform, count(DISTINCT user_pseudo_id) AS active_users, count(*) AS events
FROM a GROUP BY ALL
"""


def event_counts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Events and distinct installs per property, day and exact event name."""
    ev = dedup_events(spark, root)
    return ev.groupBy("property_id", "day", "event_name").agg(F.count(F.lit(1)).alias("events"), _users().alias("users"))


EVENT_COUNTS_DAILY_SQL = EVENTS_CTE + """
SELECT property_id, day, event_name, count(*) AS events, count(DISTINCT user_pseudo_id) AS users
FROM a GROUP BY ALL
"""


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One row per install session (``ga_session_id``): first and last event, events, engagement time."""
    ev = dedup_events(spark, root, session_id=ep_int("ga_session_id"), engagement=ep_int("engagement_time_msec"))
    return (
        ev.where(_user().isNotNull() & F.col("session_id").isNotNull())
        .groupBy("property_id", "user_pseudo_id", "session_id")
        .agg(
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
            F.count(F.lit(1)).alias("events"),
            F.sum("engagement").alias("engagement_msec"),
        )
    )


USER_SESSIONS_SQL = EVENTS_CTE + """
SELECT property_id, user_pseudo_id, session_id, min(event_timestamp) AS first_event, max(event_timestamp) AS last_event,
       count(*) AS events, CAST(sum(eng) AS BIGINT) AS engagement_msec
FROM (SELECT *, list_max([x.value.int_value FOR x IN event_params IF x.key = 'ga_session_id']) AS session_id,
             list_max([x.value.int_value FOR x IN event_params IF x.key = 'engagement_time_msec']) AS eng FROM a)
WHERE user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
GROUP BY ALL
"""


def _is(name: str) -> Column:
    return F.col("event_name") == F.lit(name)


def level_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per level: starts, ends, wins, losses, quits and distinct starting players."""
    ev = dedup_events(spark, root, level=level(), result=ep_str("result"))
    end = _is("level_end")
    res = F.col("result")
    return (
        ev.where(F.col("level").isNotNull())
        .groupBy("property_id", "level")
        .agg(
            F.count(F.when(_is("level_start"), 1)).alias("starts"),
            F.count(F.when(end, 1)).alias("ends"),
            F.count(F.when(end & (res == "win"), 1)).alias("wins"),
            F.count(F.when(end & (res == "lose"), 1)).alias("losses"),
            F.count(F.when(end & (res == "quit"), 1)).alias("quits"),
            F.countDistinct(F.when(_is("level_start"), _user())).alias("players"),
        )
    )


LEVEL_FUNNEL_SQL = EVENTS_CTE + """
SELECT property_id, lvl AS level,
       count(*) FILTER (WHERE event_name = 'level_start') AS starts,
       count(*) FILTER (WHERE event_name = 'level_end') AS ends,
       count(*) FILTER (WHERE event_name = 'level_end' AND result = 'win') AS wins,
       count(*) FILTER (WHERE event_name = 'level_end' AND result = 'lose') AS losses,
       count(*) FILTER (WHERE event_name = 'level_end' AND result = 'quit') AS quits,
       count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'level_start') AS players
FROM a WHERE lvl IS NOT NULL GROUP BY ALL
"""


def level_plays(spark: SparkSession, root: str) -> DataFrame:
    """Finished plays (``level_end`` with a level and a duration): property, level, seconds."""
    ev = dedup_events(spark, root, level=level(), seconds=play_seconds())
    return ev.where(_is("level_end") & F.col("level").isNotNull() & F.col("seconds").isNotNull())


def level_play_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per level: finished plays, their mean and longest duration in seconds."""
    return (
        level_plays(spark, root)
        .groupBy("property_id", "level")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


# Finished plays with their duration by each property's rule, as a DuckDB prefix.
PLAYS_CTE = EVENTS_CTE + """
, p AS (
    SELECT property_id, lvl AS level,
        CASE WHEN load_profile = 'keyed'
             THEN list_max([x.value.int_value FOR x IN event_params IF x.key = 'play_duration'])
             ELSE (SELECT CASE WHEN isnan(t) OR isinf(t) THEN NULL
                               WHEN round(t) >= 9223372036854775808.0 OR round(t) < -9223372036854775808.0 THEN NULL
                               ELSE CAST(round(t) AS BIGINT) END
                   FROM (SELECT list_max([x.value.double_value FOR x IN event_params IF x.key = 'play_time']) AS t))
        END AS seconds
    FROM a WHERE event_name = 'level_end' AND lvl IS NOT NULL
)
"""

LEVEL_PLAY_TIME_STATS_SQL = PLAYS_CTE + """
SELECT property_id, level, count(*) AS plays, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM p WHERE seconds IS NOT NULL GROUP BY ALL
"""


def ad_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """Ad impressions, paid impressions and _usd() revenue per property, day, ad format and network."""
    ev = dedup_events(spark, root, ad_format=ep_str("ad_format"), ad_network=ep_str("ad_network"), event_value_in_usd=_usd())
    return (
        ev.where(_is("ad_impression"))
        .groupBy("property_id", "day", "ad_format", "ad_network")
        .agg(F.count(F.lit(1)).alias("impressions"), _revenue_or_zero().alias("revenue_usd"), F.count(_usd()).alias("paid_impressions"))
    )


AD_REVENUE_DAILY_SQL = EVENTS_CTE + """
SELECT property_id, day,
       list_max([x.value.string_value FOR x IN event_params IF x.key = 'ad_format']) AS ad_format,
       list_max([x.value.string_value FOR x IN event_params IF x.key = 'ad_network']) AS ad_network,
       count(*) AS impressions, coalesce(sum(event_value_in_usd), 0.0) AS revenue_usd,
       count(event_value_in_usd) AS paid_impressions
FROM a WHERE event_name = 'ad_impression' GROUP BY ALL
"""


def purchase_revenue_daily(spark: SparkSession, root: str) -> DataFrame:
    """In-app purchases, buyers and _usd() revenue per property, day and currency."""
    ev = dedup_events(spark, root, currency=ep_str("currency"), event_value_in_usd=_usd())
    return (
        ev.where(_is("in_app_purchase"))
        .groupBy("property_id", "day", "currency")
        .agg(F.count(F.lit(1)).alias("purchases"), _users().alias("buyers"), _revenue_or_zero().alias("revenue_usd"))
    )


PURCHASE_REVENUE_DAILY_SQL = EVENTS_CTE + """
SELECT property_id, day, list_max([x.value.string_value FOR x IN event_params IF x.key = 'currency']) AS currency,
       count(*) AS purchases, count(DISTINCT user_pseudo_id) AS buyers,
       coalesce(sum(event_value_in_usd), 0.0) AS revenue_usd
FROM a WHERE event_name = 'in_app_purchase' GROUP BY ALL
"""


def experiment_arm_summary(spark: SparkSession, root: str) -> DataFrame:
    """Installs, events and _usd() revenue per experiment arm, by each property's recoding rule."""
    ev = dedup_events(spark, root, arm=arm(), event_value_in_usd=_usd())
    return ev.groupBy("property_id", "arm").agg(
        _users().alias("users"), F.count(F.lit(1)).alias("events"), _revenue_or_zero().alias("revenue_usd")
    )


EXPERIMENT_ARM_SUMMARY_SQL = EVENTS_CTE + """
SELECT property_id, arm, count(DISTINCT user_pseudo_id) AS users, count(*) AS events,
       coalesce(sum(event_value_in_usd), 0.0) AS revenue_usd
FROM a GROUP BY ALL
"""


def install_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Installs of each first-open cohort active ``day_n`` days after their first-open day.

    One pass: events are deduplicated once and reduced to one row per
    (property, install, day) with that day's least first-open time; a window
    over each install's days (a handful of rows, however active the install)
    gives its cohort, and one aggregation per (cohort, day_n) counts active
    installs and, through a first-day flag, the cohort's installs. Cohort sizes
    then come from a window over that small result, so the events are read and
    shuffled once, with no join.
    """
    ev = dedup_events(spark, root, first_open_ms=first_open_millis())
    install_days = ev.where(_user().isNotNull()).groupBy("property_id", "user_pseudo_id", "day").agg(
        F.min("first_open_ms").alias("first_open_ms")
    )
    per_install = Window.partitionBy("property_id", "user_pseudo_id")
    with_cohort = (
        install_days.select(
            "property_id",
            "day",
            F.min("first_open_ms").over(per_install).alias("cohort_ms"),
            (F.col("day") == F.min("day").over(per_install)).alias("first_day"),
        )
        .where(F.col("cohort_ms").isNotNull())
        .select(
            "property_id",
            local_date("cohort_ms", LOCAL_ZONE, unit="ms").alias("cohort_date"),
            "day",
            "first_day",
        )
    )
    per_offset = with_cohort.groupBy("property_id", "cohort_date", F.datediff("day", "cohort_date").alias("day_n")).agg(
        F.count(F.lit(1)).alias("active_users"), F.count(F.when(F.col("first_day"), 1)).alias("installs")
    )
    per_cohort = Window.partitionBy("property_id", "cohort_date")
    return per_offset.select(
        "property_id",
        "cohort_date",
        F.col("day_n").cast("int").alias("day_n"),
        F.sum("installs").over(per_cohort).alias("cohort_users"),
        "active_users",
    ).where(F.col("day_n") >= 0)


# Install cohorts (first-open day at UTC+7) over the deduplicated events, as a DuckDB prefix.
COHORTS_CTE = EVENTS_CTE + """
, c AS (
    SELECT property_id, user_pseudo_id,
           CAST(epoch_ms(min(list_min([x.value.int_value FOR x IN user_properties IF x.key = 'first_open_time']))) + INTERVAL 7 HOUR AS DATE) AS cohort_date
    FROM a WHERE user_pseudo_id IS NOT NULL GROUP BY ALL
    HAVING min(list_min([x.value.int_value FOR x IN user_properties IF x.key = 'first_open_time'])) IS NOT NULL
),
sz AS (SELECT property_id, cohort_date, count(*) AS cohort_users FROM c GROUP BY ALL)
"""

INSTALL_COHORT_RETENTION_SQL = COHORTS_CTE + """
SELECT c.property_id, c.cohort_date, CAST(datediff('day', c.cohort_date, u.day) AS INTEGER) AS day_n,
       any_value(sz.cohort_users) AS cohort_users, count(*) AS active_users
FROM (SELECT DISTINCT property_id, user_pseudo_id, day FROM a WHERE user_pseudo_id IS NOT NULL) u
JOIN c ON u.property_id = c.property_id AND u.user_pseudo_id = c.user_pseudo_id
JOIN sz ON sz.property_id = c.property_id AND sz.cohort_date = c.cohort_date
WHERE u.day >= c.cohort_date
GROUP BY 1, 2, 3
"""


# Points of the revenue curve: days 0 to 27 after the first-open day.
LTV_DAYS = 28


def cohort_revenue_ltv(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative USD revenue of each install cohort over its first 28 days, and per install.

    Built like :func:`install_cohort_retention`, in one pass: per (property,
    install, day) the least first-open time and the revenue, the install's
    cohort by a window over its days, then per (cohort, offset) the revenue and
    the installs. Each of those few rows feeds every curve point from its own
    offset on, and every cohort gets all 28 points (NULL revenue before its
    first paying day).
    """
    ev = dedup_events(spark, root, first_open_ms=first_open_millis(), event_value_in_usd=_usd())
    install_days = ev.where(_user().isNotNull()).groupBy("property_id", "user_pseudo_id", "day").agg(
        F.min("first_open_ms").alias("first_open_ms"), F.sum(_usd()).alias("usd")
    )
    per_install = Window.partitionBy("property_id", "user_pseudo_id")
    with_cohort = (
        install_days.select(
            "property_id",
            "day",
            "usd",
            F.min("first_open_ms").over(per_install).alias("cohort_ms"),
            (F.col("day") == F.min("day").over(per_install)).alias("first_day"),
        )
        .where(F.col("cohort_ms").isNotNull())
        .withColumn("cohort_date", local_date("cohort_ms", LOCAL_ZONE, unit="ms"))
        .withColumn("offset", F.datediff("day", "cohort_date"))
    )
    # Days outside the curve still count their installs; their revenue is left out.
    in_curve = F.col("offset").between(0, LTV_DAYS - 1)
    per_offset = with_cohort.groupBy("property_id", "cohort_date", F.when(in_curve, F.col("offset")).alias("offset")).agg(
        F.sum(F.when(in_curve, F.col("usd"))).alias("usd"), F.count(F.when(F.col("first_day"), 1)).alias("installs")
    )
    per_cohort = Window.partitionBy("property_id", "cohort_date")
    sized = per_offset.withColumn("cohort_users", F.sum("installs").over(per_cohort))
    points = sized.withColumn("day_n", F.explode(F.sequence(F.lit(0), F.lit(LTV_DAYS - 1))))
    curve = points.groupBy("property_id", "cohort_date", "day_n").agg(
        F.max("cohort_users").alias("cohort_users"),
        F.sum(F.when(F.col("offset") <= F.col("day_n"), F.col("usd"))).alias("revenue_usd"),
    )
    return curve.select(
        "property_id",
        "cohort_date",
        F.col("day_n").cast("int").alias("day_n"),
        "cohort_users",
        "revenue_usd",
        (F.col("revenue_usd") / F.col("cohort_users")).alias("revenue_per_install"),
    )


COHORT_REVENUE_LTV_SQL = COHORTS_CTE + """
, r AS (
    SELECT c.property_id, c.cohort_date, datediff('day', c.cohort_date, a.day) AS off, a.event_value_in_usd AS usd
    FROM a JOIN c ON a.property_id = c.property_id AND a.user_pseudo_id = c.user_pseudo_id
    WHERE a.event_value_in_usd IS NOT NULL
)
SELECT sz.property_id, sz.cohort_date, CAST(n.day_n AS INTEGER) AS day_n, sz.cohort_users,
       sum(r.usd) AS revenue_usd, sum(r.usd) / sz.cohort_users AS revenue_per_install
FROM sz CROSS JOIN range(0, 28) n(day_n)
LEFT JOIN r ON r.property_id = sz.property_id AND r.cohort_date = sz.cohort_date AND r.off BETWEEN 0 AND n.day_n
GROUP BY sz.property_id, sz.cohort_date, n.day_n, sz.cohort_users
"""


def feature_button_usage(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, players and time spent per feature (``feature_click``) and per button (``button_click``)."""
    feature = _is("feature_click")
    ev = dedup_events(
        spark,
        root,
        element=F.when(feature, ep_str("feature_name")).otherwise(ep_str("button_name")),
        placement=F.when(feature, ep_str("feature_placement")).otherwise(ep_str("button_placement")),
        duration=ep_int("feature_duration"),
    )
    return (
        ev.where(F.col("event_name").isin("feature_click", "button_click"))
        .groupBy("property_id", "event_name", "element", "placement")
        .agg(F.count(F.lit(1)).alias("clicks"), _users().alias("users"), F.sum("duration").alias("duration_msec"))
    )


FEATURE_BUTTON_USAGE_SQL = EVENTS_CTE + """
SELECT property_id, event_name,
       CASE WHEN event_name = 'feature_click' THEN list_max([x.value.string_value FOR x IN event_params IF x.key = 'feature_name'])
            ELSE list_max([x.value.string_value FOR x IN event_params IF x.key = 'button_name']) END AS element,
       CASE WHEN event_name = 'feature_click' THEN list_max([x.value.string_value FOR x IN event_params IF x.key = 'feature_placement'])
            ELSE list_max([x.value.string_value FOR x IN event_params IF x.key = 'button_placement']) END AS placement,
       count(*) AS clicks, count(DISTINCT user_pseudo_id) AS users,
       CAST(sum(list_max([x.value.int_value FOR x IN event_params IF x.key = 'feature_duration'])) AS BIGINT) AS duration_msec
FROM a WHERE event_name IN ('feature_click', 'button_click') GROUP BY ALL
"""


def resource_economy(spark: SparkSession, root: str) -> DataFrame:
    """Virtual currency earned and spent per property, day, resource type and reason."""
    ev = dedup_events(
        spark, root, resource_type=ep_str("resource_type"), reason=ep_str("reason"), amount=ep_int("resource_amount")
    )
    return (
        ev.where(F.col("event_name").isin("resource_earn", "resource_spend"))
        .groupBy("property_id", "day", "event_name", "resource_type", "reason")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount"))
    )


RESOURCE_ECONOMY_SQL = EVENTS_CTE + """
SELECT property_id, day, event_name,
       list_max([x.value.string_value FOR x IN event_params IF x.key = 'resource_type']) AS resource_type,
       list_max([x.value.string_value FOR x IN event_params IF x.key = 'reason']) AS reason,
       count(*) AS events,
       CAST(sum(list_max([x.value.int_value FOR x IN event_params IF x.key = 'resource_amount'])) AS BIGINT) AS amount
FROM a WHERE event_name IN ('resource_earn', 'resource_spend') GROUP BY ALL
"""


def app_version_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's active installs seen on each app version."""
    ev = dedup_events(spark, root, app_version=F.col("app_info.version")).where(_user().isNotNull())
    # One row per install and day with its versions; counting each install at its first one gives the day's total.
    installs = ev.groupBy("property_id", "day", "user_pseudo_id").agg(F.collect_set(F.struct("app_version")).alias("versions"))
    seen = installs.select("property_id", "day", F.posexplode("versions").alias("place", "seen"))
    users = seen.groupBy("property_id", "day", F.col("seen.app_version").alias("app_version")).agg(
        F.count(F.lit(1)).alias("users"), F.count(F.when(F.col("place") == 0, 1)).alias("first")
    )
    share = F.col("users") / F.sum("first").over(Window.partitionBy("property_id", "day"))
    return users.select("property_id", "day", "app_version", "users", share.alias("share"))


APP_VERSION_ADOPTION_SQL = EVENTS_CTE + """
, v AS (SELECT property_id, day, app_info.version AS app_version, count(DISTINCT user_pseudo_id) AS users
        FROM a WHERE user_pseudo_id IS NOT NULL GROUP BY ALL),
t AS (SELECT property_id, day, count(DISTINCT user_pseudo_id) AS n FROM a WHERE user_pseudo_id IS NOT NULL GROUP BY ALL)
SELECT v.property_id, v.day, v.app_version, v.users, v.users / t.n AS share
FROM v JOIN t ON v.property_id = t.property_id AND v.day = t.day
"""


def user_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Per install: its latest event's time, version, country and platform, level, campaign and event count."""
    ev = dedup_events(
        spark,
        root,
        app_version=F.col("app_info.version"),
        country=F.col("geo.country"),
        platform=F.col("platform"),
        current_level=F.expr(bag_max_sql(UP, "current_level", "string_value", before=lambda v: f"trim({v})", after=safe_int_sql)),
        campaign=up_str("campaign"),
    ).where(_user().isNotNull())
    state = F.struct("event_timestamp", "app_version", "country", "platform", "current_level", "campaign")
    order = F.struct("event_timestamp", "landed_at")
    return (
        ev.groupBy("property_id", "user_pseudo_id")
        .agg(F.max_by(state, order).alias("s"), F.count(F.lit(1)).alias("events"))
        .select(
            "property_id",
            "user_pseudo_id",
            F.col("s.event_timestamp").alias("last_event"),
            "s.app_version",
            "s.country",
            "s.platform",
            "s.current_level",
            "s.campaign",
            "events",
        )
    )


USER_LATEST_STATE_SQL = EVENTS_CTE + """
, l AS (
    SELECT *, count(*) OVER (PARTITION BY property_id, user_pseudo_id) AS n
    FROM a WHERE user_pseudo_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY property_id, user_pseudo_id ORDER BY event_timestamp DESC, landed_at DESC) = 1
)
SELECT property_id, user_pseudo_id, event_timestamp AS last_event, app_info.version AS app_version,
       geo.country AS country, platform,
       CASE WHEN regexp_full_match(list_max([trim(x.value.string_value) FOR x IN user_properties IF x.key = 'current_level']), '[+-]?[0-9]+')
            THEN TRY_CAST(list_max([trim(x.value.string_value) FOR x IN user_properties IF x.key = 'current_level']) AS BIGINT) END AS current_level,
       list_max([x.value.string_value FOR x IN user_properties IF x.key = 'campaign']) AS campaign,
       n AS events
FROM l
"""


def campaign_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Installs, new installs (``first_open``), events and _usd() revenue per campaign and ad set."""
    ev = dedup_events(spark, root, campaign=up_str("campaign"), adset=up_str("adset"), event_value_in_usd=_usd())
    return ev.groupBy("property_id", "campaign", "adset").agg(
        _users().alias("users"),
        F.countDistinct(F.when(_is("first_open"), _user())).alias("new_installs"),
        F.count(F.lit(1)).alias("events"),
        _revenue_or_zero().alias("revenue_usd"),
    )


CAMPAIGN_ATTRIBUTION_SQL = EVENTS_CTE + """
SELECT property_id,
       list_max([x.value.string_value FOR x IN user_properties IF x.key = 'campaign']) AS campaign,
       list_max([x.value.string_value FOR x IN user_properties IF x.key = 'adset']) AS adset,
       count(DISTINCT user_pseudo_id) AS users,
       count(DISTINCT user_pseudo_id) FILTER (WHERE event_name = 'first_open') AS new_installs,
       count(*) AS events, coalesce(sum(event_value_in_usd), 0.0) AS revenue_usd
FROM a GROUP BY ALL
"""


def crash_summary(spark: SparkSession, root: str) -> DataFrame:
    """App exceptions, fatal ones, affected installs and distinct reasons per property, version and day."""
    ev = dedup_events(spark, root, app_version=F.col("app_info.version"), fatal=ep_int("fatal"), reason=ep_str("reason"))
    return (
        ev.where(_is("app_exception"))
        .groupBy("property_id", "app_version", "day")
        .agg(
            F.count(F.lit(1)).alias("exceptions"),
            F.count(F.when(F.col("fatal") == 1, 1)).alias("fatal_exceptions"),
            _users().alias("users"),
            F.countDistinct("reason").alias("distinct_reasons"),
        )
    )


CRASH_SUMMARY_SQL = EVENTS_CTE + """
SELECT property_id, app_info.version AS app_version, day, count(*) AS exceptions,
       count(*) FILTER (WHERE list_max([x.value.int_value FOR x IN event_params IF x.key = 'fatal']) = 1) AS fatal_exceptions,
       count(DISTINCT user_pseudo_id) AS users,
       count(DISTINCT list_max([x.value.string_value FOR x IN event_params IF x.key = 'reason'])) AS distinct_reasons
FROM a WHERE event_name = 'app_exception' GROUP BY ALL
"""


def level_churn_points(spark: SparkSession, root: str) -> DataFrame:
    """Installs grouped by the furthest level they ever started."""
    ev = dedup_events(spark, root, level=level())
    furthest = (
        ev.where(_is("level_start") & F.col("level").isNotNull() & _user().isNotNull())
        .groupBy("property_id", "user_pseudo_id")
        .agg(F.max("level").alias("furthest_level"))
    )
    return furthest.groupBy("property_id", "furthest_level").agg(F.count(F.lit(1)).alias("installs"))


LEVEL_CHURN_POINTS_SQL = EVENTS_CTE + """
SELECT property_id, furthest_level, count(*) AS installs FROM (
    SELECT property_id, user_pseudo_id, max(lvl) AS furthest_level FROM a
    WHERE event_name = 'level_start' AND lvl IS NOT NULL AND user_pseudo_id IS NOT NULL GROUP BY ALL
) GROUP BY ALL
"""


def experiment_level_win_rate(spark: SparkSession, root: str) -> DataFrame:
    """Level ends, wins and win rate per experiment arm and level."""
    ev = dedup_events(spark, root, level=level(), arm=arm(), result=ep_str("result"))
    return (
        ev.where(_is("level_end") & F.col("level").isNotNull())
        .groupBy("property_id", "arm", "level")
        .agg(F.count(F.lit(1)).alias("ends"), F.count(F.when(F.col("result") == "win", 1)).alias("wins"))
        .withColumn("win_rate", F.col("wins") / F.col("ends"))
    )


EXPERIMENT_LEVEL_WIN_RATE_SQL = EVENTS_CTE + """
SELECT property_id, arm, lvl AS level, count(*) AS ends, count(*) FILTER (WHERE result = 'win') AS wins,
       (count(*) FILTER (WHERE result = 'win')) / count(*) AS win_rate
FROM a WHERE event_name = 'level_end' AND lvl IS NOT NULL GROUP BY ALL
"""


def ad_placement_performance(spark: SparkSession, root: str) -> DataFrame:
    """Impressions, rewarded completions, installs reached and _usd() revenue per ad placement and format."""
    ev = dedup_events(spark, root, placement=ep_str("placement"), ad_format=ep_str("ad_format"), event_value_in_usd=_usd())
    return (
        ev.where(F.col("event_name").isin("ad_impression", "ad_reward"))
        .groupBy("property_id", "placement", "ad_format")
        .agg(
            F.count(F.when(_is("ad_impression"), 1)).alias("impressions"),
            F.count(F.when(_is("ad_reward"), 1)).alias("rewards"),
            _users().alias("users"),
            _revenue_or_zero().alias("revenue_usd"),
        )
    )


AD_PLACEMENT_PERFORMANCE_SQL = EVENTS_CTE + """
SELECT property_id,
       list_max([x.value.string_value FOR x IN event_params IF x.key = 'placement']) AS placement,
       list_max([x.value.string_value FOR x IN event_params IF x.key = 'ad_format']) AS ad_format,
       count(*) FILTER (WHERE event_name = 'ad_impression') AS impressions,
       count(*) FILTER (WHERE event_name = 'ad_reward') AS rewards,
       count(DISTINCT user_pseudo_id) AS users, coalesce(sum(event_value_in_usd), 0.0) AS revenue_usd
FROM a WHERE event_name IN ('ad_impression', 'ad_reward') GROUP BY ALL
"""


# Trailing windows, in days, of the rolling active-install counts.
WEEK_DAYS = 7
MONTH_DAYS = 30


def _covered_until(days: int) -> Column:
    """Exclusive end of the stretch of report days an active day puts an install in a ``days`` window.

    An install active on day d is in the trailing window of every day from d to
    d + days - 1; its next active day n (``next_day``) starts a stretch of its
    own, so this one stops at the earlier of n and d + days. The stretches of
    one install never overlap, so each day counts the install at most once.
    """
    limit = F.date_add("day", days)
    return F.when(F.col("next_day").isNull(), limit).otherwise(F.least("next_day", limit))


def active_users_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Per property and UTC+7 day: daily, trailing 7-day and trailing 30-day active installs, and DAU/MAU.

    Days run from the property's first to its last active day, including days
    without events. Copies of an event share its install and day, so the
    install-days need no event deduplication; they are reduced map-side to one
    row per (property, install, day). Rather than copying each install-day into
    the 30 windows it belongs to, each install-day becomes a +1 where its
    stretch of coverage starts and a -1 where it ends; the changes are summed per
    (property, day), a few rows per day, and a running sum over each
    property's days gives the exact distinct counts.
    """
    cat = Catalog(spark, root)
    raw = read_events(spark, cat.events_path).where(F.col("event_timestamp").isNotNull() & _user().isNotNull())
    install_days = (
        cat.with_property(raw.select("stream_id", USER_COL, "event_timestamp"))
        .select("property_id", USER_COL, local_date("event_timestamp", LOCAL_ZONE).alias("day"))
        .distinct()
    )
    by_install = Window.partitionBy("property_id", USER_COL).orderBy("day")
    changes = install_days.withColumn("next_day", F.lead("day").over(by_install)).select(
        "property_id",
        F.explode(
            F.array(
                F.struct(F.col("day").alias("day"), F.lit(1).alias("dau"), F.lit(1).alias("wau"), F.lit(1).alias("mau")),
                F.struct(_covered_until(WEEK_DAYS).alias("day"), F.lit(0).alias("dau"), F.lit(-1).alias("wau"), F.lit(0).alias("mau")),
                F.struct(_covered_until(MONTH_DAYS).alias("day"), F.lit(0).alias("dau"), F.lit(0).alias("wau"), F.lit(-1).alias("mau")),
            )
        ).alias("c"),
    )
    per_day = changes.groupBy("property_id", F.col("c.day").alias("day")).agg(
        *[F.sum(f"c.{n}").alias(f"d_{n}") for n in ("dau", "wau", "mau")]
    )
    days = (
        per_day.where(F.col("d_dau") > 0)
        .groupBy("property_id")
        .agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
        .select("property_id", F.explode(F.sequence("lo", "hi")).alias("day"))
    )
    running = Window.partitionBy("property_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = days.join(per_day, ["property_id", "day"], "left").select(
        "property_id",
        "day",
        F.coalesce(F.col("d_dau"), F.lit(0)).cast("long").alias("dau"),
        F.sum(F.coalesce(F.col("d_wau"), F.lit(0))).over(running).cast("long").alias("wau"),
        F.sum(F.coalesce(F.col("d_mau"), F.lit(0))).over(running).cast("long").alias("mau"),
    )
    return counts.withColumn(
        "dau_per_mau", F.when(F.col("mau") > 0, F.col("dau") / F.col("mau"))
    )


ACTIVE_USERS_ROLLING_SQL = EVENTS_CTE + """
, ad AS (SELECT DISTINCT property_id, user_pseudo_id, day FROM a WHERE user_pseudo_id IS NOT NULL),
span AS (SELECT property_id, min(day) AS lo, max(day) AS hi FROM ad GROUP BY ALL),
grid AS (
    SELECT property_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
    FROM span
),
c AS (
    SELECT g.property_id, g.day,
           count(DISTINCT CASE WHEN ad.day = g.day THEN ad.user_pseudo_id END) AS dau,
           count(DISTINCT CASE WHEN ad.day > g.day - 7 THEN ad.user_pseudo_id END) AS wau,
           count(DISTINCT ad.user_pseudo_id) AS mau
    FROM grid g LEFT JOIN ad ON ad.property_id = g.property_id AND ad.day <= g.day AND ad.day > g.day - 30
    GROUP BY ALL
)
SELECT property_id, day, dau, wau, mau, CASE WHEN mau > 0 THEN dau / mau END AS dau_per_mau FROM c
"""
