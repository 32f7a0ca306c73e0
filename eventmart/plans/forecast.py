"""What recent installs will still bring in within their first two weeks.

An install's expected revenue a day depends on how long it has been idle. The rate of each game and idle
time is learned from all known installs as they stood on each of their early days: what they
brought in afterwards, as far as that is known on the run date. Revenue is rare and uneven, so that rates
of little history lean towards those of all games. The run date cuts off everything that landed later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.functions.dates import local_date
from eventmart.plans.events import dedup_events, first_open_millis
from eventmart.plans.profiles import LOCAL_ZONE
from eventmart.session import stored
from eventmart.sources.catalog import Catalog
from eventmart.sources.shards import read_events

INSTALL = ["property_id", "user_pseudo_id"]
SPAN_DAYS = 14
LEAST_AGE = 3
LONGEST_IDLE = 3
# Install-days of history that weigh as much as the rate of all games at that idle time, and as the rate of all installs.
GAME_PRIOR, IDLE_PRIOR = 10_000, 1_000


def early_days(events: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per install with ``cohort_date``, ``age`` in days on ``as_of``, and ``days``: offset and revenue of its early active days.

    ``events`` has ``day``, ``first_open_ms`` and ``usd``. Events dated ``as_of`` or later, by a wrong clock, are left out of ``days``.
    """
    per_day = events.where("user_pseudo_id IS NOT NULL").groupBy(*INSTALL, "day").agg(
        F.min("first_open_ms").alias("first_open_ms"), F.coalesce(F.sum("usd"), F.lit(0.0)).alias("usd")
    )
    first_open = F.min("first_open_ms").over(Window.partitionBy(*INSTALL))
    dated = per_day.withColumn("cohort_date", local_date(first_open, LOCAL_ZONE, unit="ms")).where("cohort_date IS NOT NULL")
    offset = F.datediff("day", "cohort_date")
    early = offset.between(0, SPAN_DAYS - 1) & (F.col("day") < F.lit(as_of))
    days = F.collect_list(F.when(early, F.struct(offset.alias("offset"), "usd")))
    return dated.groupBy(*INSTALL, "cohort_date").agg(days.alias("days")).withColumn("age", F.datediff(F.lit(as_of), "cohort_date"))


def _revenue(days: Column) -> Column:
    return F.aggregate(days, F.lit(0.0), lambda total, d: total + d["usd"])


def forecast_revenue(installs: DataFrame, history_from: dt.date) -> DataFrame:
    """``revenue_so_far`` and ``forecast_usd`` of each install that is 3 to 13 days old.

    ``installs`` comes from :func:`early_days`. Only installs since ``history_from`` teach rates, as the first days of
    older ones are unknown. Without any history the forecast is 0.
    """
    ages = F.sequence(F.lit(LEAST_AGE), F.least(F.col("age"), F.lit(SPAN_DAYS - 1)))
    at_age = installs.where(F.col("age") >= LEAST_AGE).withColumn("at", F.explode(ages))
    last_active = F.array_max(F.transform(F.filter("days", lambda d: d["offset"] < F.col("at")), lambda d: d["offset"]))
    idle = F.least(F.col("at") - 1 - F.coalesce(last_active, F.lit(-1)), F.lit(LONGEST_IDLE))
    standing = at_age.withColumn("idle", idle)

    # An install as it stands today adds no known days, but gives its game and idle time a rate.
    teaches = F.col("cohort_date") >= F.lit(history_from)
    later = _revenue(F.filter("days", lambda d: d["offset"] >= F.col("at")))
    known_days = F.least(F.col("age"), F.lit(SPAN_DAYS)) - F.col("at")
    cells = standing.groupBy("property_id", "idle").agg(
        F.sum(F.when(teaches, later).otherwise(0.0)).alias("usd"), F.sum(F.when(teaches, known_days).otherwise(0)).alias("known")
    )
    everyone, same_idle = Window.partitionBy(F.lit(0)), Window.partitionBy("idle")

    def leaning(usd: Column, known: Column, rate: Column, prior: int) -> Column:
        return (usd + prior * rate) / (known + prior)

    overall = F.coalesce(F.try_divide(F.sum("usd").over(everyone), F.sum("known").over(everyone)), F.lit(0.0))
    rates = (
        cells.withColumn("_overall", overall)
        .withColumn("_idle", leaning(F.sum("usd").over(same_idle), F.sum("known").over(same_idle), F.col("_overall"), IDLE_PRIOR))
        .select("property_id", "idle", leaning(F.col("usd"), F.col("known"), F.col("_idle"), GAME_PRIOR).alias("_rate"))
    )
    today = standing.where(F.col("at") == F.col("age"))
    return today.join(rates, ["property_id", "idle"]).select(
        *INSTALL, "cohort_date", _revenue(F.col("days")).alias("revenue_so_far"), (F.col("_rate") * (SPAN_DAYS - F.col("age"))).alias("forecast_usd")
    )


def install_revenue_forecast(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Forecast for the installs of the days before ``as_of``, by default 14 days before the newest shard."""
    shards = read_events(spark, Catalog(spark, root).events_path).agg(F.min("shard_suffix"), F.max("shard_suffix")).first()
    oldest, newest = (dt.datetime.strptime(s or "19700101", "%Y%m%d").date() for s in shards)
    as_of = as_of or newest - dt.timedelta(days=SPAN_DAYS)
    begin = dt.datetime.fromisoformat(f"{as_of}T00:00:00{LOCAL_ZONE}")
    events = dedup_events(spark, root, begin, first_open_ms=first_open_millis(), usd=F.col("event_value_in_usd"))
    return forecast_revenue(stored(early_days(events, as_of), "early-days"), oldest)
