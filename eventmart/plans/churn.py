"""Churn propensity: how likely an install is to show no activity in the next seven days.

Behaviour features are aggregated per install from its deduplicated event
history up to a cut-off day. A logistic regression (Spark ML, trained in
parallel over the cluster) is fitted on installs as they stood seven days
before the latest landing day, labelled by whether they were active in the
seven days that followed, and then scores every install as it stands on the
latest landing day. The data's own clock is the landing time, so device clock
faults (events dated in the future) cannot move the cut-off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.plans.events import dedup_events, ep_int, level
from eventmart.plans.profiles import LOCAL_ZONE
from eventmart.functions.dates import local_date
from eventmart.session import shared_dir
from eventmart.sources.catalog import Catalog

HORIZON_DAYS = 7
FEATURES = [
    "days_active",
    "events",
    "sessions",
    "tenure_days",
    "days_since_last",
    "furthest_level",
    "level_ends",
    "revenue_usd",
    "ad_impressions",
]


def install_events(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated events of real installs with the fields the features use."""
    ev = dedup_events(
        spark,
        root,
        session_id=ep_int("ga_session_id"),
        level=level(),
        event_value_in_usd=F.col("event_value_in_usd"),
    )
    return ev.where(F.col("user_pseudo_id").isNotNull())


def latest_landing_day(spark: SparkSession, root: str) -> dt.date:
    """Day (UTC+7) of the latest landing time in the export: the data's own "today"."""
    cat = Catalog(spark, root)
    row = spark.read.parquet(cat.events_path).agg(F.max("landed_at").alias("t")).select(
        local_date(F.col("t").cast("long") * 1_000_000, LOCAL_ZONE).alias("d")
    ).first()
    return row.d


def features(ev: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per install active on or before ``as_of``, with behaviour up to that day."""
    cut = F.lit(as_of)
    hist = ev.where(F.col("day") <= cut)
    return hist.groupBy("property_id", "user_pseudo_id").agg(
        F.countDistinct("day").cast("double").alias("days_active"),
        F.count(F.lit(1)).cast("double").alias("events"),
        F.countDistinct("session_id").cast("double").alias("sessions"),
        F.datediff(cut, F.min("day")).cast("double").alias("tenure_days"),
        F.datediff(cut, F.max("day")).cast("double").alias("days_since_last"),
        F.coalesce(F.max(F.when(F.col("event_name") == "level_start", F.col("level"))), F.lit(0)).cast("double").alias("furthest_level"),
        F.count(F.when(F.col("event_name") == "level_end", 1)).cast("double").alias("level_ends"),
        F.coalesce(F.sum("event_value_in_usd"), F.lit(0.0)).alias("revenue_usd"),
        F.count(F.when(F.col("event_name") == "ad_impression", 1)).cast("double").alias("ad_impressions"),
    )


def labelled(ev: DataFrame, as_of: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Features at ``as_of`` with ``churned`` = 1.0 when the install has no event in the next ``horizon`` days."""
    after = (
        ev.where((F.col("day") > F.lit(as_of)) & (F.col("day") <= F.lit(as_of + dt.timedelta(days=horizon))))
        .select("property_id", "user_pseudo_id")
        .distinct()
        .withColumn("active_after", F.lit(1))
    )
    return (
        features(ev, as_of)
        .join(after, ["property_id", "user_pseudo_id"], "left")
        .withColumn("churned", F.when(F.col("active_after").isNull(), 1.0).otherwise(0.0))
        .drop("active_after")
    )


def fit(train: DataFrame) -> PipelineModel:
    """Standardised logistic regression on :data:`FEATURES` predicting ``churned``."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="churned", maxIter=50, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(train)


def score(model: PipelineModel, feats: DataFrame) -> DataFrame:
    return model.transform(feats).withColumn("churn_score", vector_to_array("probability")[1])


def churn_propensity(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    """Each install's churn score on the latest landing day, from a model trained one horizon earlier."""
    d = as_of or latest_landing_day(spark, root)
    shared_dir(spark)
    ev = install_events(spark, root).checkpoint()
    model = fit(labelled(ev, d - dt.timedelta(days=HORIZON_DAYS)))
    scored = score(model, features(ev, d))
    return scored.select(
        "property_id",
        "user_pseudo_id",
        F.lit(d).alias("as_of"),
        F.col("days_active").cast("long").alias("days_active"),
        F.col("events").cast("long").alias("events"),
        F.col("days_since_last").cast("int").alias("days_since_last"),
        "churn_score",
    )
