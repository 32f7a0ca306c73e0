"""Stitching installs into players: connected components over shared identifiers.

Installs (``user_pseudo_id``) are linked when their rows share a login id
(``user_id``) or a real advertising id. Rather than pairing installs that share
an identifier (quadratic for a popular identifier), every install is linked to
the least install that shares one of its identifiers. The connected components of
these links are the players; installs that share nothing never enter the graph.
A player is named by its least install id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.components import connected_components
from eventmart.sources.catalog import Catalog
from eventmart.session import stored
from eventmart.sources.shards import read_events

# Advertising id reported when ad tracking is limited; it links nothing.
ZERO_AD_ID = "00000000-0000-0000-0000-000000000000"


def identity_edges(raw_with_property: DataFrame) -> DataFrame:
    """Distinct ``(property_id, install, ident)`` edges from login ids and real advertising ids."""
    ev = raw_with_property.where(F.col("user_pseudo_id").isNotNull() & (F.col("user_pseudo_id") != "null"))
    login = ev.where(F.col("user_id").isNotNull()).select(
        "property_id", F.col("user_pseudo_id").alias("install"), F.concat(F.lit("u:"), "user_id").alias("ident")
    )
    ad = F.col("device.advertising_id")
    device = ev.where(ad.isNotNull() & (ad != ZERO_AD_ID)).select(
        "property_id", F.col("user_pseudo_id").alias("install"), F.concat(F.lit("a:"), ad).alias("ident")
    )
    return login.unionByName(device).distinct()


def install_links(edges: DataFrame) -> DataFrame:
    """Links ``(property_id, install, hub)`` from installs to the least install with the same identifier, without links to itself."""
    edges = stored(edges, "identifiers")
    hubs = edges.groupBy("property_id", "ident").agg(F.min("install").alias("hub"), F.max("install").alias("last"))
    shared = hubs.where("hub <> last").drop("last")
    return edges.join(shared, ["property_id", "ident"]).where("install <> hub").select("property_id", "install", "hub")


def components(installs: DataFrame, edges: DataFrame) -> DataFrame:
    """Least install id of each install's component (``property_id, install, label``)."""
    install = F.concat_ws(":", "property_id", "install")
    found = connected_components(install_links(edges).select(install.alias("a"), F.concat_ws(":", "property_id", "hub").alias("b")))
    named = installs.withColumn("node", install).join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("install").alias("label"))
    return named.join(least, "component").select("property_id", "install", "label")


def identity_stitching(spark: SparkSession, root: str) -> DataFrame:
    """One row per property and install: its player key (least install id in its component) and component size."""
    cat = Catalog(spark, root)
    raw = cat.with_property(
        read_events(spark, cat.events_path).select("stream_id", "user_pseudo_id", "user_id", "device")
    )
    installs = (
        raw.where(F.col("user_pseudo_id").isNotNull() & (F.col("user_pseudo_id") != "null"))
        .select("property_id", F.col("user_pseudo_id").alias("install"))
        .distinct()
    )
    labels = components(installs, identity_edges(raw))
    sizes = labels.groupBy("property_id", "label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, ["property_id", "label"]).select(
        "property_id", F.col("install").alias("user_pseudo_id"), F.col("label").alias("player_key"), "component_size"
    )


IDENTITY_STITCHING_SQL = """
WITH RECURSIVE ev AS (
    SELECT s.property_id, e.user_pseudo_id AS install, e.user_id, e.device.advertising_id AS ad
    FROM app_events e JOIN app_streams s ON e.stream_id = s.stream_id
    WHERE e.user_pseudo_id IS NOT NULL AND e.user_pseudo_id <> 'null'
),
edges AS (
    SELECT DISTINCT property_id, install, 'u:' || user_id AS ident FROM ev WHERE user_id IS NOT NULL
    UNION
    SELECT DISTINCT property_id, install, 'a:' || ad FROM ev WHERE ad IS NOT NULL AND ad <> '00000000-0000-0000-0000-000000000000'
),
pairs AS (
    SELECT a.property_id, a.install AS src, b.install AS dst FROM edges a JOIN edges b
    ON a.property_id = b.property_id AND a.ident = b.ident
),
reach(property_id, src, dst) AS (
    SELECT DISTINCT property_id, install, install FROM ev
    UNION
    SELECT r.property_id, r.src, p.dst FROM reach r JOIN pairs p ON p.property_id = r.property_id AND p.src = r.dst
),
lab AS (SELECT property_id, src AS install, min(dst) AS label FROM reach GROUP BY ALL)
SELECT property_id, install AS user_pseudo_id, label AS player_key,
       count(*) OVER (PARTITION BY property_id, label) AS component_size
FROM lab
"""
