"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.operators import lookup
from eventmart.operators.lookup import look_up
from eventmart.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Least node of every node's component: ``(node, component)`` for each node in ``edges`` (``a``, ``b``).

    Every node starts as its own root. In each round a root takes the least root that
    any of its nodes touches, and every node then takes its root's new root, so the
    way to the least node shrinks by a factor and rounds grow with its logarithm.
    The edges are computed once. Labels are stored each round to cut lineage. Neither a node with very
    many edges nor a component with very many nodes is handled in one task.
    """
    links = stored(edges.select("a", "b").distinct(), "edges")
    apart = links.where("a <> b")
    both = apart.unionByName(apart.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nodes = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
    labels = stored(nodes.select("node", F.col("node").alias("root"), F.col("node").alias("was")), "labels")
    small = labels.count() <= lookup.BROADCAST_ROWS
    while True:
        touched = look_up(both, labels.select(F.col("node").alias("b"), "root"), "b", "inner", small)
        near = touched.groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        least = F.min(F.least("root", F.coalesce("near", "root")))
        hooks = labels.join(near, "node", "left").groupBy("root").agg(least.alias("up"))
        moved = look_up(labels.select("node", "root"), hooks, "root", "inner", small).select("node", F.col("root").alias("was"), F.col("up").alias("root"))
        moved = moved if small else stored(moved, "labels")
        far = moved.select(F.col("node").alias("root"), F.col("root").alias("far"))
        labels = stored(look_up(moved, far, "root", "inner", small).select("node", F.col("far").alias("root"), "was"), "labels")
        if labels.where("root <> was").isEmpty():
            return labels.select("node", F.col("root").alias("component"))
