"""Connected components of a link table, by joins and grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node of ``edges(a, b)``: ``node, component``.

    Each pass hands every node the smallest label among its neighbours, then
    follows that label to its own label, so chains shorten by half or more. Only
    grouped minimums and equi-joins run, so a node with very many links costs its
    tasks one row per node after the map-side minimum. Links to itself are allowed;
    nodes without links do not appear.
    """
    both = stored(
        edges.select("a", "b").union(edges.select("b", "a")).filter("a is not null and b is not null").distinct(),
        "components-links",
    )
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("component")),
        "components-labels",
    )
    while True:
        lowest = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
            .join(labels, "node")
            .select("node", F.least("near", "component").alias("near"), F.col("component").alias("before"))
        )
        hop = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        moved = stored(
            lowest.join(hop, "near").select("node", F.least("near", "far").alias("component"), "before"),
            "components-labels",
        )
        labels = moved.select("node", "component")
        if moved.filter("component < before").isEmpty():
            return labels
