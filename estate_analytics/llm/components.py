"""Connected components of a graph whose edges are rows, and checked broadcasts of id lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.llm.storage import stored

BROADCAST_IDS = 2_000_000


def small_enough(ids: DataFrame) -> DataFrame:
    """``ids`` (one long column, already materialised) marked for broadcast if it has at most 2 M rows (16 MB)."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b): component is the smallest node that links reach.

    Each round gives a node the smallest label among its neighbours and then
    the label of that label, so chains shorten by half or more.  Rounds end
    when no label changes.  An empty input gives an empty result.
    """
    both = links.select("a", "b").where("a <> b")
    both = stored(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("label")))
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, "node").select("node", F.least("label", "near").alias("via"), F.col("label").alias("old"))
        onward = labels.select(F.col("node").alias("via"), F.col("label").alias("next"))
        step = stored(lower.join(onward, "via").select("node", F.least("via", "next").alias("label"), "old"))
        labels = step.select("node", "label")
        if step.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")
