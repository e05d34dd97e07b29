"""Connected components of a graph whose edges lie in a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adsight.llm.texts import checkpointed


def _lowest(edges: DataFrame, node: str, neighbour: str) -> DataFrame:
    """The smallest neighbour of each node, itself included. Stored, so that the join below can split a hot node."""
    return checkpointed(edges.groupBy(F.col(node).alias("node")).agg(F.least(F.min(neighbour), F.first(node)).alias("low")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the undirected edges ``a``, ``b``.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    smallest it knows, then its smaller ones. Both keep components whole, never add edges, and end
    in stars around the smallest nodes after a number of rounds that grows with the logarithm of
    the size. Loops and repeated edges do no harm.
    """
    # high > low throughout.
    edges = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low").distinct()
    edges = checkpointed(edges)
    state = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        large = both.join(_lowest(both, "node", "other"), "node").where("other > node").select(F.col("other").alias("high"), "low")
        large = checkpointed(large.where("high <> low").distinct())
        lowest = _lowest(large, "high", "low")
        joined = large.withColumnRenamed("low", "other").join(lowest, large["high"] == lowest["node"])
        small = joined.select(F.col("other").alias("high"), F.col("low")).union(lowest.select("node", "low"))
        edges = checkpointed(small.where("high <> low").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
