"""Connected components of a graph held in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links``,
    which has the columns a and b.

    Each round gives every node its smallest neighbour as parent and links the parents
    instead, which at least halves the nodes left, so rounds grow with their logarithm.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    rounds = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("b"))
        parents = stored(least.select(F.col("a").alias("node"), F.least("a", "b").alias("parent")), "parents")
        rounds.append(parents)
        first = parents.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        second = parents.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        moved = edges.join(first, "a").join(second, "b").where("pa <> pb")
        edges = stored(moved.select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(), "links")
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[0].withColumnRenamed("parent", "component")
    for later in rounds[1:]:
        up = later.select(F.col("node").alias("component"), F.col("parent").alias("up"))
        found = found.join(up, "component", "left").select(
            "node", F.coalesce("up", "component").alias("component")
        )
    return found
