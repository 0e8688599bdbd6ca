"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.llm.store import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b`` (long). Returns ``node`` and
    ``component`` for nodes other than their component's smallest.

    In each round every node tells its neighbours the smallest node it knows,
    so distances to it shrink by a factor and the number of links never grows
    beyond nodes plus links. A node with very many neighbours is only ever
    aggregated or joined, both of which Spark can split.
    """
    links = scratch.store(links.where("a != b").distinct())
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        passed = both.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        shorter = scratch.store(passed.union(lowest.select("a", F.col("low").alias("b"))).where("a != b").distinct())
        scratch.drop(links)
        links = shorter
        # done when every node has one link and no link leads to a node that has one
        ends = links.groupBy("a").agg(F.count("*").alias("up"))
        middle = links.select(F.col("b").alias("a")).distinct().withColumn("up", F.lit(1).cast("long"))
        if ends.union(middle).groupBy("a").agg(F.sum("up").alias("up")).where("up > 1").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
