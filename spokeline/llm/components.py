"""Connected components of links that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    links: a and b, in any direction and any number of times. Nodes are linked to ever
    smaller nodes, first those above each node, then those below it, until only stars are
    left around the smallest node of each component. The rounds grow with the logarithm of
    the longest chain. Hubs are joined, never gathered, so that Spark can split them.
    """
    pair = lambda a, b: F.struct(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = stored(links.where("a <> b").select(pair("a", "b").alias("p")).select("p.*").distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        # Every neighbour above a node moves to the smallest node around it.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Every neighbour below a node, and the node, move to the smallest of them.
        below = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(below, "a")
        edges = stored(small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(below.select("a", F.col("m").alias("b")))
                       .where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = now
