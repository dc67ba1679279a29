"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each end of ``links`` (a, b: long), the smallest node that it is connected with: node, component.

    Each round links every node's larger neighbours to the smallest, then its
    smaller neighbours to the smallest, until each component is a star around
    its smallest node. The number of rounds grows with the logarithm of the
    number of nodes. Minima are found by partial aggregates, so a node with very
    many links is no burden. Null ends and links from a node to itself count for nothing.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = stored(small.select("a", F.col("m").alias("b")).unionByName(
            small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
