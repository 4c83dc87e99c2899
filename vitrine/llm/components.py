"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.join(least, "a").filter("b > a").select(F.col("root").alias("a"), "b").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("b").agg(F.min("a").alias("root"))
    joined = links.join(least, "b")
    return joined.select(F.col("root").alias("a"), F.col("a").alias("b")).filter("a < b").union(
        least.select(F.col("root").alias("a"), "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a``, ``b``); the root is the smallest node reachable.

    Every round shortens all paths, so a component of n nodes needs about
    log(n) rounds.  Each round is written to shared storage, which keeps the
    plan short and survives lost executors.
    """
    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())

    now = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter(
        "a < b").distinct(), "links")
    before, state = None, mark(now)
    while state != before:
        now = stored(_small_star(_large_star(now)), "links")
        before, state = state, mark(now)
    return now.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        now.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct())
