"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.stored import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, of every node that has a link.

    ``links`` has whole numbers ``a`` and ``b``; null ends, loops and repeated links are
    ignored.  Alternating star steps hang every node below the smallest one it knows of
    until only stars are left, in a number of rounds that grows with the logarithm of
    the graph's diameter.  Every round is a join on a table of one row per node, so a
    node with very many links is split over tasks.
    """
    now = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = stored(now, "links")
    state = _state(now)
    while True:
        ways = _both_ways(now)
        least = ways.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), F.least("a", "m").alias("m"))
        larger = ways.filter("b > a").join(least, F.col("a") == F.col("n"))
        hung = larger.select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").distinct()
        # Each node now passes its smallest neighbour on to the other smaller ones.
        lowest = hung.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("n"), "m")
        below = hung.join(lowest, F.col("a") == F.col("n")).select(
            F.explode(F.array(F.col("a"), F.col("b"))).alias("a"), F.col("m").alias("b")
        )
        now = stored(below.filter("a != b").distinct(), "links")
        before, state = state, _state(now)
        if state == before:
            break
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
