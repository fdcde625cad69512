"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.session import stage


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node, ``component``, for every ``node`` of links ``a``, ``b``.

    Each round moves links to the smallest neighbour, first of larger nodes, then of smaller
    ones, until every component is a star.  A node with very many neighbours is never held
    in one place: its smallest neighbour is aggregated, and its links are joined to that.
    """
    edges = stage(_ordered(links))
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stage(_ordered(small.union(least.select("a", "least"))))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Different links with the larger node first, without those of a node to itself."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
