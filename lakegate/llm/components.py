"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakegate.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` (longs): each linked ``node`` and the smallest
    node of its component as ``root``.

    Every round first hangs a node's larger neighbours on the smallest node
    around it, then its smaller ones; the rounds end when nothing moves, after
    about as many as the logarithm of the longest path.  Smallest neighbours
    are found by an aggregate, so a node with very many links is no obstacle.
    """
    links = stored(_larger_first(links).distinct(), "links")
    before = None
    while True:
        both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = _larger_first(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        small = large.distinct()
        least = small.groupBy("a").agg(F.min("b").alias("m"))
        moved = small.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = stored(_larger_first(moved.select("l.*")).distinct(), "links")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _larger_first(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
