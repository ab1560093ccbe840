"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.llm.text import stored


def components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (columns ``a`` and ``b``) that isn't the least
    of its component, as ``node``, with that least node as ``component``.

    In every round, nodes first link their larger neighbours, then their
    smaller ones, to the least neighbour they know (large star, small star).
    Components shrink to stars in a number of rounds that grows with the
    logarithm of their size.  Each round's edges are stored, so a lost
    executor costs no more than its tasks.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(small.union(least).distinct(), "links")
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20, 0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
