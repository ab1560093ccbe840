"""Mix sources so that each gives its target share of the words.

Each source has a weight and is to give that share of all words, but at most
``MOST_COPIES`` times what it has; what it can't give goes to the others by
weight.  Documents are then drawn by systematic sampling: within a source the
expected copies of its documents are summed up in order of size, one random
offset is added, and a document is taken once for each whole number that its
part of the sum crosses.  As neighbours in that order have nearly equal
sizes, the words taken come within about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlake.llm.ordering import numbered
from offerlake.llm.text import WORD, whole
from offerlake.sources.feeds import read_table

MOST_COPIES = 3
#: Weights of the sources by name, null last, repeating.
WEIGHTS = (5, 2, 1)


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    The share per unit of weight, at which the targets add up to the whole,
    is found by going through the sources in the order in which they reach
    their limit.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    limit = most * F.col("source_size")
    fill = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole_mix = Window.partitionBy()
    left = F.sum("source_size").over(whole_mix) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    share = left / F.sum("weight").over(rest)
    level = F.max(F.when(share * F.col("weight") <= limit, share)).over(whole_mix)
    found = F.least(level * F.col("weight"), limit.cast("double"))
    return weighted.withColumn("target", F.coalesce(found, F.lit(0.0))).drop("weight")


def _offset(source: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), source), F.lit(1 << 20)) / float(1 << 20)


def with_copies(docs: DataFrame, seed: int = 17) -> DataFrame:
    """Draw from rows with columns ``id``, ``source`` and ``size`` (words).

    Adds ``source_size``, ``target`` (both of the source) and ``copies``: how
    often the mix takes the row, up to three times.  Reruns with the same
    seed agree.  A null source is a source of its own.  Repeated rows are
    drawn one by one.  A source without words has target 0 and gives nothing.
    """
    placed = numbered(docs, [F.col("source"), F.col("size"), F.col("id")], "place", within="source")
    mix = targets(placed.groupBy("source").agg(F.sum("size").alias("source_size"))).withColumnRenamed("source", "mix_source")
    joined = placed.join(mix, F.col("source").eqNullSafe(F.col("mix_source")), "left").drop("mix_source")
    # All documents of a source expect the same number of copies, so the sum up to one is a product.
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = _offset(F.col("source"), seed)
    crossed = F.floor(start + expected * (F.col("place") + 1)) - F.floor(start + expected * F.col("place"))
    return joined.withColumn("copies", crossed.cast("int")).drop("place")


def _size(text: str) -> Column:
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken."""
    rows = docs.select(F.col(key).alias("id"), F.col(source).alias("source"), _size(text).alias("size"), F.struct("*").alias("row"))
    taken = with_copies(rows, seed).where(F.col("copies") > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def documents_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words, source size, source target and words taken for every document."""
    docs = read_table(spark, base, "documents").select(F.col("doc_id").alias("id"), "source", _size("text").alias("size"))
    drawn = with_copies(docs)
    return drawn.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
