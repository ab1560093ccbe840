"""Cut a table into equal shards along a Hilbert curve through its metadata.

Each metadata column is quantised to a few levels of about equal row counts.
The levels are the coordinates of a cell, and the cells are visited along a
Hilbert curve, on which neighbours are close in every dimension.  Shards are
equal runs of that order, so each covers narrow ranges of all the columns, and
a reader who filters by any of them can skip most files.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm.ordering import numbered
from offerlake.llm.text import whole
from offerlake.sources.feeds import read_table

#: Bits per dimension: 16 levels.
BITS = 4
#: Runs of a text column's distinct values whose rows are counted together.
RUNS = 1_000
DIMENSIONS = ("source", "lang", "size", "doc_id")


def _text_bounds(df: DataFrame, column: str, shares: list[float]) -> list[str]:
    """The values up to which the given shares of the rows go, in order of the values."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    ranked = numbered(counts, [F.col("value")], "rank")
    run = F.floor(F.col("rank") * RUNS / F.lit(max(1, ranked.count())))
    runs = ranked.groupBy(run.alias("run")).agg(F.max("value").alias("last"), F.sum("rows").alias("rows")).orderBy("run").collect()
    up_to = list(accumulate(r["rows"] for r in runs))
    return [runs[bisect_left(up_to, share * up_to[-1])]["last"] for share in shares] if runs else []


def levels(df: DataFrame, columns: tuple[str, ...], bits: int = BITS) -> Column:
    """Each column's level, 0 to ``2**bits - 1``, as an array.

    The bounds are approximate quantiles over all rows: ``2**bits - 1``
    values a column.  Null has level 0.
    """
    shares = [i / 2**bits for i in range(1, 2**bits)]
    texts = [c for c in columns if dict(df.dtypes)[c] == "string"]
    numbers = [c for c in columns if c not in texts]
    bounds = {c: _text_bounds(df, c, shares) for c in texts}
    if numbers:
        found = df.agg(*[F.percentile_approx(F.col(c).cast("double"), shares, 1000) for c in numbers]).first()
        bounds |= dict(zip(numbers, found))

    def level(column: str) -> Column:
        value = F.col(column) if column in texts else F.col(column).cast("double")
        above = [(value > F.lit(b)).cast("int") for b in bounds[column] or []]
        return F.coalesce(reduce(lambda a, b: a + b, above, F.lit(0)), F.lit(0))

    return F.array(*map(level, columns))


def hilbert_index(coordinates: Column, dimensions: int, bits: int = BITS) -> Column:
    """Place on the Hilbert curve of an array of ``dimensions`` coordinates.

    For each bit from the highest, every axis either flips the lower bits of
    the first axis or swaps them with its own; a Gray code over the axes then
    gives the bits of the place.
    """
    steps = [(1 << b, axis) for b in range(bits - 1, 0, -1) for axis in range(dimensions)]
    turns = F.array(*[F.struct(F.lit(q).alias("q"), F.lit(a).alias("axis")) for q, a in steps])

    def turn(x: Column, step: Column) -> Column:
        low = step["q"] - 1
        first, own = F.get(x, F.lit(0)), F.get(x, step["axis"])
        flip = own.bitwiseAND(step["q"]) != 0
        differ = first.bitwiseXOR(own).bitwiseAND(low)
        return F.transform(x, lambda v, i: F.when(flip, F.when(i == 0, v.bitwiseXOR(low)).otherwise(v))
                           .when((i == 0) | (i == step["axis"]), v.bitwiseXOR(differ)).otherwise(v))

    turned = F.aggregate(turns, coordinates, turn) if steps else coordinates

    def gray(x: Column) -> Column:
        coded = F.transform(x, lambda _, i: F.aggregate(F.slice(x, F.lit(1), i + 1), F.lit(0), lambda a, v: a.bitwiseXOR(v)))
        return F.element_at(F.transform(F.array(coded), evened), 1)

    def evened(x: Column) -> Column:
        last = F.element_at(x, -1)
        fix = reduce(lambda a, b: a.bitwiseXOR(b), [F.when(last.bitwiseAND(F.lit(1 << b)) != 0, (1 << b) - 1).otherwise(0) for b in range(1, bits)], F.lit(0))
        places = [F.shiftleft(F.shiftright(F.get(x, F.lit(a)).bitwiseXOR(fix), b).bitwiseAND(F.lit(1)).cast("long"), b * dimensions + dimensions - 1 - a) for b in range(bits) for a in range(dimensions)]
        return reduce(lambda a, b: a + b, places)

    return F.element_at(F.transform(F.array(turned), gray), 1)


def sharded(docs: DataFrame, shards: int, dimensions: tuple[str, ...], ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in it.

    Shards differ by one row at most, and slots have no gaps.  Rows of one
    cell are ordered by ``ties``; equal rows get places in any order.  With
    fewer rows than shards, some shards stay empty.  Columns named ``shard``,
    ``slot`` or ``curve`` are replaced; ``curve`` is the place on the curve.
    """
    on_curve = docs.withColumn("curve", hilbert_index(levels(docs, dimensions), len(dimensions)))
    rows = numbered(on_curve.drop("shard", "slot"), [F.col("curve"), *map(F.col, ties)], "place")
    n = F.lit(rows.count())
    shard = F.floor(F.col("place") * shards / n)
    first = F.ceil(shard * n / shards)
    return rows.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("place") - first).drop("place")


def documents_shards(spark: SparkSession, base: str) -> DataFrame:
    """Each document's shard of 16 with equal row counts, and its slot there.

    Equal texts are neighbours within a cell of the curve.
    """
    text = whole("text")
    docs = read_table(spark, base, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharded(docs, 16, DIMENSIONS, ("text_crc32", "doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")
