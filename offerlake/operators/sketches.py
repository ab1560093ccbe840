"""Approximate and sampling operators.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``).
* Quantiles use Spark's Greenwald-Khanna summary (``percentile_approx``),
  which returns values that occur in the group.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), which is
  merged from the partitions in one pass.
* Stratified sampling keeps each row independently with its stratum's
  probability, so strata never have to be gathered or counted first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, slack: float = 0.001) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with estimated counts ``est``.

    Reports every key with count >= share*N and none with count <
    (share - slack)*N; estimates are within slack*N of the truth.  NULL keys
    count towards N but are never reported.
    """
    most = int(1 / (share - slack)) + 1
    tracked = 1 << math.ceil(math.log2(8 / slack))  # the sketch errs by at most 3.5 / tracked of all rows
    top = F.expr(f"approx_top_k({column}, {most}, {tracked}) FILTER (WHERE {column} IS NOT NULL)")
    found = df.agg(F.count(F.lit(1)).alias("n"), top.alias("top"))
    return found.select("n", F.inline("top")).where(F.col("count") >= F.col("n") * (share - slack / 2)).select(F.col("item").alias(column), F.col("count").alias("est"))


def row_uniform(identity: list[Column], seed: int) -> Column:
    """A uniform [0, 1) draw per row from a hash of its identity and the seed.

    Unlike ``rand``, it does not depend on partitioning or row order, so
    retried tasks and reruns draw the same value for the same row.
    """
    return F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_sample(df: DataFrame, stratum: Column, fraction: float, seed: int, overrides: dict[str, float] | None = None) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    ``df`` must come straight from a file scan: a row is identified by its
    file and its index in the file, so identical rows are still drawn
    independently.  ``overrides`` maps stratum values to their own
    fraction; every other stratum, NULL included, uses ``fraction``.  The
    same seed over the same files gives the same rows.
    """
    p = F.lit(fraction)
    if overrides:
        lookup = F.create_map(*[x for k, v in overrides.items() for x in (F.lit(k), F.lit(v))])
        p = F.coalesce(lookup[stratum], F.lit(fraction))
    draw = row_uniform([F.col("_metadata.file_path"), F.col("_metadata.row_index")], seed)
    return df.where(draw < p)
