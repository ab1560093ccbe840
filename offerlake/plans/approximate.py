"""Approximate reports and samples, for questions where an exact answer
would cost a full sort or an unbounded set per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators.sketches import heavy_hitters, stratified_sample
from offerlake.sources.feeds import Feeds, conform_pays, conform_views, read_table

QUANTILE_ACCURACY = 10000


def approx_distinct_users_per_offer_day(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per day and offer: exact prints and approximate distinct viewers."""
    prints = conform_views(Feeds.read(spark, base).prints).where(F.col("day").isNotNull() & F.col("value_prop").isNotNull())
    return prints.groupBy("day", "value_prop").agg(
        F.count(F.lit(1)).alias("prints"), F.approx_count_distinct("user_id", rsd).alias("users"))


def approx_payment_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per offer: payment count and approximate 50th, 90th and 99th percentiles."""
    pays = conform_pays(Feeds.read(spark, base).pays).where(F.col("total").isNotNull())
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = pays.groupBy("value_prop").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("value_prop", "n", *[F.col("q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_heavy_users(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Users holding at least ``share`` of all prints, in one pass."""
    prints = Feeds.read(spark, base).prints
    return heavy_hitters(prints, "user_id", share=share).select("user_id", F.col("est").alias("est_prints"))


def print_sample_by_offer(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A ``fraction`` Bernoulli sample of prints within every offer."""
    prints = read_table(spark, base, "prints")
    return stratified_sample(prints, F.col("event_data.value_prop"), fraction, seed).select("day", "event_data", "user_id")
