"""Keep the per (user, offer, day) activity table current as drops arrive.

Each landing drop's good feed lines are aggregated to a daily delta and
upserted into the activity table (partitioned by day, so a drop rewrites
only the days it touches).  Merged drops are recorded in a log; re-delivered
drops and drops with colliding stems add nothing.  A stopped run resumes
from its manifest and log without adding any drop twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.functions.dates import day_of
from offerlake.operators.upsert import PartitionedUpsert
from offerlake.plans.landing import read_lines
from offerlake.session import scratch_dir
from offerlake.sources import landing
from offerlake.sources.feeds import MONEY, MONEY_SUM
from offerlake.sources.sinks import read_own

KEYS = ["user_id", "value_prop", "day"]
MEASURES = ["views", "clicks", "pays", "amount"]


def drop_delta(lines: DataFrame) -> DataFrame:
    """Daily activity of one or more drops' good feed lines."""
    j = landing.scan_feed_json(lines).where(~F.col("corrupt"))
    c = landing.scan_pays_csv(lines).where(~F.col("corrupt"))
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    views = j.select("user_id", "value_prop", day_of("day").alias("day"),
                     F.when(F.col("source_file") == "prints.json", one).otherwise(zero).alias("views"),
                     F.when(F.col("source_file") == "taps.json", one).otherwise(zero).alias("clicks"),
                     zero.alias("pays"), F.lit(None).cast(MONEY).alias("amount"))
    pays = c.select("user_id", "value_prop", day_of("pay_date").alias("day"), zero.alias("views"), zero.alias("clicks"), one.alias("pays"), "total")
    rows = views.unionByName(pays.withColumnRenamed("total", "amount"))
    rows = rows.where(F.col("user_id").isNotNull() & F.col("value_prop").isNotNull() & F.col("day").isNotNull())
    return rows.groupBy(*KEYS).agg(
        F.sum("views").alias("views"), F.sum("clicks").alias("clicks"), F.sum("pays").alias("pays"),
        F.coalesce(F.sum("amount"), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("amount"))


ACTIVITY = f"user_id bigint, value_prop string, day date, views bigint, clicks bigint, pays bigint, amount {MONEY_SUM}"


def merge_drops(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Merge all eligible drops not yet merged into the table under ``root``.

    They are merged as one delta: sums don't depend on the order of the drops.
    """
    table = PartitionedUpsert(spark, root, ACTIVITY, KEYS, "day", MEASURES, mode="add")
    log = f"{root}/_merged_drops"

    def record(ids: list) -> None:
        if ids:
            spark.createDataFrame([(int(i),) for i in ids], "batch_id long").write.mode("append").parquet(log)
        table.finish()

    record(table.apply())
    files = landing.discover(lines)
    skip = landing.drops(files).where(F.col("collision")).select("batch_id").unionByName(landing.redelivered(lines).select("batch_id"))
    done = read_own(spark, log, "batch_id long")
    pending = [r["batch_id"] for r in landing.drops(files).join(skip.unionByName(done), "batch_id", "left_anti").select("batch_id").collect()]
    if pending:
        table.stage(drop_delta(lines.where(F.col("batch_id").isin(pending))), pending)
        record(table.apply())
    return table.read().select(*KEYS, *MEASURES)


def daily_activity_merge(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge every landing drop under ``base`` into a fresh activity table."""
    return merge_drops(spark, read_lines(spark, base), out or scratch_dir(spark, "daily_activity_merge"))
