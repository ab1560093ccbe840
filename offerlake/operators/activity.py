"""Daily activity per (user, offer, day) and trailing windows over it.

All three feeds are projected to one shape, shuffled once by user and offer,
and aggregated together.  The trailing measures then use a range window
partitioned by (user, offer), which needs no further shuffle: after the daily
aggregate a window partition holds at most one row per calendar day, however
busy the user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.sources.feeds import MONEY, MONEY_SUM, MONEY_WIDE, keyed

DAY_KEYS = ["user_id", "value_prop", "day"]
MEASURES = ["views", "clicks", "pays", "amount"]


def together(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with those of equal ``keys`` in one partition.

    For aggregates that hardly reduce their rows.  If each split were aggregated
    where it is read, its task would hold almost all of its rows in memory.  The
    number of partitions is given, so that Spark doesn't merge them into large ones.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _measured(prints: DataFrame, taps: DataFrame, pays: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of the measures per ``keys``, laid out by user and offer."""
    def events(df: DataFrame, counted: str, amount: F.Column) -> DataFrame:
        return df.select(*keys, *[F.lit(int(m == counted)).cast("long").alias(m) for m in MEASURES[:3]], amount.alias("amount"))

    no_money = F.lit(None).cast(MONEY)
    rows = events(prints, "views", no_money).unionByName(events(taps, "clicks", no_money)).unionByName(events(pays, "pays", F.col("total")))
    return together(rows, "user_id", "value_prop").groupBy(*keys).agg(
        F.sum("views").alias("views"),
        F.sum("clicks").alias("clicks"),
        F.sum("pays").alias("pays"),
        F.coalesce(F.sum("amount"), F.lit(0).cast(MONEY_SUM)).alias("amount"),
    )


def daily_activity(prints: DataFrame, taps: DataFrame, pays: DataFrame) -> DataFrame:
    """``user_id, value_prop, day, views, clicks, pays, amount`` from conformed feeds."""
    return _measured(keyed(prints), keyed(taps), keyed(pays), DAY_KEYS)


def slot_activity(prints: DataFrame, taps: DataFrame, pays: DataFrame) -> DataFrame:
    """As :func:`daily_activity`, but prints are counted per screen ``position``
    and rows without a user or offer are kept."""
    anywhere = F.lit(None).cast("long")
    return _measured(prints, taps.withColumn("position", anywhere), pays.withColumn("position", anywhere), [*DAY_KEYS, "position"])


def trailing_window(days: int):
    """Frame of the ``days`` calendar days before the current row's day."""
    return Window.partitionBy("user_id", "value_prop").orderBy(F.unix_date("day")).rangeBetween(-days, -1)


def trailing_activity(daily: DataFrame, days: int = 21) -> DataFrame:
    """Daily rows plus views_3w, clicks_3w, pays_3w, amount_3w over the
    ``days`` days before each row's day (the day itself excluded)."""
    w = trailing_window(days)
    return daily.select(
        *DAY_KEYS,
        *MEASURES,
        F.coalesce(F.sum("views").over(w), F.lit(0).cast("long")).alias("views_3w"),
        F.coalesce(F.sum("clicks").over(w), F.lit(0).cast("long")).alias("clicks_3w"),
        F.coalesce(F.sum("pays").over(w), F.lit(0).cast("long")).alias("pays_3w"),
        F.coalesce(F.sum("amount").over(w), F.lit(0)).cast(MONEY_WIDE).alias("amount_3w"),
    )


def slot_features(slots: DataFrame, days: int, *more: F.Column) -> DataFrame:
    """Features of the print groups among ``slots``, their number of ``copies``, and ``more``.

    A window holds one user's slots of one offer, at most a few a day.
    """
    before = trailing_window(days)
    same_day = before.rangeBetween(0, 0)
    known = F.col("user_id").isNotNull() & F.col("value_prop").isNotNull()

    def measure(name: str, kind: str) -> F.Column:
        return F.when(known, F.coalesce(F.sum(name).over(before), F.lit(0))).otherwise(F.lit(0)).cast(kind).alias(f"{name}_3w")

    return slots.select(
        *DAY_KEYS, "position", F.when(known & (F.max("clicks").over(same_day) > 0), 1).otherwise(0).alias("clicked"),
        measure("views", "long"), measure("clicks", "long"), measure("pays", "long"), measure("amount", MONEY_WIDE),
        F.col("views").alias("copies"), *more).where("copies > 0")
