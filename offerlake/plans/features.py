"""Per-print features: the flagship table.

For each print of user u, offer o and day d: ``clicked`` says whether u
tapped o on d, and ``views_3w``, ``clicks_3w``, ``pays_3w`` and
``amount_3w`` measure u's prints, taps and payments of o in the 21 days
before d.

Plan: the three feeds are cut to the days the features can look at, shuffled
once by user and offer, and reduced to one row per user, offer, day and screen
slot.  A window over those rows gives the features.  Prints that are equal are
counted until the end and then repeated, so each keeps its row and no print is
joined or shuffled again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.operators.activity import DAY_KEYS, daily_activity, slot_activity, slot_features, trailing_activity
from offerlake.operators.wide import explode_counts
from offerlake.plans.periods import HISTORY_DAYS, between, periods_for
from offerlake.plans.reference import FEED_CTES, features_sql
from offerlake.session import scratch_dir
from offerlake.sources.feeds import Feeds, conform_pays, conform_views
from offerlake.sources.sinks import write_table

FEATURE_COLUMNS = ["user_id", "day", "value_prop", "position", "clicked", "views_3w", "clicks_3w", "pays_3w", "amount_3w"]


def counted_print_features(
    feeds: Feeds,
    lo: dt.date | None = None,
    hi: dt.date | None = None,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """As :func:`build_print_features`, but equal prints share a row with their number of ``copies``."""
    tables = conform_views(feeds.prints), conform_views(feeds.taps), conform_pays(feeds.pays)
    bounded = lo is not None and hi is not None
    if bounded:
        tables = [between(x, lo - dt.timedelta(days=days), hi) for x in tables]
    rows = slot_features(slot_activity(*[x.where(F.col("day").isNotNull()) for x in tables]), days)
    if bounded:
        rows = rows.where(F.col("day").between(F.lit(lo), F.lit(hi)))
    return rows


def build_print_features(
    feeds: Feeds,
    lo: dt.date | None = None,
    hi: dt.date | None = None,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Features for prints dated ``lo``..``hi`` (every dated print when None)."""
    return explode_counts(counted_print_features(feeds, lo, hi, days), "copies", spread=False).select(*FEATURE_COLUMNS)


def print_features(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Features of every last-week print, written as a Parquet table."""
    feeds = Feeds.read(spark, base)
    p = periods_for(feeds.prints)
    out = out or scratch_dir(spark, "print_features")
    write_table(build_print_features(feeds, p.last_start, p.last_end), out)
    return spark.read.parquet(out)


def print_features_backfill(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Features of every dated print, written partitioned by day."""
    feeds = Feeds.read(spark, base)
    out = out or scratch_dir(spark, "print_features_backfill")
    write_table(build_print_features(feeds), out, partition_by=["day"])
    return spark.read.parquet(out).select(*FEATURE_COLUMNS)


def print_features_as_of(spark: SparkSession, base: str, anchor: dt.date = dt.date(2020, 11, 23)) -> DataFrame:
    """Features of the week starting at ``anchor`` (a Monday), to rebuild an
    earlier week; no row dated after that week is read."""
    if anchor.weekday() != 0:
        raise ValueError(f"anchor {anchor} is not a Monday")
    feeds = Feeds.read(spark, base)
    return build_print_features(feeds, anchor, anchor + dt.timedelta(days=6))


def daily_activity_table(spark: SparkSession, base: str) -> DataFrame:
    """One row per (user, offer, day) active in any feed."""
    feeds = Feeds.read(spark, base)
    return daily_activity(conform_views(feeds.prints), conform_views(feeds.taps), conform_pays(feeds.pays))


def trailing_activity_table(spark: SparkSession, base: str) -> DataFrame:
    """Each active (user, offer, day) with the activity of the 21 days before."""
    return trailing_activity(daily_activity_table(spark, base), HISTORY_DAYS).select(
        *DAY_KEYS, "views_3w", "clicks_3w", "pays_3w", "amount_3w"
    )


# Reference statements (DuckDB) for the tests; see offerlake.plans.reference.

PRINT_FEATURES_SQL = features_sql("pr.d BETWEEN cal.a AND cal.a + 6")
PRINT_FEATURES_BACKFILL_SQL = features_sql("pr.d IS NOT NULL")
PRINT_FEATURES_AS_OF_SQL = features_sql("pr.d BETWEEN DATE '2020-11-23' AND DATE '2020-11-29'")

DAILY_ACTIVITY_SQL = FEED_CTES + """
, k AS (
  SELECT user_id, vp, d FROM pr WHERE user_id IS NOT NULL AND vp IS NOT NULL AND d IS NOT NULL
  UNION SELECT user_id, vp, d FROM ta WHERE user_id IS NOT NULL AND vp IS NOT NULL AND d IS NOT NULL
  UNION SELECT user_id, vp, d FROM pa WHERE user_id IS NOT NULL AND vp IS NOT NULL AND d IS NOT NULL
)
SELECT k.user_id, k.vp AS value_prop, k.d AS day,
  (SELECT count(*) FROM pr WHERE pr.user_id = k.user_id AND pr.vp = k.vp AND pr.d = k.d) AS views,
  (SELECT count(*) FROM ta WHERE ta.user_id = k.user_id AND ta.vp = k.vp AND ta.d = k.d) AS clicks,
  (SELECT count(*) FROM pa WHERE pa.user_id = k.user_id AND pa.vp = k.vp AND pa.d = k.d) AS pays,
  (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) FROM pa WHERE pa.user_id = k.user_id AND pa.vp = k.vp AND pa.d = k.d) AS amount
FROM k
"""

TRAILING_ACTIVITY_SQL = FEED_CTES + """
, k AS (
  SELECT user_id, vp, d FROM pr WHERE user_id IS NOT NULL AND vp IS NOT NULL AND d IS NOT NULL
  UNION SELECT user_id, vp, d FROM ta WHERE user_id IS NOT NULL AND vp IS NOT NULL AND d IS NOT NULL
  UNION SELECT user_id, vp, d FROM pa WHERE user_id IS NOT NULL AND vp IS NOT NULL AND d IS NOT NULL
)
SELECT k.user_id, k.vp AS value_prop, k.d AS day,
  (SELECT count(*) FROM pr h WHERE h.user_id = k.user_id AND h.vp = k.vp AND h.d BETWEEN k.d - 21 AND k.d - 1) AS views_3w,
  (SELECT count(*) FROM ta h WHERE h.user_id = k.user_id AND h.vp = k.vp AND h.d BETWEEN k.d - 21 AND k.d - 1) AS clicks_3w,
  (SELECT count(*) FROM pa h WHERE h.user_id = k.user_id AND h.vp = k.vp AND h.d BETWEEN k.d - 21 AND k.d - 1) AS pays_3w,
  (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(38,2)) FROM pa h
    WHERE h.user_id = k.user_id AND h.vp = k.vp AND h.d BETWEEN k.d - 21 AND k.d - 1) AS amount_3w
FROM k
"""
