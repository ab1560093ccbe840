"""Engagement analytics over the three feeds: click-through, funnels,
profiles, rankings and data-quality audits.

Every report aggregates with Spark's partial (map-side) aggregation before
its shuffle; distinct counts are taken in two levels (group by the counted
key first), which keeps them exact without collecting sets.  Top-k reports
use ``orderBy().limit()``, planned as a distributed take-ordered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlake.functions.dates import iso_week, iso_year, week_start
from offerlake.functions.offers import canonical_offer
from offerlake.operators.activity import daily_activity, together
from offerlake.operators.clicks import count_clicked, flag_clicked
from offerlake.plans.features import build_print_features
from offerlake.plans.periods import between, newest_day, period_label, periods_for
from offerlake.plans.reference import FEED_CTES, features_sql
from offerlake.sources.feeds import MONEY, MONEY_SUM, Feeds, conform_pays, conform_views, keyed, read_table



def _zero() -> F.Column:
    return F.lit(0).cast("long")


def _one() -> F.Column:
    return F.lit(1).cast("long")


def _money_sum(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)


def _flagged_prints(feeds: Feeds) -> DataFrame:
    return flag_clicked(conform_views(feeds.prints), conform_views(feeds.taps))


def _dated_feeds(feeds: Feeds) -> dict[str, DataFrame]:
    return {"prints": conform_views(feeds.prints), "taps": conform_views(feeds.taps), "pays": conform_pays(feeds.pays)}


# ------------------------------------------------------------- click flags

def print_clicked(spark: SparkSession, base: str) -> DataFrame:
    """Every print, any day, with whether its user tapped its offer that day."""
    feeds = Feeds.read(spark, base)
    return _flagged_prints(feeds).select("user_id", "day", "value_prop", "position", "clicked")


def offer_daily_ctr(spark: SparkSession, base: str) -> DataFrame:
    """Per day and offer: prints, clicked prints and click-through rate."""
    feeds = Feeds.read(spark, base)
    prints = conform_views(feeds.prints).where(F.col("day").isNotNull() & F.col("value_prop").isNotNull())
    counted = count_clicked(prints, conform_views(feeds.taps))
    agg = counted.groupBy("day", "value_prop").agg(F.sum("prints").alias("prints"), F.sum("clicked").alias("clicked"))
    return agg.withColumn("ctr", F.col("clicked") / F.col("prints"))


def position_click_rate(spark: SparkSession, base: str) -> DataFrame:
    """Click-through rate by screen slot, NULL slot as its own row."""
    flagged = _flagged_prints(Feeds.read(spark, base))
    agg = flagged.groupBy("position").agg(F.count(F.lit(1)).alias("prints"), F.sum("clicked").cast("long").alias("clicked"))
    return agg.withColumn("ctr", F.col("clicked") / F.col("prints"))


def offer_weekly_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per ISO week and offer: views, clicks, payments, amount and viewers."""
    feeds = Feeds.read(spark, base)
    f = {k: v.where(F.col("day").isNotNull() & F.col("value_prop").isNotNull()).withColumn("week_start", week_start("day")) for k, v in _dated_feeds(feeds).items()}
    no_money = F.lit(None).cast(MONEY)
    viewers = (
        f["prints"].groupBy("week_start", "value_prop", "user_id").agg(F.count(F.lit(1)).alias("views"))
        .select("week_start", "value_prop", "views", F.col("user_id").isNotNull().cast("long").alias("viewers"),
                _zero().alias("clicks"), _zero().alias("pays"), no_money.alias("amount"))
    )
    clicks = f["taps"].select("week_start", "value_prop", _zero().alias("views"), _zero().alias("viewers"), _one().alias("clicks"), _zero().alias("pays"), no_money.alias("amount"))
    pays = f["pays"].select("week_start", "value_prop", _zero().alias("views"), _zero().alias("viewers"), _zero().alias("clicks"), _one().alias("pays"), F.col("total").alias("amount"))
    return (
        viewers.unionByName(clicks).unionByName(pays)
        .groupBy("week_start", "value_prop")
        .agg(F.sum("views").alias("views"), F.sum("clicks").alias("clicks"), F.sum("pays").alias("pays"),
             _money_sum("amount").alias("amount"), F.sum("viewers").alias("viewers"))
    )


# ------------------------------------------------------------- users

def user_engagement_profile(spark: SparkSession, base: str) -> DataFrame:
    """One row per user: counts, spend, offers seen, first and last day."""
    f = _dated_feeds(Feeds.read(spark, base))
    no_money = F.lit(None).cast(MONEY)
    per_offer = (
        together(f["prints"].where(F.col("user_id").isNotNull()).select("user_id", "value_prop", "day"), "user_id", "value_prop")
        .groupBy("user_id", "value_prop")
        .agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("lo"), F.max("day").alias("hi"))
        .select("user_id", F.col("n").alias("views"), _zero().alias("clicks"), _zero().alias("pays"), no_money.alias("amount"),
                F.col("value_prop").isNotNull().cast("long").alias("offers_seen"), "lo", "hi")
    )
    taps = f["taps"].where(F.col("user_id").isNotNull()).select(
        "user_id", _zero().alias("views"), _one().alias("clicks"), _zero().alias("pays"), no_money.alias("amount"),
        _zero().alias("offers_seen"), F.col("day").alias("lo"), F.col("day").alias("hi"))
    pays = f["pays"].where(F.col("user_id").isNotNull()).select(
        "user_id", _zero().alias("views"), _zero().alias("clicks"), _one().alias("pays"), F.col("total").alias("amount"),
        _zero().alias("offers_seen"), F.col("day").alias("lo"), F.col("day").alias("hi"))
    return (
        per_offer.unionByName(taps).unionByName(pays)
        .groupBy("user_id")
        .agg(F.sum("views").alias("views"), F.sum("clicks").alias("clicks"), F.sum("pays").alias("pays"),
             _money_sum("amount").alias("amount"), F.sum("offers_seen").alias("offers_seen"),
             F.min("lo").alias("first_day"), F.max("hi").alias("last_day"))
    )


def top_users_by_spend(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` users who paid most in the history weeks."""
    feeds = Feeds.read(spark, base)
    p = periods_for(feeds.prints)
    pays = between(conform_pays(feeds.pays), p.history_start, p.history_end).where(F.col("user_id").isNotNull())
    per_user = pays.groupBy("user_id").agg(_money_sum("total").alias("amount"), F.count(F.lit(1)).alias("pays"))
    top = per_user.orderBy(F.desc("amount"), F.asc("user_id")).limit(k)
    # The rank window runs over at most k rows that the limit already gathered.
    w = Window.orderBy(F.desc("amount"), F.asc("user_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "amount", "pays")


def new_users_last_week(spark: SparkSession, base: str) -> DataFrame:
    """Users whose first print ever falls in the last week."""
    feeds = Feeds.read(spark, base)
    p = periods_for(feeds.prints)
    prints = conform_views(feeds.prints).where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
    in_last = F.col("day").between(F.lit(p.last_start), F.lit(p.last_end))
    per_user = prints.groupBy("user_id").agg(F.min("day").alias("first_day"), F.sum(in_last.cast("long")).alias("prints_last_week"))
    return per_user.where(F.col("first_day") >= F.lit(p.anchor))


def user_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Prints per user (NULL user included), most frequent first."""
    prints = Feeds.read(spark, base).prints
    return prints.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.asc_nulls_last("user_id"))


def user_offer_latest_state(spark: SparkSession, base: str) -> DataFrame:
    """Per user and offer, the latest print, tap and payment day."""
    f = _dated_feeds(Feeds.read(spark, base))
    rows = None
    for name, df in f.items():
        part = keyed(df).select("user_id", "value_prop", "day", F.lit(name).alias("feed"))
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("user_id", "value_prop").agg(
        F.max(F.when(F.col("feed") == "prints", F.col("day"))).alias("last_print"),
        F.max(F.when(F.col("feed") == "taps", F.col("day"))).alias("last_tap"),
        F.max(F.when(F.col("feed") == "pays", F.col("day"))).alias("last_pay"),
    )


# ------------------------------------------------------------- offers and payments

def spend_by_offer_period(spark: SparkSession, base: str) -> DataFrame:
    """Per offer: payments, amount and distinct payers, last week and history."""
    feeds = Feeds.read(spark, base)
    p = periods_for(feeds.prints)
    pays = between(conform_pays(feeds.pays), p.history_start, p.last_end).withColumn("period", period_label(F.col("day"), p))
    per_user = pays.groupBy("value_prop", "period", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("amount"))
    return per_user.groupBy("value_prop", "period").agg(
        F.sum("n").alias("pays"), _money_sum("amount").alias("amount"), F.count("user_id").alias("payers"))


def offer_conversion_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per offer in the history weeks: clickers, payers and their overlap."""
    feeds = Feeds.read(spark, base)
    p = periods_for(feeds.prints)
    taps = keyed(between(conform_views(feeds.taps), p.history_start, p.history_end)).select("value_prop", "user_id", _one().alias("c"), _zero().alias("y"))
    pays = keyed(between(conform_pays(feeds.pays), p.history_start, p.history_end)).select("value_prop", "user_id", _zero().alias("c"), _one().alias("y"))
    per_user = taps.unionByName(pays).groupBy("value_prop", "user_id").agg(F.max("c").alias("c"), F.max("y").alias("y"))
    agg = per_user.groupBy("value_prop").agg(
        F.sum("c").alias("clickers"), F.sum("y").alias("payers"), F.sum(F.col("c") * F.col("y")).alias("both"))
    return agg.withColumn("conversion", F.when(F.col("clickers") > 0, F.col("both") / F.col("clickers")))


MEDIAN_ACCURACY = 10000


def lower_median(values: DataFrame, group: str, value: str, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Exact lower median per group: the smallest v with at least half of
    the group's non-null values at most v.

    ``percentile_approx`` first brackets the median between two values whose
    ranks are guaranteed within 1/accuracy of the target; one grouped pass
    then counts the values below the bracket and keeps the distinct values
    inside it, so the running sum that picks the median sees only those few
    values per group, never a whole group.
    """
    eps = 2.0 / accuracy
    valued = values.where(F.col(value).isNotNull())
    bounds = valued.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_b"),
    ).select(F.col(group).alias("_g"), "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    counted = valued.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    joined = counted.join(bounds, counted[group].eqNullSafe(bounds["_g"]))
    below = F.col(value) < F.col("_lo")
    inside = F.when(~below & (F.col(value) <= F.col("_hi")), F.col(value))
    cells = joined.groupBy("_g", "_n", below.alias("_below"), inside.alias("_v")).agg(F.sum("_c").alias("_k"))
    under = cells.where(F.col("_below")).select(F.col("_g").alias("_ug"), F.col("_k").alias("_under"))
    near = cells.where(~F.col("_below") & F.col("_v").isNotNull()).join(under, F.col("_g").eqNullSafe(F.col("_ug")), "left").select(
        "_g", "_n", "_v", "_k", F.coalesce("_under", F.lit(0)).alias("_under"))
    w = Window.partitionBy("_g").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = near.withColumn("_cum", F.col("_under") + F.sum("_k").over(w))
    return ranked.where(F.col("_cum") * 2 >= F.col("_n")).groupBy(F.col("_g").alias(group)).agg(F.min("_v").alias("median"))


def payment_amount_stats(spark: SparkSession, base: str) -> DataFrame:
    """Exact per-offer payment statistics, NULL offer as its own row."""
    pays = conform_pays(Feeds.read(spark, base).pays)
    stats = pays.groupBy("value_prop").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("total").isNull().cast("long")).alias("null_totals"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        F.sum("total").cast(MONEY_SUM).alias("sum_total"),
        F.count("total").alias("_valued"),
    )
    median = lower_median(pays, "value_prop", "total")
    joined = stats.join(median, stats["value_prop"].eqNullSafe(median["value_prop"]), "left")
    return joined.select(
        stats["value_prop"], "n", "null_totals", "min_total", F.col("median").alias("median_total"), "max_total", "sum_total",
        F.try_divide(F.col("sum_total").cast("double"), F.col("_valued")).alias("mean_total"),
    )


def payments_without_print_day(spark: SparkSession, base: str) -> DataFrame:
    """Per offer, payments on a day the payer saw no print at all."""
    feeds = Feeds.read(spark, base)
    print_days = (
        conform_views(feeds.prints).where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
        .select("user_id", "day").distinct().withColumn("_seen", F.lit(True))
    )
    pays = conform_pays(feeds.pays).join(print_days, ["user_id", "day"], "left")
    unmatched = F.col("_seen").isNull()
    return pays.withColumn("_um", F.when(unmatched, F.col("total"))).groupBy("value_prop").agg(
        F.count(F.lit(1)).alias("pays"),
        F.sum(unmatched.cast("long")).alias("unmatched"),
        _money_sum("_um").alias("unmatched_amount"),
    )


def orphan_taps(spark: SparkSession, base: str) -> DataFrame:
    """Per tap day: taps, and taps with no print of the same user, day and offer."""
    feeds = Feeds.read(spark, base)
    print_keys = keyed(conform_views(feeds.prints)).select("user_id", "day", "value_prop").distinct().withColumn("_seen", F.lit(True))
    taps = conform_views(feeds.taps).join(print_keys, ["user_id", "day", "value_prop"], "left")
    return taps.groupBy("day").agg(F.count(F.lit(1)).alias("taps"), F.sum(F.col("_seen").isNull().cast("long")).alias("orphans"))


def clicks_definition_gap(spark: SparkSession, base: str) -> DataFrame:
    """Per user and offer in history: tap rows against clicked prints, where they differ."""
    feeds = Feeds.read(spark, base)
    p = periods_for(feeds.prints)
    taps = keyed(between(conform_views(feeds.taps), p.history_start, p.history_end))
    prints = keyed(between(conform_views(feeds.prints), p.history_start, p.history_end))
    tap_rows = taps.groupBy("user_id", "value_prop").agg(F.count(F.lit(1)).alias("tap_rows"))
    clicked = flag_clicked(prints, taps).groupBy("user_id", "value_prop").agg(F.sum("clicked").cast("long").alias("clicked_prints"))
    both = tap_rows.join(clicked, ["user_id", "value_prop"], "full_outer").select(
        "user_id", "value_prop", F.coalesce("tap_rows", _zero()).alias("tap_rows"), F.coalesce("clicked_prints", _zero()).alias("clicked_prints"))
    return both.where(F.col("tap_rows") != F.col("clicked_prints"))


def offer_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Offer spellings that differ only in case or surrounding white space."""
    feeds = Feeds.read(spark, base)
    texts = (
        feeds.prints.select(F.lit("prints").alias("table_name"), F.col("event_data.value_prop").alias("variant"))
        .unionByName(feeds.taps.select(F.lit("taps").alias("table_name"), F.col("event_data.value_prop").alias("variant")))
        .unionByName(feeds.pays.select(F.lit("pays").alias("table_name"), F.col("value_prop").alias("variant")))
        .where(F.col("variant").isNotNull())
    )
    counted = texts.groupBy("table_name", "variant").agg(F.count(F.lit(1)).alias("rows")).withColumn("canonical", canonical_offer("variant"))
    spellings = counted.select("canonical", "variant").distinct().groupBy("canonical").agg(F.count(F.lit(1)).alias("_spellings"))
    return counted.join(spellings.where(F.col("_spellings") >= 2), "canonical").select("table_name", "variant", "canonical", "rows")


# ------------------------------------------------------------- audits

def duplicate_prints_audit(spark: SparkSession, base: str) -> DataFrame:
    """Print rows occurring more than once (NULLs equal), with their copies."""
    prints = Feeds.read(spark, base).prints
    rows = prints.select("day", "user_id", F.col("event_data.position").alias("position"), F.col("event_data.value_prop").alias("value_prop"))
    grouped = together(rows, *rows.columns).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.where(F.col("copies") >= 2)


FEED_FIELDS = {
    "prints": ["day", "event_data", "event_data.position", "event_data.value_prop", "user_id"],
    "taps": ["day", "event_data", "event_data.position", "event_data.value_prop", "user_id"],
    "pays": ["pay_date", "total", "user_id", "value_prop"],
}


def feed_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Null counts for every field of every feed, nested fields included."""
    feeds = Feeds.read(spark, base).tables()
    out = None
    for table, fields in FEED_FIELDS.items():
        df = feeds[table]
        aggs = [F.count(F.lit(1)).alias("rows")] + [
            F.sum(F.col(f).isNull().cast("long")).alias(f"n{i}") for i, f in enumerate(fields)
        ]
        counted = df.agg(*aggs)
        cells = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"n{i}").alias("nulls")) for i, f in enumerate(fields)]))
        part = counted.select(F.lit(table).alias("table_name"), "rows", cells.alias("c")).select(
            "table_name", F.col("c.field").alias("field"), "rows", F.coalesce(F.col("c.nulls"), _zero()).alias("nulls"))
        out = part if out is None else out.unionByName(part)
    return out


def late_rows_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows dated before the history window, per feed and ISO week."""
    feeds = Feeds.read(spark, base)
    p = periods_for(feeds.prints)
    out = None
    for table, df in _dated_feeds(feeds).items():
        stale = df.where(F.col("day") < F.lit(p.history_start)).select(F.lit(table).alias("table_name"), week_start("day").alias("week_start"))
        out = stale if out is None else out.unionByName(stale)
    return out.groupBy("table_name", "week_start").agg(F.count(F.lit(1)).alias("rows"))


def hot_key_skew_report(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest users of each feed and their share of its rows."""
    out = None
    for table, df in Feeds.read(spark, base).tables().items():
        total = df.count()
        top = (
            df.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.desc("rows"), F.asc("user_id")).limit(k)
        )
        # The rank window acts on the k rows the limit kept.
        w = Window.orderBy(F.desc("rows"), F.asc("user_id"))
        part = top.select(
            F.lit(table).alias("table_name"), F.row_number().over(w).cast("int").alias("rank"), "user_id", "rows",
            (F.col("rows") / F.lit(total)).alias("share"))
        out = part if out is None else out.unionByName(part)
    return out


def row_count_audit_rows(spark: SparkSession, base: str) -> DataFrame:
    """Row count and emptiness of each input table."""
    tables = dict(Feeds.read(spark, base).tables())
    tables["landing_lines"] = read_table(spark, base, "landing_lines")
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("is_empty", F.col("rows") == 0)


def prints_last_n_days(spark: SparkSession, base: str, n: int = 7) -> DataFrame:
    """Prints of the ``n`` days ending on the newest print day."""
    feeds = Feeds.read(spark, base)
    newest = newest_day(feeds.prints)
    prints = conform_views(feeds.prints)
    if newest is None:
        return prints.where(F.lit(False)).select("user_id", "day", "value_prop", "position")
    lo = newest - dt.timedelta(days=n - 1)
    return between(prints, lo, newest).select("user_id", "day", "value_prop", "position")


def week_label_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per print day: the compat ISO-week labels against the date-range periods."""
    feeds = Feeds.read(spark, base)
    p = periods_for(feeds.prints)
    days = conform_views(feeds.prints).where(F.col("day").isNotNull()).groupBy("day").agg(F.count(F.lit(1)).alias("prints"))
    wk = iso_week("day")
    return days.select(
        "day",
        wk.alias("iso_week"),
        iso_year("day").alias("iso_year"),
        F.when(wk == 49, F.lit("last")).when(wk > 45, F.lit("last-3")).alias("compat_label"),
        period_label(F.col("day"), p).alias("spec_label"),
        "prints",
    )


DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def date_form(text: F.Column) -> F.Column:
    """'date', 'date_time', 'null' or 'other' for a date text (not trimmed)."""
    real_day = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()
    real_time = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(text.rlike(DATE_RE) & real_day, F.lit("date"))
        .when(text.rlike(DATE_TIME_RE) & real_day & real_time, F.lit("date_time"))
        .otherwise(F.lit("other"))
    )


def date_parse_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per feed, how many date texts are plain dates, dates with a time, null or other."""
    feeds = Feeds.read(spark, base)
    cols = {"prints": feeds.prints["day"], "taps": feeds.taps["day"], "pays": feeds.pays["pay_date"]}
    out = None
    for table, df in feeds.tables().items():
        part = df.select(F.lit(table).alias("table_name"), date_form(cols[table]).alias("form"))
        out = part if out is None else out.unionByName(part)
    return out.groupBy("table_name", "form").agg(F.count(F.lit(1)).alias("rows"))


# Reference statements (DuckDB) for the tests; see offerlake.plans.reference.
_CLICKED = "CAST(EXISTS (SELECT 1 FROM ta WHERE ta.user_id = pr.user_id AND ta.vp = pr.vp AND ta.d = pr.d) AS INTEGER)"

PRINT_CLICKED_SQL = FEED_CTES + f"""
SELECT user_id, d AS day, vp AS value_prop, position, {_CLICKED} AS clicked FROM pr
"""

OFFER_DAILY_CTR_SQL = FEED_CTES + f"""
, f AS (SELECT d, vp, {_CLICKED} AS c FROM pr WHERE d IS NOT NULL AND vp IS NOT NULL)
SELECT d AS day, vp AS value_prop, count(*) AS prints, CAST(sum(c) AS BIGINT) AS clicked, sum(c) / count(*) AS ctr
FROM f GROUP BY d, vp
"""

POSITION_CLICK_RATE_SQL = FEED_CTES + f"""
, f AS (SELECT position, {_CLICKED} AS c FROM pr)
SELECT position, count(*) AS prints, CAST(sum(c) AS BIGINT) AS clicked, sum(c) / count(*) AS ctr FROM f GROUP BY position
"""

OFFER_WEEKLY_FUNNEL_SQL = FEED_CTES + """
, k AS (
  SELECT CAST(date_trunc('week', d) AS DATE) AS w, vp FROM pr WHERE d IS NOT NULL AND vp IS NOT NULL
  UNION SELECT CAST(date_trunc('week', d) AS DATE), vp FROM ta WHERE d IS NOT NULL AND vp IS NOT NULL
  UNION SELECT CAST(date_trunc('week', d) AS DATE), vp FROM pa WHERE d IS NOT NULL AND vp IS NOT NULL
)
SELECT k.w AS week_start, k.vp AS value_prop,
  (SELECT count(*) FROM pr WHERE pr.vp = k.vp AND CAST(date_trunc('week', pr.d) AS DATE) = k.w) AS views,
  (SELECT count(*) FROM ta WHERE ta.vp = k.vp AND CAST(date_trunc('week', ta.d) AS DATE) = k.w) AS clicks,
  (SELECT count(*) FROM pa WHERE pa.vp = k.vp AND CAST(date_trunc('week', pa.d) AS DATE) = k.w) AS pays,
  (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) FROM pa WHERE pa.vp = k.vp AND CAST(date_trunc('week', pa.d) AS DATE) = k.w) AS amount,
  (SELECT count(DISTINCT user_id) FROM pr WHERE pr.vp = k.vp AND CAST(date_trunc('week', pr.d) AS DATE) = k.w) AS viewers
FROM k
"""

USER_ENGAGEMENT_PROFILE_SQL = FEED_CTES + """
, u AS (SELECT user_id FROM pr UNION SELECT user_id FROM ta UNION SELECT user_id FROM pa)
SELECT u.user_id,
  (SELECT count(*) FROM pr WHERE pr.user_id = u.user_id) AS views,
  (SELECT count(*) FROM ta WHERE ta.user_id = u.user_id) AS clicks,
  (SELECT count(*) FROM pa WHERE pa.user_id = u.user_id) AS pays,
  (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) FROM pa WHERE pa.user_id = u.user_id) AS amount,
  (SELECT count(DISTINCT vp) FROM pr WHERE pr.user_id = u.user_id) AS offers_seen,
  (SELECT min(d) FROM (SELECT d FROM pr WHERE pr.user_id = u.user_id UNION ALL SELECT d FROM ta WHERE ta.user_id = u.user_id
                       UNION ALL SELECT d FROM pa WHERE pa.user_id = u.user_id)) AS first_day,
  (SELECT max(d) FROM (SELECT d FROM pr WHERE pr.user_id = u.user_id UNION ALL SELECT d FROM ta WHERE ta.user_id = u.user_id
                       UNION ALL SELECT d FROM pa WHERE pa.user_id = u.user_id)) AS last_day
FROM u WHERE u.user_id IS NOT NULL
"""

TOP_USERS_BY_SPEND_SQL = FEED_CTES + """
, s AS (
  SELECT pa.user_id, CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) AS amount, count(*) AS pays
  FROM pa, cal WHERE pa.user_id IS NOT NULL AND pa.d BETWEEN cal.a - 21 AND cal.a - 1 GROUP BY pa.user_id
)
SELECT CAST(row_number() OVER (ORDER BY amount DESC, user_id) AS INTEGER) AS rank, user_id, amount, pays
FROM s ORDER BY amount DESC, user_id LIMIT 100
"""

NEW_USERS_LAST_WEEK_SQL = FEED_CTES + """
SELECT pr.user_id, min(pr.d) AS first_day, count(*) FILTER (WHERE pr.d BETWEEN cal.a AND cal.a + 6) AS prints_last_week
FROM pr, cal WHERE pr.user_id IS NOT NULL AND pr.d IS NOT NULL
GROUP BY pr.user_id, cal.a HAVING min(pr.d) >= cal.a
"""

USER_VALUE_COUNTS_SQL = """
SELECT user_id, count(*) AS n FROM prints GROUP BY user_id ORDER BY n DESC, user_id NULLS LAST
"""

USER_OFFER_LATEST_STATE_SQL = FEED_CTES + """
, k AS (
  SELECT user_id, vp FROM pr WHERE user_id IS NOT NULL AND vp IS NOT NULL AND d IS NOT NULL
  UNION SELECT user_id, vp FROM ta WHERE user_id IS NOT NULL AND vp IS NOT NULL AND d IS NOT NULL
  UNION SELECT user_id, vp FROM pa WHERE user_id IS NOT NULL AND vp IS NOT NULL AND d IS NOT NULL
)
SELECT k.user_id, k.vp AS value_prop,
  (SELECT max(d) FROM pr WHERE pr.user_id = k.user_id AND pr.vp = k.vp) AS last_print,
  (SELECT max(d) FROM ta WHERE ta.user_id = k.user_id AND ta.vp = k.vp) AS last_tap,
  (SELECT max(d) FROM pa WHERE pa.user_id = k.user_id AND pa.vp = k.vp) AS last_pay
FROM k
"""

SPEND_BY_OFFER_PERIOD_SQL = FEED_CTES + """
SELECT pa.vp AS value_prop, CASE WHEN pa.d >= cal.a THEN 'last' ELSE 'last-3' END AS period, count(*) AS pays,
  CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) AS amount, count(DISTINCT pa.user_id) AS payers
FROM pa, cal WHERE pa.d BETWEEN cal.a - 21 AND cal.a + 6 GROUP BY ALL
"""

OFFER_CONVERSION_RATE_SQL = FEED_CTES + """
, c AS (SELECT DISTINCT ta.vp, ta.user_id FROM ta, cal WHERE ta.d BETWEEN cal.a - 21 AND cal.a - 1 AND ta.user_id IS NOT NULL AND ta.vp IS NOT NULL),
y AS (SELECT DISTINCT pa.vp, pa.user_id FROM pa, cal WHERE pa.d BETWEEN cal.a - 21 AND cal.a - 1 AND pa.user_id IS NOT NULL AND pa.vp IS NOT NULL),
o AS (SELECT vp FROM c UNION SELECT vp FROM y)
SELECT o.vp AS value_prop,
  (SELECT count(*) FROM c WHERE c.vp = o.vp) AS clickers,
  (SELECT count(*) FROM y WHERE y.vp = o.vp) AS payers,
  (SELECT count(*) FROM c JOIN y USING (vp, user_id) WHERE c.vp = o.vp) AS both,
  CASE WHEN (SELECT count(*) FROM c WHERE c.vp = o.vp) > 0
       THEN (SELECT count(*) FROM c JOIN y USING (vp, user_id) WHERE c.vp = o.vp) / (SELECT count(*) FROM c WHERE c.vp = o.vp) END AS conversion
FROM o
"""

PAYMENT_AMOUNT_STATS_SQL = """
SELECT value_prop, count(*) AS n, count(*) - count(total) AS null_totals, min(total) AS min_total,
  quantile_disc(total, 0.5) AS median_total, max(total) AS max_total,
  CAST(sum(total) AS DECIMAL(28,2)) AS sum_total, CAST(sum(total) AS DOUBLE) / count(total) AS mean_total
FROM pays GROUP BY value_prop
"""

PAYMENTS_WITHOUT_PRINT_DAY_SQL = FEED_CTES + """
, f AS (SELECT pa.*, NOT EXISTS (SELECT 1 FROM pr WHERE pr.user_id = pa.user_id AND pr.d = pa.d) AS um FROM pa)
SELECT vp AS value_prop, count(*) AS pays, count(*) FILTER (WHERE um) AS unmatched,
  CAST(coalesce(sum(total) FILTER (WHERE um), 0) AS DECIMAL(28,2)) AS unmatched_amount
FROM f GROUP BY vp
"""

ORPHAN_TAPS_SQL = FEED_CTES + """
, f AS (SELECT ta.d, NOT EXISTS (SELECT 1 FROM pr WHERE pr.user_id = ta.user_id AND pr.d = ta.d AND pr.vp = ta.vp) AS o FROM ta)
SELECT d AS day, count(*) AS taps, count(*) FILTER (WHERE o) AS orphans FROM f GROUP BY d
"""

CLICKS_DEFINITION_GAP_SQL = FEED_CTES + f"""
, ht AS (SELECT ta.* FROM ta, cal WHERE ta.d BETWEEN cal.a - 21 AND cal.a - 1 AND ta.user_id IS NOT NULL AND ta.vp IS NOT NULL),
hp AS (SELECT pr.* FROM pr, cal WHERE pr.d BETWEEN cal.a - 21 AND cal.a - 1 AND pr.user_id IS NOT NULL AND pr.vp IS NOT NULL),
k AS (SELECT user_id, vp FROM ht UNION SELECT user_id, vp FROM hp),
g AS (
  SELECT k.user_id, k.vp,
    (SELECT count(*) FROM ht WHERE ht.user_id = k.user_id AND ht.vp = k.vp) AS tap_rows,
    (SELECT count(*) FROM hp pr WHERE pr.user_id = k.user_id AND pr.vp = k.vp
       AND EXISTS (SELECT 1 FROM ht WHERE ht.user_id = pr.user_id AND ht.vp = pr.vp AND ht.d = pr.d)) AS clicked_prints
  FROM k
)
SELECT user_id, vp AS value_prop, tap_rows, clicked_prints FROM g WHERE tap_rows <> clicked_prints
"""

DUPLICATE_PRINTS_AUDIT_SQL = """
SELECT day, user_id, event_data.position AS position, event_data.value_prop AS value_prop, count(*) AS copies
FROM prints GROUP BY ALL HAVING count(*) >= 2
"""

FEED_QUALITY_REPORT_SQL = """
SELECT 'prints' AS table_name, f.field, (SELECT count(*) FROM prints) AS rows, f.nulls FROM (
  SELECT 'day' AS field, count(*) FILTER (WHERE day IS NULL) AS nulls FROM prints
  UNION ALL SELECT 'event_data', count(*) FILTER (WHERE event_data IS NULL) FROM prints
  UNION ALL SELECT 'event_data.position', count(*) FILTER (WHERE event_data.position IS NULL) FROM prints
  UNION ALL SELECT 'event_data.value_prop', count(*) FILTER (WHERE event_data.value_prop IS NULL) FROM prints
  UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM prints) f
UNION ALL
SELECT 'taps', f.field, (SELECT count(*) FROM taps), f.nulls FROM (
  SELECT 'day' AS field, count(*) FILTER (WHERE day IS NULL) AS nulls FROM taps
  UNION ALL SELECT 'event_data', count(*) FILTER (WHERE event_data IS NULL) FROM taps
  UNION ALL SELECT 'event_data.position', count(*) FILTER (WHERE event_data.position IS NULL) FROM taps
  UNION ALL SELECT 'event_data.value_prop', count(*) FILTER (WHERE event_data.value_prop IS NULL) FROM taps
  UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM taps) f
UNION ALL
SELECT 'pays', f.field, (SELECT count(*) FROM pays), f.nulls FROM (
  SELECT 'pay_date' AS field, count(*) FILTER (WHERE pay_date IS NULL) AS nulls FROM pays
  UNION ALL SELECT 'total', count(*) FILTER (WHERE total IS NULL) FROM pays
  UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM pays
  UNION ALL SELECT 'value_prop', count(*) FILTER (WHERE value_prop IS NULL) FROM pays) f
"""

LATE_ROWS_REPORT_SQL = FEED_CTES + """
, s AS (
  SELECT 'prints' AS table_name, d FROM pr UNION ALL SELECT 'taps', d FROM ta UNION ALL SELECT 'pays', d FROM pa
)
SELECT table_name, CAST(date_trunc('week', d) AS DATE) AS week_start, count(*) AS rows
FROM s, cal WHERE s.d < cal.a - 21 GROUP BY ALL
"""

HOT_KEY_SKEW_REPORT_SQL = """
WITH c AS (
  SELECT 'prints' AS t, user_id, count(*) AS n FROM prints WHERE user_id IS NOT NULL GROUP BY user_id
  UNION ALL SELECT 'taps', user_id, count(*) FROM taps WHERE user_id IS NOT NULL GROUP BY user_id
  UNION ALL SELECT 'pays', user_id, count(*) FROM pays WHERE user_id IS NOT NULL GROUP BY user_id
), tot AS (
  SELECT 'prints' AS t, count(*) AS n FROM prints UNION ALL SELECT 'taps', count(*) FROM taps
  UNION ALL SELECT 'pays', count(*) FROM pays
), r AS (
  SELECT c.t, CAST(row_number() OVER (PARTITION BY c.t ORDER BY c.n DESC, c.user_id) AS INTEGER) AS rank, c.user_id, c.n,
    c.n / tot.n AS share
  FROM c JOIN tot USING (t)
)
SELECT t AS table_name, rank, user_id, n AS rows, share FROM r WHERE rank <= 5
"""

PRINTS_LAST_N_DAYS_SQL = FEED_CTES + """
SELECT user_id, d AS day, vp AS value_prop, position FROM pr
WHERE d > (SELECT max(d) FROM pr) - 7 AND d <= (SELECT max(d) FROM pr)
"""

WEEK_LABEL_AUDIT_SQL = FEED_CTES + """
SELECT pr.d AS day, CAST(weekofyear(pr.d) AS INTEGER) AS iso_week, CAST(isoyear(pr.d) AS INTEGER) AS iso_year,
  CASE WHEN weekofyear(pr.d) = 49 THEN 'last' WHEN weekofyear(pr.d) > 45 THEN 'last-3' END AS compat_label,
  CASE WHEN pr.d BETWEEN cal.a AND cal.a + 6 THEN 'last' WHEN pr.d BETWEEN cal.a - 21 AND cal.a - 1 THEN 'last-3' END AS spec_label,
  count(*) AS prints
FROM pr, cal WHERE pr.d IS NOT NULL GROUP BY ALL
"""

DATE_PARSE_AUDIT_SQL = """
WITH t AS (
  SELECT 'prints' AS table_name, day AS x FROM prints UNION ALL SELECT 'taps', day FROM taps
  UNION ALL SELECT 'pays', pay_date FROM pays
)
SELECT table_name,
  CASE WHEN x IS NULL THEN 'null'
       WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(x, '%Y-%m-%d') IS NOT NULL THEN 'date'
       WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND try_strptime(x, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'date_time'
       ELSE 'other' END AS form,
  count(*) AS rows
FROM t GROUP BY ALL
"""

OFFER_NAME_VARIANTS_SQL = """
WITH t AS (
  SELECT 'prints' AS table_name, event_data.value_prop AS v FROM prints
  UNION ALL SELECT 'taps', event_data.value_prop FROM taps
  UNION ALL SELECT 'pays', value_prop FROM pays
), c AS (
  SELECT table_name, v, lower(regexp_replace(v, '^\\s+|\\s+$', '', 'g')) AS canonical, count(*) AS rows
  FROM t WHERE v IS NOT NULL GROUP BY table_name, v
), k AS (SELECT canonical FROM c GROUP BY canonical HAVING count(DISTINCT v) >= 2)
SELECT table_name, v AS variant, canonical, rows FROM c WHERE canonical IN (SELECT canonical FROM k)
"""


# ------------------------------------------------------------- engagement studies

ENGAGEMENT_BUCKETS = "CASE WHEN {c} = 0 THEN '0' WHEN {c} = 1 THEN '1' WHEN {c} <= 3 THEN '2-3' ELSE '4+' END"


def _bucket(c: str) -> F.Column:
    col = F.col(c)
    return F.when(col == 0, F.lit("0")).when(col == 1, F.lit("1")).when(col <= 3, F.lit("2-3")).otherwise(F.lit("4+"))


def ctr_by_prior_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Click-through of last-week prints by the user's earlier engagement
    with the offer: taps (clicks_3w) and payments (pays_3w) of the 21 days
    before each print, bucketed as 0, 1, 2-3 and 4+.  It shows how much the
    trailing measures of the feature table say about the next click."""
    feeds = Feeds.read(spark, base)
    p = periods_for(feeds.prints)
    feats = build_print_features(feeds, p.last_start, p.last_end)
    grouped = feats.groupBy(_bucket("clicks_3w").alias("prior_clicks"), _bucket("pays_3w").alias("prior_pays")).agg(
        F.count(F.lit(1)).alias("prints"), F.sum("clicked").cast("long").alias("clicked"))
    return grouped.withColumn("ctr", F.col("clicked") / F.col("prints"))


def weekly_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Users grouped by the ISO week of their first print, and for each later
    week how many of them saw a print again.  Distinct users are counted in
    two levels: (user, week) pairs first, then per cohort and week."""
    prints = conform_views(Feeds.read(spark, base).prints).where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
    active = prints.select("user_id", week_start("day").alias("week_start")).distinct()
    first = active.groupBy("user_id").agg(F.min("week_start").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = active.join(first, "user_id").groupBy("cohort_week", "week_start").agg(F.count(F.lit(1)).alias("users"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "week_start", (F.datediff("week_start", "cohort_week") / 7).cast("int").alias("weeks_since"),
        "users", "cohort_size", (F.col("users") / F.col("cohort_size")).alias("retention"))


CTR_BY_PRIOR_ENGAGEMENT_SQL = f"""
WITH f AS ({features_sql("pr.d BETWEEN cal.a AND cal.a + 6")})
SELECT {ENGAGEMENT_BUCKETS.format(c="clicks_3w")} AS prior_clicks, {ENGAGEMENT_BUCKETS.format(c="pays_3w")} AS prior_pays,
  count(*) AS prints, CAST(sum(clicked) AS BIGINT) AS clicked, sum(clicked) / count(*) AS ctr
FROM f GROUP BY ALL
"""

WEEKLY_COHORT_RETENTION_SQL = FEED_CTES + """
, a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', d) AS DATE) AS w FROM pr WHERE user_id IS NOT NULL AND d IS NOT NULL),
c AS (SELECT user_id, min(w) AS cohort_week FROM a GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, a.w AS week_start, CAST((a.w - c.cohort_week) / 7 AS INTEGER) AS weeks_since, count(*) AS users,
  s.cohort_size, count(*) / s.cohort_size AS retention
FROM a JOIN c USING (user_id) JOIN s USING (cohort_week) GROUP BY c.cohort_week, a.w, s.cohort_size
"""


def click_to_pay_lag(spark: SparkSession, base: str) -> DataFrame:
    """How long after a tap users pay: for every payment, the days since the
    payer's latest tap on the same offer on or before the payment day
    (NULL lag when there was none), counted per lag.

    The as-of lookup is a running ``max`` over the daily activity table,
    partitioned by (user, offer): after the daily aggregate a partition
    holds at most one row per day, so a hot user cannot skew it.
    """
    feeds = Feeds.read(spark, base)
    daily = daily_activity(conform_views(feeds.prints), conform_views(feeds.taps), conform_pays(feeds.pays))
    w = Window.partitionBy("user_id", "value_prop").orderBy(F.unix_date("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_tap = F.max(F.when(F.col("clicks") > 0, F.col("day"))).over(w)
    paid = daily.withColumn("_last_tap", last_tap).where(F.col("pays") > 0)
    lagged = paid.withColumn("lag_days", F.datediff("day", "_last_tap"))
    return lagged.groupBy("lag_days").agg(F.sum("pays").alias("pays"), _money_sum("amount").alias("amount"))


CLICK_TO_PAY_LAG_SQL = FEED_CTES + """
, y AS (SELECT * FROM pa WHERE user_id IS NOT NULL AND vp IS NOT NULL AND d IS NOT NULL),
l AS (
  SELECT y.total, y.d - (SELECT max(ta.d) FROM ta WHERE ta.user_id = y.user_id AND ta.vp = y.vp AND ta.d <= y.d) AS lag_days FROM y
)
SELECT lag_days, count(*) AS pays, CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) AS amount FROM l GROUP BY lag_days
"""
