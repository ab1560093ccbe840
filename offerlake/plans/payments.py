"""Jobs on payments: which tap or view led to them, and how the payment
system's change log turned them into what they are now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlake.functions.dates import day_of
from offerlake.operators.activity import together
from offerlake.operators.upsert import PartitionedUpsert
from offerlake.plans.reference import FEED_CTES
from offerlake.session import scratch_dir
from offerlake.sources.feeds import MONEY_SUM, Feeds, conform_pays, conform_views, keyed, read_table

#: A tap or view leads to payments for this many days after it.
CREDIT_DAYS = 21
#: Payments in one partition of the change history.  Ids grow with time and
#: young payments change most, so a run rewrites few partitions.
PARTITION_PAYMENTS = 5_000_000

PAYMENT_COLUMNS = ["pay_date", "total", "user_id", "value_prop"]


# ------------------------------------------------------------------ attribution

def attribute_payments(feeds: Feeds, days: int = CREDIT_DAYS) -> DataFrame:
    """Payments and revenue per offer, by what led to them and its screen slot.

    The payer's latest tap on the offer within ``days`` gets the credit, else
    the latest view; of several on that day the one highest on the screen.

    Each feed is first reduced to one row per user, offer and day.  The latest
    tap and view before a payment are then running values over those days, so
    no payment is ever joined with the taps and views of its user.
    """
    def touched(views: DataFrame, name: str) -> DataFrame:
        return keyed(conform_views(views)).select("user_id", "value_prop", "day", F.lit(name).alias("kind"), "position", F.lit(None).cast(MONEY_SUM).alias("total"))

    paid = conform_pays(feeds.pays).select("user_id", "value_prop", "day", F.lit("pay").alias("kind"), F.lit(None).cast("long").alias("position"), F.col("total").cast(MONEY_SUM).alias("total"))
    events = touched(feeds.taps, "tap").unionByName(touched(feeds.prints, "view")).unionByName(paid)

    def slot(name: str) -> F.Column:
        here = F.count_if(F.col("kind") == name) > 0
        return F.when(here, F.struct("day", F.min(F.when(F.col("kind") == name, F.col("position"))).alias("position"))).alias(name)

    daily = together(events, "user_id", "value_prop").groupBy("user_id", "value_prop", "day").agg(
        slot("tap"), slot("view"), F.count_if(F.col("kind") == "pay").alias("pays"), F.sum("total").alias("amount"))
    so_far = Window.partitionBy("user_id", "value_prop").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = daily.select("value_prop", "day", "pays", "amount", *[F.last(k, ignorenulls=True).over(so_far).alias(k) for k in ("tap", "view")]).where("pays > 0")

    def recent(kind: str) -> F.Column:
        return F.col(f"{kind}.day") >= F.date_sub("day", days)

    credited = latest.select(
        "value_prop", "pays", "amount", F.when(recent("tap"), "tap").when(recent("view"), "view").otherwise("none").alias("credit"),
        F.when(recent("tap"), F.col("tap.position")).when(recent("view"), F.col("view.position")).alias("position"))
    return credited.groupBy("value_prop", "credit", "position").agg(
        F.sum("pays").alias("pays"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("amount"))


def payment_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Revenue of each offer by the tap or view, and the screen slot, that led to it."""
    return attribute_payments(Feeds.read(spark, base))


# ------------------------------------------------------------------ change log

class PaymentHistory:
    """Every version of every payment, kept from the change log.

    The table under ``root`` is partitioned by ``latest``: the rows that are
    true there are the payments as they are now.  Deletes stay as rows, as a
    change that arrives late needs to know what followed it.
    """

    SCHEMA = ("payment_id bigint, change_id bigint, op string, changed_at timestamp_ntz, pay_date string, total decimal(18,2), user_id bigint, "
              "value_prop string, valid_to timestamp_ntz, latest boolean, payments bigint")

    def __init__(self, spark: SparkSession, root: str):
        self.table = PartitionedUpsert(spark, root, self.SCHEMA, ["change_id"], "payments", [], self._with_changes, ("latest",))

    @staticmethod
    def _with_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
        """The versions of the payments in both, each ending where the next begins."""
        log = current.select(changes.columns).unionByName(changes).dropDuplicates(["change_id"])
        following = Window.partitionBy("payment_id").orderBy("change_id")
        return log.withColumns({"valid_to": F.lead("changed_at").over(following), "latest": F.lead("change_id").over(following).isNull()})

    def apply(self, changes: DataFrame) -> None:
        """Take in changes, in any order; those that are known change nothing.

        A run that stops midway is finished, or repeated, by the next one.
        """
        self.table.apply()
        self.table.finish()
        placed = changes.withColumn("payments", F.expr(f"payment_id DIV {PARTITION_PAYMENTS}"))
        new = placed.join(self.table.read().select("payments", "change_id"), ["payments", "change_id"], "left_anti").select(placed.columns)
        if new.isEmpty():
            return
        self.table.stage(new, [])
        self.table.apply()
        self.table.finish()

    def versions(self) -> DataFrame:
        """All versions, with the time from and to which each was valid."""
        return self.table.read().where("op <> 'delete'").select(
            "payment_id", "change_id", *PAYMENT_COLUMNS, F.col("changed_at").alias("valid_from"), "valid_to", F.col("latest").alias("is_current"))

    def current(self) -> DataFrame:
        """The payments as they are now."""
        return self.table.read().where("latest AND op <> 'delete'").select("payment_id", *PAYMENT_COLUMNS)


def payments_change_capture(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply the change log to the payment history in ``out``; returns all versions."""
    history = PaymentHistory(spark, out or scratch_dir(spark, "payment_history"))
    history.apply(read_table(spark, base, "pay_changes"))
    return history.versions()


def restate_revenue(changes: DataFrame) -> DataFrame:
    """Revenue per payment day and offer: as booked by the end of the day, and now.

    A version was booked that day if it was there by midnight and none of the
    payment's later changes was.  All of it is decided within the few changes
    of one payment.
    """
    later = Window.partitionBy("payment_id").orderBy("change_id").rowsBetween(1, Window.unboundedFollowing)
    midnight = F.date_add("day", 1).cast("timestamp_ntz")
    versions = changes.dropDuplicates(["change_id"]).withColumns({
        "day": day_of("pay_date"), "next_at": F.min("changed_at").over(later), "is_last": F.count(F.lit(1)).over(later) == 0})
    booked = versions.where("op <> 'delete' AND day IS NOT NULL").withColumn(
        "is_first", (F.col("changed_at") < midnight) & (F.col("next_at").isNull() | (F.col("next_at") >= midnight)))

    def money(flag: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("total"))), F.lit(0)).cast(MONEY_SUM)

    return booked.where("is_first OR is_last").groupBy("day", "value_prop").agg(
        F.count_if("is_first").alias("pays_first"), money("is_first").alias("amount_first"),
        F.count_if("is_last").alias("pays_now"), money("is_last").alias("amount_now"))


def revenue_restatement(spark: SparkSession, base: str) -> DataFrame:
    """What later corrections made of each day's revenue."""
    return restate_revenue(read_table(spark, base, "pay_changes"))


# Reference statements (DuckDB) for the tests.
PAYMENT_ATTRIBUTION_SQL = FEED_CTES + """
, p AS (SELECT *, row_number() OVER () AS id FROM pa),
seen AS (SELECT 1 AS worse, * FROM pr UNION ALL SELECT 0, * FROM ta),
led AS (
  SELECT p.id, s.worse, s.position FROM p JOIN seen s ON s.user_id = p.user_id AND s.vp = p.vp AND s.d BETWEEN p.d - 21 AND p.d
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY s.worse, s.d DESC, s.position NULLS LAST) = 1
)
SELECT vp AS value_prop, CASE worse WHEN 0 THEN 'tap' WHEN 1 THEN 'view' ELSE 'none' END AS credit, position,
  count(*) AS pays, CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) AS amount
FROM p LEFT JOIN led USING (id) GROUP BY ALL
"""

PAYMENTS_CHANGE_CAPTURE_SQL = """
WITH c AS (SELECT DISTINCT * FROM pay_changes)
SELECT payment_id, change_id, pay_date, total, user_id, value_prop, changed_at AS valid_from,
  (SELECT arg_min(n.changed_at, n.change_id) FROM c n WHERE n.payment_id = c.payment_id AND n.change_id > c.change_id) AS valid_to,
  NOT EXISTS (SELECT 1 FROM c n WHERE n.payment_id = c.payment_id AND n.change_id > c.change_id) AS is_current
FROM c WHERE op <> 'delete'
"""

REVENUE_RESTATEMENT_SQL = """
WITH c AS (SELECT DISTINCT *, try_cast(substr(pay_date, 1, 10) AS DATE) AS day FROM pay_changes),
days AS (SELECT DISTINCT payment_id, day FROM c WHERE day IS NOT NULL),
state AS (
  SELECT day, (SELECT max(change_id) FROM c WHERE c.payment_id = days.payment_id AND changed_at < days.day + 1) AS change_id, 1 AS first FROM days
  UNION ALL SELECT NULL, max(change_id), 0 FROM c GROUP BY payment_id
)
SELECT c.day, c.value_prop, count(*) FILTER (first = 1) AS pays_first, CAST(coalesce(sum(total) FILTER (first = 1), 0) AS DECIMAL(28,2)) AS amount_first,
  count(*) FILTER (first = 0) AS pays_now, CAST(coalesce(sum(total) FILTER (first = 0), 0) AS DECIMAL(28,2)) AS amount_now
FROM state JOIN c USING (change_id)
WHERE c.op <> 'delete' AND c.day IS NOT NULL AND (first = 0 OR c.day = state.day) GROUP BY ALL
"""
