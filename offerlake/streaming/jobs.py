"""Continuous versions of the feed and landing jobs.

Every job reads its tables with Spark's file stream source (new files in a
folder are new data), keeps its progress in a checkpoint under the shared
checkpoint folder, and publishes through ``foreachBatch`` into tables that
are updated idempotently, so a restarted query never loses or repeats
input.  Running aggregates live in Spark's state store and are published in
``update`` mode: each micro-batch replaces the result rows of the keys it
changed.  ``run_until_drained`` processes everything available and stops
(``availableNow``), which is also how a scheduled incremental run works.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlake.functions.dates import day_of
from offerlake.operators.deltas import KeyedDeltas
from offerlake.operators.upsert import PartitionedUpsert
from offerlake.operators.wide import explode_counts
from offerlake.operators.activity import slot_features, trailing_window
from offerlake.plans import bronze as bronze_layer
from offerlake.plans.features import FEATURE_COLUMNS
from offerlake.plans.landing import QUARANTINE
from offerlake.plans.reference import FEED_CTES
from offerlake.session import scratch_dir
from offerlake.sources import landing, storage
from offerlake.sources.feeds import MONEY, MONEY_SUM, MONEY_WIDE, read_table
from offerlake.sources.sinks import read_own, replace_partitions, write_table

SLOT = ["day", "user_id", "value_prop", "position"]
SLOT_DDL = "day date, user_id bigint, value_prop string, position bigint"
MEASURES_DDL = f"views bigint, clicks bigint, pays bigint, amount {MONEY_SUM}"


#: Size of the new files that a micro-batch takes of each table.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, base: str, name: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the files of table ``name`` under ``base`` (schema from the table).

    A table stored as a folder streams every file that arrives in it; a
    table stored as the single file ``base/name.parquet`` streams the files
    of ``base`` with that name.  Micro-batches are cut by size, so that a
    backlog of many small files takes few of them.
    """
    root = base.rstrip("/")
    schema = read_table(spark, base, name).schema
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes)
    for folder in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if storage.is_dir(spark, folder):
            return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_until_drained(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], mode: str = "update") -> None:
    """Run a streaming query over everything available, then stop."""
    query = (
        df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
        .foreachBatch(handler).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def upsert_handler(table: PartitionedUpsert) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler replacing the result rows of the keys a batch updated."""

    def handle(batch: DataFrame, epoch: int) -> None:
        table.apply()
        table.finish()
        updates = f"{table.root}/updates/{uuid.uuid4().hex}"  # staging reads them more than once
        write_table(batch, updates)
        table.stage(read_own(table.spark, updates, table.schema), [epoch])
        storage.remove_own(table.spark, updates)
        table.apply()
        table.finish()

    return handle


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed), so state
    larger than executor memory does not fail the query.  A query's
    checkpoint records its provider, so restarts keep the one they began with."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _feed_streams(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {n: table_stream(spark, base, n) for n in ("prints", "taps", "pays")}


def _events(streams: dict[str, DataFrame]) -> DataFrame:
    """The streams as one: ``user_id, value_prop, position, day, views, clicks, pays, amount``."""
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")

    def events(feed: str, day: str, offer: str, position: F.Column, amount: F.Column) -> DataFrame:
        counts = [(one if feed == counted else zero).alias(name) for counted, name in (("prints", "views"), ("taps", "clicks"), ("pays", "pays"))]
        return streams[feed].select("user_id", F.col(offer).alias("value_prop"), position.alias("position"), day_of(day).alias("day"), *counts, amount.alias("amount"))

    slot, no_money = F.col("event_data.position"), F.lit(None).cast(MONEY)
    parts = [events(f, "day", "event_data.value_prop", slot, no_money) for f in ("prints", "taps") if f in streams]
    if "pays" in streams:
        parts.append(events("pays", "pay_date", "value_prop", F.lit(None).cast("long"), F.col("total")))
    return reduce(DataFrame.unionByName, parts)


def _sums() -> list:
    return [F.sum("views").alias("views"), F.sum("clicks").alias("clicks"), F.sum("pays").alias("pays"),
            F.coalesce(F.sum("amount"), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM).alias("amount")]


# ------------------------------------------------------------------ aggregates

def stream_offer_daily_counts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Running per (day, offer) counts and amount, updated in place per micro-batch."""
    _use_rocksdb(spark)
    out = out or scratch_dir(spark, "stream_offer_daily_counts")
    events = _events(_feed_streams(spark, base)).where(F.col("day").isNotNull() & F.col("value_prop").isNotNull())
    counts = events.groupBy("day", "value_prop").agg(*_sums()).withColumnRenamed("views", "prints").withColumnRenamed("clicks", "taps")
    table = PartitionedUpsert(spark, f"{out}/result", f"day date, value_prop string, prints bigint, taps bigint, pays bigint, amount {MONEY_SUM}", ["day", "value_prop"], "day", ["prints", "taps", "pays", "amount"], mode="replace")
    run_until_drained(counts, f"{out}/checkpoint", upsert_handler(table))
    return table.read().select("day", "value_prop", "prints", "taps", "pays", "amount")


def stream_user_activity_state(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per-user running counts, spend and last active day from the three streams.

    The sums live in the state store.  Each micro-batch writes the users that
    it touched and no others.
    """
    _use_rocksdb(spark)
    out = out or scratch_dir(spark, "stream_user_activity_state")
    events = _events(_feed_streams(spark, base)).where(F.col("user_id").isNotNull())
    state = events.groupBy("user_id").agg(*_sums(), F.max("day").alias("last_day"))
    table = KeyedDeltas(spark, f"{out}/result", f"user_id bigint, {MEASURES_DDL}, last_day date", ["user_id"])
    run_until_drained(state, f"{out}/checkpoint", lambda batch, epoch: table.add(batch.hint("rebalance"), epoch))
    return table.read()


# ------------------------------------------------------------------ click flags and features

def _on_days(rows: DataFrame, days: Iterable[dt.date | None]) -> DataFrame:
    """Rows of these days; Parquet skips what lies elsewhere."""
    known = {d for d in days if d is not None}
    return rows.where(F.col("day").isin(list(known)) | (F.col("day").isNull() if None in days else F.lit(False)))


def _days(rows: DataFrame) -> set[dt.date | None]:
    return {r[0] for r in rows.select("day").distinct().collect()}


def slot_sums(events: DataFrame, *sums: F.Column) -> DataFrame:
    """``sums`` per screen slot.  Few events share a slot, so they are shuffled
    first: a task's memory then doesn't grow with the files that it reads."""
    return events.repartition(*SLOT).groupBy(*SLOT).agg(*sums)


def stream_print_clicked(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Click flags kept current as prints and taps stream in, in either order.

    One query reads both streams and adds their counts per user, day, offer
    and screen slot to ``out/slots``.  For what a micro-batch touched, it
    sets the flags anew in ``out/revisions``, whether the tap or the print
    came last.
    """
    out = out or scratch_dir(spark, "stream_print_clicked")
    events = _events({n: table_stream(spark, base, n) for n in ("prints", "taps")})
    slots = KeyedDeltas(spark, f"{out}/slots", f"{SLOT_DDL}, views bigint, clicks bigint", SLOT, sums=True)
    flags = KeyedDeltas(spark, f"{out}/revisions", f"{SLOT_DDL}, clicked int, copies bigint", SLOT)
    key = ["user_id", "day", "value_prop"]
    of_offer = Window.partitionBy(*key)
    tapped = (F.max("clicks").over(of_offer) > 0) & F.col("user_id").isNotNull() & F.col("day").isNotNull() & F.col("value_prop").isNotNull()

    def handle(batch: DataFrame, epoch: int) -> None:
        slots.add(slot_sums(batch, F.sum("views").alias("views"), F.sum("clicks").alias("clicks")), epoch)
        current = _on_days(slots.read_dated(epoch, together=key), _days(slots.changed(epoch)))
        flagged = current.select(*SLOT, tapped.cast("int").alias("clicked"), F.col("views").alias("copies"), F.max("epoch").over(of_offer).alias("touched"))
        flags.add(flagged.where((F.col("touched") == epoch) & (F.col("copies") > 0)).drop("touched"), epoch)

    run_until_drained(events, f"{out}/checkpoint", handle, mode="append")
    return explode_counts(flags.read().select("user_id", "day", "value_prop", "position", "clicked", "copies"), "copies", spread=False)


def stream_print_features(spark: SparkSession, base: str, out: str | None = None, days: int = 21) -> DataFrame:
    """Per-print features kept current as the three feeds stream in.

    One query reads all feeds and adds their counts per user, day, offer and
    screen slot to ``out/slots``.  A change reaches the prints of its user
    and offer on that day and the ``days`` days after it.  Only their features
    are set anew in ``out/revisions``, which holds the current ones.
    """
    out = out or scratch_dir(spark, "stream_print_features")
    events = _events(_feed_streams(spark, base)).where(F.col("day").isNotNull())
    slots = KeyedDeltas(spark, f"{out}/slots", f"{SLOT_DDL}, {MEASURES_DDL}", SLOT, sums=True)
    features = KeyedDeltas(spark, f"{out}/revisions", f"{SLOT_DDL}, clicked int, views_3w bigint, clicks_3w bigint, pays_3w bigint, amount_3w {MONEY_WIDE}, copies bigint", SLOT)

    def handle(batch: DataFrame, epoch: int) -> None:
        slots.add(slot_sums(batch, *_sums()), epoch)
        near = {day + dt.timedelta(n) for day in _days(slots.changed(epoch)) for n in range(-days, days + 1)}
        current = _on_days(slots.read_dated(epoch, together=["user_id", "value_prop"]), near)
        touched = F.max("epoch").over(trailing_window(days).rangeBetween(-days, 0)).alias("touched")
        features.add(slot_features(current, days, touched).where(F.col("touched") == epoch).drop("touched"), epoch)

    run_until_drained(events, f"{out}/checkpoint", handle, mode="append")
    return explode_counts(features.read(), "copies", spread=False).select(*FEATURE_COLUMNS)


def stream_late_row_monitor(spark: SparkSession, base: str, out: str | None = None, lateness_days: int = 3) -> DataFrame:
    """Per micro-batch: prints seen, newest day so far, and prints dated more
    than ``lateness_days`` before it.  The newest day is kept in a small text
    file per micro-batch.  Prints are read once and counted per day; both
    figures come from these counts."""
    out = out or scratch_dir(spark, "stream_late_row_monitor")
    prints = table_stream(spark, base, "prints").select(F.substring("day", 1, 10).alias("text"))
    report = f"{out}/report"
    newest_path = f"{out}/newest"

    def newest_before(epoch: int) -> dt.date | None:
        text = storage.read_text(spark, f"{newest_path}/{epoch - 1}") if epoch > 0 else None
        return dt.date.fromisoformat(text) if text and text != "None" else None

    def handle(batch: DataFrame, epoch: int) -> None:
        days = batch.groupBy("text").agg(F.count(F.lit(1)).alias("rows")).select(day_of("text").alias("day"), "rows").persist()
        seen = [d for d in (newest_before(epoch), days.agg(F.max("day")).first()[0]) if d is not None]
        newest = max(seen) if seen else None
        storage.write_text(spark, f"{newest_path}/{epoch}", str(newest))
        late = F.col("day") < F.date_sub(F.lit(newest), lateness_days) if newest else F.lit(False)
        none = F.lit(0).cast("long")
        (days.agg(F.coalesce(F.sum("rows"), none).alias("rows"), F.coalesce(F.sum(F.when(late, F.col("rows"))), none).alias("late_rows"))
         .select(F.lit(epoch).cast("long").alias("epoch"), F.lit(newest).cast("date").alias("newest_day"), "rows", "late_rows")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(report))
        days.unpersist()

    run_until_drained(prints, f"{out}/checkpoint", handle, mode="append")
    return spark.read.parquet(report).select("epoch", "newest_day", "rows", "late_rows")


# ------------------------------------------------------------------ landing drops

def _stage(batch: DataFrame, epoch: int, staging: str) -> None:
    """Add a micro-batch to the staging table; a repeated one replaces itself."""
    (batch.withColumn("epoch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(staging))


def stream_bronze_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Landing drops ingested into bronze as they stream in, once per drop.

    Micro-batches are staged.  When all available lines are in, the drops
    that are new or have grown are loaded through the log of the incremental
    loader, so restarts and late files neither lose nor repeat lines.
    """
    out = out or scratch_dir(spark, "stream_bronze_ingest")
    staging, bronze = f"{out}/staging", f"{out}/bronze"
    lines = table_stream(spark, base, "landing_lines")
    run_until_drained(lines, f"{out}/checkpoint", lambda batch, epoch: _stage(batch, epoch, staging), mode="append")
    staged = spark.read.schema(lines.schema).parquet(staging)
    bronze_layer.ingest_incremental(spark, staged, bronze)
    return bronze_layer.file_report(spark, staged, bronze)


def stream_landing_validation(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Landing lines validated as they stream in.

    Bad lines go to ``out/quarantine``, good ones to ``out/passed``.  Each
    micro-batch is staged, and the arrival days that it has lines of are
    checked anew and replaced in both tables.  Lines of a CSV file wait until
    its header is there.
    """
    out = out or scratch_dir(spark, "stream_landing_validation")
    staging, quarantine, passed = f"{out}/staging", f"{out}/quarantine", f"{out}/passed"
    lines = table_stream(spark, base, "landing_lines")
    arrival = F.to_date("landed_at")

    def classify(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        _stage(batch, epoch, staging)
        days = [r[0] for r in batch.select(arrival).distinct().collect()]
        batch.unpersist()
        staged = spark.read.schema(lines.schema).parquet(staging).where(arrival.isin(days)).withColumn("arrival_day", arrival)
        headers = staged.where(F.col("line_no") == 1).select("batch_id", "source_file")
        ready = staged.where(F.col("source_file").isin(*landing.JSON_FEEDS)).unionByName(
            staged.where(F.col("source_file").isin(*landing.CSV_FEEDS)).join(headers, ["batch_id", "source_file"], "left_semi"))
        bad = landing.validation_failures(ready)
        key = ["batch_id", "source_file", "line_no"]
        replace_partitions(bad.join(ready.select(*key, "arrival_day"), key), quarantine, ["arrival_day"])
        found = read_own(spark, quarantine, f"{QUARANTINE}, arrival_day date").where(F.col("arrival_day").isin(days))  # checks no line twice
        replace_partitions(ready.join(found.select(*key), key, "left_anti"), passed, ["arrival_day"])

    run_until_drained(lines, f"{out}/checkpoint", classify, mode="append")
    return read_own(spark, quarantine, f"{QUARANTINE}, arrival_day date").drop("arrival_day")


# Reference statements (DuckDB) for the tests: the final state after every
# row has streamed through.
STREAM_OFFER_DAILY_COUNTS_SQL = FEED_CTES + """
, e AS (
  SELECT d, vp, 1 AS p, 0 AS t, 0 AS y, NULL AS amount FROM pr
  UNION ALL SELECT d, vp, 0, 1, 0, NULL FROM ta
  UNION ALL SELECT d, vp, 0, 0, 1, total FROM pa
)
SELECT d AS day, vp AS value_prop, sum(p) AS prints, sum(t) AS taps, sum(y) AS pays,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount
FROM e WHERE d IS NOT NULL AND vp IS NOT NULL GROUP BY d, vp
"""

STREAM_USER_ACTIVITY_STATE_SQL = FEED_CTES + """
, e AS (
  SELECT user_id, d, 1 AS p, 0 AS t, 0 AS y, NULL AS amount FROM pr
  UNION ALL SELECT user_id, d, 0, 1, 0, NULL FROM ta
  UNION ALL SELECT user_id, d, 0, 0, 1, total FROM pa
)
SELECT user_id, sum(p) AS views, sum(t) AS clicks, sum(y) AS pays,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount, max(d) AS last_day
FROM e WHERE user_id IS NOT NULL GROUP BY user_id
"""
