"""Streaming jobs end in the same state as their batch counterparts, and a
restarted query over the same checkpoint changes nothing."""

from __future__ import annotations

from offerlake.plans import analytics, features, landing
from offerlake.session import scratch_dir
from offerlake.streaming import jobs


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_print_clicked_equals_batch(spark, odd):
    assert same_rows(jobs.stream_print_clicked(spark, odd), analytics.print_clicked(spark, odd))


def test_stream_print_features_equals_backfill(spark, sf_small):
    got = jobs.stream_print_features(spark, sf_small)
    want = features.build_print_features(features.Feeds.read(spark, sf_small))
    assert same_rows(got, want)


def test_stream_counts_survive_restart(spark, sf_small):
    out = scratch_dir(spark, "stream-restart")
    first = jobs.stream_offer_daily_counts(spark, sf_small, out)
    first_rows = sorted(map(tuple, first.collect()))
    second = jobs.stream_offer_daily_counts(spark, sf_small, out)
    assert sorted(map(tuple, second.collect())) == first_rows


def test_stream_user_state(spark, odd):
    got = {r.user_id: r for r in jobs.stream_user_activity_state(spark, odd).collect()}
    profile = {r.user_id: r for r in analytics.user_engagement_profile(spark, odd).collect()}
    assert set(got) == set(profile)
    for u, r in got.items():
        p = profile[u]
        assert (r.views, r.clicks, r.pays, r.amount, r.last_day) == (p.views, p.clicks, p.pays, p.amount, p.last_day)


def test_stream_validation_equals_batch(spark, odd):
    assert same_rows(jobs.stream_landing_validation(spark, odd), landing.landing_validation(spark, odd))


def test_late_row_monitor_counts(spark, sf_small):
    report = jobs.stream_late_row_monitor(spark, sf_small).collect()
    assert sum(r.rows for r in report) == spark.read.parquet(f"{sf_small}/prints.parquet").count()
    assert all(0 <= r.late_rows <= r.rows for r in report)


def test_late_tap_revises_flag_and_features(spark):
    """Rows made up for the test: a print, then a tap for it arriving later."""
    from decimal import Decimal

    from offerlake.sources.feeds import PAY_DDL, PRINT_DDL

    base = scratch_dir(spark, "stream-late-tap")
    spark.createDataFrame([("2020-11-30", (0, "a"), 1), ("2020-12-01", (1, "a"), 1)], PRINT_DDL).coalesce(1).write.parquet(f"{base}/prints")
    spark.createDataFrame([("2020-11-29", (0, "b"), 1)], PRINT_DDL).coalesce(1).write.parquet(f"{base}/taps")
    spark.createDataFrame([("2020-11-28", Decimal("2.50"), 1, "a")], PAY_DDL).coalesce(1).write.parquet(f"{base}/pays")
    out_clicked = scratch_dir(spark, "late-tap-clicked")
    out_features = scratch_dir(spark, "late-tap-features")
    jobs.stream_print_clicked(spark, base, out_clicked)
    jobs.stream_print_features(spark, base, out_features)
    spark.createDataFrame([("2020-11-30", (0, "a"), 1)], PRINT_DDL).coalesce(1).write.mode("append").parquet(f"{base}/taps")
    clicked = {r.day.isoformat(): r.clicked for r in jobs.stream_print_clicked(spark, base, out_clicked).collect()}
    assert clicked == {"2020-11-30": 1, "2020-12-01": 0}
    revised = spark.read.parquet(f"{out_clicked}/revisions").where("epoch = 1").collect()
    assert [(r.day.isoformat(), r.clicked) for r in revised] == [("2020-11-30", 1)]
    feats = {r.day.isoformat(): r for r in jobs.stream_print_features(spark, base, out_features).collect()}
    assert feats["2020-11-30"].clicked == 1 and feats["2020-12-01"].clicks_3w == 1
    assert feats["2020-12-01"].pays_3w == 1 and feats["2020-12-01"].amount_3w == Decimal("2.50")
    late = spark.read.parquet(f"{out_features}/revisions").where("epoch = 1").collect()
    assert {r.day.isoformat() for r in late} == {"2020-11-30", "2020-12-01"}


def test_stream_validation_restart_between_files(spark, odd):
    """Lines arrive as two files, split inside files so some CSV lines come
    before their header's file is complete; the restarted query ends with
    exactly the batch quarantine."""
    from pyspark.sql import functions as F

    lines = spark.read.parquet(f"{odd}/landing_lines.parquet")
    base = scratch_dir(spark, "stream-validation-restart")
    early = (F.col("line_no") % 2 == 0) | (F.col("line_no") == 1)
    lines.where(early).coalesce(1).write.parquet(f"{base}/landing_lines")
    out = scratch_dir(spark, "stream-validation-restart-out")
    jobs.stream_landing_validation(spark, base, out)
    lines.where(~early).coalesce(1).write.mode("append").parquet(f"{base}/landing_lines")
    final = jobs.stream_landing_validation(spark, base, out)
    assert same_rows(final, landing.landing_validation(spark, odd))


def _in_three_files(spark, df, base, name, runs):
    """Deal rows into three files at random; run after each."""
    from pyspark.sql import functions as F

    parts = df.withColumn("part", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(3))).persist()
    for i in range(3):
        parts.where(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(f"{base}/{name}")
        result = runs()
    return result


def test_stream_print_clicked_keeps_undated_prints(spark):
    base, out = scratch_dir(spark, "clicked-null"), scratch_dir(spark, "clicked-null-out")
    shape = "day string, event_data struct<position: bigint, value_prop: string>, user_id bigint"
    prints = [(None, (0, "x"), 1), ("2020-11-30", (0, "x"), 1)]
    spark.createDataFrame(prints[1:], shape).write.parquet(f"{base}/taps")
    for rows in (prints, [(None, (1, "y"), 2), ("2020-11-30", (0, "z"), 2)]):
        spark.createDataFrame(rows, shape).coalesce(1).write.mode("append").parquet(f"{base}/prints")
        if rows is prints:
            spark.createDataFrame([], "pay_date string, total decimal(18,2), user_id bigint, value_prop string").write.parquet(f"{base}/pays")
        result = jobs.stream_print_clicked(spark, base, out)
    assert result.count() == 4 and result.where("clicked = 1").count() == 1


def test_a_print_after_its_tap_emits_its_flag(spark):
    """Rows made up for the test."""
    from offerlake.sources.feeds import PRINT_DDL

    base, out = scratch_dir(spark, "late-print"), scratch_dir(spark, "late-print-out")
    first, late = ("2020-11-29", (1, "b"), 2), ("2020-11-30", (0, "a"), 1)
    spark.createDataFrame([first], PRINT_DDL).coalesce(1).write.parquet(f"{base}/prints")
    spark.createDataFrame([late], PRINT_DDL).coalesce(1).write.parquet(f"{base}/taps")
    assert [r.clicked for r in jobs.stream_print_clicked(spark, base, out).collect()] == [0]
    spark.createDataFrame([late], PRINT_DDL).coalesce(1).write.mode("append").parquet(f"{base}/prints")
    jobs.stream_print_clicked(spark, base, out)
    emitted = spark.read.parquet(f"{out}/revisions").where("epoch = 1").collect()
    assert [(r.user_id, r.clicked, r.copies) for r in emitted] == [(1, 1, 1)]


def test_deltas_keep_the_latest_row_through_compaction(spark):
    from offerlake.operators.deltas import KeyedDeltas

    table = KeyedDeltas(spark, scratch_dir(spark, "deltas"), "k bigint, v bigint", ["k"], compact_after=3)
    assert table.read().count() == 0
    expected = {}
    for epoch in range(8):
        rows = [(k, 10 * epoch) for k in (None, epoch, epoch // 2)]
        expected.update(rows)
        for _ in range(2):  # a micro-batch may be repeated
            table.add(spark.createDataFrame([*dict(rows).items()], "k bigint, v bigint"), epoch)
        assert dict(map(tuple, table.read().collect())) == expected
    assert table._base() >= 5


def _small_files(spark, name: str, files: int = 4) -> str:
    """The three feeds, each in several files; rows made up for the test."""
    from decimal import Decimal

    from offerlake.sources.feeds import PAY_DDL, PRINT_DDL

    base = scratch_dir(spark, name)
    for i in range(files):
        for feed in ("prints", "taps"):
            spark.createDataFrame([(f"2020-11-{20 + i}", (0, "a"), 1), ("2020-11-20", (i, "a"), 2)], PRINT_DDL).coalesce(1).write.mode("append").parquet(f"{base}/{feed}")
        spark.createDataFrame([(f"2020-11-{20 + i}", Decimal("1.50"), 1, "a")], PAY_DDL).coalesce(1).write.mode("append").parquet(f"{base}/pays")
    return base


def _micro_batches(spark, out: str) -> list[str]:
    from offerlake.sources import storage

    return [n for n in storage.list_names(spark, f"{out}/checkpoint/commits") if n.isdigit()]


def test_features_take_a_backlog_of_small_files_at_once(spark):
    base, out = _small_files(spark, "backlog-features"), scratch_dir(spark, "backlog-features-out")
    got = jobs.stream_print_features(spark, base, out)
    assert same_rows(got, features.build_print_features(features.Feeds.read(spark, base)))
    assert spark.read.parquet(f"{out}/revisions").select("epoch").distinct().count() == 1

def test_flags_take_a_backlog_of_small_files_at_once(spark):
    base, out = _small_files(spark, "backlog-flags"), scratch_dir(spark, "backlog-flags-out")
    assert same_rows(jobs.stream_print_clicked(spark, base, out), analytics.print_clicked(spark, base))
    assert spark.read.parquet(f"{out}/revisions").select("epoch").distinct().count() == 1

def test_running_counts_are_aggregated_once_per_micro_batch(spark):
    from pyspark.sql import functions as F

    from offerlake.operators.upsert import PartitionedUpsert

    base, out = _small_files(spark, "counts-once"), scratch_dir(spark, "counts-once-out")
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(n):
        seen.add(1)
        return n

    per_user = jobs.table_stream(spark, base, "prints").groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).withColumn("n", counted("n"))
    table = PartitionedUpsert(spark, f"{out}/result", "user_id bigint, n bigint", ["user_id"], "user_id", ["n"], mode="replace")
    jobs.run_until_drained(per_user, f"{out}/checkpoint", jobs.upsert_handler(table))
    assert sorted(map(tuple, table.read().select("user_id", "n").collect())) == [(1, 4), (2, 4)]
    assert seen.value == 2

def test_late_rows_of_a_backlog_of_small_files_are_counted_at_once(spark):
    report = jobs.stream_late_row_monitor(spark, _small_files(spark, "backlog-late", 5)).collect()
    assert [(r.epoch, r.newest_day.isoformat(), r.rows, r.late_rows) for r in report] == [(0, "2020-11-24", 10, 6)]

def test_validation_takes_a_backlog_of_small_files_at_once(spark, odd):
    base, out = scratch_dir(spark, "backlog-lines"), scratch_dir(spark, "backlog-lines-out")
    spark.read.parquet(f"{odd}/landing_lines.parquet").repartition(4).write.parquet(f"{base}/landing_lines")
    assert same_rows(jobs.stream_landing_validation(spark, base, out), landing.landing_validation(spark, odd))
    assert _micro_batches(spark, out) == ["0"]

def test_user_state_takes_a_backlog_of_small_files_at_once(spark):
    base, out = _small_files(spark, "backlog-users"), scratch_dir(spark, "backlog-users-out")
    assert sorted((r.user_id, r.views, r.clicks, r.pays) for r in jobs.stream_user_activity_state(spark, base, out).collect()) == [(1, 4, 4, 4), (2, 4, 4, 0)]
    assert spark.read.parquet(f"{out}/result").select("epoch").distinct().count() == 1

def test_each_landing_line_is_checked_once(spark, odd, monkeypatch):
    from pyspark.sql import functions as F

    seen, failures = spark.sparkContext.accumulator(0), jobs.landing.validation_failures

    def counted(n):
        seen.add(1)
        return n

    found = landing.landing_validation(spark, odd).count()
    monkeypatch.setattr(jobs.landing, "validation_failures", lambda lines: failures(lines).withColumn("line_no", F.udf(counted, "long").asNondeterministic()("line_no")))
    assert jobs.stream_landing_validation(spark, odd).count() == found == seen.value

def test_late_row_monitor_reads_each_print_once(spark, monkeypatch):
    from pyspark.sql import functions as F

    seen, stream = spark.sparkContext.accumulator(0), jobs.table_stream

    def counted(day):
        seen.add(1)
        return day

    monkeypatch.setattr(jobs, "table_stream", lambda *args: stream(*args).withColumn("day", F.udf(counted, "string").asNondeterministic()("day")))
    report = jobs.stream_late_row_monitor(spark, _small_files(spark, "late-once", 5)).collect()
    assert [(r.rows, r.late_rows) for r in report] == [(10, 6)] and seen.value == 10
