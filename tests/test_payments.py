"""The payment history: late, repeated and interrupted runs end in the same table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from offerlake.plans import payments
from offerlake.session import scratch_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_pieces_in_any_order_give_one_history(spark, odd):
    changes = spark.read.parquet(f"{odd}/pay_changes.parquet")
    history = payments.PaymentHistory(spark, scratch_dir(spark, "history-pieces"))
    part = F.pmod(F.xxhash64("change_id"), F.lit(3))
    for i in (2, 0, 2, 1, 0):
        history.apply(changes.where(part == i))
    assert rows(history.versions()) == rows(payments.payments_change_capture(spark, odd))
    current = rows(history.current())
    assert current == rows(history.versions().where("is_current").select("payment_id", *payments.PAYMENT_COLUMNS))
    assert len({r[0] for r in current}) == len(current)


def test_stopped_run_is_finished_by_the_next(spark, sf_small):
    changes = spark.read.parquet(f"{sf_small}/pay_changes.parquet")
    root = scratch_dir(spark, "history-stop")
    first = payments.PaymentHistory(spark, root)
    placed = changes.withColumn("payments", F.expr(f"payment_id DIV {payments.PARTITION_PAYMENTS}"))
    first.table.stage(placed.where("change_id % 2 = 0"), [])  # stops before publishing
    again = payments.PaymentHistory(spark, root)
    again.apply(changes)
    assert rows(again.versions()) == rows(payments.payments_change_capture(spark, sf_small))


def test_rerun_writes_nothing(spark, sf_small):
    out = scratch_dir(spark, "history-rerun")
    files = payments.payments_change_capture(spark, sf_small, out).inputFiles()
    assert sorted(payments.payments_change_capture(spark, sf_small, out).inputFiles()) == sorted(files)


def test_payment_deleted_and_inserted_again(spark):
    def at(hour):
        return dt.datetime(2020, 11, 1, hour)

    schema = "change_id long, op string, payment_id long, changed_at timestamp_ntz, pay_date string, total decimal(18,2), user_id long, value_prop string"
    log = [(1, "insert", 7, at(1), "2020-11-01", Decimal("5.00"), 1, "a"), (2, "delete", 7, at(2), None, None, None, None), (4, "delete", 8, at(2), None, None, None, None)]
    history = payments.PaymentHistory(spark, scratch_dir(spark, "history-delete"))
    history.apply(spark.createDataFrame(log, schema))
    assert history.current().count() == 0
    assert [(r.valid_from, r.valid_to, r.is_current) for r in history.versions().collect()] == [(at(1), at(2), False)]
    history.apply(spark.createDataFrame([(3, "update", 7, at(3), None, None, 2, None)], schema))
    assert [tuple(r) for r in history.current().collect()] == [(7, None, None, 2, None)]
