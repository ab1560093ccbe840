"""Plan shape: the hot paths stay in the JVM, filters reach the scan, and
windows are partitioned."""

from __future__ import annotations

from offerlake.plans import features
from offerlake.plans.periods import periods_for
from offerlake.sources.feeds import Feeds


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_print_features_plan(spark, sf_small):
    feeds = Feeds.read(spark, sf_small)
    p = periods_for(feeds.prints)
    plan = plan_text(features.build_print_features(feeds, p.last_start, p.last_end))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(day), GreaterThanOrEqual(day,2020-11-09)" in plan
    assert "Window [" in plan and "[user_id" in plan


def aggregated_where_read(df) -> bool:
    """Whether rows are aggregated before their first shuffle, by tasks that then
    hold nearly all rows of a split when few of them are equal in their keys."""
    return "HashAggregate" in plan_text(df).rsplit("Exchange", 1)[1]


def test_daily_activity_is_shuffled_before_it_is_aggregated(spark, sf_small):
    assert not aggregated_where_read(features.daily_activity_table(spark, sf_small))


def test_trailing_activity_is_shuffled_once(spark, sf_small):
    assert plan_text(features.trailing_activity_table(spark, sf_small)).count("Exchange") == 1


def test_features_of_all_prints_are_shuffled_once(spark, sf_small):
    assert plan_text(features.build_print_features(Feeds.read(spark, sf_small))).count("Exchange") == 1


def test_attribution_is_shuffled_before_it_is_aggregated(spark, sf_small):
    from offerlake.plans import payments

    assert not aggregated_where_read(payments.payment_attribution(spark, sf_small))


def test_duplicate_prints_are_shuffled_before_they_are_counted(spark, sf_small):
    from offerlake.plans import analytics

    assert not aggregated_where_read(analytics.duplicate_prints_audit(spark, sf_small))


def test_profiles_are_shuffled_before_offers_are_counted(spark, sf_small):
    from offerlake.plans import analytics

    assert not aggregated_where_read(analytics.user_engagement_profile(spark, sf_small))


def test_click_to_pay_lag_is_shuffled_before_it_is_aggregated(spark, sf_small):
    from offerlake.plans import analytics

    assert not aggregated_where_read(analytics.click_to_pay_lag(spark, sf_small))


def test_last_week_features_are_shuffled_before_they_are_aggregated(spark, sf_small):
    feeds = Feeds.read(spark, sf_small)
    p = periods_for(feeds.prints)
    assert not aggregated_where_read(features.build_print_features(feeds, p.last_start, p.last_end))


def test_streamed_events_are_shuffled_before_they_are_aggregated(spark):
    from pyspark.sql import functions as F

    from offerlake.streaming import jobs

    events = spark.createDataFrame([], f"{jobs.SLOT_DDL}, views bigint")
    assert not aggregated_where_read(jobs.slot_sums(events, F.sum("views").alias("views")))


def test_revised_rows_are_shuffled_before_they_are_merged(spark):
    from offerlake.operators.deltas import KeyedDeltas
    from offerlake.session import scratch_dir

    table = KeyedDeltas(spark, scratch_dir(spark, "revised-rows"), "id bigint, n bigint", ["id"])
    table.add(spark.createDataFrame([(1, 2)], "id bigint, n bigint"), 0)
    assert not aggregated_where_read(table.read())
