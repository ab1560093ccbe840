"""Approximate reports keep their stated error bounds against exact answers."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import tables
from offerlake.operators.sketches import heavy_hitters
from offerlake.plans import approximate
from offerlake.sources.feeds import conform_pays, conform_views


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_heavy_users(spark, sf):
    prints = spark.read.parquet(f"{tables(sf)}/prints.parquet")
    n = prints.count()
    exact = Counter({r.user_id: r["count"] for r in prints.groupBy("user_id").count().collect() if r.user_id is not None})
    got = {r.user_id: r.est_prints for r in approximate.approx_heavy_users(spark, tables(sf)).collect()}
    for u, c in exact.items():
        if c >= 0.01 * n:
            assert u in got
        if c < 0.009 * n:
            assert u not in got
    for u, est in got.items():
        assert abs(est - exact[u]) <= 0.001 * n


def test_heavy_hitters_stay_within_the_slack(spark):
    """Nulls count towards the total but are never reported."""
    rows = [(None if i % 11 == 0 else i % 7 if i % 3 else 1,) for i in range(5000)]
    df = spark.createDataFrame(rows, "k long").repartition(4)
    exact = Counter(r[0] for r in rows)
    got = {r.k: r.est for r in heavy_hitters(df, "k", share=0.1, slack=0.05).collect()}
    assert {k for k, n in exact.items() if k is not None and n >= 0.1 * len(rows)} <= set(got)
    for k, est in got.items():
        assert k is not None and exact[k] >= 0.05 * len(rows) and abs(exact[k] - est) <= 0.05 * len(rows)


def test_distinct_users_error(spark, sf_mid):
    prints = conform_views(spark.read.parquet(f"{sf_mid}/prints.parquet")).where("day IS NOT NULL AND value_prop IS NOT NULL")
    exact = {(r.day, r.value_prop): r.u for r in prints.groupBy("day", "value_prop").agg(F.countDistinct("user_id").alias("u")).collect()}
    got = approximate.approx_distinct_users_per_offer_day(spark, sf_mid).collect()
    within5 = 0
    for r in got:
        true = exact[(r.day, r.value_prop)]
        assert abs(r.users - true) <= max(0.1 * true, 2)
        within5 += abs(r.users - true) <= 0.05 * true
    assert within5 >= 0.95 * len(got)


def test_payment_quantiles_rank_error(spark, sf_mid):
    pays = conform_pays(spark.read.parquet(f"{sf_mid}/pays.parquet")).where("total IS NOT NULL")
    groups = {}
    for r in pays.select("value_prop", "total").collect():
        groups.setdefault(r.value_prop, []).append(r.total)
    for r in approximate.approx_payment_quantiles(spark, sf_mid).collect():
        values = sorted(groups[r.value_prop])
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_sample_bounds_and_repeatability(spark, sf_mid):
    prints = spark.read.parquet(f"{sf_mid}/prints.parquet")
    sizes = Counter(r.value_prop for r in prints.select("event_data.value_prop").collect())
    a = approximate.print_sample_by_offer(spark, sf_mid)
    b = approximate.print_sample_by_offer(spark, sf_mid)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    got = Counter(r.value_prop for r in a.select("event_data.value_prop").collect())
    for offer, n in sizes.items():
        assert abs(got.get(offer, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    assert a.exceptAll(prints).count() == 0
