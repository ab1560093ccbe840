"""Mending of quarantined lines and the account of all landing lines."""

from __future__ import annotations

import pytest

import landing_reference as ref
from conftest import tables
from offerlake.plans import landing
from offerlake.session import scratch_dir


def _rows(spark, base):
    return [tuple(r) for r in spark.read.parquet(f"{base}/landing_lines.parquet").select("batch_id", "source_file", "line_no", "line").collect()]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_repairs_match_the_rules(spark, sf):
    base = tables(sf)
    out = scratch_dir(spark, "repairs")
    found = landing.quarantine_repair(spark, base, out).collect()
    rows = _rows(spark, base)
    assert {(r.batch_id, r.source_file, r.line_no, r.reason) for r in found} == {f[:4] for f in ref.validation_failures(rows)}
    assert {(r.batch_id, r.source_file, r.line_no) for r in found if r.repaired} == ref.repairable(rows)
    assert all(r.repaired or r[5:] == (None,) * 5 for r in found)
    assert spark.read.parquet(f"{out}/repaired").count() + spark.read.parquet(f"{out}/quarantine").count() == len(found)


def test_mended_values(spark):
    """Lines made up for the test, one for each fault of form and some that stay bad."""
    lines = [
        ("prints.json", 1, '{"day":"2020/11/02 10:00:00","event_data":"{\'position\': 3, \'value_prop\': \'x\'}","user_id":"-12"}'),
        ("prints.json", 2, '{"day":"2020/11/31","user_id":1}'), ("prints.json", 3, '{"user_id":"1.5"}'), ("prints.json", 4, '["2020/11/02"]'),
        ("pays.csv", 1, "total,pay_date,user_id,value_prop"), ("pays.csv", 2, '"1,234,567.80",2020/11/02,5,"a, ""b"""'), ("pays.csv", 3, '"12,34",2020-11-02,5,a'),
    ]
    base = scratch_dir(spark, "mended-values")
    spark.sql("SELECT TIMESTAMP_NTZ'2020-11-03' AS landed_at").crossJoin(spark.createDataFrame(lines, "source_file string, line_no long, line string")).selectExpr("1L AS batch_id", "*").write.parquet(f"{base}/landing_lines")
    found = {(r.source_file, r.line_no): tuple(map(str, r[4:])) for r in landing.quarantine_repair(spark, base).collect()}
    bad = ("False", *["None"] * 5)
    assert found == {
        ("prints.json", 1): ("True", "2020-11-02", "-12", "x", "3", "None"), ("prints.json", 2): bad, ("prints.json", 3): bad, ("prints.json", 4): bad,
        ("pays.csv", 2): ("True", "2020-11-02", "5", 'a, "b"', "None", "1234567.80"), ("pays.csv", 3): bad}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_every_line_is_accounted_for(spark, sf):
    base = tables(sf)
    out = scratch_dir(spark, "reconciliation")
    found = {tuple(r)[:3]: r.lines for r in landing.landing_reconciliation(spark, base, out).collect()}
    arrivals = {r[0]: r[1] for r in spark.read.parquet(f"{base}/landing_lines.parquet").select("batch_id", "landed_at").distinct().collect()}
    declared = {r[0]: r[1] for r in spark.read.parquet(f"{base}/landing_manifests.parquet").select("batch_id", "line_count").collect()}
    assert found == ref.fates(_rows(spark, base), arrivals, declared)
    loaded = sum(spark.read.parquet(f"{out}/{t}").count() for t in ("prints", "taps", "pays"))
    assert loaded == sum(n for (_, _, fate), n in found.items() if fate in ("loaded", "repaired"))
    assert spark.read.parquet(f"{out}/held").count() == sum(n for (_, _, fate), n in found.items() if fate == "held")
