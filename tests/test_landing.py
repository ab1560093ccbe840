"""Landing drops: validation, scans, bronze loads and merges, checked
against plain-Python statements of the same rules on small tables."""

from __future__ import annotations

import csv
import json
import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest

import landing_reference as ref
from conftest import tables
from offerlake.plans import landing, merge
from offerlake.session import scratch_dir
from offerlake.sources import landing as landing_src

SFS = ["sf0.001", "odd"]


def raw_lines(sf: str) -> list[tuple]:
    path = f"{tables(sf)}/landing_lines.parquet"
    return duckdb.sql(f"SELECT batch_id, source_file, line_no, line, landed_at FROM '{path}'").fetchall()


@pytest.mark.parametrize("sf", SFS)
def test_validation_matches_plain_python(spark, sf):
    want = ref.validation_failures((b, f, n, line) for b, f, n, line, _ in raw_lines(sf))
    got = {tuple(r) for r in landing.landing_validation(spark, tables(sf)).collect()}
    assert got == want


@pytest.mark.parametrize("sf", SFS)
def test_json_scan(spark, sf):
    rows = {(r.batch_id, r.source_file, r.line_no): r for r in landing.feed_jsonl_scan(spark, tables(sf)).collect()}
    expected = 0
    for b, f, n, line, _ in raw_lines(sf):
        if f not in ("prints.json", "taps.json") or not line.strip():
            continue
        expected += 1
        r = rows[(b, f, n)]
        bad = ref.json_reason(line) is not None
        assert r.corrupt == bad
        if not bad:
            obj = json.loads(line)
            ev = obj.get("event_data") or {}
            assert (r.day, r.user_id, r.value_prop, r.position) == (obj.get("day"), obj.get("user_id"), ev.get("value_prop"), ev.get("position"))
    assert len(rows) == expected


@pytest.mark.parametrize("sf", SFS)
def test_csv_scan(spark, sf):
    files = defaultdict(dict)
    for b, f, n, line, _ in raw_lines(sf):
        if f == "pays.csv":
            files[b][n] = line
    rows = {(r.batch_id, r.line_no): r for r in landing.pays_csv_scan(spark, tables(sf)).collect()}
    expected = 0
    for b, lines in files.items():
        header_line = lines.get(1)
        header = next(csv.reader([header_line]))
        for n, line in lines.items():
            if n == 1 or not line.strip() or line == header_line:
                continue
            expected += 1
            fields = next(csv.reader([line]))
            r = rows[(b, n)]
            bad = ref.csv_reason(fields, header) is not None
            assert r.corrupt == bad
            if not bad:
                rec = dict(zip(header, fields))
                assert r.value_prop == (rec["value_prop"] or None)
                assert r.user_id == (int(rec["user_id"]) if rec["user_id"] else None)
                t = rec["total"].strip()
                assert (str(r.total) if r.total is not None else None) == (None if t in ("", "NA") else f"{float(t):.2f}")
    assert len(rows) == expected


def test_discovery_routes_by_case_sensitive_suffix(spark, sf_small):
    rows = landing.landing_discovery(spark, sf_small).collect()
    for r in rows:
        if r.source_file.endswith(".json"):
            assert r.kind == "json" and r.stem == r.source_file[:-5]
        elif r.source_file.endswith(".csv"):
            assert r.kind == "csv" and r.stem == r.source_file[:-4]
        else:
            assert r.kind == "ignored" and r.stem is None and not r.collision
    stems = Counter((r.batch_id, r.stem) for r in rows if r.stem)
    for r in rows:
        if r.stem:
            assert r.collision == (stems[(r.batch_id, r.stem)] > 1)


def brute_redelivered(sf: str) -> set[tuple]:
    content, landed = defaultdict(set), {}
    for b, f, n, line, at in raw_lines(sf):
        content[b].add((f, n, line))
        landed[b] = at
    order = sorted(content, key=lambda b: (landed[b], b))
    out = set()
    for i, b in enumerate(order):
        for a in order[:i]:
            if content[a] == content[b]:
                out.add((b, a, len({f for f, _, _ in content[b]}), len(content[b])))
                break
    return out


@pytest.mark.parametrize("sf", SFS)
def test_redelivered_drops(spark, sf):
    got = {tuple(r) for r in landing.redelivered_batch_audit(spark, tables(sf)).collect()}
    assert got == brute_redelivered(sf)


def test_merge_equals_one_shot_aggregate(spark, sf_small):
    lines = landing.read_lines(spark, sf_small)
    root = scratch_dir(spark, "merge-test")
    merged = merge.merge_drops(spark, lines, root)
    again = merge.merge_drops(spark, lines, root)
    files = landing_src.discover(lines)
    skip = landing_src.drops(files).where("collision").select("batch_id").unionByName(landing_src.redelivered(lines).select("batch_id"))
    once = merge.drop_delta(lines.join(skip, "batch_id", "left_anti"))
    cols = merge.KEYS + merge.MEASURES
    for got in (merged, again):
        assert got.select(*cols).exceptAll(once.select(*cols)).count() == 0
        assert once.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_merge_finishes_a_staged_step_once(spark, sf_small):
    """A stop after staging but before publishing is completed on restart,
    and the staged drops are not merged a second time."""
    lines = landing.read_lines(spark, sf_small)
    root = scratch_dir(spark, "merge-crash")
    table = merge.PartitionedUpsert(spark, root, merge.ACTIVITY, merge.KEYS, "day", merge.MEASURES, mode="add")
    eligible = landing_src.drops(landing_src.discover(lines)).where("NOT collision")
    eligible = eligible.join(landing_src.redelivered(lines).select("batch_id"), "batch_id", "left_anti")
    first = [r.batch_id for r in eligible.orderBy("landed_at", "batch_id").limit(1).collect()]
    table.stage(merge.drop_delta(lines.where(lines.batch_id.isin(first))), first)
    resumed = merge.merge_drops(spark, lines, root)
    clean = merge.merge_drops(spark, lines, scratch_dir(spark, "merge-clean"))
    assert resumed.exceptAll(clean).count() == 0 and clean.exceptAll(resumed).count() == 0


def test_conformed_prints_skip_redelivered_and_bad(spark, odd):
    rows = landing.landing_prints_dedup(spark, odd).collect()
    skipped = {r[0] for r in brute_redelivered("odd")}
    assert not skipped & {r.batch_id for r in rows}
    assert len({(r.batch_id, r.line_no) for r in rows}) == len(rows)


def _line(batch, name, n, text, day=1):
    return (batch, dt.datetime(2020, 11, day, 12), name, n, text)


def _lines(spark, *rows):
    return spark.createDataFrame(rows, "batch_id long, landed_at timestamp_ntz, source_file string, line_no long, line string")


def test_text_after_the_object_is_not_json(spark):
    # Deliberately corrupted lines, made up for the test.
    bad = ['{"user_id":1} trailing', '{"user_id":1}{"user_id":2}', '{"user_id":1},{"user_id":2}', '{"user_id":1},"end"', '{"user_id":1}]', "[1]", "{"]
    good = ['{"user_id":1}', ' {"user_id":1} \r', "{}"]
    rows = [_line(1, "prints.json", i, text) for i, text in enumerate([*bad, *good])]
    found = landing_src.validation_failures(_lines(spark, *rows)).collect()
    assert sorted((r.line_no, r.reason) for r in found) == [(i, "not_json") for i in range(len(bad))]
