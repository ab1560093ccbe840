"""Exported text formats: map cells as compact JSON, and landing shapes."""

from __future__ import annotations

import json
from collections import defaultdict
from decimal import Decimal

import duckdb

from conftest import tables
from offerlake.plans import landing


def test_schema_drift_matches_plain_python(spark, odd):
    path = f"{tables('odd')}/landing_lines.parquet"
    lines = duckdb.sql(f"SELECT batch_id, source_file, line_no, line FROM '{path}'").fetchall()
    seen = defaultdict(lambda: [0, None])
    for b, f, n, line in lines:
        if f == "pays.csv" and n == 1:
            sig = line
        elif f in ("prints.json", "taps.json"):
            try:
                obj = json.loads(line)
            except ValueError:
                continue
            if not isinstance(obj, dict):
                continue
            sig = ",".join(sorted(obj))
        else:
            continue
        entry = seen[(f, sig)]
        entry[0] += 1
        entry[1] = b if entry[1] is None else min(entry[1], b)
    want = {(f, s, c, b) for (f, s), (c, b) in seen.items()}
    got = {tuple(r) for r in landing.landing_schema_drift(spark, odd).collect()}
    assert got == want
