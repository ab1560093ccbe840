"""Operators that split hot groups give the same rows as without splitting."""

from __future__ import annotations

from decimal import Decimal


def test_lower_median_edge_cases(spark):
    from decimal import Decimal as D

    from offerlake.plans.analytics import lower_median

    groups = {
        "one": [D("5.00")],
        "ties": [D("1.00")] * 5 + [D("2.00")] * 5,
        "odd": [D(str(x)) for x in (9, 1, 5, 3, 7)],
        "nulls": [None, None],
        "big": [D(i % 997) for i in range(30011)],
        None: [D("4.00"), D("6.00"), None],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v decimal(18,2)")
    got = {r.g: r.median for r in lower_median(df, "g", "v", accuracy=100).collect()}
    for g, vs in groups.items():
        present = sorted(v for v in vs if v is not None)
        if not present:
            assert g not in got
            continue
        k = (len(present) + 1) // 2
        assert got[g] == present[k - 1], g
