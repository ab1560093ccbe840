"""Invariants of the main jobs, and a property test of the flagship against
a plain-Python statement of its definition on generated rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from offerlake.plans import features
from offerlake.plans.periods import periods_for
from offerlake.sources.feeds import PAY_DDL, PRINT_DDL, Feeds


def test_input_partitioning_changes_nothing(spark, sf_small):
    feeds = Feeds.read(spark, sf_small)
    shuffled = Feeds(feeds.prints.repartition(5), feeds.taps.repartition(3), feeds.pays.repartition(7))
    p = periods_for(feeds.prints)
    a = features.build_print_features(feeds, p.last_start, p.last_end)
    b = features.build_print_features(shuffled, p.last_start, p.last_end)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


# Generated rows: made up, over a few users, offers and days around one anchor.
DAYS = [dt.date(2020, 11, 30) - dt.timedelta(days=k) for k in range(0, 26)] + [dt.date(2020, 12, 1), dt.date(2020, 12, 2)]
day_text = st.one_of(st.none(), st.sampled_from(DAYS).map(lambda d: d.isoformat()),
                     st.sampled_from(DAYS).map(lambda d: d.isoformat() + " 12:34:56"))
user = st.one_of(st.none(), st.integers(1, 3))
offer = st.one_of(st.none(), st.sampled_from(["a", "b", "A "]))
view_row = st.tuples(day_text, st.one_of(st.none(), st.tuples(st.one_of(st.none(), st.integers(0, 2)), offer)), user)
pay_row = st.tuples(day_text, st.one_of(st.none(), st.integers(0, 500).map(lambda c: Decimal(c) / 100)), user, offer)


def brute_features(prints, taps, pays):
    def parse(t):
        return None if t is None else dt.date.fromisoformat(t[:10])

    def offer_of(ev):
        return None if ev is None else ev[1]

    days = [parse(d) for d, _, _ in prints if parse(d) is not None]
    anchor = max(days) - dt.timedelta(days=max(days).weekday())
    out = Counter()
    for d_text, ev, u in prints:
        d, o = parse(d_text), offer_of(ev)
        if d is None or not (anchor <= d <= anchor + dt.timedelta(days=6)):
            continue
        pos = None if ev is None else ev[0]
        if u is None or o is None:
            out[(u, d, o, pos, 0, 0, 0, 0, Decimal("0"))] += 1
            continue
        lo, hi = d - dt.timedelta(days=21), d - dt.timedelta(days=1)
        clicked = int(any(tu == u and offer_of(te) == o and parse(td) == d for td, te, tu in taps))
        views = sum(1 for pd_, pe, pu in prints if pu == u and offer_of(pe) == o and parse(pd_) and lo <= parse(pd_) <= hi)
        clicks = sum(1 for td, te, tu in taps if tu == u and offer_of(te) == o and parse(td) and lo <= parse(td) <= hi)
        hist = [t for yd, t, yu, yo in pays if yu == u and yo == o and parse(yd) and lo <= parse(yd) <= hi]
        amount = sum((t for t in hist if t is not None), Decimal("0"))
        out[(u, d, o, pos, clicked, views, clicks, len(hist), amount)] += 1
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(prints=st.lists(view_row, min_size=1, max_size=25).filter(lambda rows: any(r[0] for r in rows)),
       taps=st.lists(view_row, max_size=15), pays=st.lists(pay_row, max_size=15))
def test_features_match_plain_python(spark, prints, taps, pays):
    feeds = Feeds(spark.createDataFrame(prints, PRINT_DDL), spark.createDataFrame(taps, PRINT_DDL), spark.createDataFrame(pays, PAY_DDL))
    p = periods_for(feeds.prints)
    got = Counter(
        (r.user_id, r.day, r.value_prop, r.position, r.clicked, r.views_3w, r.clicks_3w, r.pays_3w, r.amount_3w)
        for r in features.build_print_features(feeds, p.last_start, p.last_end).collect()
    )
    assert got == brute_features(prints, taps, pays)
