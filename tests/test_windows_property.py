"""Sliding counts on random made-up views equal a brute-force count."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings, strategies as st

from viewtide.operators import windows

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 6, 1, tzinfo=UTC)

views_strategy = st.lists(
    st.tuples(st.integers(0, 3 * 3600 * 1000), st.sampled_from(["P1", "P2", None]), st.sampled_from(["v1", "v2", "v3", None])),
    min_size=1,
    max_size=25,
)


def _brute(rows):
    by_key, totals, visitors = Counter(), Counter(), {}
    for ms, product, visitor in rows:
        pane = (int(BASE.timestamp()) * 1000 + ms) // 10_000 * 10
        for t in range(pane + 10, pane + 3601, 10):
            by_key[(t, product)] += 1
            totals[t] += 1
            if visitor is not None:
                visitors.setdefault(t, set()).add(visitor)
    return by_key, totals, {t: len(v) for t, v in visitors.items()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=views_strategy)
def test_sweep_matches_brute_force(spark, rows):
    df = spark.createDataFrame(
        [(BASE + dt.timedelta(milliseconds=ms), p, v) for ms, p, v in rows],
        "arrival_ts timestamp, products string, visitorId string",
    )
    by_key, totals, visitors = _brute(rows)
    got = Counter({(int(r.window_end.timestamp()), r.products): r.cnt
                   for r in windows.sliding_view_counts(df, ["products"]).collect()})
    assert got == by_key
    assert {int(r.window_end.timestamp()): r.total_views for r in windows.window_totals(df).collect()} == dict(totals)
    got_v = {int(r.window_end.timestamp()): r.members for r in windows.distinct_per_tick(df, "visitorId").collect()}
    assert got_v == visitors
