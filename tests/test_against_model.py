"""Spark results compared with the plain-Python model of each job."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

import brute as B
from conftest import data_dir
from viewtide.plans import history, ingest, reports, stats, ticks

ODD = data_dir("odd")


@pytest.fixture(scope="module")
def model():
    ev = B.events(ODD)
    return {"events": ev, "views": [e for e in ev if e["coreProductView"] == "1"]}


def test_event_table(spark, model):
    cols = ["topic", "partition", "offset", "event_index", "userId", "visitorId", "referer", "products", "genre"]
    got = B.bag(ingest.tracking_event_ingest(spark, ODD).select(*cols).collect())
    assert got == B.bag([[e[c] for c in cols] for e in model["events"]])


def test_locations(spark):
    assert B.bag(stats.read_locations(spark, ODD).collect()) == B.bag(B.locations(ODD))
    assert B.bag(stats.location_line_rejects(spark, ODD).collect()) == B.bag(B.location_rejects(ODD))
    assert B.bag(stats.duplicate_product_locations(spark, ODD).collect()) == B.bag(B.duplicate_locations(ODD))


def test_counts_join_and_laws(spark, model):
    pc = B.product_counts(model["views"])
    assert B.bag(stats.product_view_counts(spark, ODD).collect()) == B.bag([(*k, c) for k, c in pc.items()])
    joined = B.bag(B.joined(pc, B.locations(ODD)))
    assert B.bag(stats.join_locations(spark, ODD).collect()) == joined
    assert B.bag(stats.stats_sql(spark, ODD).collect()) == joined
    loc, unloc = B.bag(stats.located_stats(spark, ODD).collect()), B.bag(stats.unlocated_stats(spark, ODD).collect())
    assert loc + unloc == joined
    assert all(r[4] not in (None, "") for r in loc) and all(r[4] in (None, "") for r in unloc)
    gc = Counter()
    for (g, gn, p), c in pc.items():
        gc[(g, gn)] += c
    assert B.bag(stats.genre_view_counts(spark, ODD).collect()) == B.bag([(*k, c) for k, c in gc.items()])


def test_messages(spark):
    import json

    msgs = Counter(json.dumps(json.loads(r.value), sort_keys=True) for r in stats.stats_messages(spark, ODD).collect())
    exp = Counter()
    for g, gn, p, c, l in stats.located_stats(spark, ODD).collect():
        m = {k: v for k, v in {"genreId": g, "genre": gn, "products": p, "count": str(c), "location": l}.items() if v is not None}
        exp[json.dumps(m, sort_keys=True)] += 1
    assert msgs == exp


def test_monitoring(spark):
    assert B.bag(ingest.partition_offset_ranges(spark, ODD).collect()) == B.bag(B.offset_ranges(ODD))
    assert B.bag(ingest.late_record_report(spark, ODD).collect()) == B.bag(B.late_records(ODD))
    assert B.bag(ingest.repeated_payloads(spark, ODD).collect()) == B.bag(B.repeated_payloads(ODD))
    dd = ingest.dedup_redelivered_records(spark, ODD)
    assert dd.agg({"copies": "sum"}).first()[0] == len(B.rows(ODD, "tracking_records"))


def test_sliding_counts_and_totals(spark, model):
    vs = model["views"]
    totals = B.window_totals(vs)
    got = {int(r.window_end.timestamp()): r.total_views for r in ticks.window_totals(spark, ODD).collect()}
    assert got == totals
    sliding = ticks.sliding_view_counts(spark, ODD)
    assert sliding.agg({"cnt": "sum"}).first()[0] == 360 * len(vs)
    # One tick in full, by brute force.
    t = dt.datetime(2026, 6, 1, 20, 0, tzinfo=dt.timezone.utc)
    window = [v for v in vs if t - dt.timedelta(hours=1) <= v["arrival_ts"] < t]
    exp = B.bag([(*k, c) for k, c in B.product_counts(window).items()])
    at_t = sliding.where(sliding.window_end == t).select("genreId", "genre", "products", "cnt").collect()
    assert B.bag(at_t) == exp
    assert B.bag(ticks.trailing_snapshot(spark, ODD).drop("window_end").collect()) == exp


def test_report_batches(spark, model):
    rep = {int(r.window_end.timestamp()): r for r in ticks.report_batches(spark, ODD).collect()}
    totals = B.window_totals(model["views"])
    assert min(rep) == min(totals) and max(rep) == max(totals)
    assert len(rep) == (max(rep) - min(rep)) // 10 + 1
    for t, r in rep.items():
        assert r.views == totals.get(t, 0)
        assert r.has_data == (r.views > 0)
    joined = ticks.trailing_hour_product_locations(spark, ODD).count() + ticks.unlocated_products_per_tick(spark, ODD).count()
    assert sum(r.sent + r.skipped for r in rep.values()) == joined


def test_distinct_visitors_per_tick(spark, model):
    per_tick = defaultdict(set)
    for v in model["views"]:
        if v["visitorId"] is None:
            continue
        pane = int(v["arrival_ts"].timestamp() // 10) * 10
        for t in range(pane + 10, pane + 3601, 10):
            per_tick[t].add(v["visitorId"])
    got = {int(r.window_end.timestamp()): r.visitors_est for r in ticks.approx_distinct_visitors_trailing_hour(spark, ODD).collect()}
    assert got == {t: len(s) for t, s in per_tick.items()}


def test_hourly_and_trending(spark, model):
    hv = B.hourly_views(model["views"])
    got = {(int(r.hour_start.timestamp()), r.products): (r.views, r.visitors) for r in reports.hourly_product_views(spark, ODD).collect()}
    assert got == hv
    cur = defaultdict(dict)
    for (h, p), (n, _) in hv.items():
        if p is not None:
            cur[h][p] = n
    for r in reports.trending_products_hourly(spark, ODD).collect():
        h = int(r.hour_start.timestamp())
        assert r.cur == cur[h].get(r.products, 0) and r.prev == cur.get(h - 3600, {}).get(r.products, 0)
    ranks = Counter(int(r.hour_start.timestamp()) for r in reports.trending_products_hourly(spark, ODD).collect())
    for h in cur:
        cand = set(cur[h]) | set(cur.get(h - 3600, {}))
        assert ranks[h] == min(10, len(cand))


def test_sessions(spark, model):
    assert B.bag(reports.visitor_sessions(spark, ODD).collect()) == B.bag(B.sessions(model["events"]))


def test_pairs_and_clusters(spark, model):
    assert B.bag(reports.co_viewed_product_pairs(spark, ODD).collect()) == B.bag(B.co_viewed(model["views"]))
    assert B.bag(reports.user_visitor_links(spark, ODD).collect()) == B.bag(B.union_find_clusters(model["events"]))


def test_pagerank(spark, model):
    exp = B.pagerank(model["events"])
    got = {r.pageName: r.rank for r in reports.page_transition_pagerank(spark, ODD).collect()}
    assert set(got) == set(exp)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    assert max(abs(got[p] - exp[p]) for p in exp) < 1e-9


def test_sketch_bounds(spark, model):
    hv = B.hourly_views([v for v in model["views"] if v["visitorId"] is not None])
    rows = reports.approx_distinct_visitors_per_product_hourly(spark, ODD).collect()
    assert {(int(r.hour_start.timestamp()), r.products) for r in rows} == set(hv)
    ok = sum(1 for r in rows if abs(r.visitors_est - hv[(int(r.hour_start.timestamp()), r.products)][1])
             <= math.ceil(0.1 * hv[(int(r.hour_start.timestamp()), r.products)][1]))
    assert ok >= 0.99 * len(rows) and all(r.visitors_est > 0 for r in rows)
    per = defaultdict(Counter)
    for v in model["views"]:
        per[v["genreId"]][v["products"]] += 1
    for r in reports.view_count_percentiles(spark, ODD).collect():
        cs = sorted(per[r.genreId].values())
        n = len(cs)
        assert r.products == n
        for q, val in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, c in enumerate(cs) if c == val]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sample_is_seeded(spark):
    a = sorted(reports.sampled_genre_view_estimate(spark, ODD, seed=3).collect(), key=str)
    b = sorted(reports.sampled_genre_view_estimate(spark, ODD, seed=3).collect(), key=str)
    assert a == b
    for r in a:
        assert r.views_est == pytest.approx(r.sampled / 0.01)


def test_archive_compaction_and_merge(spark):
    import json

    lines = B.rows(ODD, "event_archive")
    ident = [c for c in ["category", "coreProductView", "genre", "genreId", "genreIdDetail", "host", "ipaddress", "pageName",
                         "products", "referer", "siteSections", "subCategory", "userAgent", "userId", "visitorId"]]
    by = defaultdict(list)
    for r in lines:
        try:
            d = json.loads(r["line"])
        except ValueError:
            continue
        if not isinstance(d, dict):
            continue
        by[tuple(d.get(c) for c in ident)].append((d.get("serverTimestamp"), r["dt"]))
    exp = []
    for k, w in by.items():
        ts = [t for t, _ in w if t is not None]
        first = min((t, d) for t, d in w if t is not None)
        exp.append((*k, len(set(ts)), min(ts), max(ts), first[1]))
    got = [(*r[:15], r.copies, int(r.first_write.timestamp() * 1000), int(r.last_write.timestamp() * 1000), r.first_dt)
           for r in history.archive_distinct_views(spark, ODD).collect()]
    assert Counter(got) == Counter(exp)
    merged = [(*r[:15], r.copies, int(r.first_write.timestamp() * 1000), int(r.last_write.timestamp() * 1000), r.first_dt)
              for r in history.archive_history_merge(spark, ODD).collect()]
    assert Counter(merged) == Counter(exp)


def test_backfill(spark):
    env = B.rows(ODD, "tracking_envelopes")
    seen = set()
    distinct = []
    for e in env:
        key = repr((e["record_key"], e["arrival_ts"], e["source_file"], e["account"],
                    [(x["name"], sorted((x["properties"] or [])), x["timestamp"]) if x else None for x in (e["events"] or [])]
                    if e["events"] is not None else None,
                    sorted(e["context"]) if e["context"] is not None else None))
        if key not in seen:
            seen.add(key)
            distinct.append(e)
    flat = history.flatten_backfill_envelopes(spark, ODD)
    assert flat.count() == sum(len(e["events"] or []) for e in distinct)
    views = Counter()
    visitors = defaultdict(set)
    for e in distinct:
        ctx = dict(e["context"] or [])
        for x in e["events"] or []:
            props = dict((x or {}).get("properties") or [])
            if props.get("core:productView") == "1":
                k = (e["arrival_ts"].date(), props.get("products"))
                views[k] += 1
                if ctx.get("visitorId") is not None:
                    visitors[k].add(ctx["visitorId"])
    got = {(r.day, r.products): (r.views, r.visitors) for r in history.backfill_daily_product_views(spark, ODD).collect()}
    assert got == {k: (n, len(visitors[k])) for k, n in views.items()}
