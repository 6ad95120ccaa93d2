"""More jobs compared with plain-Python definitions on the odd tables."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

import brute as B
from conftest import data_dir
from viewtide.plans import history, ingest, inputs, reports, stats, ticks
from viewtide.schemas import ARCHIVE_IDENTITY

ODD = data_dir("odd")
UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def model():
    ev = B.events(ODD)
    return {"events": ev, "views": [e for e in ev if e["coreProductView"] == "1"], "locs": B.locations(ODD)}


def _day(ts):
    return dt.datetime.fromtimestamp(ts.timestamp(), UTC).date()


def test_top_products_per_genre(spark, model):
    c = Counter((_day(v["arrival_ts"]), v["genreId"], v["products"]) for v in model["views"]
                if v["genreId"] is not None and v["products"] is not None)
    by = defaultdict(list)
    for (d, g, p), n in c.items():
        by[(d, g)].append((p, n))
    exp = []
    for (d, g), ps in by.items():
        ps.sort(key=lambda x: (-x[1], x[0].encode()))
        exp.extend((d, g, i + 1, p, n) for i, (p, n) in enumerate(ps[:10]))
    assert B.bag(reports.top_products_per_genre_daily(spark, ODD).collect()) == B.bag(exp)


def test_daily_located_views(spark, model):
    by_day = defaultdict(list)
    for v in model["views"]:
        by_day[_day(v["arrival_ts"])].append(v)
    exp = []
    for d, vs in by_day.items():
        exp.extend((d, *r) for r in B.joined(B.product_counts(vs), model["locs"]) if r[4] not in (None, ""))
    assert B.bag(reports.daily_located_product_views(spark, ODD).collect()) == B.bag(exp)


def test_genre_location_rollup(spark, model):
    located = [r for r in B.joined(B.product_counts(model["views"]), model["locs"]) if r[4] not in (None, "")]
    exp = Counter()
    for g, _, _, c, l in located:
        exp[("genre_location", g, l)] += c
        exp[("genre", g, None)] += c
        exp[("location", None, l)] += c
        exp[("all", None, None)] += c
    got = {(r.level, r.genreId, r.location): r.views for r in reports.genre_location_rollup(spark, ODD).collect()}
    assert got == dict(exp)


def test_heavy_hitters(spark, model):
    c = Counter((_day(v["arrival_ts"]), v["products"]) for v in model["views"] if v["products"] is not None)
    n = Counter(_day(v["arrival_ts"]) for v in model["views"] if v["products"] is not None)
    got = {(r.day, r.products): r.views_est for r in reports.heavy_hitter_products_daily(spark, ODD).collect()}
    for (d, p), k in c.items():
        if k > 0.01 * n[d]:
            assert (d, p) in got
        if k <= 0.005 * n[d]:
            assert (d, p) not in got
    for (d, p), est in got.items():
        assert c[(d, p)] <= est <= c[(d, p)] + 0.001 * n[d]


def _host(ref):
    if not ref:
        return None
    try:
        u = urlsplit(ref)
    except ValueError:
        return None
    if u.scheme.lower() not in ("http", "https") or not u.hostname:
        return None
    return u.hostname.lower()


def test_referer_hosts(spark, model):
    by = defaultdict(list)
    for v in model["views"]:
        by[_host(v["referer"])].append(v)
    exp = [(h, len(vs), len({v["visitorId"] for v in vs if v["visitorId"]}), len({v["products"] for v in vs if v["products"]}))
           for h, vs in by.items()]
    assert B.bag(reports.referer_host_views(spark, ODD).collect()) == B.bag(exp)


def test_visitor_activity(spark, model):
    by = defaultdict(list)
    for e in model["events"]:
        if e["visitorId"] is not None:
            by[e["visitorId"]].append(e)
    exp = []
    for v, es in by.items():
        minutes = Counter(B.floor_s(e["arrival_ts"], 60) for e in es)
        exp.append((v, len(es), sum(1 for e in es if e["coreProductView"] == "1"),
                    len({(e["topic"], e["partition"], e["offset"]) for e in es}),
                    len({e["userId"] for e in es if e["userId"] is not None}),
                    min(e["arrival_ts"] for e in es), max(e["arrival_ts"] for e in es), max(minutes.values())))
    assert B.bag(reports.visitor_activity_profile(spark, ODD).collect()) == B.bag(exp)


def test_catalog_and_conflicts(spark, model):
    pairs = defaultdict(Counter)
    for v in model["views"]:
        if v["products"] is not None:
            pairs[v["products"]][(v["genreId"], v["genre"])] += 1
    conflicts = [(p, g, gn, n, len(c)) for p, c in pairs.items() if len(c) >= 2 for (g, gn), n in c.items()]
    assert B.bag(ingest.genre_conflicts(spark, ODD).collect()) == B.bag(conflicts)

    def key(item):
        (g, gn), n = item
        return (-n, g is None, (g or "").encode(), gn is None, (gn or "").encode())

    got = {r.products: r for r in ingest.product_catalog_from_events(spark, ODD).collect()}
    assert set(got) == set(pairs)
    for p, c in pairs.items():
        (g, gn), _ = sorted(c.items(), key=key)[0]
        assert (got[p].genreId, got[p].genre, got[p].views) == (g, gn, sum(c.values()))


def test_key_coverage(spark):
    recs = [B.decode(r) for r in B.distinct_records(ODD)]
    good = [d for d in recs if d is not None]
    ctx = Counter(k for d in good if isinstance(d.get("context"), dict) for k in d["context"])
    events = [e for d in good if isinstance(d.get("events"), list) for e in d["events"]]
    props = Counter(k for e in events if isinstance(e, dict) and isinstance(e.get("properties"), dict) for k in e["properties"])
    got = {(r.scope, r.name): (r.holders, r.share) for r in ingest.context_key_coverage(spark, ODD).collect()}
    exp = {("context", k): (n, n / len(good)) for k, n in ctx.items()}
    exp.update({("properties", k): (n, n / len(events)) for k, n in props.items()})
    assert set(got) == set(exp)
    for k, (n, share) in exp.items():
        assert got[k][0] == n and math.isclose(got[k][1], share)


def test_per_tick_laws(spark):
    totals = {r.window_end: r.total_views for r in ticks.window_totals(spark, ODD).collect()}
    share = ticks.genre_share_per_tick(spark, ODD).groupBy("window_end").agg({"share": "sum", "cnt": "sum"}).collect()
    for r in share:
        assert math.isclose(r["sum(share)"], 1.0) and r["sum(cnt)"] == totals[r.window_end]
    loc = {r.window_end: r for r in ticks.located_view_share_per_tick(spark, ODD).collect()}
    assert set(loc) == set(totals)
    assert all(r.located_views <= r.total_views for r in loc.values())
    from pyspark.sql import functions as F

    per_loc = ticks.location_view_totals_per_tick(spark, ODD).groupBy("window_end").agg(F.sum("views"), F.sum("rows"))
    pub = ticks.trailing_hour_product_locations(spark, ODD).groupBy("window_end").agg(F.sum("cnt"), F.count(F.lit(1)))
    assert B.bag(per_loc.collect()) == B.bag(pub.collect())


def test_snapshot_equals_sliding_tick(spark):
    t = dt.datetime(2026, 6, 2, 12, 0, tzinfo=UTC)
    snap = ticks.trailing_hour_snapshot(spark, ODD)
    pub = ticks.trailing_hour_product_locations(spark, ODD)
    assert B.bag(snap.collect()) == B.bag(pub.where(pub.window_end == t).collect())


def test_lag_quantiles(spark):
    lags = defaultdict(list)
    for r in B.distinct_records(ODD):
        d = B.decode(r)
        if d is None or not isinstance(d.get("context"), dict):
            continue
        s = d["context"].get("serverTimestamp")
        if B.is_digits(s):
            lags[B.floor_s(r["timestamp"], 3600)].append(int(r["timestamp"].timestamp() * 1000) - int(s))
    got = {int(r.hour_start.timestamp()): r for r in reports.arrival_lag_quantiles(spark, ODD).collect()}
    assert set(got) == set(lags)
    for h, xs in lags.items():
        xs.sort()
        n = len(xs)
        assert got[h].records == n
        for q, val in ((0.5, got[h].lag_p50), (0.95, got[h].lag_p95), (0.99, got[h].lag_p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == val]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def test_spikes_with_low_threshold(spark, model):
    from viewtide.operators.alerts import view_spikes
    from viewtide.plans import inputs

    slots = Counter((B.floor_s(v["arrival_ts"], 600), v["products"]) for v in model["views"] if v["products"] is not None)
    exp = []
    for (s, p), cur in slots.items():
        base = sum(slots.get((s - 600 * k, p), 0) for k in range(1, 7)) / 6
        if cur >= 3 and cur >= 3 * base:
            exp.append((s, p, cur, base))
    got = [(int(r.slot_start.timestamp()), r.products, r.cur, r.base)
           for r in view_spikes(inputs.views(spark, ODD), min_views=3).collect()]
    assert B.bag(got) == B.bag(exp)


def test_event_time_counts(spark, model):
    import re

    def parse(t):
        if t is None:
            return None
        if re.fullmatch(r"[0-9]+", t):
            return int(t)
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?Z", t):
            return int(dt.datetime.fromisoformat(t.replace("Z", "+00:00")).timestamp() * 1000)
        return None

    c = Counter()
    for v in model["views"]:
        e = parse(v["event_ts_text"])
        a = int(round(v["arrival_ts"].timestamp() * 1000))
        if e is not None and e <= a and a - e <= 4 * 3600 * 1000:
            c[(e // 600000 * 600, v["products"])] += 1
    got = {(int(r.window_start.timestamp()), r.products): r.cnt for r in ticks.event_time_view_counts(spark, ODD).collect()}
    assert got == dict(c)


def test_long_path_is_one_component(spark):
    from viewtide.operators.graphs import connected_components

    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(500, 501), (7, 7), (900, 900)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(301)}, 500: 500, 501: 500}


def test_payloads_stay_out_of_shuffles(spark):
    from viewtide.plans import ingest

    for job in (ingest.project_context, ingest.project_properties, ingest.late_record_report, ingest.context_key_coverage):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        aggregates = [line for line in plan.splitlines() if "Aggregate [" in line]
        assert aggregates and not any(" value#" in line or "[value#" in line for line in aggregates), job.__name__
    assert plan.count("Relation [") == 1


def test_trending_products(spark, model):
    views = Counter((B.floor_s(v["arrival_ts"], 3600), v["products"]) for v in model["views"] if v["products"] is not None)
    exp = []
    for hour in {h for h, _ in views}:
        rise = [(views[hour, p] - views[hour - 3600, p], p) for p in {p for h, p in views if h in (hour, hour - 3600)}]
        rise.sort(key=lambda x: (-x[0], x[1].encode()))
        exp.extend((hour, i + 1, p, views[hour, p], views[hour - 3600, p], d) for i, (d, p) in enumerate(rise[:10]))
    got = [(int(r.hour_start.timestamp()), *r[1:]) for r in reports.trending_products_hourly(spark, ODD).collect()]
    assert B.bag(got) == B.bag(exp)


def test_sampled_estimate_is_near_the_count(spark, model):
    part = 0.3
    true = Counter(v["genreId"] for v in model["views"])
    got = {r.genreId: r.views_est for r in reports.sampled_genre_view_estimate(spark, ODD, part, seed=5).collect()}
    assert set(got) <= set(true)
    true["all"], got["all"] = sum(true.values()), sum(got.values())
    for genre, n in true.items():
        assert abs(got.get(genre, 0) - n) <= 5 * math.sqrt(n * (1 - part) / part) + 1 / part


def test_archived_views_per_day(spark):
    writes, rejects = defaultdict(list), []
    for r in B.rows(ODD, "event_archive"):
        try:
            line = json.loads(r["line"] or "")
        except ValueError:
            line = None
        if isinstance(line, dict):
            writes[tuple(line.get(c) for c in ARCHIVE_IDENTITY)].append((line.get("serverTimestamp"), r["dt"]))
        else:
            rejects.append((r["dt"], r["line"]))
    visitors = defaultdict(list)
    for view, times in writes.items():
        view = dict(zip(ARCHIVE_IDENTITY, view))
        first = min((t for t in times if t[0] is not None), default=(None, None))[1]
        visitors[first, view["products"]].append(view["visitorId"])
    exp = [(day, p, len(v), len(set(v) - {None})) for (day, p), v in visitors.items()]
    assert B.bag(history.archive_daily_product_views(spark, ODD).collect()) == B.bag(exp)
    assert B.bag(history.archive_rejected_lines(spark, ODD).collect()) == B.bag(rejects)


def test_visitor_retention(spark):
    days = defaultdict(set)
    for r in B.rows(ODD, "tracking_envelopes"):
        visitor = dict(r["context"] or {}).get("visitorId")
        if visitor is not None and r["arrival_ts"] is not None:
            days[visitor].add(_day(r["arrival_ts"]))
    size = Counter(min(d) for d in days.values())
    back = Counter((min(d), (day - min(d)).days) for d in days.values() for day in d)
    exp = [(first, offset, n, size[first]) for (first, offset), n in back.items()]
    assert B.bag(history.visitor_retention_daily(spark, ODD).collect()) == B.bag(exp)
