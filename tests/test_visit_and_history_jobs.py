"""Jobs on visits, location loads, late ticks, erasure and the joint history, against plain-Python definitions."""

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

import brute as B
from conftest import data_dir
from viewtide.functions.times import parse_epoch_ms_or_iso
from viewtide.plans import history, reports, stats, streams, ticks
from viewtide.sources.records import kafka_options
from viewtide.sources.tables import read_table

ODD = data_dir("odd")
UTC = dt.timezone.utc
KEYS = ("genreId", "genre", "products")


def utc(ts):
    """Timestamps without a zone in the tables are UTC."""
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts


def seconds(ts):
    return utc(ts).timestamp()


@pytest.fixture(scope="module")
def views():
    return B.views(ODD)


def visit(e):
    return e["topic"], e["partition"], e["offset"]


def test_daily_genre_counts_by_account(spark, views):
    accounts = {(r["topic"], r["partition"], r["offset"]): (B.decode(r) or {}).get("account") for r in B.distinct_records(ODD)}
    expected = Counter((utc(v["arrival_ts"]).astimezone(UTC).date(), accounts[visit(v)], v["genreId"], v["genre"]) for v in views)
    got = reports.genre_view_counts_daily_by_account(spark, ODD).collect()
    assert {tuple(r)[:4]: r.cnt for r in got} == expected and len(got) == len(expected)


def event_names():
    names = {}
    for r in B.distinct_records(ODD):
        events = (B.decode(r) or {}).get("events")
        for i, e in enumerate(events if isinstance(events, list) else []):
            names[(r["topic"], r["partition"], r["offset"]), i] = e.get("name") if isinstance(e, dict) else None
    return names


def test_cart_conversion(spark):
    names, visits = event_names(), defaultdict(lambda: ([], []))
    for e in B.events(ODD):
        if e["products"] is not None:
            viewed, carted = visits[visit(e), e["products"]]
            if e["coreProductView"] == "1":
                viewed.append(e["event_index"])
            if names[visit(e), e["event_index"]] == "addToCart":
                carted.append(e["event_index"])
    viewed_in, carted_in = Counter(), Counter()
    for (_, product), (viewed, carted) in visits.items():
        viewed_in[product] += bool(viewed)
        carted_in[product] += any(c > v for c in carted for v in viewed)
    expected = [(p, n, carted_in[p], carted_in[p] / n) for p, n in viewed_in.items() if n]
    assert sum(carted_in.values()) > 0
    assert B.bag(reports.product_cart_conversion(spark, ODD).collect()) == B.bag(expected)


def event_ms(text):
    if B.is_digits(text):
        return int(text)
    if not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z", text):
        return None
    whole, _, fraction = text[:-1].partition(".")
    return int(dt.datetime.fromisoformat(whole + "+00:00").timestamp()) * 1000 + int((fraction + "000")[:3])


def test_view_repeat_gaps(spark, views):
    times, gaps = defaultdict(list), defaultdict(list)
    for v in views:
        ms = event_ms(v["event_ts_text"])
        if None not in (v["visitorId"], v["products"], ms):
            times[visit(v), v["visitorId"], v["products"]].append(ms)
    for (_, visitor, product), ms in times.items():
        ms.sort()
        gaps[visitor, product] += [b - a for a, b in zip(ms, ms[1:])]
    expected = [(*k, len(g), min(g), float(median(g)), max(g)) for k, g in gaps.items() if g]
    assert expected
    assert B.bag(reports.product_view_repeat_gap(spark, ODD).collect()) == B.bag(expected)


def test_event_times_as_text(spark):
    cases = {"1780000000123": 1780000000123, "1970-01-01T00:00:01.2Z": 1200, "1970-01-01T00:00:01.2349999Z": 1234,
             "1970-01-01T00:01Z": None, "1970-01-01T00:00:01": None, "12 ": None, "12\n": None, "": None, "1970-13-01T00:00:01Z": None}
    rows = spark.createDataFrame(list(cases.items()), "text string, ms long")
    assert all(r.ms == r.got for r in rows.withColumn("got", parse_epoch_ms_or_iso(F.col("text"))).collect())


def location_loads():
    files = defaultdict(list)
    for r in B.rows(ODD, "location_file_loads"):
        files[utc(r["loaded_at"])].append(B.location_fields(r["line"]))
    return {at: [(f[0], f[1]) for f in fields if len(f) >= 2] for at, fields in sorted(files.items())}


def test_location_history(spark):
    loads = location_loads()
    expected, open_since = [], {}
    for at, pairs in loads.items():
        for pair in [p for p in open_since if p not in pairs]:
            expected.append((*pair, open_since.pop(pair), at))
        for pair in pairs:
            open_since.setdefault(pair, at)
    expected += [(*pair, since, None) for pair, since in open_since.items()]
    assert B.bag(stats.product_location_history(spark, ODD).collect()) == B.bag(expected)


def window_counts(views, first=None):
    """(tick, key) -> views of the hour before, by adding each view to each of its ticks."""
    counts = Counter()
    for v in views:
        pane = int(seconds(v["arrival_ts"]) // 10) * 10
        counts.update((t, tuple(v[k] for k in KEYS)) for t in range(pane + 10, pane + 3610, 10) if first is None or t > first)
    return counts


def digest(df, columns):
    """Row count and an order-free checksum, to compare results of millions of rows."""
    row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()
    return tuple(row)


def test_past_locations(spark, views):
    loads = location_loads()
    by_product = {at: defaultdict(list) for at in loads}
    for at, pairs in loads.items():
        for product, location in pairs:
            by_product[at][product].append(location)
    some = sorted({v["products"] for v in views if v["products"] is not None})[::7]
    expected = Counter()
    for (tick, key), n in window_counts([v for v in views if v["products"] in some]).items():
        in_force = max((at for at in loads if at.timestamp() <= tick), default=None)
        for location in by_product[in_force][key[2]] if in_force else []:
            if location:
                expected[(tick, *key, n, location, int(in_force.timestamp() * 1000))] += 1
    got = ticks.trailing_hour_past_locations(spark, ODD).where(F.col("products").isin(some))
    got = got.select(F.unix_seconds("window_end"), *KEYS, "cnt", "location", F.unix_millis("loaded_at"))
    assert expected and Counter(map(tuple, got.toPandas().astype(object).where(lambda d: d.notna(), None).values.tolist())) == expected


def test_late_tick_corrections(spark, views):
    latest, known = defaultdict(float), {}
    for r in sorted(B.distinct_records(ODD), key=lambda r: r["offset"]):
        part = r["topic"], r["partition"]
        known[(*part, r["offset"])] = latest[part] = max(latest[part], seconds(r["timestamp"]))
    final, missing = window_counts(views), Counter()
    for v in views:
        pane = int(seconds(v["arrival_ts"]) // 10) * 10
        missing.update((t, tuple(v[k] for k in KEYS)) for t in range(pane + 10, pane + 3610, 10) if known[visit(v)] >= t)
    expected = {(t, *key, final[t, key] - n, final[t, key]) for (t, key), n in missing.items()}
    got = ticks.late_view_tick_corrections(spark, ODD).withColumn("window_end", F.unix_seconds("window_end")).collect()
    assert expected and len(got) == len(expected) and set(map(tuple, got)) == expected


def test_new_consumer(spark, views):
    start = dt.datetime(2026, 6, 2, 9, 0, 3, tzinfo=UTC)
    first = {}
    for r in B.distinct_records(ODD):
        if seconds(r["timestamp"]) >= start.timestamp():
            part = r["topic"], r["partition"]
            first[part] = min(first.get(part, r["offset"]), r["offset"])
    read = [v for v in views if v["offset"] >= first.get(visit(v)[:2], float("inf"))]
    places = defaultdict(list)
    for product, location in B.locations(ODD):
        places[product].append(location)
    expected = Counter()
    for (tick, key), n in window_counts(read, start.timestamp()).items():
        expected.update((tick, *key, n, location) for location in places.get(key[2], []) if location)
    got = streams.trailing_hour_new_consumer(spark, ODD, start).select(F.unix_seconds("window_end"), *KEYS, "cnt", "location")
    assert expected and Counter(map(tuple, got.collect())) == expected


def test_consumer_can_start_at_a_time():
    options = kafka_options("broker:9092", "tracking", dt.datetime(2026, 6, 2, tzinfo=UTC))
    assert options["startingTimestamp"] == "1780358400000" and "startingOffsets" not in options
    with pytest.raises(ValueError):
        kafka_options("broker:9092", "tracking", dt.datetime(2026, 6, 2))


def test_joint_history(spark, views):
    joint = history.product_view_history(spark, ODD)
    archived = history.archive_distinct_views(spark, ODD).select("first_dt", "products", "visitorId").collect()
    dumped = history.flatten_backfill_envelopes(spark, ODD).where("coreProductView = '1'").select("arrival_ts", "products", "visitorId").collect()
    day = lambda ts: dt.datetime.fromtimestamp(ts.timestamp(), UTC).date()
    seen = defaultdict(list)
    for first_dt, product, visitor in archived:
        try:
            seen[dt.datetime.strptime(first_dt or "", "%Y%m%d").date(), product].append(visitor)
        except ValueError:
            seen[None, product].append(visitor)
    for ts, product, visitor in dumped:
        seen[day(ts), product].append(visitor)
    for v in views:
        seen[utc(v["arrival_ts"]).astimezone(UTC).date(), v["products"]].append(v["visitorId"])
    expected = [(*k, len(who), len(set(who) - {None})) for k, who in seen.items()]
    assert B.bag(joint.collect()) == B.bag(expected)


def holds(value, ids):
    if isinstance(value, bytes):
        return any(i.encode() in value for i in ids)
    if isinstance(value, str):
        return any(i in value for i in ids)
    return isinstance(value, (list, tuple)) and any(holds(v, ids) for v in value)


def test_erasure(spark, scratch):
    user = next(v["userId"] for v in B.views(ODD) if v["userId"])
    visitor = next(r["context"] for r in B.rows(ODD, "tracking_envelopes") if r["context"] and dict(r["context"]).get("visitorId"))
    ids = [user, dict(visitor)["visitorId"]]
    searched = {
        "tracking_records": lambda r: [r["key"], r["value"]],
        "tracking_envelopes": lambda r: [r["record_key"], r["context"], [e and e["properties"] for e in r["events"] or []]],
        "event_archive": lambda r: r["line"],
    }
    expected = defaultdict(lambda: [0, 0])
    for name, columns in searched.items():
        for r in B.rows(ODD, name):
            ts = r.get("timestamp") or r.get("arrival_ts")
            day = r["dt"] if name == "event_archive" else utc(ts).astimezone(UTC).strftime("%Y%m%d")
            expected[name, day][0 if holds(columns(r), ids) else 1] += 1
    out = f"{scratch}/cleaned"
    got = history.erase_person_data(spark, ODD, ids, out).collect()
    assert {(r.source, r.day): [r.removed, r.kept] for r in got} == expected
    assert sum(r.removed for r in got) > 0
    assert read_table(spark, out, "tracking_records").columns == read_table(spark, ODD, "tracking_records").columns
    again = history.erase_person_data(spark, out, ids, f"{scratch}/again").collect()
    assert sum(r.removed for r in again) == 0 and sum(r.kept for r in again) == sum(r.kept for r in got)
    with pytest.raises(ValueError):
        history.erase_person_data(spark, ODD, [""], f"{scratch}/none")
