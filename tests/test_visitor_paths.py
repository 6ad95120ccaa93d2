"""Landing pages, searches and unlocated products against plain-Python definitions."""

import re
from collections import Counter, defaultdict

import brute as B
from conftest import data_dir
from records_util import record, ts, write_lines, write_records
from viewtide.operators import attribution
from viewtide.operators.decode import decode_records
from viewtide.plans import reports, stats

ODD = data_dir("odd")


def test_landing_and_exit_pages(spark):
    visitors, want = defaultdict(list), defaultdict(lambda: [0, 0, 0, 0])
    for e in B.events(ODD):
        if e["visitorId"] is not None:
            visitors[e["visitorId"]].append((e["arrival_ts"], e["topic"], e["partition"], e["offset"], e["event_index"], e["pageName"] or "", e["pageName"]))
    for events in visitors.values():
        session, last = [], None
        for e in [*sorted(events), None]:
            if e is None or last is not None and (e[0] - last).total_seconds() > 1800:
                pages = [page for *_, page in session if page is not None]
                for page in set(pages):
                    want[page][0] += 1
                    want[page][3] += len(set(pages)) == 1
                if pages:
                    want[pages[0]][1] += 1
                    want[pages[-1]][2] += 1
                session = []
            if e is not None:
                session.append(e)
                last = e[0]
    got = {r.pageName: [r.sessions, r.entries, r.exits, r.bounces] for r in reports.landing_and_exit_pages(spark, ODD).collect()}
    assert got == dict(want) and len(got) > 3


def test_search_terms(spark, scratch):
    # Made-up visits: (event name, search term, view flag).
    visits = [
        [("search", " Jazz  Trio ", None), ("view", None, "1"), ("addToCart", None, None), ("search", "\t", None), ("view", None, "1")],
        [("search", "jazz\ttrio", None), (None, None, None)], [("view", None, "1"), ("search", "JAZZ trio", None), ("addToCart", None, "0")],
        [("Search", "folk", None), ("search", None, None)], [("search", "déjà", None)],
    ]
    rows = []
    for i, events in enumerate(visits):
        listed = [{"name": n, "properties": {k: v for k, v in (("searchTerm", t), ("core:productView", f)) if v is not None}} for n, t, f in events]
        rows += [record({"events": listed}, ts(1, 0, i), i)] * (1 + i % 2)  # some records were delivered twice
    write_records(rows, scratch)
    got = {r.term: (r.searches, r.viewed, r.carted, r.dead_ends) for r in reports.search_term_outcomes(spark, scratch).collect()}
    assert got == {"jazz trio": (3, 1, 2, 1), "déjà": (1, 0, 0, 1)}
    assert reports.search_term_outcomes(spark, ODD).count() > 0


def test_unlocated_products(spark, scratch):
    lines = ["P1,Lima", "p2 ,Quito", "P3,", "P4", "P5,,x", "P2,Lima"]
    values = {"P1": None, None: ("missing", []), "  ": ("missing", []), "p1": ("spelling", ["P1"]), "P3": ("no_location", []), "P5": ("no_location", []),
              "P4": ("no_location", []), "P1,p2, ,X": ("several_codes", ["P1", "P2", "p2 "]), "X": ("unknown", []), " P2": ("spelling", ["P2", "p2 "])}
    events = [{"properties": {"core:productView": "1", **({"products": v} if v is not None else {})}} for v in values for _ in range(2)]
    write_records([record({"events": events}, ts(1, 0, 0), 0)] * 2, scratch)
    write_lines(lines, scratch)
    got = {r.products: (r.cause, r.meant) for r in stats.unlocated_product_causes(spark, scratch).where("views = 2").collect()}
    assert got == {v: cause for v, cause in values.items() if cause}


def test_unlocated_products_add_up(spark):
    usable = {p for p, place in B.locations(ODD) if place}
    want = Counter(v["products"] for v in B.views(ODD) if v["products"] not in usable)
    rows = stats.unlocated_product_causes(spark, ODD).collect()
    assert {r.products: r.views for r in rows} == dict(want)
    norm = lambda text: re.sub("[a-z]", lambda m: m[0].upper(), text).strip(" ")
    for r in rows:
        parts = {norm(p) for p in (r.products or "").split(",")} - {""}
        assert r.meant == sorted((p for p in usable if norm(p) in parts), key=str.encode)


def test_cart_referers_parse_no_record_in_a_filter(spark):
    """A filter that moved below the decoding would parse each record once for every field it names."""
    records = spark.range(3).selectExpr("cast(null as binary) key", "cast(cast(id as string) as binary) value", "'t' topic",
                                        "0 partition", "id offset", "timestamp_seconds(id) timestamp")
    visits = attribution.visits_with_touch_or_cart(decode_records(records))
    filters = [line for line in visits._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("from_json" in line for line in filters)
