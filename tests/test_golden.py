"""A small made-up case with known messages at each tick."""

import json
import os

from pyspark.sql import functions as F

from records_util import record, ts, write_lines, write_records
from viewtide.plans import ticks
from viewtide.sources.locations import locations_from_lines, read_location_lines
from viewtide.streaming.live import replay

LOCATION_LINES = ["p1,Oslo", "p2,Lima", "p2,Quito", "p3,,x", "p4,New York, NY"]


def _view(name, products=None, genre_id=None, genre=None, flag="1"):
    props = {"core:productView": flag}
    if genre_id:
        props["genreId"] = genre_id
    if genre:
        props["genre"] = genre
    if products:
        props["products"] = products
    return {"name": name, "properties": props}


ENVELOPES = [
    ({"account": "demo", "context": {"userId": "u1"}, "events": [
        _view("a", "p1", "10", "rock"), _view("b", "p1", "10", "rock"), _view("c", "p2", "20", "jazz"),
        _view("d", "p1", "10", "rock", flag="true")]}, ts(0, 0, 3)),
    ({"account": "demo", "events": [_view("e", "p4"), _view("f", "p3"), _view("g", "p9"), _view("h")]}, ts(0, 0, 12)),
    ({"account": "demo", "events": []}, ts(0, 0, 15)),
]

A = {"genreId": "10", "genre": "rock", "products": "p1", "count": "2", "location": "Oslo"}
B = {"genreId": "20", "genre": "jazz", "products": "p2", "count": "1", "location": "Lima"}
C = {"genreId": "20", "genre": "jazz", "products": "p2", "count": "1", "location": "Quito"}
D = {"products": "p4", "count": "1", "location": "New York"}


def _setup(folder):
    rows = [record(v, when, i) for i, (v, when) in enumerate(ENVELOPES)]
    write_records(rows, folder)
    write_lines(LOCATION_LINES, folder)


def _by_tick(rows):
    out = {}
    for end, value in rows:
        out.setdefault(end, []).append(json.dumps(json.loads(value), sort_keys=True))
    return {k: sorted(v) for k, v in out.items()}


def _expected():
    def enc(*ms):
        return sorted(json.dumps(m, sort_keys=True) for m in ms)

    exp = {0: enc(A, B, C)}
    for k in range(1, 360):
        exp[k] = enc(A, B, C, D)
    exp[360] = enc(D)
    return exp


# Tick index 0 is 00:00:10, index 359 is 01:00:00, index 360 is 01:00:10.
def _tick_index(spark_ts):
    return (int(spark_ts.timestamp()) - int(ts(0, 0, 10).timestamp())) // 10


def test_batch_messages_per_tick(spark, scratch):
    _setup(scratch)
    rows = ticks.publish_stats(spark, scratch).collect()
    got = _by_tick((_tick_index(r.window_end), r.value) for r in rows)
    assert got == _expected()


def test_streaming_replay_matches(spark, scratch):
    _setup(scratch)
    root = os.path.join(scratch, "live")
    job = replay(spark, scratch, lambda s: locations_from_lines(read_location_lines(s, scratch)), root,
                 file_filter="tracking_records.parquet")
    got = _by_tick((_tick_index(r.window_end), r.value) for r in job.messages(spark).collect())
    assert got == _expected()
    rejects = {(_tick_index(r.window_end), r.products) for r in job.rejects(spark).collect()}
    assert {p for t, p in rejects if t == 1} == {"p3", "p9", None}
    assert {p for t, p in rejects if t == 360} == {"p3", "p9", None}
    assert not {p for t, p in rejects if t == 361}
    assert not {p for t, p in rejects if t == 0}
    reports = {_tick_index(r.window_end): (r.views, r.sent, r.skipped) for r in job.reports(spark).collect()}
    assert reports[0] == (3, 3, 0)
    assert reports[1] == (7, 4, 3)
    assert reports[360] == (4, 1, 3)


def test_published_ticks_take_little_disk(spark, scratch):
    """A row that stays the same for an hour is sent 360 times, but adds a few bytes per tick."""
    _setup(scratch)
    job = replay(spark, scratch, lambda s: locations_from_lines(read_location_lines(s, scratch)), os.path.join(scratch, "live"),
                 file_filter="tracking_records.parquet")
    sent = job.messages(spark).count()
    size = sum(os.path.getsize(os.path.join(d, f)) for d, _, files in os.walk(f"{job.out}/messages") for f in files)
    assert sent == job.published(spark).count() > 360
    assert size < 20 * sent
    assert spark.read.parquet(f"{job.out}/published_spans").count() < 20


def test_rejects_per_tick(spark, scratch):
    _setup(scratch)
    rows = ticks.unlocated_products_per_tick(spark, scratch).where(F.col("window_end") == ts(0, 0, 20)).collect()
    assert sorted((r.products or "", r.location) for r in rows) == [("", None), ("p3", ""), ("p9", None)]
