"""Decoding and flattening rules on made-up records."""

import json

from records_util import record, ts, write_records
from viewtide.operators.decode import decode_records, quarantine
from viewtide.plans import ingest

GOOD_EVENT = {"name": "a", "properties": {"core:productView": "1", "products": "P1", "genreId": "7", "genre": "Folk"}}


def _decode(spark, folder, values):
    rows = [record(v, ts(1, 0, i), i) for i, v in enumerate(values)]
    write_records(rows, folder)
    return {r.offset: r for r in ingest.decode_records(spark, folder).collect()}


def test_corrupt_values(spark, scratch):
    # Deliberately broken values, made up for the test.
    values = [None, "", "null", "{bad", '{"account":"demo","events":[', "[1, 2]", '"text"', "42",
              '{"account":"demo"} trailing']
    got = _decode(spark, scratch, values)
    for off in range(len(values)):
        assert got[off].is_corrupt, values[off]
        assert got[off].events is None and got[off].account is None
    assert got[0].corrupt_record is None
    assert got[1].corrupt_record == ""
    assert got[3].corrupt_record == "{bad"
    q = {r.offset: r.reason for r in ingest.corrupt_record_quarantine(spark, scratch).collect()}
    assert q[0] == "null_value" and q[1] == "empty_value" and q[2] == "not_an_object" and q[5] == "not_an_object"


def test_field_names_are_case_sensitive_and_values_become_text(spark, scratch):
    values = [
        {"Account": "demo", "Events": [GOOD_EVENT]},
        {"account": "demo", "context": {"ipAddress": "192.0.2.1", "ipaddress": "192.0.2.2"},
         "events": [{"name": "n", "properties": {"core:productView": 1, "flag": True}}]},
        {"account": "demo", "context": None, "events": [None, {"name": "x"}, GOOD_EVENT]},
    ]
    got = _decode(spark, scratch, values)
    assert not got[0].is_corrupt and got[0].account is None and got[0].events is None
    assert got[1].events[0].properties["core:productView"] == "1"
    assert got[1].events[0].properties["flag"] == "true"
    ctx = {r.offset: r for r in ingest.project_context(spark, scratch).collect()}
    assert ctx[1].ipaddress == "192.0.2.2"
    ev = sorted((r.offset, r.event_index, r.name) for r in ingest.explode_events(spark, scratch).collect())
    assert ev == [(1, 0, "n"), (2, 0, None), (2, 1, "x"), (2, 2, "a")]
    views = sorted((r.offset, r.event_index) for r in ingest.filter_product_views(spark, scratch).collect())
    assert views == [(1, 0), (2, 2)]


def test_invalid_utf8_is_replaced(spark, scratch):
    # Made-up bytes: a product name with a broken two-byte sequence.
    raw = b'{"account":"demo","events":[{"name":"v","properties":{"core:productView":"1","genre":"Caf\xc3"}}]}'
    rows = [record(raw, ts(1, 0, 0), 0, key=b"u\xff1")]
    write_records(rows, scratch)
    r = ingest.decode_records(spark, scratch).collect()[0]
    assert not r.is_corrupt
    assert r.record_key == "u�1"
    assert r.events[0].properties["genre"] == "Caf�"


def test_flag_is_exact(spark, scratch):
    flags = ["1", "true", "01", " 1", "1 ", "0", None]
    events = [{"name": str(i), "properties": {"core:productView": f} if f is not None else {}} for i, f in enumerate(flags)]
    write_records([record({"account": "demo", "events": events}, ts(1, 0, 0), 0)], scratch)
    tally = {r.coreProductView: (r.events, r.is_view) for r in ingest.view_flag_values(spark, scratch).collect()}
    assert tally["1"] == (1, True)
    assert all(not v[1] for k, v in tally.items() if k != "1")
    assert ingest.filter_product_views(spark, scratch).count() == 1


def test_events_json_and_stamps(spark, scratch):
    ctx = {"userId": "u1", "serverTimestamp": "2026-06-01T10:00:00.123Z", "referer": "https://WWW.Shop.Example/genre/101/x?ref=1"}
    env = {"account": "demo", "context": ctx, "events": [GOOD_EVENT]}
    env2 = {"account": "demo", "context": {"serverTimestamp": "1780000000000", "referer": "not a url"}, "events": [GOOD_EVENT]}
    env3 = {"account": "demo", "context": {"serverTimestamp": ""}, "events": [GOOD_EVENT]}
    write_records([record(env, ts(1, 0, 0), 0), record(env2, ts(1, 0, 1), 1), record(env3, ts(1, 0, 2), 2)], scratch)
    js = {r.offset: json.loads(r.json) for r in ingest.events_json(spark, scratch).collect()}
    assert js[0]["serverTimestamp"] == int(ts(1, 0, 0).timestamp() * 1000)
    assert js[0]["host"] == "" and js[0]["genreIdDetail"] == "" and js[0]["userId"] == "u1"
    assert "visitorId" not in js[0]
    st = {r.offset: r.reported_ts for r in ingest.stamp_events(spark, scratch).collect()}
    assert st[0] == 1780308000123 and st[1] == 1780000000000 and st[2] is None
    ref = {r.offset: r for r in ingest.enrich_referer(spark, scratch).collect()}
    assert ref[0].host == "" and ref[0].parsed_host == "WWW.Shop.Example" and ref[0].parsed_genre_detail == "101"
    assert ref[1].parsed_host is None and ref[1].parsed_genre_detail is None


def test_only_one_whole_json_object_is_an_envelope(spark):
    # Made-up values: (text, is corrupt, account, context).
    cases = [
        ('{"account":"a","events":"x"}', False, "a", None),
        ("{'account':'a'}", True, None, None),
        ('{"account":"a"} {"b":2}', True, None, None),
        ('{"account":"a"},{"b":2}', True, None, None),
        ('{"account":"a"} junk }', True, None, None),
        ("null", True, None, None),
        ('{"context":{"a":1.10,"b":1e5,"c":"x, 1.50, \\" 2.0"}}', False, None, {"a": "1.10", "b": "1e5", "c": 'x, 1.50, " 2.0'}),
    ]
    rows = [(None, text.encode(), "t", 0, i, None) for i, (text, *_) in enumerate(cases)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    got = {r.offset: (r.is_corrupt, r.account, r.context) for r in decode_records(df).collect()}
    assert got == {i: tuple(want) for i, (_, *want) in enumerate(cases)}
    assert {r.offset for r in quarantine(df).collect()} == {i for i, c in enumerate(cases) if c[1]}


# Deliberately broken JSON, made up for the test.
BROKEN = ['{"account":"a"}]', '{"account":"a"}] junk', '{"account":"a"}],[{}', '{"account":"a"}, {"account":"b"}', "{'account':'a'}",
          '{"account":"a"} {"b":2}', '{"account":"a"} junk }', '{"context":{"n":1.2.3}}', '{"context":{"n":01.5}}', '{"context":{"n":1.}}',
          '{"context":{"n":NaN}}', '{"context":{"n":+1.5}}', '{"context":{"n":1.5e}}', '{"account":"a"},{"end of the text":"1"}]}']
SOUND = ['{"account":"a"}', ' {"account":"a"}\n', '{"account":{"x":[1.50]},"context":{"n":-0.10,"m":1E+5,"k":"1.2.3"}}', '{"context":{"n":[1.5 , 2]}}']


def test_only_whole_json_objects_are_records(spark, scratch):
    got = _decode(spark, scratch, BROKEN + SOUND)
    assert [got[i].is_corrupt for i in range(len(got))] == [True] * len(BROKEN) + [False] * len(SOUND)
    assert got[len(BROKEN) + 2].context == {"n": "-0.10", "m": "1E+5", "k": "1.2.3"}
    assert ingest.corrupt_record_quarantine(spark, scratch).count() == len(BROKEN)


def test_only_whole_json_objects_are_archive_lines(spark):
    from viewtide.operators.archive import ArchiveHistory, parsed_lines, rejected_lines

    sound = ['{"products":"p","serverTimestamp":"soon"}', '{"products":"p","serverTimestamp":17}']
    lines = spark.createDataFrame([("20260501", x) for x in [*BROKEN, "", "[]", *sound]], "dt string, line string")
    assert rejected_lines(lines).count() == len(BROKEN) + 2
    assert sorted(((r.products, r.serverTimestamp) for r in parsed_lines(lines).collect()), key=str) == [("p", 17), ("p", None)]
    history = ArchiveHistory(spark).merge(lines).merge(lines)
    assert spark.read.parquet(f"{history.root}/writes").count() == 2  # merging again stores nothing more
    assert history.table().first().copies == 1


def test_repeated_keys_and_line_breaks_in_numbers(spark, scratch):
    from viewtide.plans import reports

    twice = '{"context":{"a":"1","a":"2","serverTimestamp":"1780000000000\\n"},"events":[{"properties":{"p":"1","p":"2"}}]}'
    write_records([record(twice, ts(1, 0, 0), 0)], scratch)
    assert {(r.name, r.holders, r.share) for r in ingest.context_key_coverage(spark, scratch).collect()} == {(n, 1, 1.0) for n in ("a", "serverTimestamp", "p")}
    assert reports.arrival_lag_quantiles(spark, scratch).count() == 0
