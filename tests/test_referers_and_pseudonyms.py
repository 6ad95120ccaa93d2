"""Cart attribution and the copy of the events without personal data, against plain-Python definitions."""

import glob
import hashlib
import hmac
import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from urllib.parse import urlsplit

import brute as B
from conftest import data_dir
from records_util import record, ts, write_records
from viewtide.plans import ingest, reports

ODD = data_dir("odd")
OWN = ("www.shop.example", "m.shop.example")


def cart_referers(folder: str) -> dict:
    """host -> (cart events, visitors, products), comparing every cart record with every touch."""
    touches, carts = [], []
    for r in B.distinct_records(folder):
        envelope = B.decode(r)
        if envelope is None:
            continue
        context = envelope.get("context") or {}
        at, who = (r["timestamp"], r["topic"], r["partition"], r["offset"]), context.get("visitorId")
        url = urlsplit(context.get("referer") or "")
        if url.scheme in ("http", "https") and url.hostname and url.hostname not in OWN:
            touches.append((at, who, url.hostname))
        for e in envelope.get("events") or []:
            if e and e.get("name") == "addToCart":
                carts.append((at, who, (e.get("properties") or {}).get("products")))
    credited = defaultdict(list)
    for at, who, product in carts:
        usable = [(t, host) for t, visitor, host in touches
                  if t == at or who is not None and visitor == who and timedelta(0) <= at[0] - t[0] <= timedelta(hours=24)]
        credited[max(usable)[1] if usable else None].append((who, product))
    return {host: (len(c), len({w for w, _ in c} - {None}), len({p for _, p in c} - {None})) for host, c in credited.items()}


def found(spark, folder: str) -> dict:
    return {r.host: (r.cart_adds, r.visitors, r.products) for r in reports.cart_referer_attribution(spark, folder).collect()}


def test_cart_referers_of_made_up_visits(spark, scratch):
    draw, rows = random.Random(5), []
    referers = [None, "", "https://News.example/a?b", "http://search.example/", "https://WWW.shop.example/x", "android-app://mail", "https://blog.example:8080/"]
    for i in range(600):
        events = [{"name": draw.choice(["addToCart", "addtocart", None]), "properties": {"products": draw.choice(["P1", "P2", " p1"])}}
                  for _ in range(draw.randrange(3))]
        events += [None, {"name": "addToCart"}] * (i % 50 == 0)
        context = {k: v for k, v in (("visitorId", draw.choice([None, "a", "b", "c", "d", "e", "f"])), ("referer", draw.choice(referers))) if v is not None}
        # Few distinct times, so many records arrive at one instant or exactly 24 hours apart.
        when = ts(draw.choice([0, 9, 10]), draw.choice([0, 1]), draw.choice([0, 0.5]), day=draw.randrange(1, 28))
        rows += [record({"context": context, "events": events}, when, i, partition=i % 3, topic=draw.choice("tu"))] * (1 + i % 2)
    write_records([*rows, record("{", ts(1, 0, 0), 1000), record({"events": [{"name": "addToCart"}]}, ts(1, 0, 0), 1001)], scratch)
    got = found(spark, scratch)
    assert got == cart_referers(scratch)
    assert set(got) == {None, "news.example", "search.example", "blog.example"}


def test_cart_referers(spark):
    got = found(spark, ODD)
    assert got == cart_referers(ODD) and len(got) > 1


def test_pseudonymised_events(spark, scratch):
    def digest(person, secret):
        return None if person is None else hmac.new(secret.encode(), person.encode(), hashlib.sha256).hexdigest()

    def net(address):
        return re.sub(r"[0-9]+\Z", "0", address) if re.fullmatch(r"([0-9]{1,3}\.){3}[0-9]{1,3}", address or "") else None

    secret = "made-up secret of this test, longer than one block of the digest: " + "é" * 20
    got = ingest.pseudonymised_events(spark, ODD, secret, f"{scratch}/copy")
    wanted = Counter((digest(e["visitorId"], secret), digest(e["userId"], secret), net(e["ipaddress"]), e["event_index"], e["pageName"], e["products"])
                     for e in B.events(ODD))
    assert Counter(map(tuple, got.select("visitor_pseudonym", "user_pseudonym", "network", "event_index", "pageName", "products").collect())) == wanted
    assert not {"topic", "partition", "offset", "userAgent", "referer", "visitorId", "userId", "ipaddress"} & set(got.columns)
    assert "made-up" not in ingest.pseudonymised_events(spark, ODD, secret)._jdf.queryExecution().toString()
    assert not any(secret.encode() in open(f, "rb").read() for f in glob.glob(f"{scratch}/copy/*.parquet"))
    other = ingest.pseudonymised_events(spark, ODD).select("visitor_pseudonym").distinct()
    assert got.join(other, "visitor_pseudonym").isEmpty()


def test_networks(spark):
    from viewtide.operators.pseudonyms import network

    texts = ["1.2.3.4", "1.2.3.4\n", "1.2.3", "1.2.3.4567", "a.2.3.4", "999.0.0.1", "::1", "", None, "1.2.3.4 ", "١.2.3.4"]
    frame = spark.createDataFrame([(t,) for t in texts], "a string")
    assert [r[0] for r in frame.select(network(frame.a)).collect()] == ["1.2.3.0", None, None, None, None, "999.0.0.0", *[None] * 5]
