"""Plain-Python versions of the jobs, written from their definitions, for
comparing with the Spark results on small tables."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

CTX = ["userAgent", "ipaddress", "visitorId", "userId", "referer"]
PROPS = [("pageName", "pageName"), ("siteSections", "siteSections"), ("coreProductView", "core:productView"),
         ("category", "category"), ("subCategory", "subCategory"), ("genre", "genre"), ("genreId", "genreId"),
         ("products", "products")]


def rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def distinct_records(data_dir):
    seen = {}
    for r in rows(data_dir, "tracking_records"):
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def _text(v):
    return None if v is None else v.decode("utf-8", errors="replace")


def _strmap(m):
    if not isinstance(m, dict):
        return None
    out = {}
    for k, v in m.items():
        if v is None or isinstance(v, str):
            out[k] = v
        else:
            out[k] = json.dumps(v)
    return out


def decode(r):
    t = _text(r["value"])
    try:
        d = json.loads(t) if t else None
    except ValueError:
        d = None
    if not isinstance(d, dict):
        return None
    return d


def events(data_dir):
    out = []
    for r in distinct_records(data_dir):
        d = decode(r)
        if d is None:
            continue
        evs = d.get("events")
        if not isinstance(evs, list):
            continue
        ctx = _strmap(d.get("context")) or {}
        for i, e in enumerate(evs):
            props = _strmap(e.get("properties")) if isinstance(e, dict) else None
            props = props or {}
            row = {"topic": r["topic"], "partition": r["partition"], "offset": r["offset"], "event_index": i,
                   "arrival_ts": r["timestamp"],
                   "event_ts_text": e.get("timestamp") if isinstance(e, dict) else None,
                   "serverTimestamp_text": ctx.get("serverTimestamp")}
            for c in CTX:
                row[c] = ctx.get(c)
            for name, key in PROPS:
                row[name] = props.get(key)
            out.append(row)
    return out


def views(data_dir):
    return [e for e in events(data_dir) if e["coreProductView"] == "1"]


def locations(data_dir):
    out = []
    for r in rows(data_dir, "location_lines"):
        parts = r["line"].split(",")
        while parts and parts[-1] == "":
            parts.pop()
        if len(parts) >= 2:
            out.append((parts[0], parts[1]))
    return out


def product_counts(vs):
    return Counter((v["genreId"], v["genre"], v["products"]) for v in vs)


def joined(counts, locs):
    by = defaultdict(list)
    for p, l in locs:
        by[p].append(l)
    out = []
    for (g, gn, p), c in counts.items():
        ls = by.get(p) if p is not None else None
        if ls:
            out.extend((g, gn, p, c, l) for l in ls)
        else:
            out.append((g, gn, p, c, None))
    return out


def epoch_s(ts):
    return int(ts.timestamp())


def window_totals(vs):
    per_tick = Counter()
    for v in vs:
        s = v["arrival_ts"].timestamp()
        pane = int(s // 10) * 10
        for t in range(pane + 10, pane + 3601, 10):
            per_tick[t] += 1
    return per_tick


def sessions(evs, gap_s=1800):
    by = defaultdict(list)
    for e in evs:
        if e["visitorId"] is not None:
            by[e["visitorId"]].append(e)
    out = []
    for vid, es in by.items():
        es.sort(key=lambda e: e["arrival_ts"])
        cur = [es[0]]
        for e in es[1:]:
            if (e["arrival_ts"] - cur[-1]["arrival_ts"]).total_seconds() > gap_s:
                out.append((vid, cur))
                cur = [e]
            else:
                cur.append(e)
        out.append((vid, cur))
    res = []
    for vid, s in out:
        vs = [e for e in s if e["coreProductView"] == "1"]
        res.append((vid, s[0]["arrival_ts"], s[-1]["arrival_ts"], len(s), len(vs),
                    len({e["products"] for e in vs if e["products"] is not None})))
    return res


def is_digits(s):
    return isinstance(s, str) and re.fullmatch(r"[0-9]+", s) is not None


def norm(v):
    """Timestamps as epoch milliseconds so aware and naive values compare."""
    if hasattr(v, "timestamp") and hasattr(v, "hour"):
        return int(round(v.timestamp() * 1000))
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def location_fields(line):
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def location_rejects(data_dir):
    c = Counter(r["line"] for r in rows(data_dir, "location_lines") if len(location_fields(r["line"])) < 2)
    return [(line, "blank" if not location_fields(line) else "no_location", n) for line, n in c.items()]


def duplicate_locations(data_dir):
    by = defaultdict(list)
    for p, l in locations(data_dir):
        by[p].append(l)
    return [(p, len(ls), sorted(set(ls), key=lambda s: s.encode())) for p, ls in by.items() if len(ls) >= 2]


def offset_ranges(data_dir):
    by = defaultdict(list)
    for r in rows(data_dir, "tracking_records"):
        by[(r["topic"], r["partition"])].append(r)
    out = []
    for (t, p), rs in by.items():
        offs = {r["offset"] for r in rs}
        mn, mx = min(offs), max(offs)
        out.append((t, p, mn, mx, len(offs), mx - mn + 1 - len(offs), len(rs) - len(offs),
                    min(r["timestamp"] for r in rs), max(r["timestamp"] for r in rs)))
    return out


def late_records(data_dir, min_ms=60000):
    by = defaultdict(list)
    for r in distinct_records(data_dir):
        by[(r["topic"], r["partition"])].append(r)
    out = []
    for (t, p), rs in by.items():
        rs.sort(key=lambda r: r["offset"])
        ahead = None
        for r in rs:
            if ahead is not None:
                lat = int(round((ahead - r["timestamp"]).total_seconds() * 1000))
                if lat >= min_ms:
                    out.append((t, p, r["offset"], r["timestamp"], ahead, lat))
            ahead = r["timestamp"] if ahead is None else max(ahead, r["timestamp"])
    return out


def repeated_payloads(data_dir):
    by = defaultdict(list)
    for r in distinct_records(data_dir):
        if r["value"]:
            by[(r["topic"], r["partition"], r["key"], r["value"])].append(r)
    return [(t, p, k, len(rs), min(r["offset"] for r in rs), max(r["offset"] for r in rs),
             min(r["timestamp"] for r in rs), max(r["timestamp"] for r in rs))
            for (t, p, k, v), rs in by.items() if len(rs) >= 2]


def floor_s(ts, s):
    e = ts.timestamp()
    return int(e // s) * s


def hourly_views(vs):
    by = defaultdict(list)
    for v in vs:
        by[(floor_s(v["arrival_ts"], 3600), v["products"])].append(v)
    return {k: (len(x), len({v["visitorId"] for v in x if v["visitorId"] is not None})) for k, x in by.items()}


def union_find_clusters(evs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in evs:
        for node in ((("user", e["userId"]) if e["userId"] is not None else None),
                     (("visitor", e["visitorId"]) if e["visitorId"] is not None else None)):
            if node is not None:
                parent.setdefault(node, node)
        if e["userId"] is not None and e["visitorId"] is not None:
            a, b = find(("user", e["userId"])), find(("visitor", e["visitorId"]))
            if a != b:
                parent[a] = b
    comps = defaultdict(list)
    for n in parent:
        comps[find(n)].append(n)
    out = []
    for members in comps.values():
        users = sorted((i for k, i in members if k == "user"), key=lambda s: s.encode())
        vis = sorted((i for k, i in members if k == "visitor"), key=lambda s: s.encode())
        label = users[0] if users else vis[0]
        out.extend((k, i, label, len(members)) for k, i in members)
    return out


def pagerank(evs, d=0.85, iters=1000):
    by = defaultdict(dict)
    for e in evs:
        by[(e["topic"], e["partition"], e["offset"])][e["event_index"]] = e["pageName"]
    w = Counter()
    for pages in by.values():
        for i, p in pages.items():
            q = pages.get(i + 1)
            if p is not None and q is not None:
                w[(p, q)] += 1
    nodes = sorted({a for a, _ in w} | {b for _, b in w})
    n = len(nodes)
    out = Counter()
    for (a, _), c in w.items():
        out[a] += c
    r = {p: 1.0 / n for p in nodes}
    for _ in range(iters):
        dang = sum(r[p] for p in nodes if out[p] == 0)
        nr = {p: (1 - d) / n + d * dang / n for p in nodes}
        for (a, b), c in w.items():
            nr[b] += d * r[a] * c / out[a]
        if sum(abs(nr[p] - r[p]) for p in nodes) < 1e-14:
            r = nr
            break
        r = nr
    return r


def co_viewed(vs, min_visits=2):
    by = defaultdict(set)
    for v in vs:
        if v["products"] is not None:
            by[(v["topic"], v["partition"], v["offset"])].add(v["products"])
    c = Counter()
    for ps in by.values():
        ps = sorted(ps, key=lambda s: s.encode())
        for i in range(len(ps)):
            for j in range(i + 1, len(ps)):
                c[(ps[i], ps[j])] += 1
    return [(a, b, n) for (a, b), n in c.items() if n >= min_visits]
