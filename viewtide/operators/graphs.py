"""Graph jobs: identity clusters and PageRank over page steps.

Both iterate a join and an aggregation until nothing changes.  Each round's
result is written to the shared checkpoint folder and read back, so the plan
stays short and a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation, Window, functions as F

from viewtide.session import materialize


def _edge_state(edges: DataFrame) -> tuple[int, int]:
    """Count and order-free checksum of distinct edges."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    return row[0], int(row[1] or 0)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction: every node passes its smallest neighbour on to its
    larger neighbours (``large``) or to its smaller ones and itself.

    ``src`` is always larger than ``dst``.  The smallest neighbour comes from
    a pre-aggregated group, never from a list, so hubs stay cheap.
    """
    if large:
        edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = edges.groupBy("src").agg(F.min("dst").alias("least")).select(
        "src", F.least("src", "least").alias("least")
    )
    joined = edges.join(least, "src")
    if large:
        moved = joined.where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    else:
        moved = joined.where(F.col("dst") > F.col("least")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        moved = moved.unionByName(least.select("src", F.col("least").alias("dst")))
    return moved.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node of each connected component.

    ``edges``: ``src, dst`` in either direction, of any orderable type; self
    links, nulls and repeated links are allowed.  Nodes without a link to
    another node give no row.  Alternating large and small stars turn every
    component into one star around its smallest node in a number of rounds
    that grows with the logarithm of the longest path; it runs until the links
    no longer change.
    """
    edges = materialize(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(),
        "graph",
    )
    state = _edge_state(edges)
    while state[0]:
        edges = materialize(_star(_star(edges, large=True), large=False), "graph")
        before, state = state, _edge_state(edges)
        if state == before:
            break
    hubs = edges.select(F.col("dst").alias("node")).distinct()
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        hubs.select("node", F.col("node").alias("component"))
    )


def identity_clusters(events: DataFrame) -> DataFrame:
    """Connected components of userId-visitorId links: one row per node with
    its cluster (smallest userId, else smallest visitorId) and size."""
    # Nodes and edges come from the same (userId, visitorId) pairs: written once.
    events = materialize(events.select("userId", "visitorId").distinct(), "graph")
    users = events.where(F.col("userId").isNotNull()).select(F.col("userId").alias("id")).distinct()
    visitors = events.where(F.col("visitorId").isNotNull()).select(F.col("visitorId").alias("id")).distinct()
    # Node keys sort users before visitors, so the minimum prefers a user.
    nodes = users.select(F.concat(F.lit("0"), "id").alias("node")).unionByName(
        visitors.select(F.concat(F.lit("1"), "id").alias("node"))
    )
    edges = (
        events.where(F.col("userId").isNotNull() & F.col("visitorId").isNotNull())
        .select(F.concat(F.lit("0"), "userId").alias("src"), F.concat(F.lit("1"), "visitorId").alias("dst"))
        .distinct()
    )
    linked = connected_components(edges).select("node", F.col("component").alias("label"))
    labels = nodes.join(linked, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.when(F.substring("node", 1, 1) == "0", F.lit("user")).otherwise(F.lit("visitor")).alias("kind"),
        F.expr("substring(node, 2)").alias("id"),
        F.expr("substring(label, 2)").alias("cluster"),
        "cluster_size",
    )


def page_steps(events: DataFrame) -> DataFrame:
    """Weighted edges between pages of consecutive events of one record."""
    rec = ["topic", "partition", "offset"]
    w = Window.partitionBy(*rec).orderBy("event_index")
    steps = events.select(
        *rec,
        "event_index",
        F.col("pageName").alias("src"),
        F.lead("pageName").over(w).alias("dst"),
        F.lead("event_index").over(w).alias("next_index"),
    )
    return (
        steps.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("next_index") == F.col("event_index") + 1))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("w"))
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             steps_per_round: int = 8) -> DataFrame:
    """PageRank of a weighted graph; dangling rank is spread over all pages.

    Power iteration, ``steps_per_round`` steps per written round, until the
    L1 change of one step drops below ``tol``.  Ranks sum to 1.

    A step needs the dangling mass of the ranks before it, which is a
    linear functional ``L_v(r) = sum_q r(q) v(q)`` with ``v`` the dangling
    indicator.  One step maps ``L_v`` to ``L_v(r') = base * sum(v) + d *
    L_{Mv}(r)``, where ``(Mv)(q) = sum_p p(q->p) v(p)``.  So the vectors
    ``v, Mv, ..., M^(k-1) v`` are computed once, their functionals are
    observed while each round's ranks are written, and the dangling masses
    of all ``k`` steps of the next round follow exactly, with no extra job.
    The written round keeps the plan short and survives a lost executor.
    """
    out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = materialize(edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")), "graph")
    pages = edges.select(F.col("src").alias("page")).unionByName(edges.select(F.col("dst").alias("page"))).distinct()
    pages = materialize(
        pages.join(out.select(F.col("src").alias("page"), F.lit(False).alias("dangling")), "page", "left").select(
            "page", F.coalesce("dangling", F.lit(True)).alias("dangling")
        ),
        "graph",
    )
    n = pages.count()
    if n == 0:
        return pages.select(F.col("page").alias("pageName"), F.lit(0.0).alias("rank"))
    k = max(1, steps_per_round)
    vec = pages.select("page", F.when(F.col("dangling"), F.lit(1.0)).otherwise(F.lit(0.0)).alias("v0"))
    for j in range(1, k):
        prev = vec.select(F.col("page").alias("dst"), F.col(f"v{j - 1}").alias("x"))
        mv = norm.join(prev, "dst").groupBy("src").agg(F.sum(F.col("p") * F.col("x")).alias(f"v{j}"))
        vec = materialize(
            vec.join(mv.withColumnRenamed("src", "page"), "page", "left").fillna(0.0, subset=[f"v{j}"]), "graph"
        )
    totals = vec.agg(*[F.sum(f"v{j}").alias(f"v{j}") for j in range(k)]).first()
    tot = [totals[f"v{j}"] for j in range(k)]
    ranks = materialize(pages.select("page", "dangling", F.lit(1.0 / n).alias("rank")), "graph")
    funcs = [t / n for t in tot]
    for r in count():
        cur, acc = ranks, list(funcs)
        for i in range(k):
            base = (1.0 - damping) / n + damping * acc[0] / n
            contrib = norm.join(cur.select(F.col("page").alias("src"), "rank"), "src").groupBy("dst").agg(
                F.sum(F.col("rank") * F.col("p")).alias("c")
            )
            last = i == k - 1
            left = cur.select("page", "dangling", F.col("rank").alias("old")) if last else pages
            cur = left.join(contrib, left["page"] == contrib["dst"], "left").select(
                "page", "dangling", *(["old"] if last else []),
                (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
            )
            acc = [base * tot[j] + damping * acc[j + 1] for j in range(len(acc) - 1)]
        seen = Observation(f"pagerank_round_{r}")
        observed = cur.join(vec, "page").observe(
            seen,
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("diff"),
            *[F.sum(F.col("rank") * F.col(f"v{j}")).alias(f"l{j}") for j in range(k)],
        )
        ranks = materialize(observed.select("page", "dangling", "rank"), "graph")
        stats = seen.get
        funcs = [stats[f"l{j}"] for j in range(k)]
        if stats["diff"] < tol:
            break
    return ranks.select(F.col("page").alias("pageName"), "rank")
