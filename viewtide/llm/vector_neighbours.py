"""Near-duplicate vectors through a neighbour graph that improves itself.

Vectors start with neighbours from random projections.  Then neighbours of
neighbours are compared again and again, since they tend to be neighbours too,
until no new link turns up.  Two audits decide whether that is enough: a sample
is compared with all vectors, and a search with new projections, which meets
links wherever they are and however rare, must find hardly any unknown one.

Dense groups are first reduced to classes.  All members of a class lie within
half the linking angle of its leader, so any two of them are linked, however
many there are; only leaders enter the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.operators.graphs import connected_components
from viewtide.session import materialize

#: Neighbours kept per vector; twice those within reach where that is more.
NEIGHBOURS = 6
#: Vectors compared with each other at once.
GROUP = 64
#: Projection tables of a search at least, and the chance that two vectors at the linking angle meet in one.
TABLES = 12
MEETING = 0.95
AUDITED = 200
RECALL = 0.95
#: Against rounding where angles are added.
SLACK = 1e-9

Batches = Iterator[pa.RecordBatch]


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as unit rows in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def by_length(batches: Batches, column: str) -> Batches:
    """The same rows in batches whose vectors have one length."""
    for batch in batches:
        lengths = np.fromiter((len(v) for v in batch.column(column)), np.int64, batch.num_rows)
        for length in np.unique(lengths):
            yield batch.filter(pa.array(lengths == length))


def tables_for(bits: int, angle: float) -> int:
    """Tables in which vectors at ``angle`` share a bucket of ``bits`` signs with chance MEETING, at least TABLES."""
    together = (1 - angle / np.pi) ** bits
    return max(TABLES, int(np.ceil(np.log(1 - MEETING) / np.log1p(-together))))


def projections(vectors: DataFrame, bits: int, seed: int, angle: float) -> DataFrame:
    """(bucket, id): a bucket per vector and table, each from the signs of ``bits`` random projections."""
    tables = tables_for(bits, angle)

    def project(batches: Batches) -> Batches:
        for batch in by_length(batches, "vector"):
            rows = matrix(batch.column("vector"))
            planes = np.random.default_rng([seed, rows.shape[1]]).standard_normal((rows.shape[1], tables * bits))
            signs = (rows @ planes > 0).reshape(len(rows), tables, bits)
            bucket = signs @ (1 << np.arange(bits)) + (np.arange(tables) << bits) + (rows.shape[1] << 40)
            yield pa.record_batch([pa.array(bucket.ravel()), pa.array(np.repeat(batch.column("id").to_numpy(), tables))],
                                  ["bucket", "id"])

    return vectors.mapInArrow(project, "bucket long, id long")


def classes(vectors: DataFrame, buckets: DataFrame, angle: float) -> DataFrame:
    """(id, leader, turn): each vector's leader and the angle to it, at most half of ``angle``.

    The smallest id of a bucket claims the vectors near it; a vector that is
    claimed itself leads no one.  Unclaimed vectors lead themselves.
    """

    def claim(batches: Batches) -> Batches:
        for batch in by_length(batches, "vector"):
            cosine = np.einsum("ij,ij->i", matrix(batch.column("vector")), matrix(batch.column("lead")))
            turn = np.arccos(np.clip(cosine, -1, 1))
            near = pa.array(turn <= angle / 2 - SLACK)
            yield pa.record_batch([batch.column("id"), batch.column("leader"), pa.array(turn)], ["id", "leader", "turn"]).filter(near)

    heads = buckets.groupBy("bucket").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = buckets.join(heads, "bucket").where("id != leader").select("id", "leader").distinct()
    pairs = pairs.join(vectors, "id").join(vectors.select(F.col("id").alias("leader"), F.col("vector").alias("lead")), "leader")
    claims = materialize(pairs.select("id", "leader", "vector", "lead").mapInArrow(claim, "id long, leader long, turn double"),
                         "vector-classes")
    free = claims.join(claims.select(F.col("id").alias("leader")).distinct(), "leader", "left_anti")
    taken = free.groupBy("id").agg(F.min(F.struct("leader", "turn")).alias("c")).select("id", "c.*")
    return vectors.select("id").join(taken, "id", "left").select(
        "id", F.coalesce("leader", "id").alias("leader"), F.coalesce("turn", F.lit(0.0)).alias("turn"))


def compare_groups(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """(src, dst, turn): for each member of a group (center, id) its nearest other
    members, and all those within its reach.  Groups are taken in runs of GROUP."""

    def nearest(ids: np.ndarray, rows: np.ndarray, reach: np.ndarray) -> list[np.ndarray]:
        turn = np.arccos(np.clip(rows @ rows.T, -1, 1))
        np.fill_diagonal(turn, np.inf)
        rank = turn.argsort(1).argsort(1)
        a, b = np.nonzero(np.isfinite(turn) & ((rank < NEIGHBOURS) | (turn <= reach[:, None] + reach)))
        return [ids[a], ids[b], turn[a, b]]

    def compare(batches: Batches) -> Batches:
        for batch in by_length(batches, "vector"):
            center, ids = batch.column("center").to_numpy(), batch.column("id").to_numpy()
            rows, reach = matrix(batch.column("vector")), batch.column("reach").to_numpy()
            first = np.flatnonzero(np.r_[True, center[1:] != center[:-1]])
            found = [np.empty((3, 0))]
            for start, end in zip(first, np.r_[first[1:], len(center)], strict=True):
                for at in range(start, end, GROUP):
                    part = slice(at, min(at + GROUP, end))
                    found.append(nearest(ids[part], rows[part], reach[part]))
            src, dst, turn = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.record_batch([pa.array(src.astype(np.int64)), pa.array(dst.astype(np.int64)), pa.array(turn)], ["src", "dst", "turn"])

    rows = members.join(vectors, "id").repartition("center").sortWithinPartitions("center", F.xxhash64("center", "id"))
    return rows.select("center", "id", "vector", "reach").mapInArrow(compare, "src long, dst long, turn double")


def shortlist(pairs: DataFrame, reach: DataFrame) -> DataFrame:
    """The nearest NEIGHBOURS of each src; a list full of vectors within reach grows to twice their number."""
    near = F.array_sort(F.collect_set(F.struct("turn", "dst")))
    lists = pairs.groupBy("src").agg(near.alias("near")).join(reach.select(F.col("id").alias("src"), "reach"), "src")
    within = F.size(F.filter("near", lambda n: n["turn"] <= F.col("reach") * 2))
    kept = F.slice("near", 1, F.greatest(F.lit(NEIGHBOURS), within * 2))
    return lists.select("src", F.explode(kept).alias("n")).select("src", "n.dst", "n.turn")


def audit(vectors: DataFrame, pairs: DataFrame) -> float:
    """Share of the true links of about AUDITED vectors, compared with all, that ``pairs`` has."""
    total = max(1, vectors.count())
    asked = vectors.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1_000_003)) < 1_000_003 * AUDITED / total).toArrow().combine_chunks()

    def search(batches: Batches) -> Batches:
        queries = list(by_length(iter(asked.to_batches()), "vector"))
        for batch in by_length(batches, "vector"):
            rows, ids, reach = matrix(batch.column("vector")), batch.column("id").to_numpy(), batch.column("reach").to_numpy()
            for query in queries:
                wanted = matrix(query.column("vector"))
                if wanted.shape[1] == rows.shape[1]:
                    turn = np.arccos(np.clip(wanted @ rows.T, -1, 1))
                    a, b = np.nonzero(turn <= query.column("reach").to_numpy()[:, None] + reach)
                    yield pa.record_batch([query.column("id").take(pa.array(a)), pa.array(ids[b])], ["src", "dst"])

    return known_share(vectors.mapInArrow(search, "src long, dst long").where("src != dst"), pairs)


def known_share(links: DataFrame, pairs: DataFrame) -> float:
    """Share of ``links`` (src, dst) that ``pairs`` has; 1 if there are none."""
    found = links.join(pairs.select("src", "dst", F.lit(1).alias("hit")), ["src", "dst"], "left").agg(
        F.count(F.lit(1)).alias("all"), F.count("hit").alias("hits")).first()
    return found["hits"] / found["all"] if found["all"] else 1.0


def within_reach(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """(src, dst, turn), both ways and once each: the ``pairs`` whose angle is within their added reach."""
    reach = vectors.select("id", "reach")
    near = pairs.join(reach.toDF("src", "r1"), "src").join(reach.toDF("dst", "r2"), "dst").where("turn <= r1 + r2")
    near = near.select("src", "dst", "turn")
    return materialize(near.unionByName(near.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "turn"))
                       .groupBy("src", "dst").agg(F.min("turn").alias("turn")), "neighbours")


def neighbour_pairs(vectors: DataFrame, bits: int, angle: float) -> DataFrame:
    """(src, dst, turn), both ways: pairs of ``vectors`` (id, vector, reach) whose angle is within their added reach."""
    def search(seed: int) -> DataFrame:
        buckets = projections(vectors.select("id", "vector"), bits, seed, angle).withColumnRenamed("bucket", "center")
        return materialize(compare_groups(buckets, vectors), "neighbours")

    graph, links, seed, start = None, -1, 1, search(1)
    while True:
        while True:
            pairs = start if graph is None else start.unionByName(graph)
            graph = materialize(shortlist(pairs, vectors), "neighbours")
            both = graph.select("src", "dst").unionByName(graph.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            own = vectors.select(F.col("id").alias("center"), "id")
            before, links = links, graph.join(vectors, F.col("src") == F.col("id")).where("turn <= 2 * reach").count()
            if links == before:
                break
            start = compare_groups(both.select(F.col("src").alias("center"), F.col("dst").alias("id")).unionByName(own).distinct(), vectors)
        within, seed = within_reach(graph, vectors), seed + 1
        start = search(seed)
        fresh = within_reach(start, vectors)
        if known_share(fresh, within) >= RECALL and audit(vectors, within) >= RECALL:
            return materialize(within.unionByName(fresh).groupBy("src", "dst").agg(F.min("turn").alias("turn")), "neighbours")


def linked_members(pairs: DataFrame, members: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """(id, other, n): for each member of class src the links into class dst, and one of them.

    Classes come in blocks of about GROUP members, and a pair of blocks is compared at
    once, so no row is made per pair of members.
    """
    def count(batches: Batches) -> Batches:
        for batch in batches:
            found = [np.empty((3, 0), np.int64)]
            for own, others in zip(batch.column("own"), batch.column("others"), strict=True):
                own, others = own.values, others.values
                near = matrix(own.field("vector")) @ matrix(others.field("vector")).T >= cosine
                n, ids = near.sum(1), others.field("id").to_numpy()
                found.append(np.stack([own.field("id").to_numpy(), ids[near.argmax(1)], n])[:, n > 0])
            yield pa.record_batch([pa.array(c) for c in np.concatenate(found, 1)], ["id", "other", "n"])

    # By a hash, so that a task that runs again makes the same blocks.
    block = F.pmod(F.xxhash64("id", F.lit(3)), F.ceil(F.col("size") / GROUP))
    blocks = materialize(members.join(pairs.select(F.col("src").alias("leader")).distinct(), "leader", "left_semi")
                         .join(vectors.select("id", "vector"), "id").groupBy("leader", block.alias("block"))
                         .agg(F.collect_list(F.struct("id", "vector")).alias("members")), "vector-classes")
    rows = pairs.join(blocks.select(F.col("leader").alias("src"), F.col("members").alias("own")), "src")
    rows = rows.join(blocks.select(F.col("leader").alias("dst"), F.col("members").alias("others")), "dst")
    return rows.select("own", "others").mapInArrow(count, "id long, other long, n long")


def vector_groups(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Per row of ``embeddings`` (vec_id, embedding): vec_id, n_links (other
    vectors with at least ``cosine``), component_id (the smallest vec_id that
    links reach) and kept (whether that is the vector itself).

    Vectors that are null, zero or hold null or non-finite numbers link with
    nothing, nor do vectors of different length.  vec_id should be unique and not null.
    """
    angle = float(np.arccos(cosine))
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    # Single precision stays as it is where vectors are moved; all comparing is done in double precision.
    kind = "array<float>" if dict(embeddings.dtypes)["embedding"] == "array<float>" else "array<double>"
    vectors = materialize(embeddings.where(
        F.col("vec_id").isNotNull() & whole & F.exists("embedding", lambda x: x != 0)
    ).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast(kind).alias("vector")), "vectors")
    # About eight unrelated vectors share a bucket.
    bits = max(2, vectors.count().bit_length() - 3)
    members = materialize(classes(vectors, materialize(projections(vectors, bits, 0, angle / 2), "vectors"), angle), "vector-classes")
    sizes = members.groupBy("leader").agg(F.count(F.lit(1)).alias("size"), F.max("turn").alias("radius"))
    sizes = materialize(sizes, "vector-classes")
    leaders = vectors.join(sizes, F.col("id") == F.col("leader"))
    pairs = neighbour_pairs(
        materialize(leaders.select("id", "vector", (F.col("radius") + angle / 2).alias("reach")), "vectors"), bits, angle)

    pairs = pairs.join(sizes.toDF("src", "src_size", "r1"), "src").join(sizes.toDF("dst", "dst_size", "r2"), "dst")
    single = (F.col("r1") == 0) & (F.col("r2") == 0)
    sure = F.when(single, F.cos("turn") >= cosine).otherwise(F.col("turn") + F.col("r1") + F.col("r2") <= angle - SLACK)
    pairs = materialize(pairs.select("src", "dst", "dst_size", single.alias("single"), sure.alias("sure")), "neighbours")
    members = members.join(sizes, "leader").select("id", "leader", "size")
    partly = materialize(linked_members(pairs.where("not sure and not single").select("src", "dst"), members, vectors, cosine), "neighbours")
    links = connected_components(
        members.select(F.col("id").alias("src"), F.col("leader").alias("dst"))
        .unionByName(pairs.where("sure").select("src", "dst"))
        .unionByName(partly.select(F.col("id").alias("src"), F.col("other").alias("dst"))))
    counts = (
        members.join(pairs.where("sure").groupBy(F.col("src").alias("leader")).agg(F.sum("dst_size").alias("whole")), "leader", "left")
        .join(partly.groupBy("id").agg(F.sum("n").alias("some")), "id", "left")
        .select("id", (F.col("size") - 1 + F.coalesce("whole", F.lit(0)) + F.coalesce("some", F.lit(0))).alias("n"))
    )
    return (
        embeddings.select(F.col("vec_id").cast("long").alias("id"))
        .join(counts, "id", "left").join(links.withColumnRenamed("node", "id"), "id", "left")
        .select(F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"), (F.coalesce("component", "id") == F.col("id")).alias("kept"))
    )
