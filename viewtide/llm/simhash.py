"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint has a bit set where over half of its shingle
hashes have it.  Documents whose fingerprints differ in at most a few bits are
linked; the smallest document id that links reach names the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.llm.gray_index import near_components
from viewtide.operators.graphs import connected_components
from viewtide.session import materialize

SEED = 42
#: Shingle hashes whose bits are counted together.
HASH_BLOCK = 1 << 15
#: Keeps the bits of a negative number, of which Python counts only those of its size.
ALL_BITS = (1 << 64) - 1


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash over word shingles of UTF-8 ``text``, ASCII letters in lower case.

    Words are separated by space and the control characters 0x09 to 0x0D.
    Fewer words than a shingle form one; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    join, digest = b" ".join, xxhash.xxh64_intdigest
    total = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, total, HASH_BLOCK):
        part = words[start:start + HASH_BLOCK + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words)), strict=False) if len(words) > shingle_words else [part]
        hashes = np.array([digest(join(s), SEED) for s in shingles], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * set_bits > total, bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint as signed long) of every whole text; null counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column("text")]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(np.array(codes, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(scan, "doc_id long, fingerprint long")


def _gray_rank(code: Column) -> Column:
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _routes(distance: int) -> list[int]:
    """Masks such that codes within ``distance`` bits agree under one of them:
    64 bits in distance + 2 blocks, of which any two are compared."""
    edges = np.linspace(0, 64, distance + 3).round().astype(int).tolist()
    blocks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(codes: DataFrame, distance: int) -> DataFrame:
    """Links that join every two ``codes`` (node, fingerprint; all different)
    within ``distance`` bits, directly or through others of that kind.

    Codes meet in a task per pair of bit blocks on which they agree, sorted by
    Gray rank, and are searched there with the tree of ``gray_index``.  A task
    returns one link per code and block pair at most, however dense a cluster.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            bucket, code, node = rows
            first = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            sizes = np.diff(np.r_[first, len(bucket)])
            found = []
            for start, size in zip(first[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
                part = slice(start, start + size)
                if size == 2:
                    if ((int(code[start]) ^ int(code[start + 1])) & ALL_BITS).bit_count() <= distance:
                        found.append(node[part, None].T)
                    continue
                roots = near_components(code[part].view(np.uint64), distance)
                linked = np.flatnonzero(roots != np.arange(size))
                found.append(np.stack([node[part][linked], node[part][roots[linked]]], axis=1))
            pairs = np.concatenate([np.empty((0, 2), np.int64), *found])
            return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if held.shape[1]:
                # The last bucket may go on in the next batch.
                cut = int(np.flatnonzero(np.r_[True, held[0, 1:] != held[0, :-1]])[-1])
                if cut:
                    yield links(held[:, :cut])
                    held = held[:, cut:]
        if held.shape[1]:
            yield links(held)

    buckets = F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")))
        for i, mask in enumerate(_routes(distance))
    ])
    routed = codes.select("node", "fingerprint", F.explode(buckets).alias("bucket"))
    ordered = routed.repartition("bucket").sortWithinPartitions("bucket", _gray_rank(F.col("fingerprint")))
    return ordered.select("bucket", "fingerprint", "node").mapInArrow(search, "src long, dst long")


def simhash_groups(documents: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, fingerprint (16 hex
    digits) and component_id, the smallest doc_id reachable by links.

    Documents with equal fingerprints count as one node in the search.  Rows
    with a null doc_id have a fingerprint but neither link nor component.
    """
    rows = materialize(fingerprints(documents, shingle_words), "fingerprints")
    codes = materialize(
        rows.where(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprints"
    )
    components = connected_components(near_links(codes, distance))
    named = codes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return rows.join(named, "fingerprint", "left").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )
