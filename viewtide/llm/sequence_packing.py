"""Pack tokenised documents into fixed-length training sequences.

Sum-of-squares packing: sequences being filled are counted by the gap they
have left, and a piece goes where the sum of the squared counts becomes
smallest.  That keeps sequences with many different gaps open, so that later
pieces close them exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.llm.word_encoding import shared_encoder
from viewtide.session import materialize

#: Pieces packed together; each group leaves a handful of sequences unfilled.
GROUP_PIECES = 1 << 16

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int, place: str | None = None
) -> DataFrame:
    """Every document's ids with ``end_id`` behind them, cut into pieces of at
    most ``sequence_length``: (doc_id, piece, start, length, ids_crc32, place).
    The last is the document's column ``place``, or null.

    Null text counts as empty and gives one piece, the end id.  Repeated rows
    each give their own pieces.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        for batch in batches:
            doc_ids, places = batch.column("doc_id"), batch.column("place")
            for first, _, ids, counts in encoder.encode(batch.column("text")):
                data = memoryview(np.insert(ids, np.cumsum(counts), end_id).astype("<u4")).cast("B")
                lengths = counts + 1
                pieces = -(-lengths // sequence_length)
                owner = np.repeat(np.arange(len(lengths)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * sequence_length
                size = np.minimum(lengths[owner] - start, sequence_length)
                at = (np.cumsum(lengths) - lengths)[owner] + start
                sums = [zlib.crc32(data[4 * a:4 * (a + n)]) for a, n in zip(at.tolist(), size.tolist(), strict=True)]
                yield pa.record_batch(
                    [doc_ids.take(pa.array(owner + first)), pa.array(piece, pa.int32()), pa.array(start),
                     pa.array(size), pa.array(sums, pa.int64()), places.take(pa.array(owner + first))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "place"],
                )

    at = (F.col(place) if place else F.lit(None)).cast("long").alias("place")
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), at)
    return rows.mapInArrow(cut, f"{PIECES}, place long")


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the place in it of every piece, longest pieces first.

    Changes are compared without their constant parts (at most one), so a near
    tie goes to a sequence that is open already.
    """
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    counts = np.zeros(capacity, np.int64)  # open sequences per gap; a full one has gap 0 and isn't counted
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if size < capacity:
            # Half the change of the sum of squares when a gap shrinks by size.
            change = np.where(counts[size:] > 0, counts[:capacity - size] - counts[size:], len(lengths) + 1)
            best = int(change.argmin())
            if change[best] <= counts[capacity - size]:
                gap = size + best
                counts[gap] -= 1
                sequence[i], offset[i] = open_by_gap[gap].pop(), capacity - gap
                if best:
                    counts[best] += 1
                    open_by_gap[best].append(int(sequence[i]))
                continue
            counts[capacity - size] += 1
            open_by_gap[capacity - size].append(made)
        sequence[i] = made
        made += 1
    return sequence, offset


def pack_sequences(pieces: DataFrame, sequence_length: int) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``sequence_length``.

    Groups of about GROUP_PIECES are packed independently.  Pieces with a place
    (evenly used numbers from 0) are grouped with those next to them, and
    sequences are numbered by their first piece in that order.  Pieces without
    one are dealt at random.  A sequence is gapless from offset 0.  No rows
    give no rows.
    """
    count, last = pieces.agg(F.count(F.lit(1)), F.max("place")).first()
    groups = -(-count // GROUP_PIECES) or 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "doc_id", "piece"], kind="stable")
        sequence, offset = sum_of_squares(rows["length"].to_numpy(), sequence_length)
        _, first, sequence = np.unique(sequence, return_index=True, return_inverse=True)
        sequence = first.argsort().argsort()[sequence]
        return rows.drop(columns=["group", "place"]).assign(
            sequence_id=(rows["group"].to_numpy(np.int64) << 32) + sequence, offset=offset
        )

    at_random = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    in_order = F.floor(F.col("place") * groups / ((last or 0) + 1))
    dealt = pieces.withColumn("group", F.coalesce(in_order, at_random).cast("int"))
    return dealt.groupBy("group").applyInPandas(pack, f"{PIECES}, sequence_id long, offset long")


def pack_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, sequence_length: int, place: str | None = None
) -> DataFrame:
    """Tokenise and pack all ``documents`` (doc_id, text): one row per piece.

    With ``place``, a column of evenly used numbers from 0, sequences follow that order.
    """
    pieces = materialize(token_pieces(documents, tokenizer_file, end_id, sequence_length, place), "token-pieces")
    return pack_sequences(pieces, sequence_length)
