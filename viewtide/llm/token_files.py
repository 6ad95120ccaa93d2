"""Token ids of a corpus in bit-packed binary files, and their reader.

Each id takes the fewest bits that the vocabulary needs.  Ids are packed in
blocks of BLOCK_IDS whose byte offsets stand in the file, so a reader can
unpack any block alone.  Files follow ascending document ids.

Layout (little-endian): 4 bytes ``TIDS``; uint32 bits per id, ids per block,
documents, blocks; uint64 ids; then per document int64 id (a null id is the
smallest int64) and int64 ids; per block and for the end uint64 byte offset
from the first block; then the blocks.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.llm.binary_files import read_files, write_files
from viewtide.llm.bit_packing import bits_for, pack, unpack
from viewtide.llm.word_encoding import shared_encoder
from viewtide.session import materialize

MAGIC = b"TIDS"
HEAD = struct.Struct("<4sIIIIQ")
BLOCK_IDS = 1 << 16
#: A file is closed once it holds so many ids, after the document that reaches it.
FILE_IDS = 4 << 20
NO_DOCUMENT_ID = np.iinfo(np.int64).min


def encode_file(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray, width: int) -> bytes:
    """One complete file of the documents' ids."""
    blocks = [pack(ids[i:i + BLOCK_IDS], width) for i in range(0, len(ids), BLOCK_IDS)]
    offsets = np.cumsum([0, *map(len, blocks)]).astype("<u8")
    index = np.stack([doc_ids, counts], axis=1).astype("<i8")
    head = HEAD.pack(MAGIC, width, BLOCK_IDS, len(doc_ids), len(blocks), len(ids))
    return b"".join([head, index.tobytes(), offsets.tobytes(), *blocks])


class TokenFile:
    """Random access to the bytes of one file."""

    def __init__(self, content: bytes):
        magic, self.width, self.block_ids, documents, blocks, self.ids = HEAD.unpack_from(content)
        if magic != MAGIC:
            raise ValueError("not a token file")
        index = np.frombuffer(content, "<i8", 2 * documents, HEAD.size).reshape(-1, 2)
        self.doc_ids, self.counts = index[:, 0], index[:, 1]
        at = HEAD.size + index.nbytes
        self.offsets = np.frombuffer(content, "<u8", blocks + 1, at).astype(np.int64)
        self._blocks = memoryview(content)[at + self.offsets.nbytes:]
        if self.counts.sum() != self.ids or len(self._blocks) < self.offsets[-1]:
            raise ValueError("the token file is cut short or its index is wrong")

    def block(self, i: int) -> np.ndarray:
        count = min(self.block_ids, self.ids - i * self.block_ids)
        return unpack(self._blocks[self.offsets[i]:self.offsets[i + 1]], self.width, count)

    def slice(self, start: int, length: int) -> np.ndarray:
        """``length`` ids from place ``start`` on, unpacking only their blocks."""
        if not length:
            return np.empty(0, np.uint32)
        first, last = start // self.block_ids, (start + length - 1) // self.block_ids
        ids = np.concatenate([self.block(i) for i in range(first, last + 1)])
        return ids[start - first * self.block_ids:][:length]


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, vocabulary_size: int, end_id: int) -> None:
    """Encode every whole text of ``documents`` (doc_id, text), each with
    ``end_id`` behind it, into files under ``path`` in ascending doc_id order.

    Null text counts as empty; rows with equal doc_id stay next to each other.
    """
    width = bits_for(vocabulary_size)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def file() -> pa.RecordBatch:
            content = encode_file(*(np.concatenate(x) for x in zip(*held, strict=True)), width)
            held.clear()
            return pa.record_batch([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            doc_ids = batch.column("doc_id").fill_null(NO_DOCUMENT_ID).to_numpy()
            for start, end, ids, counts in encoder.encode(batch.column("text")):
                with_end = np.insert(ids, np.cumsum(counts), end_id).astype(np.uint32)
                held.append((doc_ids[start:end], counts + 1, with_end))
                if sum(len(x[2]) for x in held) >= FILE_IDS:
                    yield file()
        if held:
            yield file()

    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_files(ordered.mapInArrow(encode, "content binary"), path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files under ``path``: doc_id, start (ids of all
    documents before it), n_tokens and ids_crc32 (of its ids as little-endian
    unsigned 32-bit integers)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                file = TokenFile(content.as_py())
                starts = np.cumsum(file.counts) - file.counts
                sums = []
                at, block, ids = 0, 0, np.empty(0, np.uint32)  # ids: unpacked, from place ``at`` on
                for start, count in zip(starts.tolist(), file.counts.tolist(), strict=True):
                    ids, at = ids[start - at:], start
                    if len(ids) < count:
                        more = [ids]
                        while sum(map(len, more)) < count:
                            more.append(file.block(block))
                            block += 1
                        ids = np.concatenate(more)
                    sums.append(zlib.crc32(ids[:count].astype("<u4").tobytes()))
                doc_ids = pa.array(file.doc_ids, mask=file.doc_ids == NO_DOCUMENT_ID)
                yield pa.record_batch(
                    [pa.array([name.as_py()] * len(sums)), pa.array(range(len(sums)), pa.int32()), doc_ids,
                     pa.array(starts), pa.array(file.counts), pa.array(sums, pa.int64())],
                    ["file", "place", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    documents = materialize(
        read_files(spark, path).mapInArrow(
            decode, "file string, place int, doc_id long, start long, n_tokens long, ids_crc32 long"
        ),
        "token-index",
    )
    # One row per file: the ids of the files before it.
    files = documents.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("ids"))
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return documents.join(files, "file").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
