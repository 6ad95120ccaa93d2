"""Web archives in Zstandard-compressed WARC files, with a shared dictionary.

Each archive starts with a skippable frame that holds the compression
dictionary; then every record is one Zstandard frame.  Pages with equal
payloads are stored once and referred to.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm.binary_files import read_files, write_files

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"
#: An archive is closed once it holds so many bytes.
ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 64 << 10
#: Pages that the dictionary is trained on, and how much of each it looks at.
DICTIONARY_PAGES, DICTIONARY_PAGE_BYTES = 1000, 16 << 10
#: Smaller payloads are always stored.
LEAST_SHARED_BYTES = 1000

RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, problem string"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record with an HTTP response.  With ``refers_to`` it is a
    revisit: the HTTP header states the payload's length, the payload is left out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {p[0].strip().lower(): p[1].strip() for p in pairs if len(p) == 2}


def _page(urn: str) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d*)>", urn)
    if not found:
        raise ValueError(f"unknown record id {urn}")
    return int(found[1]) if found[1] else None


def read_record(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of one
    record.  Raises ValueError when headers, lengths or digest are wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    if not found or not head.startswith(b"WARC/1."):
        raise ValueError("no WARC header")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length", "warc-payload-digest"} - fields.keys()
    if missing:
        raise ValueError(f"missing {', '.join(sorted(missing))}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"Content-Length is {size}, the block has {len(rest) - 4} bytes")
    http, found, payload = rest[:size].partition(b"\r\n\r\n")
    length = int(_fields(http).get("content-length", -1))
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:"))
    kind = fields["warc-type"]
    if kind == "response" and (len(payload) != length or hashlib.sha1(payload).digest() != digest):
        raise ValueError("the payload doesn't match its length or digest")
    if kind == "revisit" and (payload or length < 0 or "warc-refers-to" not in fields):
        raise ValueError("a revisit needs a length and a record it refers to, and no payload")
    refers_to = _page(fields["warc-refers-to"]) if kind == "revisit" else None
    return _page(fields["warc-record-id"]), length, digest.hex(), kind, refers_to


def frames(archive: bytes) -> Iterator[tuple[int, memoryview]]:
    """(magic number, content of a skippable frame or whole other frame) one after the other."""
    view, at = memoryview(archive), 0
    while at < len(view):
        magic = int.from_bytes(view[at:at + 4], "little")
        if magic in SKIPPABLE_FRAMES:
            end = at + 8 + int.from_bytes(view[at + 4:at + 8], "little")
            content = view[at + 8:end]
        else:
            if view[at:at + 4] != ZSTD_MAGIC:
                raise ValueError(f"no frame at byte {at}")
            header = view[at:at + 18]
            end, last = at + zstandard.frame_header_size(header), 0
            while not last:  # a block's header: 1 bit last, 2 bits kind, 21 bits size
                block = int.from_bytes(view[end:end + 3], "little")
                if end + 3 > len(view):
                    break
                last, repeated = block & 1, (block >> 1 & 3) == 1
                end += 3 + (1 if repeated else block >> 3)
            end += 4 * zstandard.get_frame_parameters(header).has_checksum
            content = view[at:end]
        if end > len(view):
            raise ValueError("the last frame is cut short")
        yield magic, content
        at = end


def read_archive(archive: bytes) -> Iterator[bytes | ValueError]:
    """The records of one archive, each decompressed on its own, or what is wrong with it.

    A damaged frame costs its own record; where the next frame begins can't be
    told behind a frame without a sound header, so that one is the last.
    """
    decompressor = zstandard.ZstdDecompressor()
    found = enumerate(frames(archive))
    while True:
        try:
            i, (magic, content) = next(found)
        except StopIteration:
            return
        except (ValueError, zstandard.ZstdError) as wrong:
            yield ValueError(str(wrong))
            return
        if magic == DICTIONARY_FRAME and i == 0:
            data = bytes(content)
            if data.startswith(ZSTD_MAGIC):
                data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
            decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
        elif magic not in SKIPPABLE_FRAMES:
            try:
                yield decompressor.decompressobj().decompress(content)
            except zstandard.ZstdError as wrong:
                yield ValueError(str(wrong))


def train_dictionary(pages: DataFrame) -> bytes:
    """A dictionary from up to DICTIONARY_PAGES pages; empty if they are too few to learn from."""
    part = F.substring("html", 1, DICTIONARY_PAGE_BYTES)
    rows = pages.where(F.length("html") > 0).select(part.cast("binary").alias("html")).limit(DICTIONARY_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(r["html"]) for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, path: str, date: str) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) under ``path``.

    Null html counts as empty.  Of equal payloads of at least LEAST_SHARED_BYTES
    the one with the largest page_id is stored, the others refer to it.
    """
    dictionary = train_dictionary(pages)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        lead = DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary
        archive, size = [lead], 0

        def closed() -> pa.RecordBatch:
            return pa.record_batch([pa.array([b"".join(archive)], pa.binary())], ["content"])

        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                record = record_bytes(page_id.as_py(), url.as_py(), html.as_py() or b"", refers_to.as_py(), date)
                archive.append(compressor.compress(record))
                size += len(archive[-1])
                if size >= ARCHIVE_BYTES:
                    yield closed()
                    archive, size = [lead], 0
        if size:
            yield closed()

    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string").cast("binary"),
        F.sha2(F.col("html").cast("binary"), 256).alias("digest"),
    )
    stored = (
        rows.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "stored")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    records = rows.join(stored, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))
    write_files(records.mapInArrow(compress, "content binary"), path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record under ``path``: page_id, payload_bytes, payload_digest
    (SHA-1 in hex), record_type, refers_to and problem, which says what is
    wrong with a record and is null for a sound one."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for record in read_archive(content.as_py()):
                    try:
                        if isinstance(record, ValueError):
                            raise record
                        rows.append((*read_record(record), None))
                    except ValueError as wrong:
                        rows.append((None, None, None, None, None, str(wrong)))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
                columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      [f.split()[0] for f in RECORD.split(", ")])

    return read_files(spark, path).select("content").mapInArrow(parse, RECORD)
