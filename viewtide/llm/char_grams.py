"""Character n-grams of many texts at once, as arrays of numbers.

Texts are joined with white space between them and every n-gram of their UTF-8
bytes becomes one 64-bit number.  ASCII letters count in lower case; other
ASCII characters count as space when only letters matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text handled together.  A task needs some 60 bytes of memory for each.
RUN_BYTES = 1 << 19
#: Longer texts are cut into parts of at least this size.
PART_BYTES = 2 << 20
#: White space between texts; n-grams have at most so many bytes.
GAP = 8
#: Odd multiplier of multiplicative hashing: 2^64 over the golden ratio.
SPREAD = np.uint64(0x9E3779B97F4A7C15)

_LOWER = bytes(range(256)).lower()
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in _LOWER)


def in_training(doc_id: Column) -> Column:
    """Two of three documents, the same ones for every model; the others are held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def runs(
    texts: pa.Array, letters_only: bool, part_bytes: int = PART_BYTES
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Joined bytes of some texts (binary; null counts as empty).

    Yields (bytes, first byte of each part, text of each part).  A text of two
    or more times ``part_bytes`` comes in equal parts of at least that size.
    """
    table = _LETTERS if letters_only else _LOWER
    parts, owners, size = [], [], 0
    for i, text in enumerate(texts):
        text = (text.as_py() or b"").translate(table)
        count = max(1, len(text) // part_bytes)
        cuts = [len(text) * k // count for k in range(count + 1)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            parts.append(text[start:end])
            owners.append(i)
            size += end - start + GAP
            if size > RUN_BYTES:
                yield _joined(parts, owners)
                parts, owners, size = [], [], 0
    if parts:
        yield _joined(parts, owners)


def _joined(parts: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + GAP
    # White space comes first, so that no n-gram of one text reaches into the next.
    data = np.frombuffer(b"".join(b" " * GAP + part for part in parts) + b" " * GAP, np.uint8)
    return data, np.cumsum(lengths) - lengths, np.array(owners)


def grams(data: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes (up to 8) from each place on as one number."""
    count = len(data) - GAP
    code = data[:count].astype(np.uint64)
    for i in range(1, size):
        code |= data[i:count + i].astype(np.uint64) << np.uint64(8 * i)
    return code


def blank(size: int) -> int:
    """The number of an n-gram of spaces."""
    return int.from_bytes(b" " * size, "little")
