"""Fixed-width bit packing of unsigned integers with array operations.

Eight values of ``width`` bits fill ``width`` whole bytes, so every eighth
value starts at a byte and all groups of eight are packed at once.  Values are
stored from the lowest bit up.
"""

from __future__ import annotations

import numpy as np


def bits_for(vocabulary_size: int) -> int:
    """The fewest bits that hold every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def _lanes(width: int):
    """For each of eight values: its place in the group, first byte, shift and byte count."""
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        yield lane, byte, shift, (shift + width + 7) // 8


def pack(values: np.ndarray, width: int) -> bytes:
    """``values`` in ``width`` bits each (1 to 32); the last group is filled with zeros."""
    if len(values) and int(values.max()) >> width:
        raise ValueError(f"a value does not fit into {width} bits")
    groups = -(-len(values) // 8)
    rows = np.zeros((groups, 8), np.uint64)
    rows.reshape(-1)[: len(values)] = values
    out = np.zeros((groups, width), np.uint8)
    for lane, byte, shift, count in _lanes(width):
        shifted = rows[:, lane] << np.uint64(shift)
        for k in range(count):
            out[:, byte + k] |= (shifted >> np.uint64(8 * k)).astype(np.uint8)
    return out.tobytes()


def unpack(packed: bytes | memoryview, width: int, count: int) -> np.ndarray:
    """The first ``count`` values of ``pack``'s result."""
    groups = -(-count // 8)
    if len(packed) < groups * width:
        raise ValueError(f"{len(packed)} bytes cannot hold {count} values of {width} bits")
    rows = np.frombuffer(packed, np.uint8, groups * width).reshape(groups, width)
    out = np.empty((groups, 8), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for lane, byte, shift, n in _lanes(width):
        value = np.zeros(groups, np.uint64)
        for k in range(n):
            value |= rows[:, byte + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, lane] = (value >> np.uint64(shift)) & mask
    return out.reshape(-1)[:count]
