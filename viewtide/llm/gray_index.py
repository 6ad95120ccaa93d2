"""Components of 64-bit fingerprints that differ in few bits.

Fingerprints are sorted by Gray rank, so that neighbours share many bits.  A
tree stands over them: each node holds the bits that all its fingerprints
share (``mask`` says which, ``value`` what they are).  Two nodes are compared
by the bits that both fix; differences add up on the way down, and a pair of
groups is dropped as soon as they exceed the limit.
"""

from __future__ import annotations

import numpy as np

LEAF = 32  # fingerprints under a lowest node
FANOUT = 8  # nodes under a higher one
BLOCK_PAIRS = 1 << 12  # node pairs looked at together


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray order."""
    rank = codes.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> np.uint64(shift))
    return rank


def merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` (the smallest index of each element's component) after linking a[i] and b[i]."""
    while True:
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        apart = low != high
        if not apart.any():
            return roots
        a, b = a[apart], b[apart]
        np.minimum.at(roots, high[apart], low[apart])
        while (shorter := roots[roots]).tobytes() != roots.tobytes():
            roots = shorter


def _levels(codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(first child, mask, value) of the nodes of each level, the lowest first."""
    low = high = codes  # AND and OR of everything below
    levels, width = [], LEAF
    while True:
        first = np.arange(0, len(low), width)
        low, high = np.bitwise_and.reduceat(low, first), np.bitwise_or.reduceat(high, first)
        levels.append((first, ~(low ^ high), low))
        if len(first) <= FANOUT:
            return levels
        width = FANOUT


def _children(parents: np.ndarray, width: int, total: int) -> np.ndarray:
    """Children of each parent, one row each; -1 where the last one has fewer."""
    inside = parents[:, None] * width + np.arange(width)
    return np.where(inside < total, inside, -1)


def _pairs(a: np.ndarray, b: np.ndarray, width: int, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of children of a[i] and b[i], each pair once, and i."""
    left = np.repeat(_children(a, width, total), width, axis=1)
    right = np.tile(_children(b, width, total), (1, width))
    row, column = np.nonzero((left >= 0) & (right >= 0) & (left <= right))
    return left[row, column], right[row, column], row


def near_components(codes: np.ndarray, distance: int) -> np.ndarray:
    """For uint64 ``codes`` in Gray order: the smallest index that each reaches
    by steps of at most ``distance`` differing bits.

    Groups already known to lie in one component are not compared again, so a
    dense cluster doesn't cost the square of its size.
    """
    n = len(codes)
    roots = np.arange(n)
    for step in range(1, min(n, 5)):
        near = np.flatnonzero(np.bitwise_count(codes[step:] ^ codes[:-step]) <= distance)
        roots = merge(roots, near, near + step)
    if n <= 2:
        return roots
    levels = _levels(codes)
    top = len(levels) - 1
    a, b = np.triu_indices(len(levels[top][0]))
    todo = [(top, a, b, np.zeros(len(a), np.int64), np.zeros(len(a), np.uint64))]
    while todo:
        level, a, b, differences, counted = todo.pop()
        if len(a) > BLOCK_PAIRS:
            todo.append((level, a[BLOCK_PAIRS:], b[BLOCK_PAIRS:], differences[BLOCK_PAIRS:], counted[BLOCK_PAIRS:]))
            a, b, differences, counted = (x[:BLOCK_PAIRS] for x in (a, b, differences, counted))
        _, mask, value = levels[level]
        shared = mask[a] & mask[b]
        differences = differences + np.bitwise_count((value[a] ^ value[b]) & shared & ~counted)
        span = LEAF * FANOUT**level
        first = np.arange(0, n, span)
        lowest, highest = np.minimum.reduceat(roots, first), np.maximum.reduceat(roots, first)
        joined = (lowest[a] == highest[a]) & (lowest[b] == highest[b]) & (lowest[a] == lowest[b])
        keep = (differences <= distance) & ~joined
        a, b, differences, shared = a[keep], b[keep], differences[keep], shared[keep]
        if not len(a):
            continue
        if level:
            left, right, row = _pairs(a, b, FANOUT, len(levels[level - 1][0]))
            todo.append((level - 1, left, right, differences[row], shared[row]))
        else:
            left, right, _ = _pairs(a, b, LEAF, n)
            near = np.bitwise_count(codes[left] ^ codes[right]) <= distance
            roots = merge(roots, left[near], right[near])
    return roots
