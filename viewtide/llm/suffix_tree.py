"""Suffix trees of word-number sequences and the common extensions they answer.

``SuffixTree`` is built online in linear time (Ukkonen).  A tour over the tree
then lists the suffixes in order; between two of them the tour climbs no higher
than the node where they part, so the shallowest turn on the way gives the
length of their common start.  A table over spans of powers of two answers that
in constant time for whole arrays of questions.
"""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffix tree of ``text``, positive numbers; an end mark of 0 is added."""

    def __init__(self, text: list[int]) -> None:
        self.size = len(text)
        self.symbols = max(text, default=0) + 1
        self._grow([*text, 0])

    def _grow(self, text: list[int]) -> None:
        symbols, open_end = self.symbols, len(text)
        edges: dict[int, int] = {}  # node * symbols + first symbol: child
        first, last, link = [0], [0], [0]  # the label of the edge into a node; suffix links
        node = edge = matched = pending = 0
        for place, symbol in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not matched:
                    edge = place
                key = node * symbols + text[edge]
                child = edges.get(key)
                parent = node
                if child is not None:
                    span = last[child] - first[child]
                    if matched >= span:  # walk down
                        node, edge, matched = child, edge + span, matched - span
                        continue
                    split = first[child] + matched
                    if text[split] == symbol:  # the rest is in the tree already
                        matched += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    parent = edges[key] = len(first)
                    first.append(first[child])
                    last.append(split)
                    link.append(0)
                    first[child] = split
                    edges[parent * symbols + text[split]] = child
                    if unlinked:
                        link[unlinked] = parent
                    unlinked = parent
                elif unlinked:
                    link[unlinked] = node
                    unlinked = 0
                edges[parent * symbols + symbol] = len(first)
                first.append(place)
                last.append(open_end)
                link.append(0)
                pending -= 1
                if node:
                    node = link[node]
                elif matched:
                    matched -= 1
                    edge = place - pending + 1
        self._edges = np.fromiter(edges.keys(), np.int64, len(edges)), np.fromiter(edges.values(), np.int64, len(edges))
        self._labels = np.array(last, np.int64) - np.array(first, np.int64)

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes (first places) in order, and how many symbols each shares with the one before.

        ``descending`` turns the order of symbols round; a suffix still comes
        before those that go on after it.
        """
        keys, children = self._edges
        parents, symbols = np.divmod(keys, self.symbols)
        # The next child on a stack is taken from its end.
        order = np.lexsort((np.where(symbols > 0, symbols if descending else -symbols, self.symbols), parents))
        nodes = len(self._labels)
        starts = np.searchsorted(parents[order], np.arange(nodes + 1)).tolist()
        ordered, labels, total = children[order].tolist(), self._labels.tolist(), self.size + 1
        suffixes, shared = [], []
        stack, depths, turn = [0], [0] * nodes, 0
        while stack:
            node = stack.pop()
            if node < 0:  # back at a parent, whose next child follows
                turn = depths[~node]
                continue
            depth = depths[node]
            begin, end = starts[node], starts[node + 1]
            if begin == end:
                suffixes.append(total - depth)
                shared.append(turn)
                continue
            for child in ordered[begin:end]:
                depths[child] = depth + labels[child]
                stack += (child, ~node)
            stack.pop()  # no turn before the first child
        return np.array(suffixes), np.array(shared)


class CommonStarts:
    """Lengths of the common starts of any two suffixes of a tree."""

    def __init__(self, suffixes: np.ndarray, shared: np.ndarray) -> None:
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self._lowest = [shared.astype(np.int32)]
        step = 1
        while 2 * step <= len(shared):
            below = self._lowest[-1]
            self._lowest.append(np.minimum(below[:-step], below[step:]))
            step *= 2

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from ``a`` and from ``b`` share; no two are the same."""
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp(high - low)[1] - 1  # the largest power of two that fits
        found = np.empty(len(low), np.int64)
        for k in np.unique(level).tolist():
            at = level == k
            table = self._lowest[k]
            found[at] = np.minimum(table[low[at] + 1], table[high[at] + 1 - (1 << k)])
        return found
