"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with a smallest period that no neighbouring word
extends.  Every run has a root that is the longest Lyndon word at its place for
one of the two orders of the alphabet, so there are at most two candidates a
word; each is extended in both directions by common extensions from the suffix
trees of the words and of their reversal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.llm.suffix_tree import CommonStarts, SuffixTree

#: Odd multiplier that mixes word numbers into one number per word sequence.
MIX = np.uint64(0x9E3779B97F4A7C15)


def _next_smaller(rank: list[int]) -> np.ndarray:
    """Per place the next one with a smaller rank, or the end: there the longest Lyndon word ends."""
    size = len(rank)
    following = [size] * size
    for i in range(size - 2, -1, -1):
        j = i + 1
        while j < size and rank[j] > rank[i]:
            j = following[j]
        following[i] = j
    return np.array(following, np.int64)


def find_runs(words: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """(start, length, period) of the runs of ``words`` (positive numbers), by start and period."""
    size = len(words)
    tree = SuffixTree(words.tolist())
    tour = tree.tour()
    ahead, behind = CommonStarts(*tour), CommonStarts(*SuffixTree(words[::-1].tolist()).tour())
    runs = []
    for suffixes in (tour[0], tree.tour(descending=True)[0]):
        rank = np.empty(size + 1, np.int64)
        rank[suffixes] = np.arange(size + 1)
        start = np.arange(size)
        end = _next_smaller(rank[:size].tolist())
        period = end - start
        start, end, period = (x[period * min_exponent <= size] for x in (start, end, period))
        # Place i of the words is followed, backwards, by the reversal from size - i on.
        after, before = ahead.lengths(start, end), behind.lengths(size - start, size - end)
        length = before + period + after
        long = length >= np.maximum(min_length, min_exponent * period)
        runs.append(np.stack([start - before, length, period], axis=1)[long])
    found = np.unique(np.concatenate(runs), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def repeating_stretches(words: np.ndarray, min_length: int, min_exponent: int) -> list[tuple[int, int]]:
    """Stretches (start, end) outside which no run can lie.

    In a run of ``min_length`` words and ``min_exponent`` periods, every
    sequence of a certain number of words occurs again one period on or back.
    Only stretches made of such repeated sequences are searched.
    """
    size = max(1, min_length - -(-2 * min_length // min_exponent))
    count = len(words) - size + 1
    if len(words) < min_length:
        return []
    code = np.zeros(count, np.uint64)
    for i in range(size):
        code = (code ^ words[i:i + count].astype(np.uint64)) * MIX
        code ^= code >> np.uint64(29)
    order = np.argsort(code)
    same = code[order[1:]] == code[order[:-1]]
    repeated = np.zeros(count + 2, np.int8)
    repeated[order[1:][same] + 1] = repeated[order[:-1][same] + 1] = 1
    edges = np.flatnonzero(np.diff(repeated))
    ends = edges[1::2] + size - 1
    return [(a, b) for a, b in zip(edges[::2].tolist(), ends.tolist(), strict=True) if b - a >= min_length]


def text_runs(words: list[bytes], min_length: int, min_exponent: int) -> np.ndarray:
    """(start, length, period) of all runs of a text's words, by start and period."""
    numbers: dict[bytes, int] = {}
    coded = np.array([numbers.setdefault(word, len(numbers) + 1) for word in words], np.int64)
    found = [np.empty((0, 3), np.int64)]
    for start, end in repeating_stretches(coded, min_length, min_exponent):
        part = np.unique(coded[start:end], return_inverse=True)[1] + 1
        found.append(find_runs(part, min_length, min_exponent) + [start, 0, 0])
    return np.concatenate(found)


def periodic_runs(documents: DataFrame, min_length: int = 24, min_exponent: int = 3) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_words, runs and collapsed_text.

    Words are separated by space and the control characters 0x09 to 0x0D and
    counted from 0.  ``runs`` lists (start, length, period) of every run of at
    least ``min_length`` words and ``min_exponent`` (2 or more) periods, by start and period.
    ``collapsed_text`` has the words, joined by one space, that no run holds
    after its first period.  A null text counts as empty: no words, no runs.
    A task holds one batch of texts and the trees of one text at a time.
    """
    if min_exponent < 2:
        raise ValueError("a run has at least two periods")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, collapsed = [], [], []
            for text in batch.column("text"):
                words = (text.as_py() or b"").split()
                found = text_runs(words, min_length, min_exponent)
                counts.append(len(words))
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found.tolist()])
                if len(found):
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, found[:, 0] + found[:, 2], 1)
                    np.add.at(change, found[:, 0] + found[:, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]
                collapsed.append(b" ".join(words))
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(runs, RUNS), pa.array(collapsed, pa.binary()),
            ], ["doc_id", "n_words", "runs", "collapsed_text"])

    kind = "array<struct<start:long,length:long,period:long>>"
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    found = rows.mapInArrow(scan, f"doc_id long, n_words long, runs {kind}, collapsed_text binary")
    return found.withColumn("collapsed_text", F.col("collapsed_text").cast("string"))


RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document its number of runs, the run with most periods (ties: first
    start, then shortest period) and digests of all runs and of the text without repeats.

    Without a run, start, length, period and exponent_milli (periods of the run
    in thousandths, rounded down) are null.
    """
    def more_periods(a, b):
        return F.when(a["length"] * b["period"] > b["length"] * a["period"], -1).when(
            a["length"] * b["period"] < b["length"] * a["period"], 1).when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int")).otherwise(
            F.signum(a["period"] - b["period"]).cast("int"))

    top = F.get(F.array_sort("runs", more_periods), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return periodic_runs(documents).withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
