"""Runs of repeated words and common starts against plain searches."""

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewtide.llm.periodic_runs import periodic_runs, run_report, text_runs
from viewtide.llm.suffix_tree import CommonStarts, SuffixTree


def naive_runs(words, min_length, min_exponent):
    found = {}
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_length, min_exponent * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = max(end, start + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def some_words(random_, size):
    words = [b"%d" % random_.randrange(random_.choice([1, 2, 3, 5])) for _ in range(size)]
    if size and random_.random() < 0.7:
        start = random_.randrange(size)
        period = random_.randint(1, max(1, (size - start) // 2))
        words = [words[i] if i < start else words[start + (i - start) % period] for i in range(size)]
    return words


@pytest.mark.parametrize("limits", [(24, 3), (2, 2), (6, 3), (10, 2)])
def test_runs_equal_a_plain_search(limits):
    random_ = random.Random(7)
    for _ in range(400):
        words = some_words(random_, random_.randint(0, 70))
        assert [tuple(r) for r in text_runs(words, *limits).tolist()] == naive_runs(words, *limits)


def test_common_starts():
    text = [int(w) + 1 for w in some_words(random.Random(3), 60)]
    suffixes, shared = SuffixTree(text).tour()
    assert [text[i:] for i in suffixes] == sorted(text[i:] for i in range(61))
    a, b = np.triu_indices(60, 1)
    common = CommonStarts(suffixes, shared).lengths(a, b)
    assert all(text[i:i + n] == text[j:j + n] and text[i + n:i + n + 1] != text[j + n:j + n + 1] for i, j, n in zip(a, b, common, strict=True))


REFRAIN = "row your boat gently down the stream "
TEXTS = [None, "", " \n", "once upon a time", REFRAIN * 4, "now " + REFRAIN * 9 + "and home", "la " * 5000, "x" * 100_000, REFRAIN * 4,
         "a\tb\x0bc " * 8 + "middle " + REFRAIN * 5, "é ü " * 12]


def test_report_on_odd_texts(spark):
    schema = "doc_id long, text string, start string, runs int"
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate([*TEXTS, REFRAIN * 4])], schema)
    got = {r.doc_id: r for r in run_report(rows).collect()}
    assert len(got) == len(TEXTS) + 1
    for doc_id, text in enumerate(TEXTS):
        words, row = (text or "").split(), got[doc_id]
        runs = naive_runs(words, 24, 3)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert row.n_runs == len(runs)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        left = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert row.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (row.start, row.length, row.period, row.exponent_milli) == ((*best, 1000 * best[1] // best[2]) if best else (None,) * 4)


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_collapsed_text(spark):
    row = periodic_runs(spark.createDataFrame([(1, "so " + REFRAIN * 5 + "ends")], "doc_id long, text string")).first()
    assert row.collapsed_text == "so " + REFRAIN + "ends" and [tuple(r) for r in row.runs] == [(1, 35, 7)]
    assert periodic_runs(spark.range(1).select(F.lit(None).alias("doc_id"), F.lit(None).alias("text"))).first().collapsed_text == ""
