"""Toxicity scores from character n-grams weighted by how toxic texts use them.

A linear classifier over n-gram frequencies.  Each frequency is scaled by the
naive Bayes log-count ratio of its n-gram, so the classifier starts from what
sets toxic texts apart and only corrects it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.llm.char_grams import SPREAD, blank, grams, in_training, runs
from viewtide.session import materialize

GRAMS = (4, 6)
BUCKET_BITS = 18
#: N-gram buckets that get a weight of their own, the most telling ones.
FEATURES = 8192
THRESHOLD = 0.7
#: A long text is scored in equal passages of at least so many bytes.
PASSAGE_BYTES = 2000


def buckets(data: np.ndarray) -> Iterator[np.ndarray]:
    """The bucket of the n-gram at each place, for each size; -1 for blank ones."""
    for size in GRAMS:
        codes = grams(data, size)
        at = ((codes + np.uint64(size)) * SPREAD >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        at[codes == blank(size)] = -1
        yield at


@dataclass
class ToxicityModel:
    """``weights`` per bucket, with a last one of 0 for blanks, and ``bias``."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of the toxic label for binary ``texts``: that of the most toxic passage."""
        most = np.full(len(texts), -np.inf)
        for data, first, owner in runs(texts, letters_only=False, part_bytes=PASSAGE_BYTES):
            total, count = np.zeros(len(first)), np.zeros(len(first))
            for at in buckets(data):
                total += np.add.reduceat(self.weights[at], first, dtype=np.float64)
                count += np.add.reduceat(at >= 0, first, dtype=np.int64)
            np.maximum.at(most, owner, self.bias + total / np.maximum(count, 1))
        return 1 / (1 + np.exp(-np.clip(most, -30, 30)))


def logistic_regression(
    row: np.ndarray, column: np.ndarray, value: np.ndarray, label: np.ndarray, columns: int, steps: int = 300
) -> tuple[np.ndarray, float]:
    """Weights and bias for sparse features, by full-batch Adam from all ones."""
    weights, bias = np.ones(columns), float(np.log((label.mean() + 1e-6) / (1 - label.mean() + 1e-6)))
    first, second = np.zeros(columns + 1), np.zeros(columns + 1)
    for step in range(1, steps + 1):
        logit = bias + np.bincount(row, value * weights[column], len(label))
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label
        slope = np.append(np.bincount(column, value * error[row], columns) / len(label), error.mean())
        slope[:-1] += 1e-5 * (weights - 1)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return weights, bias


def learn_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> ToxicityModel:
    """A model from ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic) in the training part.

    Fits on about ``max_labelled`` labelled rows, chosen by a hash of doc_id.
    Without any, the model gives every text the score 0.5.
    """
    known = labels.where(in_training(F.col("doc_id")) & F.col("toxic").isNotNull())
    part = max_labelled / max(1, known.count())
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < part * 1_000_003)
    # About max_labelled rows of two numbers: small enough for every executor.
    sample = materialize(documents.join(F.broadcast(known.select("doc_id", "toxic")), "doc_id").select(
        F.col("text").cast("string").cast("binary"), F.col("toxic").cast("int")), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            toxic = (batch.column("toxic").to_numpy() > 0).astype(np.int64)
            for data, first, owner in runs(batch.column("text"), letters_only=False):
                for at in buckets(data):
                    label = np.repeat(toxic[owner], np.diff(np.r_[first, len(at)]))
                    for side in (0, 1):
                        found[side] += np.bincount(at[(label == side) & (at >= 0)], minlength=found.shape[1])
        at = np.flatnonzero(found.any(0))
        yield pa.record_batch([pa.array(at), pa.array(found[0, at]), pa.array(found[1, at])], ["bucket", "clean", "toxic"])

    counted = sample.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    used = np.zeros((2, 1 << BUCKET_BITS))
    for side, name in enumerate(("clean", "toxic")):
        used[side, counted["bucket"].to_numpy()] = counted[name].to_numpy()
    share = (used + 1) / (used + 1).sum(1, keepdims=True)
    ratio = np.log(share[1] / share[0])
    telling = np.sort(np.argsort(-np.abs(ratio) * np.sqrt(share.sum(0)), kind="stable")[:FEATURES])
    feature = np.full((1 << BUCKET_BITS) + 1, -1, np.int32)  # the last one is for blanks
    feature[telling] = np.arange(len(telling))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            keys, counts, total = [], [], np.zeros(n)
            for data, first, owner in runs(batch.column("text"), letters_only=False):
                for at in buckets(data):
                    text = np.repeat(owner, np.diff(np.r_[first, len(at)]))
                    total += np.bincount(text, at >= 0, n)
                    column = feature[at]
                    key, times = np.unique(text[column >= 0] * FEATURES + column[column >= 0], return_counts=True)
                    keys.append(key)
                    counts.append(times)
            keys, place = np.unique(np.concatenate(keys), return_inverse=True)
            value = np.bincount(place, np.concatenate(counts), len(keys)) / total[keys // FEATURES]
            ends = np.searchsorted(keys // FEATURES, np.arange(n + 1)).astype(np.int32)
            yield pa.record_batch(
                [batch.column("toxic"), pa.ListArray.from_arrays(ends, pa.array((keys % FEATURES).astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(value.astype(np.float32)))], ["toxic", "columns", "shares"])

    rows = sample.mapInArrow(features, "toxic int, columns array<int>, shares array<float>").toArrow().combine_chunks()
    if not rows.num_rows:  # no evidence for anything: every text gets an even score
        return ToxicityModel(np.zeros((1 << BUCKET_BITS) + 1, np.float32), 0.0)
    label = (rows["toxic"].to_numpy() > 0).astype(float)
    row = np.repeat(np.arange(len(label)), [len(x) for x in rows["columns"].combine_chunks()])
    column = rows["columns"].combine_chunks().flatten().to_numpy()
    scale = 100 * ratio[telling]
    weights, bias = logistic_regression(
        row, column, rows["shares"].combine_chunks().flatten().to_numpy() * scale[column], label, len(telling))
    table = np.zeros((1 << BUCKET_BITS) + 1, np.float32)
    table[telling] = weights * scale
    return ToxicityModel(table, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, score (0 to 1) and
    predicted (1 from THRESHOLD on).  Null counts as the empty text, which
    gets the score of a text without evidence."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.score(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))],
                                  ["doc_id", "score", "predicted"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))
    return rows.mapInArrow(scored, "doc_id long, score double, predicted int")
