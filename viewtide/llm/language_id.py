"""Language of documents by n-gram filters that answer for all languages at once.

Each language has a Bloom filter of its n-grams.  The filters are sliced: one
cell holds a bit per language, so two cell reads tell every language that may
contain an n-gram.  A document's matches are counted per language, corrected
for the filter's false matches, and the best covered language wins.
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

GRAM = 4
CELL_BITS = 18
UNDETERMINED = "und"
#: An n-gram belongs to a language that uses it at least this often ...
LEAST_RATE = 1e-5
#: ... and at least this share as often as the language that uses it most.
LEAST_SHARE = 0.2


def _cells(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both cells of each n-gram, from separate bits of one hash."""
    hashed = codes * SPREAD
    return hashed >> np.uint64(64 - CELL_BITS), (hashed >> np.uint64(64 - 2 * CELL_BITS)) & np.uint64((1 << CELL_BITS) - 1)


@dataclass
class LanguageFilters:
    """``cells``: per 64 of the ``languages`` a row of words, with a bit for each of them in every cell."""

    languages: list[str]
    cells: np.ndarray

    @classmethod
    def build(cls, languages: list[str], codes: np.ndarray, language: np.ndarray) -> LanguageFilters:
        cells = np.zeros((-(-len(languages) // 64), 1 << CELL_BITS), np.uint64)
        for at in _cells(codes.astype(np.uint64)):
            np.bitwise_or.at(cells, (language // 64, at), np.uint64(1) << (language % 64).astype(np.uint64))
        return cls(languages, cells)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (share of n-grams the language covers) of binary ``texts``."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        found = np.zeros((len(self.languages), len(texts)))
        total = np.zeros(len(texts))
        for data, first, owner in runs(texts, letters_only=True):
            codes = grams(data, GRAM)
            a, b = _cells(codes)
            letters = codes != blank(GRAM)
            np.add.at(total, owner, np.add.reduceat(letters, first, dtype=np.int64))
            for i in range(len(self.languages)):
                if i % 64 == 0:
                    known = self.cells[i // 64][a] & self.cells[i // 64][b]
                bits = (known >> np.uint64(i % 64)).astype(np.uint8) & letters
                np.add.at(found[i], owner, np.add.reduceat(bits, first, dtype=np.int64))
        # A gram that a language lacks still matches when both its cells are taken.
        taken = np.array([np.mean(self.cells[i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(self.languages))])
        chance = (taken**2)[:, None]
        share = np.clip((found / np.maximum(total, 1) - chance) / (1 - np.minimum(chance, 0.999)), 0, 1)
        best = share.argmax(0)
        names = [self.languages[i] if has_letter(t.as_py()) else UNDETERMINED for i, t in zip(best, texts, strict=True)]
        score = np.where(np.array(names) == UNDETERMINED, 0.0, share[best, np.arange(len(best))])
        return names, score


def has_letter(text: bytes | None) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace"))) if text else False


def learn_filters(documents: DataFrame, sample_per_language: int = 5000) -> LanguageFilters:
    """Filters from ``documents`` (doc_id, text, lang) in the training part.

    N-grams are counted over about ``sample_per_language`` documents of each
    language, chosen by a hash of doc_id.  At most 1 / LEAST_RATE n-grams of a
    language reach the filters.  Rows without lang are left out; if no
    others are there, the filters know no language.
    """
    known = documents.where(in_training(F.col("doc_id")) & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilters.build([], np.empty(0, np.int64), np.empty(0, np.int64))
    table = [(name, i, sample_per_language / sizes[name]) for i, name in enumerate(languages)]
    parts = documents.sparkSession.createDataFrame(table, "lang string, language int, part double")
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.col("part") * 1_000_003

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("language").to_numpy()
            for data, first, owner in runs(batch.column("text"), letters_only=True):
                codes = grams(data, GRAM)
                language = np.repeat(labels[owner], np.diff(np.r_[first, len(codes)]))
                keep = codes != blank(GRAM)
                both, n = np.unique(codes[keep] << np.uint64(32) | language[keep].astype(np.uint64), return_counts=True)
                yield pa.record_batch(
                    [pa.array((both >> np.uint64(32)).astype(np.int64)), pa.array((both & np.uint64(0xFFFFFFFF)).astype(np.int32)),
                     pa.array(n)], ["gram", "language", "n"])

    sample = known.select("doc_id", "text", "lang").join(F.broadcast(parts), "lang").where(chosen)
    counted = sample.select(F.col("text").cast("binary"), "language").mapInArrow(
        count, "gram long, language int, n long").groupBy("gram", "language").agg(F.sum("n").alias("n"))
    counted = materialize(counted, "language-grams")  # texts are read once
    totals = np.zeros(len(languages))
    table = counted.groupBy("language").agg(F.sum("n").alias("n")).collect()
    for row in table:
        totals[row["language"]] = row["n"]
    rate = F.col("n") / F.get(F.array(*map(F.lit, np.maximum(totals, 1).tolist())), F.col("language"))
    usual = counted.withColumn("rate", rate).where(F.col("rate") >= LEAST_RATE)
    own = usual.join(usual.groupBy("gram").agg(F.max("rate").alias("most")), "gram").where(
        F.col("rate") >= LEAST_SHARE * F.col("most")).select("gram", "language").toArrow()
    return LanguageFilters.build(languages, own["gram"].to_numpy(), own["language"].to_numpy())


def identify(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """All columns of ``documents`` with lang_pred and score behind them.

    ``und`` with score 0 where text is null or has no letter.  Only text decides.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = filters.predict(batch.column(text).cast(pa.binary()))
            yield pa.record_batch([*batch.columns, pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                  [*batch.schema.names, "lang_pred", "score"])

    names = [c for c in documents.columns if c not in ("lang_pred", "score")]
    text = [c.lower() for c in names].index("text")
    rows = documents.select(*[f"`{c}`" for c in names])
    return rows.mapInArrow(predict, rows.select("*").schema.add("lang_pred", "string").add("score", "double"))
