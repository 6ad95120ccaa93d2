"""Exact histogram of documents by encoded length, with running totals.

One row per length answers how many documents and tokens a corpus has, which
share of documents fits a context of that length, and how many tokens remain
if longer documents are cut there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtide.llm.word_encoding import shared_encoder
from viewtide.session import materialize

#: Lengths per block of the two-level running sums.
BLOCK = 256


def length_counts(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """(length, documents): whole texts per number of token ids; null counts as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, found = shared_encoder(tokenizer_file), Counter()
        for batch in batches:
            for _, _, _, counts in encoder.encode(batch.column(0), want_ids=False):
                found.update(counts.tolist())
        yield pa.record_batch([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())],
                              ["length", "documents"])

    counts = documents.select(F.col("text").cast("string")).mapInArrow(count, "length long, documents long")
    return counts.groupBy("length").agg(F.sum("documents").alias("documents"))


def length_histogram(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per length that occurs, for a context limit of that length:

    - documents, tokens: of exactly this length;
    - documents_over: longer documents, which the limit cuts;
    - tokens_over: all tokens of the longer documents;
    - truncated_tokens: tokens of the corpus when cut at this limit;
    - quantile: share of documents of at most this length.

    An empty table gives no rows.  Running sums are taken within blocks of
    lengths and over the blocks' totals, so no task sees every length.
    """
    # Written once: both levels of the running sums read the counts.
    rows = materialize(length_counts(documents, tokenizer_file), "token-lengths").select(
        "length", "documents", (F.col("length") * F.col("documents")).alias("tokens"),
        F.floor(F.col("length") / BLOCK).alias("block"),
    )
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        rows.groupBy("block")
        .agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
        .select("block", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("d_after"),
                F.coalesce(F.sum("t").over(after), F.lit(0)).alias("t_after"),
                F.sum("d").over(Window.orderBy(F.lit(1)).rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_documents"),
                F.sum("t").over(Window.orderBy(F.lit(1)).rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_tokens"))
    )
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    over = rows.join(blocks, "block").select(
        "length", "documents", "tokens", "all_documents", "all_tokens",
        (F.col("d_after") + F.coalesce(F.sum("documents").over(longer), F.lit(0))).alias("documents_over"),
        (F.col("t_after") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))).alias("tokens_over"),
    )
    return over.select(
        "length", "documents", "tokens", "documents_over", "tokens_over",
        (F.col("all_tokens") - F.col("tokens_over") + F.col("length") * F.col("documents_over"))
        .alias("truncated_tokens"),
        (1 - F.col("documents_over") / F.col("all_documents")).alias("quantile"),
    )
