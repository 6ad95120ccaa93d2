"""Exact duplicates of long documents, found by comparing chunk recipes.

Each text is cut where its own content says so, so equal passages give equal
chunks wherever they stand.  A document becomes the ordered list of its chunks'
identifiers, and documents are compared by these short lists.  Built-in
functions only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.session import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
#: A chunk has at least 64 characters and ends behind a punctuation mark and the letter
#: after it, if that is a capital or has no case; Latin consonants don't count, as there
#: would be too many cuts.  Text without such a place ends a chunk behind four characters
#: that read the same backwards, and at 4096 characters it ends anyway.
CHUNK = r"(?s).{64,4094}?\p{P}[\p{Lu}\p{Lo}&&[^B-DF-HJ-NP-TV-Z]]|.{512,4092}?(.)(.)\2\1|.{1,4096}"


def without_white_space(text: Column) -> Column:
    """``text`` without space and the control characters 0x09 to 0x0D; null gives ''."""
    text = F.coalesce(text, F.lit(""))
    for mark in WHITE_SPACE:
        text = F.replace(text, F.lit(mark), F.lit(""))
    return text


def chunks(text: Column) -> Column:
    """Content-defined chunks of ``text`` in order; '' has none."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def ambiguous_identifiers(texts: DataFrame, identifier: Callable[[Column], Column] = F.xxhash64) -> list[int]:
    """Identifiers that different chunks of ``texts`` (normal) share.

    Every distinct chunk is moved once and counted under its identifier.  With
    64-bit hashes the list is empty or tiny: about 30,000 of 10^12 chunks.
    """
    distinct = texts.select(F.explode(chunks(F.col("normal"))).alias("chunk")).groupBy("chunk").agg(F.lit(1))
    shared = distinct.groupBy(identifier(F.col("chunk")).alias("id")).count().where("count > 1")
    return [row["id"] for row in shared.select("id").collect()]


def recipe(text: Column, ambiguous: list[int], identifier: Callable[[Column], Column] = F.xxhash64) -> Column:
    """Ordered chunk identifiers of ``text``.  A chunk with an ambiguous
    identifier also carries its own text, so equal lists mean equal texts."""
    if not ambiguous:
        return F.transform(chunks(text), lambda c: identifier(c))
    known = F.array(*map(F.lit, ambiguous))
    return F.transform(chunks(text), lambda c: F.struct(
        identifier(c).alias("id"), F.when(F.array_contains(known, identifier(c)), c).alias("text")
    ))


def duplicate_groups(documents: DataFrame, identifier: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, keep_id, group_size,
    kept and text_sha256 (of the text without white space, in UTF-8).

    Texts are equal when they are identical without white space; null counts
    as empty.  Of equal texts the one with the most code points stays, then
    the smallest doc_id.  If that doc_id occurs twice in a group, both rows
    say kept; a null doc_id stays only if its whole group has none.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.length("text").alias("points"),
        without_white_space(F.col("text").cast("string")).alias("normal"),
    )
    ambiguous = ambiguous_identifiers(texts, identifier)
    rows = materialize(
        texts.select(
            "doc_id", F.coalesce("points", F.lit(0)).alias("points"), F.sha2("normal", 256).alias("text_sha256"),
            recipe(F.col("normal"), ambiguous, identifier).alias("recipe"),
        ),
        "recipes",
    )
    by_length = rows.groupBy("recipe", "points").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
    keepers = by_length.groupBy("recipe").agg(
        F.max_by("first", F.when(F.col("first").isNotNull(), F.col("points"))).alias("keep_id"),
        F.sum("n").alias("group_size"),
    )
    # Written first: Spark can then split the rows of a very common text in the join.
    return rows.join(materialize(keepers, "recipes"), "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
