"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and gets all that the stage before it
kept, as Parquet; ``run`` applies them to the ``documents`` table of a folder.
All stages but the last return the columns of ``documents`` and one more at the
end, whatever other columns there are.  Up to the mix that is a number that no
two rows share, since doc_id may be null or repeat; then it is the place in the
mix, by which the rows are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm.chunk_recipes import duplicate_groups
from viewtide.llm.language_id import UNDETERMINED, identify, learn_filters
from viewtide.llm.queries import END_ID, SEQUENCE_LENGTH, WEIGHT_EXPONENT
from viewtide.llm.sequence_packing import pack_documents
from viewtide.llm.simhash import simhash_groups
from viewtide.llm.source_mixing import mix_sources, temperature_weights
from viewtide.llm.word_encoding import default_tokenizer
from viewtide.session import materialize
from viewtide.sources.tables import read_table

ROW, PLACE = "corpus_row", "mix_place"


def free_name(name: str, docs: DataFrame) -> str:
    """``name``, with underscores behind it if ``docs`` has such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter."""
    filters = learn_filters(docs)
    if filters.languages:
        # Other columns go along as one, so that none is replaced.
        others = F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("others")
        found = identify(docs.select(others, "text"), filters).where(F.col("lang_pred") != UNDETERMINED)
        known = found.select(*["text" if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])
    else:  # nothing tells languages apart, but texts can still lack a letter
        known = docs.where(F.col("text").rlike(r"\p{L}"))
    return known.select(*docs.columns, F.monotonically_increasing_id().alias(free_name(ROW, docs)))


def keep_one(docs: DataFrame, copies: DataFrame, *order: Column) -> DataFrame:
    """``docs`` with one row of each group: the first by ``order``, then by doc_id (null last) and row number.

    ``copies``: (ROW, head), the numbers of every row of a group but its head, and of the head.
    """
    number = docs.columns[-1]
    copies = materialize(copies, "corpus-copies")
    groups = copies.unionByName(copies.select(F.col("head").alias(ROW), "head").distinct())
    ranks = docs.select(F.col(number).alias(ROW), F.struct(*order, F.col("doc_id").isNull(), "doc_id", F.col(number).alias(ROW)).alias("rank"))
    kept = groups.join(ranks, ROW).groupBy("head").agg(F.min("rank").alias("rank")).select(F.col("rank")[ROW].alias(ROW))
    dropped = groups.select(ROW).join(kept, ROW, "left_anti").withColumnRenamed(ROW, number)
    return docs.join(dropped, number, "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest of texts that are equal but for white space."""
    copies = duplicate_groups(docs.select(F.col(docs.columns[-1]).alias("doc_id"), "text")).where("not kept")
    return keep_one(docs, copies.select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("head")), -F.length("text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group."""
    groups = simhash_groups(docs.select(F.col(docs.columns[-1]).alias("doc_id"), "text"), shingle_words=3, distance=3)
    copies = groups.where("doc_id != component_id")
    return keep_one(docs, copies.select(F.col("doc_id").alias(ROW), F.col("component_id").alias("head")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in an order that keeps the sources at their weights.

    Small sources are gone through more than once, so their documents repeat.
    """
    docs = docs.drop(docs.columns[-1])
    mixed = mix_sources(docs.select(F.struct("*").alias("doc"), "doc_id", "source"), temperature_weights(docs, WEIGHT_EXPONENT))
    place = free_name(PLACE, docs)
    return mixed.select("doc.*", F.col(PLACE).alias(place)).repartitionByRange(place).sortWithinPartitions(place)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill training sequences, numbered in the order of the mix: one row per document piece."""
    return pack_documents(docs, default_tokenizer(), END_ID, SEQUENCE_LENGTH, place=docs.columns[-1])


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
