"""Ready-made jobs over the tables of a data folder.

Each takes a session and the folder that holds ``documents``, ``pages``,
``labels`` and ``embeddings`` as Parquet, and reads every row of its table.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm.char_grams import in_training
from viewtide.llm.chunk_recipes import duplicate_groups
from viewtide.llm.language_id import identify, learn_filters
from viewtide.llm.licence_scan import licence_report
from viewtide.llm.sequence_packing import pack_documents
from viewtide.llm.simhash import simhash_groups
from viewtide.llm.source_mixing import mix_sources, temperature_weights
from viewtide.llm.token_files import read_token_files, write_token_files
from viewtide.llm.token_lengths import length_histogram
from viewtide.llm.toxicity import learn_toxicity, score_toxicity
from viewtide.llm.vector_neighbours import vector_groups
from viewtide.llm.web_archives import read_archives, write_archives
from viewtide.llm.word_encoding import default_tokenizer
from viewtide.session import run_folder
from viewtide.sources.tables import read_table

VOCABULARY_SIZE = 49_408
END_ID = 1
SEQUENCE_LENGTH = 4096
#: Weight of a source: its documents to this power.
WEIGHT_EXPONENT = 0.9


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents by encoded length, with totals for every context limit."""
    return length_histogram(read_table(spark, data_dir, "documents"), default_tokenizer())


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most SEQUENCE_LENGTH tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer(), END_ID, SEQUENCE_LENGTH)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to bit-packed files and read their index back."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, default_tokenizer(), VOCABULARY_SIZE, END_ID)
    return read_token_files(spark, path)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups of all documents: shingles of 3 words, at most 3 differing bits."""
    return simhash_groups(read_table(spark, data_dir, "documents"), shingle_words=3, distance=3)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the one that stays of those equal but for white space."""
    return duplicate_groups(read_table(spark, data_dir, "documents"))


def mixed_document_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which documents of all sources are read, small sources favoured."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(documents, temperature_weights(documents, WEIGHT_EXPONENT))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; held_out ones took no part in learning."""
    documents = read_table(spark, data_dir, "documents")
    found = identify(documents.select("doc_id", "text"), learn_filters(documents))
    return found.select("doc_id", held_out(), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; held_out ones took no part in learning."""
    documents = read_table(spark, data_dir, "documents")
    model = learn_toxicity(documents, read_table(spark, data_dir, "labels"))
    return score_toxicity(documents, model).select("doc_id", held_out(), "score", "predicted")


def held_out() -> Column:
    return (~in_training(F.coalesce("doc_id", F.lit(0)))).alias("held_out")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to compressed web archives and read the records back."""
    path = run_folder(spark, "web-archives")
    write_archives(read_table(spark, data_dir, "pages"), path, f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}")
    return read_archives(spark, path)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all embeddings that links of cosine 0.9 or more hold together."""
    return vector_groups(read_table(spark, data_dir, "embeddings"), cosine=0.9)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licence_report(read_table(spark, data_dir, "documents"))
