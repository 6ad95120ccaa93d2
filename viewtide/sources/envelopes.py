"""Replay dumps of envelopes that a collector already decoded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtide.schemas import TYPED_ENVELOPE
from viewtide.sources.records import REPLAY_FILES
from viewtide.sources.tables import read_table, table_stream_source


def read_envelopes(spark: SparkSession, data_dir: str, table: str = "tracking_envelopes") -> DataFrame:
    return read_table(spark, data_dir, table)


def envelope_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                          file_filter: str | None = None) -> DataFrame:
    """A file stream of envelope dumps, oldest files first."""
    reader = spark.readStream.schema(TYPED_ENVELOPE).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(path)


def envelope_table_stream(spark: SparkSession, data_dir: str, table: str = "tracking_envelopes",
                          max_files_per_trigger: int | None = REPLAY_FILES) -> DataFrame:
    folder, file_filter = table_stream_source(spark, data_dir, table)
    return envelope_files_stream(spark, folder, max_files_per_trigger, file_filter)
