"""The older daily archive: JSON lines of flat product-view events, one
folder per ``yyyyMMdd`` date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from viewtide.sources.tables import read_table


def read_archive_lines(spark: SparkSession, data_dir: str, table: str = "event_archive") -> DataFrame:
    """Archive lines as ``dt, line``."""
    return read_table(spark, data_dir, table).select("dt", "line")


def read_archive_folders(spark: SparkSession, path: str) -> DataFrame:
    """An archive stored as JSON-lines text under ``dt=yyyyMMdd`` folders."""
    return spark.read.text(path).select(F.col("dt").cast("string").alias("dt"), F.col("value").alias("line"))
