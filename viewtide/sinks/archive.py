"""The daily archive of product views: JSON lines in one folder per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from viewtide.functions.messages import flat_event_json
from viewtide.functions.times import utc_day_folder


def archive_rows(views: DataFrame) -> DataFrame:
    """``dt, line`` for each view: its arrival day and its JSON line."""
    return views.select(utc_day_folder(F.col("arrival_ts")).alias("dt"), flat_event_json().alias("line"))


def append_archive(rows: DataFrame, path: str) -> None:
    """Append lines as text under ``dt=yyyyMMdd`` folders; earlier days are
    never rewritten."""
    rows.select("dt", F.col("line").alias("value")).write.mode("append").partitionBy("dt").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("dt").cast("string").alias("dt"), F.col("value").alias("line"))
