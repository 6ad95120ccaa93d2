"""Compaction of the older daily archive.

The old archiver rewrote every view of its trailing window at each 10 s
write, so one view appears in many lines that differ only in
``serverTimestamp``.  A view's identity is every field but that one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from viewtide.functions.json_text import is_object, json_values, object_of
from viewtide.schemas import ARCHIVE_IDENTITY, ARCHIVED_EVENT
from viewtide.session import run_folder


def _parse(lines: DataFrame) -> DataFrame:
    staged = lines.select("dt", "line", json_values(F.col("line"), ARCHIVED_EVENT).alias("values"))
    return staged.select("dt", "line", object_of(F.col("values")).alias("j"), is_object(F.col("values"), F.col("line")).alias("ok"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are JSON objects: ``dt`` and the sixteen fields."""
    return _parse(lines).where("ok").select("dt", *[F.col(f"j.{n}").alias(n) for n in ARCHIVED_EVENT.fieldNames()])


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Empty, cut-off and other lines that are not JSON objects."""
    return _parse(lines).where(~F.col("ok")).select("dt", "line")


def distinct_views(parsed: DataFrame) -> DataFrame:
    """One row per archived view with copies, first and last write and the
    folder of its first write.  Aggregates combine map-side."""
    first = F.min(F.when(F.col("serverTimestamp").isNotNull(), F.struct(F.col("serverTimestamp").alias("ts"), "dt")))
    return parsed.groupBy(*ARCHIVE_IDENTITY).agg(
        F.count_distinct("serverTimestamp").alias("copies"),
        F.timestamp_millis(F.min("serverTimestamp")).alias("first_write"),
        F.timestamp_millis(F.max("serverTimestamp")).alias("last_write"),
        first["dt"].alias("first_dt"),
    )


def daily_views(views: DataFrame) -> DataFrame:
    """Archived views per first folder and product."""
    return views.groupBy(F.col("first_dt").alias("dt"), "products").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("visitorId").alias("visitors")
    )


class ArchiveHistory:
    """A history table of distinct archived views, merged folder by folder.

    A merge writes the distinct lines of each folder to a place of its own under
    ``root``, so it costs as much as the folder, however long the history is,
    and merging a folder again replaces what it gave before.  ``table()`` brings
    the lines of each view together, whatever the order of the merges.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or run_folder(spark, "archive_history")

    def merge(self, folder_lines: DataFrame) -> "ArchiveHistory":
        """Upsert the parseable lines of one folder (or several).  Lines that
        are not JSON objects are set aside with their folder under
        ``root/rejects``, replacing that folder's earlier rejects."""
        rejected_lines(folder_lines).write.mode("overwrite").partitionBy("dt").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(f"{self.root}/rejects")
        parsed_lines(folder_lines).distinct().write.mode("overwrite").partitionBy("dt").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(f"{self.root}/writes")
        return self

    def rejects(self) -> DataFrame:
        """Lines set aside so far, with their folder."""
        schema = "line string, dt string"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/rejects").select("dt", "line")
        except AnalysisException:
            return self.spark.createDataFrame([], schema).select("dt", "line")

    def table(self) -> DataFrame:
        """One row per view merged so far, as ``distinct_views`` gives it."""
        schema = T.StructType([*ARCHIVED_EVENT.fields, T.StructField("dt", T.StringType())])
        return distinct_views(self.spark.read.schema(schema).parquet(f"{self.root}/writes"))
