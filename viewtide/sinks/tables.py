"""Writers for the batch jobs' tables and their rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtide.functions.times import utc_day_folder


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing an earlier output at ``path``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_with_rejects(rows: DataFrame, rejects: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """A report and its rejects side by side: ``path/rows`` and ``path/rejects``."""
    write_table(rows, f"{path}/rows", partition_by)
    write_table(rejects, f"{path}/rejects", partition_by)


def write_compacted_records(spark: SparkSession, data_dir: str, path: str) -> None:
    """The record table compacted to one row per record, with copies."""
    from viewtide.plans.ingest import dedup_redelivered_records

    write_table(dedup_redelivered_records(spark, data_dir), path)


def write_daily_report(spark: SparkSession, data_dir: str, path: str) -> None:
    """Daily located product views, with the day's unlocated rows as rejects."""
    from viewtide.plans.reports import daily_located_product_views, daily_unlocated_product_views

    write_with_rejects(daily_located_product_views(spark, data_dir), daily_unlocated_product_views(spark, data_dir),
                       path, ["day"])


def write_locations(spark: SparkSession, data_dir: str, path: str) -> None:
    """The product-location table, with the dropped lines and their reasons."""
    from viewtide.plans.stats import location_line_rejects, read_locations

    write_with_rejects(read_locations(spark, data_dir), location_line_rejects(spark, data_dir), path)


def write_archive_compaction(spark: SparkSession, data_dir: str, path: str) -> None:
    """Distinct archived views, with the lines that are not JSON objects."""
    from viewtide.plans.history import archive_distinct_views, archive_rejected_lines

    write_with_rejects(archive_distinct_views(spark, data_dir), archive_rejected_lines(spark, data_dir), path)


def write_event_table(events: DataFrame, path: str) -> None:
    """Flat events appended under ``dt=yyyyMMdd`` folders of their arrival date."""
    from pyspark.sql import functions as F

    events.withColumn("dt", utc_day_folder(F.col("arrival_ts"))).write.mode("append").partitionBy("dt").parquet(path)
