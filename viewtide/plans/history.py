"""Jobs over the old archive and the replay dumps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from viewtide.functions.flags import is_view
from viewtide.functions.times import utc_date, utc_day_folder
from viewtide.operators import archive, backfill, erasure, stats, windows
from viewtide.plans import inputs
from viewtide.plans.ticks import joined_levels
from viewtide.schemas import STAT_KEYS
from viewtide.session import run_folder
from viewtide.sources.tables import read_table, table_path


def archive_distinct_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct archived view."""
    return archive.distinct_views(archive.parsed_lines(inputs.archive_lines(spark, data_dir)))


def archive_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive lines that are not JSON objects, with their folder."""
    return archive.rejected_lines(inputs.archive_lines(spark, data_dir))


def archive_daily_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily product views recovered from the compacted archive."""
    return archive.daily_views(archive_distinct_views(spark, data_dir))


def archive_history_merge(spark: SparkSession, data_dir: str, remerge: bool = True) -> DataFrame:
    """Merge the archive folder by folder into a history table.

    Folders are merged newest first, and with ``remerge`` the oldest one is
    merged a second time, to show that order and repeats do not matter.
    """
    lines = inputs.archive_lines(spark, data_dir)
    # The folder names: one value per archived day.
    folders = [r[0] for r in lines.select("dt").distinct().orderBy(F.col("dt").desc()).collect()]
    history = archive.ArchiveHistory(spark)
    for dt in folders + (folders[-1:] if remerge else []):
        history.merge(lines.where(F.col("dt") == dt))
    return history.table()


def _envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return backfill.distinct_envelopes(inputs.envelopes(spark, data_dir))


def flatten_backfill_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dumps flattened to one row per event."""
    return backfill.flatten_envelopes(_envelopes(spark, data_dir))


def _backfill_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_backfill_envelopes(spark, data_dir).where(is_view(F.col("coreProductView")))


def backfill_daily_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily product views and visitors over the replay dumps."""
    return backfill.daily_product_views(_backfill_views(spark, data_dir))


def visitor_retention_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visitor cohorts and their return days."""
    return backfill.visitor_retention(inputs.envelopes(spark, data_dir))


def replay_trailing_hour_product_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-hour located counts rebuilt from the replay dumps."""
    joined = joined_levels(_backfill_views(spark, data_dir), inputs.locations(spark, data_dir))
    return windows.expand_ticks(stats.located(joined), STAT_KEYS, carry=("location",))


def product_view_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One daily history of product views from the old archive, the replay dumps and the live topic.

    Written to the new folder ``path``, divided by day.
    """
    archived_day = F.try_to_timestamp("first_dt", F.lit("yyyyMMdd")).cast("date")
    sources = [
        archive_distinct_views(spark, data_dir).withColumn("day", archived_day),
        _backfill_views(spark, data_dir).withColumn("day", utc_date(F.col("arrival_ts"))),
        inputs.views(spark, data_dir, ["arrival_ts", "products", "visitorId"]).withColumn("day", utc_date(F.col("arrival_ts"))),
    ]
    archived, dumped, live = [views.select("day", "products", "visitorId") for views in sources]
    history = archived.unionAll(dumped).unionAll(live).groupBy("day", "products").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("visitorId").alias("visitors")
    )
    path = path or run_folder(spark, "product_view_history")
    # Few files per day; a day with very many products is still split.
    history.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    return spark.read.schema(history.schema).parquet(path).select(history.columns)


#: Made-up ids of a person whose rows are to go: a user id and a visitor id.
ERASED_IDS = ("u00000000007", "v000a1b2c3d4e5f60")


def erase_person_data(spark: SparkSession, data_dir: str, ids: Sequence[str] = ERASED_IDS, out_dir: str | None = None) -> DataFrame:
    """Write the raw records, replay dumps and archive without a person's rows, and count what was removed.

    The cleaned tables get their usual names in the new folder ``out_dir``.
    """
    out_dir = out_dir or run_folder(spark, "erased")
    searched = {
        "tracking_records": (erasure.record_holds, utc_day_folder(F.col("timestamp"))),
        "tracking_envelopes": (erasure.envelope_holds, utc_day_folder(F.col("arrival_ts"))),
        "event_archive": (erasure.archive_line_holds, F.col("dt")),
    }
    counts = []
    for name, (holds, day) in searched.items():
        table = read_table(spark, data_dir, name)
        cleaned = erasure.erase(table, holds, ids, table_path(out_dir, name))
        counts.append(erasure.erased_per_day(table, cleaned, day).select(F.lit(name).alias("source"), "day", "removed", "kept"))
    return counts[0].unionAll(counts[1]).unionAll(counts[2])
