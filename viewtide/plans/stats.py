"""The statistics of the live job over the whole input, and the location file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from viewtide.operators import placements, stats
from viewtide.plans import inputs
from viewtide.sources import locations as loc


def read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-location rows from the location file."""
    return inputs.locations(spark, data_dir)


def location_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location lines that give no row, with the reason."""
    return loc.location_rejects(inputs.location_lines(spark, data_dir))


def duplicate_product_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products the location file places more than once."""
    return loc.duplicate_locations(inputs.locations(spark, data_dir))


def product_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each product was stocked, from when until when, from all loads of the location file."""
    return placements.location_history(loc.read_location_loads(spark, data_dir))


def product_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per genre id, genre and product."""
    return stats.product_view_counts(inputs.views(spark, data_dir, inputs.COUNT_COLUMNS))


def genre_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per genre id and genre."""
    return stats.genre_view_counts(inputs.views(spark, data_dir, inputs.COUNT_COLUMNS))


def join_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known location attached to each product's count."""
    return stats.join_locations(product_view_counts(spark, data_dir), inputs.locations(spark, data_dir))


def located_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows with a usable location: the published rows."""
    return stats.located(join_locations(spark, data_dir))


def unlocated_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows without a usable location: the rejects."""
    return stats.unlocated(join_locations(spark, data_dir))


def stats_sql(spark: SparkSession, data_dir: str, events_name: str = "product_view_events",
              locations_name: str = "product_locations") -> DataFrame:
    """The statistics query text run over registered tables."""
    return stats.stats_sql(spark, inputs.views(spark, data_dir), inputs.locations(spark, data_dir),
                           events_name, locations_name)


def stats_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each located row as the JSON message consumers receive."""
    return stats.messages(located_stats(spark, data_dir))


def unlocated_product_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is wrong with each viewed product value that has no usable location."""
    counts = inputs.views(spark, data_dir, ["products"]).groupBy("products").agg(F.count(F.lit(1)).alias("views"))
    return placements.unlocated_causes(counts, inputs.location_lines(spark, data_dir))
