"""Product-view statistics: counts, the location join and the messages.

The aggregation runs before the join (the join sees one row per product,
not one per view), and the location table is broadcast behind a size
check.  A product placed on two lines gives two rows, each with the full
count; nothing is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from viewtide.functions.messages import stats_message
from viewtide.operators.joins import bounded_broadcast
from viewtide.schemas import GENRE_KEYS, STAT_KEYS

# The statistics query of the live job; {events} and {locations} are the
# names the two tables are registered under.
STATS_SQL = (
    "select a.*, b.location from ("
    "select genreId, genre, products, count(*) cnt from {events} group by genre, genreId, products"
    ") a left join {locations} b on a.products = b.product"
)


def count_views(views: DataFrame, keys: list[str], extra_keys: list[str] | None = None) -> DataFrame:
    """Views per key; null keys form their own groups."""
    group = (extra_keys or []) + keys
    return views.groupBy(*group).agg(F.count(F.lit(1)).alias("cnt"))


def product_view_counts(views: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    return count_views(views, STAT_KEYS, extra_keys)


def genre_view_counts(views: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    return count_views(views, GENRE_KEYS, extra_keys)


def join_locations(counts: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join on ``products = product``: k location lines give k rows,
    none gives one row with a null location."""
    dim = bounded_broadcast(locations.select("product", "location"))
    cols = [c for c in counts.columns]
    return counts.join(dim, counts["products"] == dim["product"], "left").select(*cols, "location")


def usable_location():
    return F.col("location").isNotNull() & (F.col("location") != F.lit(""))


def located(joined: DataFrame) -> DataFrame:
    """Rows that are published: location neither null nor empty."""
    return joined.where(usable_location())


def unlocated(joined: DataFrame) -> DataFrame:
    """Rows skipped for lack of a location: null or empty."""
    return joined.where(~F.coalesce(usable_location(), F.lit(False)))


def stats_sql(spark: SparkSession, views: DataFrame, locations: DataFrame,
              events_name: str = "product_view_events", locations_name: str = "product_locations") -> DataFrame:
    """Register the views and locations under the given names and run the
    statistics query text over them."""
    views.createOrReplaceTempView(events_name)
    locations.createOrReplaceTempView(locations_name)
    return spark.sql(STATS_SQL.format(events=events_name, locations=locations_name))


def messages(located_rows: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Each located row as its JSON message (``value``)."""
    return located_rows.select(*(carry or []), stats_message().alias("value"))


def location_usage(locations: DataFrame) -> DataFrame:
    """Per product: how many joined rows it sends (lines with a usable
    location) and skips (lines with an empty location)."""
    return locations.groupBy("product").agg(
        F.count(F.when(usable_location(), F.lit(1))).alias("sent_rows"),
        F.count(F.when(~usable_location(), F.lit(1))).alias("skipped_rows"),
    )
