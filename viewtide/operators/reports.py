"""Daily and hourly reports over product views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from viewtide.functions.times import floor_to, utc_date
from viewtide.functions.urls import http_host
from viewtide.session import materialize


def with_day(views: DataFrame, name: str = "day") -> DataFrame:
    return views.withColumn(name, utc_date(F.col("arrival_ts")))


def with_hour(views: DataFrame, name: str = "hour_start") -> DataFrame:
    return views.withColumn(name, floor_to(F.col("arrival_ts"), 3600))


def top_products_per_genre(views: DataFrame, k: int = 10) -> DataFrame:
    """Per day and genre id, the ``k`` most viewed products (ties by product)."""
    counts = (
        with_day(views.where(F.col("genreId").isNotNull() & F.col("products").isNotNull()))
        .groupBy("day", "genreId", "products")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    w = Window.partitionBy("day", "genreId").orderBy(F.col("views").desc(), F.col("products").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("day", "genreId", "rank", "products", "views")
    )


LEVELS = {0: "genre_location", 1: "genre", 2: "location", 3: "all"}


def genre_location_rollup(located_rows: DataFrame) -> DataFrame:
    """Located view totals per (genreId, location), per genreId, per
    location and overall; ``level`` tells a subtotal from a null key."""
    level = F.element_at(F.create_map(*[x for kv in LEVELS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]),
                         F.grouping_id().cast("int"))
    return located_rows.cube("genreId", "location").agg(
        level.alias("level"), F.sum("cnt").cast("long").alias("views")
    ).select("level", "genreId", "location", "views")


def hourly_product_views(views: DataFrame) -> DataFrame:
    """Views and distinct visitors per calendar hour and product."""
    return with_hour(views).groupBy("hour_start", "products").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("visitorId").alias("visitors")
    )


def trending_products(hourly: DataFrame, k: int = 10) -> DataFrame:
    """Per hour, the ``k`` products whose views rose most over the hour before."""
    # Read as this hour, as the hour before and for the active hours: written once.
    h = materialize(hourly.where(F.col("products").isNotNull()).select("hour_start", "products", "views"), "reports")
    shifted = h.select(
        (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"),
        "products",
        F.lit(0).cast("long").alias("cur"),
        F.col("views").alias("prev"),
    )
    both = h.select("hour_start", "products", F.col("views").alias("cur"), F.lit(0).cast("long").alias("prev")).unionByName(shifted)
    active = h.select("hour_start").distinct()
    sums = (
        both.groupBy("hour_start", "products")
        .agg(F.sum("cur").alias("cur"), F.sum("prev").alias("prev"))
        .join(active, "hour_start", "left_semi")
        .withColumn("delta", F.col("cur") - F.col("prev"))
    )
    w = Window.partitionBy("hour_start").orderBy(F.col("delta").desc(), F.col("products").asc())
    return (
        sums.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("hour_start", "rank", "products", "cur", "prev", "delta")
    )


def heavy_hitters(views: DataFrame, share: float = 0.01) -> DataFrame:
    """Per day, products with more than ``share`` of the day's views.

    Counts are exact: the aggregation combines map-side, so memory per task
    stays bounded and a hot product never gathers in one place.
    """
    base = with_day(views.where(F.col("products").isNotNull()))
    counts = materialize(base.groupBy("day", "products").agg(F.count(F.lit(1)).alias("views_est")), "reports")
    totals = counts.groupBy("day").agg(F.sum("views_est").alias("n"))
    # One row per day of the span.
    return (
        counts.join(F.broadcast(totals), "day")
        .where(F.col("views_est") > F.col("n") * F.lit(share))
        .select("day", "products", "views_est")
    )


def referer_host_views(views: DataFrame) -> DataFrame:
    """Views, visitors and products per referring host (lower case)."""
    return (
        views.withColumn("host", F.lower(http_host(F.col("referer"))))
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_distinct("visitorId").alias("visitors"),
            F.count_distinct("products").alias("products"),
        )
    )


def visitor_activity(events: DataFrame) -> DataFrame:
    """Per visitor: volume, views, envelopes, user ids, span and the peak
    number of events in one calendar minute."""
    ev = materialize(events.where(F.col("visitorId").isNotNull()), "reports")
    per_minute = (
        ev.groupBy("visitorId", floor_to(F.col("arrival_ts"), 60).alias("minute"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("visitorId")
        .agg(F.max("n").alias("peak_events_per_minute"))
    )
    totals = ev.groupBy("visitorId").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("coreProductView") == "1", F.lit(1))).alias("views"),
        F.count_distinct("topic", "partition", "offset").alias("envelopes"),
        F.count_distinct("userId").alias("user_ids"),
        F.min("arrival_ts").alias("first_seen"),
        F.max("arrival_ts").alias("last_seen"),
    )
    return totals.join(per_minute, "visitorId")
