"""Data-quality profiles of the event stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from viewtide.functions.flags import is_view
from viewtide.session import materialize


def view_flag_values(events: DataFrame) -> DataFrame:
    """Raw view-flag values with their event counts and whether they count."""
    return events.groupBy("coreProductView").agg(F.count(F.lit(1)).alias("events")).withColumn(
        "is_view", is_view(F.col("coreProductView"))
    )


def key_coverage(decoded: DataFrame) -> DataFrame:
    """Which context keys (per record) and property keys (per event) occur,
    with their share of records or events.

    ``decoded`` may hold copies of a record.  Each record gives its key names
    and, under a null name, itself and its events, so one pass counts both the
    holders of each key and the totals.
    """
    records = decoded.where(~F.col("is_corrupt")).select(
        "topic", "partition", "offset", F.array_distinct(F.map_keys("context")).alias("context"),
        F.transform("events", lambda e: F.array_distinct(F.map_keys(e["properties"]))).alias("events"),
    ).distinct()

    def named(scope: str, keys) -> Column:
        """A row for the holder itself and one for each of its keys."""
        names = F.concat(F.array(F.lit(None).cast("string")), F.coalesce(keys, F.array().cast("array<string>")))
        return F.transform(names, lambda name: F.struct(F.lit(scope).alias("scope"), name.alias("name")))

    events = F.coalesce(F.flatten(F.transform("events", lambda keys: named("properties", keys))),
                        F.slice(named("properties", F.lit(None).cast("array<string>")), 1, 0))
    counts = (
        records.select(F.explode(F.concat(named("context", F.col("context")), events)).alias("key"))
        .groupBy("key.scope", "key.name").agg(F.count(F.lit(1)).alias("holders"))
    )
    # As many rows as there are different keys.
    total = F.max(F.when(F.col("name").isNull(), F.col("holders"))).over(Window.partitionBy("scope"))
    return counts.withColumn("share", F.col("holders") / total).where(F.col("name").isNotNull())


def genre_conflicts(views: DataFrame) -> DataFrame:
    """Products whose views carry two or more (genreId, genre) pairs, one
    row per product and pair."""
    pairs = views.where(F.col("products").isNotNull()).groupBy("products", "genreId", "genre").agg(
        F.count(F.lit(1)).alias("views")
    )
    w = Window.partitionBy("products")
    return pairs.withColumn("pairs", F.count(F.lit(1)).over(w)).where(F.col("pairs") >= 2)


def product_catalog(views: DataFrame) -> DataFrame:
    """Each product's most frequent (genreId, genre) pair, views and first
    and last arrival."""
    base = materialize(views.where(F.col("products").isNotNull()).select("products", "genreId", "genre", "arrival_ts"),
                       "profiles")
    pairs = base.groupBy("products", "genreId", "genre").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("products").orderBy(
        F.col("n").desc(), F.col("genreId").asc_nulls_last(), F.col("genre").asc_nulls_last()
    )
    top = pairs.withColumn("rk", F.row_number().over(w)).where(F.col("rk") == 1).select("products", "genreId", "genre")
    stats = base.groupBy("products").agg(
        F.count(F.lit(1)).alias("views"), F.min("arrival_ts").alias("first_seen"), F.max("arrival_ts").alias("last_seen")
    )
    return top.join(stats, "products")
