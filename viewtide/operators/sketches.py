"""Approximate aggregates with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from viewtide.functions.times import floor_to
from viewtide.operators.reports import with_hour

HLL_LG_K = 12
PERCENTILE_ACCURACY = 10_000


def approx_visitors_per_product_hourly(views: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """HLL estimate of distinct visitors per hour and product."""
    return (
        with_hour(views.where(F.col("visitorId").isNotNull()))
        .groupBy("hour_start", "products")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("visitorId", lg_k)).alias("visitors_est"))
    )


def view_count_percentiles(product_counts: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per genre id: number of products and approximate p50/p90/p99 of the
    products' view counts (summed over genre names)."""
    per_product = product_counts.groupBy("genreId", "products").agg(F.sum("cnt").alias("c"))
    q = F.percentile_approx("c", [0.5, 0.9, 0.99], accuracy)
    return per_product.groupBy("genreId").agg(F.count(F.lit(1)).alias("products"), q.alias("q")).select(
        "genreId",
        "products",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )


def arrival_lag_quantiles(records: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per hour of ``arrival_ts``: records whose ``sent_ms`` is epoch
    ms text, and approximate quantiles of the create-time lag behind it."""
    sender = F.col("sent_ms")
    lag = F.unix_millis("arrival_ts") - sender.try_cast("long")
    rows = (
        records.where(sender.rlike(r"\A[0-9]+\z"))
        .select(floor_to(F.col("arrival_ts"), 3600).alias("hour_start"), lag.alias("lag_ms"))
        .where(F.col("lag_ms").isNotNull())
    )
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("hour_start").agg(F.count(F.lit(1)).alias("records"), q.alias("q")).select(
        "hour_start",
        "records",
        F.col("q")[0].alias("lag_p50"),
        F.col("q")[1].alias("lag_p95"),
        F.col("q")[2].alias("lag_p99"),
    )


def bernoulli_keep(cols: list[str], fraction: float, seed: int):
    """Keep a row with probability ``fraction``, decided by a seeded hash of
    its identity: the same seed gives the same sample whatever the
    partitioning."""
    scale = 1 << 30
    h = F.pmod(F.xxhash64(*[F.col(c) for c in cols], F.lit(seed)), F.lit(scale))
    return h < F.lit(int(fraction * scale))


def sampled_genre_views(views: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Views per genre id estimated from a seeded Bernoulli sample."""
    sample = views.where(bernoulli_keep(["topic", "partition", "offset", "event_index"], fraction, seed))
    return sample.groupBy("genreId").agg(F.count(F.lit(1)).alias("sampled")).withColumn(
        "views_est", F.col("sampled") / F.lit(fraction)
    )
