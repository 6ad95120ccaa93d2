"""Products viewed together in one visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from viewtide.session import materialize


def co_viewed_pairs(views: DataFrame, min_visits: int = 2) -> DataFrame:
    """Unordered product pairs viewed in the same visit (one record), with
    the number of visits holding both.

    A pair can reach ``min_visits`` only if each of its products does, so
    products seen in fewer visits are dropped before the pairs are formed.
    A visit is one envelope, whose event list is bounded, so the pairs per
    visit are bounded too.
    """
    visit = ["topic", "partition", "offset"]
    # Read by the support count and both sides of the pair join: written once.
    vp = materialize(views.where(F.col("products").isNotNull()).select(*visit, "products").distinct(), "pairs")
    support = vp.groupBy("products").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_visits)
    vp = vp.join(support.select("products"), "products", "left_semi")
    a = vp.select(*visit, F.col("products").alias("product_a"))
    b = vp.select(*visit, F.col("products").alias("product_b"))
    return (
        a.join(b, visit)
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("visits"))
        .where(F.col("visits") >= min_visits)
    )
