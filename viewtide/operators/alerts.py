"""Event-time counts and view spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from viewtide.functions.times import floor_to, parse_epoch_ms_or_iso

EVENT_WINDOW_S = 600
MAX_DELAY_S = 4 * 3600


def with_event_time(views: DataFrame, max_delay_s: int = MAX_DELAY_S) -> DataFrame:
    """Views with ``event_ts`` from their own timestamp text, keeping those
    that are neither after their record's arrival nor more than
    ``max_delay_s`` before it."""
    ms = parse_epoch_ms_or_iso(F.col("event_ts_text"))
    arrival = F.unix_millis("arrival_ts")
    return (
        views.withColumn("_ems", ms)
        .where(F.col("_ems").isNotNull() & (F.col("_ems") <= arrival) & (arrival - F.col("_ems") <= F.lit(max_delay_s * 1000)))
        .withColumn("event_ts", F.timestamp_millis("_ems"))
        .drop("_ems")
    )


def event_time_counts(views: DataFrame, window_s: int = EVENT_WINDOW_S) -> DataFrame:
    """Views per tumbling window of event time and product."""
    return with_event_time(views).groupBy(floor_to(F.col("event_ts"), window_s).alias("window_start"), "products").agg(
        F.count(F.lit(1)).alias("cnt")
    )


def view_spikes(views: DataFrame, min_views: int = 50, factor: float = 3.0, slot_s: int = 600,
                history_slots: int = 6) -> DataFrame:
    """Products whose views in a slot reach ``min_views`` and ``factor`` times
    their mean over the previous ``history_slots`` slots."""
    slots = views.where(F.col("products").isNotNull()).groupBy(
        floor_to(F.col("arrival_ts"), slot_s).alias("slot_start"), "products"
    ).agg(F.count(F.lit(1)).alias("cur"))
    return spikes_from_slots(slots, min_views, factor, slot_s, history_slots)


def spikes_from_slots(slots: DataFrame, min_views: int = 50, factor: float = 3.0, slot_s: int = 600,
                      history_slots: int = 6) -> DataFrame:
    """Spikes from slot counts ``slot_start, products, cur``."""
    later = F.explode(F.sequence(F.lit(1), F.lit(history_slots)))
    base = (
        slots.select("products", "slot_start", "cur", later.alias("k"))
        .select(
            "products",
            F.timestamp_seconds(F.unix_seconds("slot_start") + F.col("k") * F.lit(slot_s)).alias("slot_start"),
            "cur",
        )
        .groupBy("slot_start", "products")
        .agg((F.sum("cur") / F.lit(float(history_slots))).alias("base"))
    )
    hot = slots.where(F.col("cur") >= min_views)
    return (
        hot.join(base, ["slot_start", "products"], "left")
        .withColumn("base", F.coalesce("base", F.lit(0.0)))
        .where(F.col("cur") >= F.lit(factor) * F.col("base"))
        .select("slot_start", "products", "cur", "base")
    )
