"""The trailing-hour statistics at every 10-second tick, in batch form.

The streaming form of the same computations is in ``viewtide.streaming``;
both use the pane and change-point operators of ``operators.windows``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from viewtide.functions.messages import flat_event_json
from viewtide.functions.times import utc_day_folder
from viewtide.operators import monitoring, placements, stats, windows
from viewtide.operators.events import distinct_events, ingest, product_views
from viewtide.operators.joins import bounded_broadcast
from viewtide.plans import inputs
from viewtide.schemas import GENRE_KEYS, STAT_KEYS
from viewtide.sources.locations import read_location_loads
from viewtide.sources.records import read_records

SNAPSHOT_TICK = "2026-06-02 12:00:00"
TRAILING_SNAPSHOT_TICK = "2026-06-01 20:00:00"


def pane_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per 10-second pane of arrival time and (genreId, genre, products)."""
    return windows.pane_counts(inputs.views(spark, data_dir, inputs.COUNT_COLUMNS), STAT_KEYS)


def sliding_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per key in every trailing hour ending at a 10-second tick."""
    return windows.sliding_view_counts(inputs.views(spark, data_dir, inputs.COUNT_COLUMNS), STAT_KEYS)


def window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views in the trailing hour at every tick that has any."""
    return windows.window_totals(inputs.views(spark, data_dir, inputs.COUNT_COLUMNS))


def _tick(t) -> _dt.datetime:
    if isinstance(t, str):
        t = _dt.datetime.fromisoformat(t)
    if t.tzinfo is None:
        t = t.replace(tzinfo=_dt.timezone.utc)
    if int(t.timestamp()) % windows.SLIDE_S or t.microsecond:
        raise ValueError("the tick must be a multiple of 10 seconds")
    return t


def _views_before(spark: SparkSession, data_dir: str, tick: _dt.datetime) -> DataFrame:
    """Views of the hour before ``tick``; the time filter reaches the scan,
    before deduplication and decoding."""
    raw = windows.in_window(read_records(spark, data_dir), tick, ts="timestamp")
    return distinct_events(product_views(ingest(raw)), inputs.VIEW_COLUMNS)


def _snapshot(spark: SparkSession, data_dir: str, tick) -> DataFrame:
    t = _tick(tick)
    counts = stats.product_view_counts(_views_before(spark, data_dir, t))
    return counts.select(F.lit(t).cast("timestamp").alias("window_end"), *STAT_KEYS, "cnt")


def trailing_snapshot(spark: SparkSession, data_dir: str, tick=TRAILING_SNAPSHOT_TICK) -> DataFrame:
    """Full totals of every key seen in the hour before one tick."""
    return _snapshot(spark, data_dir, tick)


def trailing_hour_snapshot(spark: SparkSession, data_dir: str, tick=SNAPSHOT_TICK) -> DataFrame:
    """The located rows the live job publishes at one tick."""
    counts = _snapshot(spark, data_dir, tick)
    return stats.located(stats.join_locations(counts, inputs.locations(spark, data_dir)))


def joined_levels(views: DataFrame, locations: DataFrame) -> DataFrame:
    """Each product's segments of constant count with its locations, joined before they become ticks."""
    panes = windows.pane_counts(views, STAT_KEYS)
    return stats.join_locations(windows.sliding_levels(panes, STAT_KEYS), locations)


def trailing_hour_product_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick's located product counts of the trailing hour."""
    joined = joined_levels(inputs.views(spark, data_dir, inputs.COUNT_COLUMNS), inputs.locations(spark, data_dir))
    return windows.expand_ticks(stats.located(joined), STAT_KEYS, carry=("location",))


def unlocated_products_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick's count rows skipped for lack of a location."""
    joined = joined_levels(inputs.views(spark, data_dir, inputs.COUNT_COLUMNS), inputs.locations(spark, data_dir))
    return windows.expand_ticks(stats.unlocated(joined), STAT_KEYS, carry=("location",))


def trailing_hour_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per genre in the trailing hour at every tick."""
    return windows.sliding_view_counts(inputs.views(spark, data_dir, inputs.COUNT_COLUMNS), GENRE_KEYS)


def genre_share_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each genre's share of the trailing hour's views at every tick."""
    panes = windows.reuse(windows.pane_counts(inputs.views(spark, data_dir, inputs.COUNT_COLUMNS), GENRE_KEYS))
    genres = windows.sliding_counts(panes, GENRE_KEYS)
    totals = windows.totals_from_panes(panes)
    return genres.join(totals, "window_end").select(
        "window_end", *GENRE_KEYS, "cnt", (F.col("cnt") / F.col("total_views")).alias("share")
    )


def located_view_share_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each tick's trailing-hour views have a usable location."""
    panes = windows.reuse(windows.pane_counts(inputs.views(spark, data_dir, inputs.COUNT_COLUMNS), ["products"]))
    placed = inputs.locations(spark, data_dir).where(stats.usable_location()).select(F.col("product").alias("products")).distinct()
    located_panes = panes.join(bounded_broadcast(placed), "products", "left_semi")
    totals = windows.totals_from_panes(panes)
    located_totals = windows.totals_from_panes(located_panes).withColumnRenamed("total_views", "located_views")
    return totals.join(located_totals, "window_end", "left").select(
        "window_end",
        "total_views",
        F.coalesce("located_views", F.lit(0)).cast("long").alias("located_views"),
        (F.coalesce("located_views", F.lit(0)) / F.col("total_views")).alias("share"),
    )


def location_view_totals_per_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-hour views per stock location at every tick."""
    return trailing_hour_product_locations(spark, data_dir).groupBy("window_end", "location").agg(
        F.sum("cnt").cast("long").alias("views"), F.count(F.lit(1)).alias("rows")
    )


def report_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tick from the first to the last with views: views, rows sent and
    rows skipped, and whether the tick had data.

    A count row of product ``p`` sends one row per usable location line of
    ``p`` and skips one per empty one (or one row when ``p`` has no line).
    Those weights belong to the product, so the per-tick sums follow from a
    sweep over the ticks where each key enters or leaves the window, without
    writing out every key at every tick.
    """
    panes = windows.reuse(windows.pane_counts(inputs.views(spark, data_dir, inputs.COUNT_COLUMNS), STAT_KEYS))
    per_pane = panes.groupBy("pane_start").agg(F.sum("cnt").alias("cnt"))
    view_pts = windows.change_points(per_pane, []).select("t", F.col("d").alias("dv"), F.lit(0).alias("ds"),
                                                          F.lit(0).alias("dk"))
    flips = windows.presence_flips(panes, STAT_KEYS)
    usage = bounded_broadcast(stats.location_usage(inputs.locations(spark, data_dir)))
    matched = F.col("product").isNotNull()
    flip_pts = flips.join(usage, flips["products"] == usage["product"], "left").select(
        "t",
        F.lit(0).alias("dv"),
        (F.col("d") * F.when(matched, F.col("sent_rows")).otherwise(F.lit(0))).alias("ds"),
        (F.col("d") * F.when(matched, F.col("skipped_rows")).otherwise(F.lit(1))).alias("dk"),
    )
    pts = view_pts.unionByName(flip_pts).groupBy("t").agg(*[F.sum(c).alias(c) for c in ("dv", "ds", "dk")])
    lv = windows.keyless_levels(pts, values=["dv", "ds", "dk"])
    span = lv.agg(F.min("t"), F.max("t")).first()
    if span[0] is None:
        return spark.createDataFrame([], "window_end timestamp, views long, sent long, skipped long, has_data boolean")
    slide = windows.SLIDE_S
    seg = lv.where((F.col("level_dv") != 0) & F.col("next_t").isNotNull()).select(
        F.explode(F.sequence(F.col("t"), F.col("next_t") - F.lit(slide), F.lit(slide))).alias("s"),
        "level_dv", "level_ds", "level_dk",
    )
    ticks = spark.range(span[0], span[1], slide).select(F.col("id").alias("s"))
    return (
        ticks.join(seg, "s", "left")
        .select(
            F.timestamp_seconds("s").alias("window_end"),
            F.coalesce("level_dv", F.lit(0)).cast("long").alias("views"),
            F.coalesce("level_ds", F.lit(0)).cast("long").alias("sent"),
            F.coalesce("level_dk", F.lit(0)).cast("long").alias("skipped"),
            (F.coalesce("level_dv", F.lit(0)) > 0).alias("has_data"),
        )
    )


def publish_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages of every tick: ``window_end`` beside the JSON payload."""
    return stats.messages(trailing_hour_product_locations(spark, data_dir), carry=["window_end"])


def daily_view_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every view once as a JSON line, under its arrival date."""
    v = inputs.views(spark, data_dir, columns=None)
    return v.select(utc_day_folder(F.col("arrival_ts")).alias("dt"), flat_event_json().alias("line"))


def approx_distinct_visitors_trailing_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors who viewed a product in each tick's trailing hour.

    Computed exactly by a sweep over each visitor's panes, which is cheaper
    than merging a sketch per pane into 360 windows.
    """
    v = inputs.views(spark, data_dir, ["arrival_ts", "visitorId"])
    return windows.distinct_per_tick(v, "visitorId", out="visitors_est")


def event_time_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views per 10-minute window of the events' own time."""
    from viewtide.operators.alerts import event_time_counts

    return event_time_counts(inputs.views(spark, data_dir, ["arrival_ts", "products"], extra=["event_ts_text"]))


def product_view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose 10-minute views jump far above their previous hour."""
    from viewtide.operators.alerts import view_spikes

    return view_spikes(inputs.views(spark, data_dir, ["arrival_ts", "products"]))


def late_view_tick_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-hour counts that were too low when sent, because records were appended late."""
    appended = inputs.raw_records(spark, data_dir).select("topic", "partition", "offset", "timestamp").distinct()
    late = monitoring.with_latest_ahead(appended).where(F.col("ahead_ts") > F.col("timestamp")).drop("timestamp")
    views = inputs.views(spark, data_dir, inputs.COUNT_COLUMNS).join(late, ["topic", "partition", "offset"], "left")
    return windows.late_tick_corrections(views.withColumn("known_ts", F.coalesce("ahead_ts", "arrival_ts")), STAT_KEYS)


def trailing_hour_past_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tick's located product counts, by the location file in force at that tick."""
    panes = windows.pane_counts(inputs.views(spark, data_dir, inputs.COUNT_COLUMNS), STAT_KEYS)
    return placements.located_at_the_time(windows.sliding_levels(panes, STAT_KEYS), read_location_loads(spark, data_dir))
