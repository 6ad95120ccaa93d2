"""Daily and hourly reports, sketches, sessions, graphs and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from viewtide.operators import attribution, graphs, models, pairs, reports, sessions, sketches, stats, visits
from viewtide.operators.decode import decode_records
from viewtide.operators.events import explode_events, flat_events, ingest, product_views
from viewtide.plans import inputs
from viewtide.schemas import GENRE_KEYS, STAT_KEYS


def _daily_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = stats.product_view_counts(reports.with_day(inputs.views(spark, data_dir, inputs.COUNT_COLUMNS)), extra_keys=["day"])
    return stats.join_locations(counts, inputs.locations(spark, data_dir)).select("day", *STAT_KEYS, "cnt", "location")


def daily_located_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live job's located counts per calendar day."""
    return stats.located(_daily_joined(spark, data_dir))


def daily_unlocated_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejects of ``daily_located_product_views``."""
    return stats.unlocated(_daily_joined(spark, data_dir))


def top_products_per_genre_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten most viewed products per genre id."""
    return reports.top_products_per_genre(inputs.views(spark, data_dir, ["arrival_ts", "genreId", "products"]))


def genre_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located views by genre and location with all subtotals."""
    from viewtide.plans.stats import located_stats

    return reports.genre_location_rollup(located_stats(spark, data_dir))


def hourly_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and visitors per product and calendar hour."""
    return reports.hourly_product_views(inputs.views(spark, data_dir, ["arrival_ts", "products", "visitorId"]))


def trending_products_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hour's ten products with the largest rise over the hour before."""
    return reports.trending_products(hourly_product_views(spark, data_dir))


def heavy_hitter_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with more than one percent of a day's views."""
    return reports.heavy_hitters(inputs.views(spark, data_dir, ["arrival_ts", "products"]))


def referer_host_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, visitors and products per referring host."""
    return reports.referer_host_views(inputs.views(spark, data_dir, ["referer", "visitorId", "products"]))


def visitor_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and pace of each visitor's events."""
    return reports.visitor_activity(
        inputs.events(spark, data_dir, columns=["visitorId", "userId", "coreProductView", "arrival_ts"])
    )


def approx_distinct_visitors_per_product_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimate of distinct visitors per product and hour."""
    return sketches.approx_visitors_per_product_hourly(inputs.views(spark, data_dir, ["arrival_ts", "products", "visitorId"]))


def view_count_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of product view counts per genre id."""
    return sketches.view_count_percentiles(stats.product_view_counts(inputs.views(spark, data_dir, inputs.COUNT_COLUMNS)))


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles per hour of the record create-time lag."""
    decoded = decode_records(inputs.raw_records(spark, data_dir)).where(~F.col("is_corrupt"))
    sent = decoded.select("topic", "partition", "offset", "arrival_ts", F.col("context")["serverTimestamp"].alias("sent_ms"))
    return sketches.arrival_lag_quantiles(sent.distinct())


def sampled_genre_view_estimate(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Views per genre id estimated from a one-percent sample."""
    return sketches.sampled_genre_views(inputs.views(spark, data_dir, ["genreId"]), fraction, seed)


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitor sessions cut at 30 minutes of silence."""
    return sessions.visitor_sessions(
        inputs.events(spark, data_dir, columns=["visitorId", "arrival_ts", "coreProductView", "products"])
    )


def landing_and_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where sessions begin and end, and pages that are the only one of a session."""
    return sessions.landing_and_exit_pages(ingest(inputs.raw_records(spark, data_dir)))


def search_term_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What visitors did after searching for a term."""
    events = explode_events(decode_records(inputs.raw_records(spark, data_dir))).withColumn(
        "term_text", F.col("properties")["searchTerm"])
    return visits.search_outcomes(flat_events(events, ["name", "term_text"]))


def co_viewed_product_pairs(spark: SparkSession, data_dir: str, min_visits: int = 2) -> DataFrame:
    """Product pairs viewed in the same visit."""
    return pairs.co_viewed_pairs(inputs.views(spark, data_dir, ["products"]), min_visits)


def user_visitor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity clusters of user ids and visitor ids."""
    return graphs.identity_clusters(inputs.events(spark, data_dir, columns=["userId", "visitorId"]))


def page_transition_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of pages over in-visit page steps."""
    return graphs.pagerank(graphs.page_steps(inputs.events(spark, data_dir, columns=["pageName"])))


def product_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top unviewed products per visitor from implicit-feedback ALS."""
    return models.recommend_products(inputs.views(spark, data_dir, ["visitorId", "products"]), k=k)


def visitor_genre_segments(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """K-means visitor segments by genre mix."""
    return models.visitor_segments(inputs.views(spark, data_dir, ["visitorId", "genreId"]), k=k)


def product_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next day's hourly views per product from its hour-of-day profile."""
    return models.hourly_forecast(inputs.views(spark, data_dir, ["arrival_ts", "products"]))


def genre_view_counts_daily_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's views per genre and sending account (web, app, kiosk, partner)."""
    views = inputs.views(spark, data_dir, ["arrival_ts", *GENRE_KEYS], extra=["account"])
    return stats.genre_view_counts(reports.with_day(views), extra_keys=["day", "account"])


def product_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the visits that viewed a product then put it into the cart."""
    return visits.cart_conversion(ingest(inputs.raw_records(spark, data_dir), ["name"]))


def product_view_repeat_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time between repeated views of a product inside a visit, per visitor and product."""
    return visits.view_repeat_gaps(product_views(ingest(inputs.raw_records(spark, data_dir), ["event_ts_text"])))


def cart_referer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products put into the cart per outside site that last referred their visitor."""
    return attribution.cart_referers(decode_records(inputs.raw_records(spark, data_dir)))
