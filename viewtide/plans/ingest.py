"""Decoding and flattening jobs over the raw topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from viewtide.operators import decode, events as ev, monitoring, profiles
from viewtide.operators.events import view_columns
from viewtide.operators.pseudonyms import KEPT_FIELDS, pseudonymise
from viewtide.plans import inputs
from viewtide.session import run_folder
from viewtide.sources.records import with_copies

COORDS = ["topic", "partition", "offset", "event_index"]


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed envelopes, one per distinct record, with corrupt values marked."""
    return inputs.decoded(spark, data_dir)


def corrupt_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose value is not a decodable envelope, with a reason."""
    # The few rows that are left are compared, not all payloads.
    return decode.quarantine(inputs.raw_records(spark, data_dir)).distinct()


def explode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event of every decoded envelope."""
    return inputs.exploded(spark, data_dir).select(
        "topic", "partition", "offset", "event_index", "name", "properties", "event_ts_text"
    )


def project_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit context repeated on every event."""
    return inputs.exploded_fields(spark, data_dir, ev.context_columns())


def project_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight per-event properties the statistics read."""
    return inputs.exploded_fields(spark, data_dir, ev.property_columns())


def tracking_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed event table: coordinates, arrival time and sixteen fields."""
    return inputs.events(spark, data_dir)


def filter_product_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-view events only."""
    return inputs.views(spark, data_dir).select(*view_columns())


def enrich_referer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referer host and genre detail, as the stub and as parsed."""
    e = inputs.events(spark, data_dir, columns=["referer"])
    stub = ev.enrich_referer(e, "stub")
    parsed = ev.enrich_referer(stub.withColumnsRenamed({"host": "_h", "genreIdDetail": "_g"}), "parse")
    return parsed.select(
        *COORDS, "referer", F.col("_h").alias("host"), F.col("_g").alias("genreIdDetail"),
        F.col("host").alias("parsed_host"), F.col("genreIdDetail").alias("parsed_genre_detail"),
    )


def stamp_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable server time and the sender's reported time, in epoch ms."""
    e = inputs.events(spark, data_dir, extra=["serverTimestamp_text"], columns=["arrival_ts", "serverTimestamp_text"])
    return ev.stamp_events(e).select(*COORDS, "serverTimestamp", "reported_ts")


def events_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flat event as one JSON line."""
    return ev.events_json(inputs.events(spark, data_dir)).select(*COORDS, "json")


def dedup_redelivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record with how often it was delivered."""
    return with_copies(inputs.raw_records(spark, data_dir)).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "copies"
    )


def repeated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads the producer sent again under new offsets."""
    return monitoring.repeated_payloads(inputs.raw_records(spark, data_dir))


def partition_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, gaps, copies and time range per topic partition."""
    return monitoring.partition_offset_ranges(inputs.raw_records(spark, data_dir))


def late_record_report(spark: SparkSession, data_dir: str, min_lateness_ms: int = 60_000) -> DataFrame:
    """Records created well before records appended ahead of them."""
    appended = inputs.raw_records(spark, data_dir).select("topic", "partition", "offset", "timestamp").distinct()
    return monitoring.late_records(appended, min_lateness_ms)


def view_flag_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw view-flag values and how many events carry each."""
    return profiles.view_flag_values(inputs.events(spark, data_dir, columns=["coreProductView"]))


def context_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which context and property keys senders use."""
    return profiles.key_coverage(decode.decode_records(inputs.raw_records(spark, data_dir)))


def genre_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose views carry more than one genre pair."""
    return profiles.genre_conflicts(inputs.views(spark, data_dir, inputs.COUNT_COLUMNS))


def product_catalog_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """A product catalogue derived from the views."""
    return profiles.product_catalog(inputs.views(spark, data_dir, inputs.COUNT_COLUMNS))


def pseudonymised_events(spark: SparkSession, data_dir: str, secret: str = "change-me", path: str | None = None) -> DataFrame:
    """A copy of the event table for analysts, without personal data, written to the new folder ``path``.

    With the same ``secret`` a visitor has the same pseudonym in every copy.
    """
    columns = ["arrival_ts", "visitorId", "userId", "ipaddress", "referer", *KEPT_FIELDS]
    copy = pseudonymise(inputs.events(spark, data_dir, columns=columns), secret)
    path = path or run_folder(spark, "pseudonymised_events")
    copy.write.parquet(path)
    return spark.read.schema(copy.schema).parquet(path)
