"""The shared inputs of the jobs, from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators.decode import decode_records
from viewtide.operators.events import distinct_events, explode_events, ingest, product_views
from viewtide.sources.archive import read_archive_lines
from viewtide.sources.envelopes import read_envelopes
from viewtide.sources.locations import locations_from_lines, read_location_lines
from viewtide.sources.records import distinct_records, read_records


def raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return distinct_records(read_records(spark, data_dir))


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_records(records(spark, data_dir))


def exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_events(decoded(spark, data_dir))


def exploded_fields(spark: SparkSession, data_dir: str, fields: list) -> DataFrame:
    """``fields`` (text columns) of every event of a distinct record.  Copies
    are dropped behind the projection, so payloads aren't shuffled."""
    events = explode_events(decode_records(read_records(spark, data_dir)))
    return events.select("topic", "partition", "offset", "event_index", *fields).distinct()


# Columns the view-based jobs read; the long user agent is left out.
VIEW_COLUMNS = ["arrival_ts", "userId", "visitorId", "coreProductView", "genre", "genreId", "products",
                "category", "subCategory", "referer", "pageName"]


# The fields the count jobs read.
COUNT_COLUMNS = ["arrival_ts", "genreId", "genre", "products"]


def events(spark: SparkSession, data_dir: str, extra: list[str] | None = None,
           columns: list[str] | None = None) -> DataFrame:
    """Typed events, one per distinct record and position.  ``columns``
    limits the event fields carried (coordinates are always kept)."""
    flat = ingest(read_records(spark, data_dir), extra)
    return distinct_events(flat, columns)


def views(spark: SparkSession, data_dir: str, columns: list[str] | None = VIEW_COLUMNS,
          extra: list[str] | None = None) -> DataFrame:
    """Product views, one per distinct record and position.  The view filter
    runs before deduplication, on the raw side of the shuffle."""
    flat = product_views(ingest(read_records(spark, data_dir), extra))
    cols = None if columns is None else list(columns) + list(extra or [])
    return distinct_events(flat, cols)


def location_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_location_lines(spark, data_dir)


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations_from_lines(read_location_lines(spark, data_dir))


def envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_envelopes(spark, data_dir)


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archive_lines(spark, data_dir)
