"""From decoded envelopes to one flat row per event.

``ingest`` is the typed event table every statistic reads: record
coordinates, the event's position, the arrival time and the sixteen flat
fields of the flat event record.  Context values are repeated on each
event of the envelope; property values are copied exactly, untrimmed and
in the case they were sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from viewtide.functions.flags import is_view
from viewtide.functions.messages import flat_event_json
from viewtide.functions.times import epoch_ms, parse_epoch_ms_or_iso
from viewtide.functions.urls import GENRE_DETAIL_PATTERN, genre_detail, http_host
from viewtide.operators.decode import decode_records
from viewtide.schemas import CONTEXT_FIELDS, EVENT_COORDINATES as EVENT_KEYS, FLAT_EVENT_FIELDS, PROPERTY_FIELDS, SERVER_TIMESTAMP_KEY


def explode_events(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``events`` of the non-corrupt envelopes, with
    its 0-based ``event_index``.  A null element gives a row of null event
    fields; an empty or missing list gives no rows.

    Corrupt envelopes carry null events.  The outer explode and the test on
    its own position column keep the optimizer from inferring a filter on
    the events that it would push below the JSON parsing (and so parse every
    value several times).
    """
    keep = keep if keep is not None else ["topic", "partition", "offset", "arrival_ts", "record_key", "account", "context"]
    return (
        decoded.select(*keep, F.posexplode_outer("events").alias("event_index", "event"))
        .where(F.col("event_index").isNotNull())
        .select(
            *keep,
            F.col("event_index").cast("int").alias("event_index"),
            F.col("event.name").alias("name"),
            F.col("event.properties").alias("properties"),
            F.col("event.timestamp").alias("event_ts_text"),
        )
    )


def context_columns(context: str = "context") -> list:
    cols = [F.col(context).getItem(key).alias(name) for name, key in CONTEXT_FIELDS]
    cols.insert(2, F.col(context).getItem(SERVER_TIMESTAMP_KEY).alias("serverTimestamp_text"))
    return cols


def property_columns(properties: str = "properties") -> list:
    return [F.col(properties).getItem(key).alias(name) for name, key in PROPERTY_FIELDS]


def flat_events(exploded: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The typed event table from exploded events."""
    extra = extra or []
    ctx = {name: F.col("context").getItem(key) for name, key in CONTEXT_FIELDS}
    props = {name: F.col("properties").getItem(key) for name, key in PROPERTY_FIELDS}
    values = {
        **ctx,
        **props,
        "serverTimestamp": epoch_ms(F.col("arrival_ts")),
        "host": F.lit(""),
        "genreIdDetail": F.lit(""),
    }
    return exploded.select(
        "topic",
        "partition",
        "offset",
        "event_index",
        "arrival_ts",
        *extra,
        *[values[n].alias(n) for n in FLAT_EVENT_FIELDS],
    )


def ingest(records: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Records to typed events (corrupt records give no rows).

    ``records`` may hold redelivered copies; see ``distinct_events``.
    ``extra`` names exploded columns to carry along, such as
    ``serverTimestamp_text`` or ``event_ts_text``.
    """
    exploded = explode_events(decode_records(records))
    exploded = exploded.withColumn("serverTimestamp_text", F.col("context").getItem(SERVER_TIMESTAMP_KEY))
    return flat_events(exploded, extra)


def distinct_events(events: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset, event_index).

    Copies of a record are equal in every column, so their events are equal
    rows and ``distinct`` keeps one.  Deduplicating here, after projecting
    the needed columns, shuffles a few short strings per event instead of
    whole raw payloads.
    """
    if columns is not None:
        events = events.select(*EVENT_KEYS, *[c for c in columns if c not in EVENT_KEYS])
    return events.distinct()


def product_views(events: DataFrame) -> DataFrame:
    """Events whose view flag is exactly ``"1"``."""
    return events.where(is_view(F.col("coreProductView")))


def view_columns() -> list[str]:
    return [
        "topic", "partition", "offset", "event_index", "arrival_ts", "userId", "visitorId",
        "coreProductView", "genre", "genreId", "products", "category", "subCategory",
    ]


def enrich_referer(events: DataFrame, mode: str = "stub", genre_pattern: str = GENRE_DETAIL_PATTERN) -> DataFrame:
    """Add ``host`` and ``genreIdDetail`` from the referer.

    Mode ``"stub"`` keeps both empty, as consumers of the archive expect; mode
    ``"parse"`` takes the host of an http(s) referer (case kept) and the
    first group of ``genre_pattern`` (by default the path segment after
    ``/genre/``), null when absent.
    """
    if mode == "stub":
        return events.withColumn("host", F.lit("")).withColumn("genreIdDetail", F.lit(""))
    if mode == "parse":
        return events.withColumn("host", http_host(F.col("referer"))).withColumn(
            "genreIdDetail", genre_detail(F.col("referer"), genre_pattern)
        )
    raise ValueError("mode must be 'stub' or 'parse'")


def stamp_events(events: DataFrame, server_text: str = "serverTimestamp_text") -> DataFrame:
    """``serverTimestamp`` is the arrival time in epoch ms, stable across
    reruns; ``reported_ts`` is the sender's own server time, when it reads as
    epoch ms or as an ISO-8601 UTC instant."""
    return events.withColumn("serverTimestamp", epoch_ms(F.col("arrival_ts"))).withColumn(
        "reported_ts", parse_epoch_ms_or_iso(F.col(server_text))
    )


def events_json(events: DataFrame) -> DataFrame:
    """Each flat event rendered as one JSON line of its sixteen fields."""
    return events.withColumn("json", flat_event_json())
