"""Replay dumps of decoded envelopes: flattening, daily views and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from viewtide.functions.times import utc_date
from viewtide.session import materialize
from viewtide.schemas import CONTEXT_FIELDS, PROPERTY_FIELDS


def canonical_columns() -> dict:
    """Comparable stand-ins for the map columns: maps cannot be grouped on,
    so each is compared through its sorted entries."""
    events_key = F.transform(
        "events",
        lambda e: F.struct(e["name"], F.array_sort(F.map_entries(e["properties"])), e["timestamp"]),
    )
    return {"_events_key": events_key, "_context_key": F.array_sort(F.map_entries("context"))}


def envelope_digest():
    """A digest that is equal for envelopes equal in every column."""
    columns = {"record_key": F.col("record_key"), "arrival_ts": F.unix_micros("arrival_ts"),
               "source_file": F.col("source_file"), "account": F.col("account"), **canonical_columns()}
    return F.sha2(F.to_json(F.struct(*[c.alias(name) for name, c in columns.items()])), 256)


def distinct_envelopes(envelopes: DataFrame) -> DataFrame:
    """Rows equal in every column count once (a dump loaded twice)."""
    return envelopes.withColumn("_digest", envelope_digest()).dropDuplicates(["_digest"]).drop("_digest")


def flatten_envelopes(envelopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per event with the visit context and the event properties; ``keep`` names further columns."""
    keep = keep or []
    ev = envelopes.select(
        *keep,
        "source_file", "arrival_ts", "record_key", "account", "context",
        F.posexplode("events").alias("event_index", "event"),
    )
    ctx = {name: F.col("context").getItem(key) for name, key in CONTEXT_FIELDS}
    props = {name: F.col("event.properties").getItem(key) for name, key in PROPERTY_FIELDS}
    return ev.select(
        *keep,
        "source_file", "arrival_ts", "record_key", "account",
        F.col("event_index").cast("int").alias("event_index"),
        F.col("event.name").alias("name"),
        ctx["userAgent"].alias("userAgent"),
        ctx["ipaddress"].alias("ipaddress"),
        ctx["visitorId"].alias("visitorId"),
        ctx["userId"].alias("userId"),
        ctx["referer"].alias("referer"),
        props["pageName"].alias("pageName"),
        props["coreProductView"].alias("coreProductView"),
        props["category"].alias("category"),
        props["subCategory"].alias("subCategory"),
        props["siteSections"].alias("siteSections"),
        props["genre"].alias("genre"),
        props["genreId"].alias("genreId"),
        props["products"].alias("products"),
    )


def daily_product_views(views: DataFrame) -> DataFrame:
    return views.groupBy(utc_date(F.col("arrival_ts")).alias("day"), "products").agg(
        F.count(F.lit(1)).alias("views"), F.count_distinct("visitorId").alias("visitors")
    )


def visitor_retention(envelopes: DataFrame) -> DataFrame:
    """Cohorts by first active day, with how many come back on later days."""
    active = materialize(
        envelopes.select(F.col("context").getItem("visitorId").alias("visitorId"), utc_date(F.col("arrival_ts")).alias("day"))
        .where(F.col("visitorId").isNotNull())
        .distinct(),
        "backfill",
    )
    cohorts = active.groupBy("visitorId").agg(F.min("day").alias("cohort_date"))
    sizes = cohorts.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohorts, "visitorId")
        .groupBy("cohort_date", F.datediff("day", "cohort_date").cast("int").alias("day_offset"))
        .agg(F.count(F.lit(1)).alias("visitors"))
        .join(sizes, "cohort_date")
        .select("cohort_date", "day_offset", "visitors", "cohort_size")
    )
