"""Monitoring of the raw topic: redeliveries, producer retries, offset
ranges and late records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# Offsets per chunk of the two-level running maximum in ``late_records``.
OFFSET_CHUNK = 100_000


def repeated_payloads(records: DataFrame) -> DataFrame:
    """Payloads sent again under new offsets: groups of (topic, partition,
    key, value) holding two or more offsets.

    ``records`` may hold redelivered copies.  Values are compared by their
    SHA-256, so payloads aren't shuffled.
    """
    return (
        records.where(F.col("value").isNotNull() & (F.length("value") > 0))
        .select("topic", "partition", "key", F.sha2("value", 256).alias("digest"), "offset", "timestamp")
        .distinct()
        .groupBy("topic", "partition", "key", "digest")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .where(F.col("records") >= 2)
        .drop("digest")
    )


def partition_offset_ranges(raw_records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, gaps, copies and
    time range.  ``raw_records`` still holds redelivered copies."""
    per_offset = raw_records.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("ts")
    )
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.count(F.lit(1)).alias("records"),
            F.sum("rows").alias("rows"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )
        .select(
            "topic",
            "partition",
            "min_offset",
            "max_offset",
            "records",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
            (F.col("rows") - F.col("records")).alias("copies"),
            "min_ts",
            "max_ts",
        )
    )


def with_latest_ahead(records: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """``topic, partition, offset, timestamp, ahead_ts``: the latest create time
    among the records appended before each record of its partition.

    The running maximum runs in offset chunks: a small prefix maximum over
    chunk maxima gives each chunk its starting value, so a partition that
    holds most of the topic is still split over many tasks.
    """
    part = ["topic", "partition"]
    rows = records.select(*part, "offset", "timestamp").withColumn("chunk", F.floor(F.col("offset") / F.lit(chunk)))
    chunks = rows.groupBy(*part, "chunk").agg(F.max("timestamp").alias("chunk_max"))
    wc = Window.partitionBy(*part).orderBy("chunk")
    chunks = chunks.select(
        *part, "chunk", F.max("chunk_max").over(wc.rowsBetween(Window.unboundedPreceding, -1)).alias("before_chunk")
    )
    w = Window.partitionBy(*part, "chunk").orderBy("offset")
    ahead_in_chunk = F.max("timestamp").over(w.rowsBetween(Window.unboundedPreceding, -1))
    ahead = F.greatest(ahead_in_chunk, F.col("before_chunk"))
    return rows.join(chunks, part + ["chunk"]).select(*part, "offset", "timestamp", ahead.alias("ahead_ts"))


def late_records(records: DataFrame, min_lateness_ms: int = 60_000, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Records created at least ``min_lateness_ms`` before the latest record
    appended ahead of them in their partition."""
    lateness = F.unix_millis("ahead_ts") - F.unix_millis("timestamp")
    return with_latest_ahead(records, chunk).withColumn("lateness_ms", lateness).where(F.col("lateness_ms") >= min_lateness_ms)
