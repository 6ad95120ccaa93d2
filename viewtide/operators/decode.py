"""Decoding raw topic records into typed envelopes.

A record's key is UTF-8 text; its value is one JSON envelope.  Both are read
as UTF-8 with invalid bytes replaced by U+FFFD, and the value is parsed
against the declared envelope schema with case-sensitive field names.  A
value that is null, empty, unparseable or not a JSON object is corrupt: it
gives no events and goes to a quarantine table, and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from viewtide.functions.json_text import is_object, json_values, object_of
from viewtide.functions.text import utf8_text
from viewtide.schemas import ENVELOPE


def _parsed(text: Column) -> Column:
    return json_values(text, ENVELOPE, all_text=True)


def decode_records(records: DataFrame) -> DataFrame:
    """Typed envelopes with ``is_corrupt`` and ``corrupt_record``.

    Expects one row per record (see ``sources.records.distinct_records``).
    """
    text = utf8_text(F.col("value"))
    staged = records.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("arrival_ts"),
        utf8_text(F.col("key")).alias("record_key"),
        text.alias("_text"),
    ).withColumn("_envs", _parsed(F.col("_text")))
    staged = staged.withColumn("is_corrupt", ~is_object(F.col("_envs"), F.col("_text"))).withColumn("_env", object_of(F.col("_envs")))
    ok = ~F.col("is_corrupt")
    return staged.select(
        "topic",
        "partition",
        "offset",
        "arrival_ts",
        "record_key",
        F.when(ok, F.col("_env.account")).alias("account"),
        F.when(ok, F.col("_env.events")).alias("events"),
        F.when(ok, F.col("_env.context")).alias("context"),
        "is_corrupt",
        F.when(~ok, F.col("_text")).alias("corrupt_record"),
    )


def corrupt_reason(value: Column) -> Column:
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.length(value) == 0, F.lit("empty_value"))
        .otherwise(F.lit("not_an_object"))
    )


def quarantine(records: DataFrame) -> DataFrame:
    """Records whose value is not a decodable envelope, with coordinates,
    raw key and value bytes and a reason."""
    text = utf8_text(F.col("value"))
    return records.withColumn("_envs", _parsed(text)).where(~is_object(F.col("_envs"), text)).select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("arrival_ts"),
        "key",
        "value",
        corrupt_reason(F.col("value")).alias("reason"),
    )
