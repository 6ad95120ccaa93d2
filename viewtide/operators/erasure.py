"""Removing a person's rows from a table.

A row is removed whole if the text of one of the person's ids occurs, letter for
letter, anywhere in the searched columns; all other rows are written unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F


def bytes_hold(column: str, person_id: str) -> Column:
    """Whether a text or binary column holds the id; binary values needn't be valid text."""
    return F.contains(F.col(column).cast("binary"), F.lit(bytearray(person_id.encode())))


def map_holds(entries: Column, person_id: str) -> Column:
    """Whether any key or value of a map holds the id."""
    return F.exists(F.map_entries(entries), lambda e: e["key"].contains(person_id) | F.coalesce(e["value"].contains(person_id), F.lit(False)))


def record_holds(person_id: str) -> list[Column]:
    return [bytes_hold("key", person_id), bytes_hold("value", person_id)]


def envelope_holds(person_id: str) -> list[Column]:
    in_events = F.exists("events", lambda e: F.coalesce(map_holds(e["properties"], person_id), F.lit(False)))
    return [bytes_hold("record_key", person_id), map_holds(F.col("context"), person_id), in_events]


def archive_line_holds(person_id: str) -> list[Column]:
    return [bytes_hold("line", person_id)]


def erase(table: DataFrame, holds: Callable[[str], list[Column]], ids: Sequence[str], path: str) -> DataFrame:
    """Write ``table`` without the rows of ``ids`` to the new folder ``path`` and read it back."""
    if not ids or not all(ids):
        raise ValueError("name at least one id; an empty id would match every row")
    hits = [F.coalesce(hit, F.lit(False)) for person_id in ids for hit in holds(person_id)]
    table.where(~reduce(Column.__or__, hits)).write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def erased_per_day(table: DataFrame, cleaned: DataFrame, day: Column) -> DataFrame:
    """``day, removed, kept`` from the row counts of both tables; reads only the columns of ``day``."""
    rows = table.select(day.alias("day"), F.lit(0).alias("stays")).unionAll(cleaned.select(day.alias("day"), F.lit(1).alias("stays")))
    kept = F.count_if(F.col("stays") == 1)
    return rows.groupBy("day").agg((F.count(F.lit(1)) - kept - kept).alias("removed"), kept.alias("kept"))
