"""Helpers that build small record tables for tests."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq

UTC = dt.timezone.utc
RECORD_SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestamp_type", pa.int32()),
])


def ts(h: int, m: int, s: float, day: int = 1) -> dt.datetime:
    whole = int(s)
    return dt.datetime(2026, 6, day, h, m, whole, int(round((s - whole) * 1e6)), tzinfo=UTC)


def record(value, when: dt.datetime, offset: int, key: bytes | None = b"u1", partition: int = 0, topic: str = "t"):
    if isinstance(value, dict):
        value = json.dumps(value).encode()
    elif isinstance(value, str):
        value = value.encode()
    return {"key": key, "value": value, "topic": topic, "partition": partition, "offset": offset,
            "timestamp": when, "timestamp_type": 0}


def write_records(rows: list[dict], folder: str, name: str = "tracking_records") -> str:
    path = f"{folder}/{name}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, schema=RECORD_SCHEMA), path)
    return path


def write_lines(lines: list[str], folder: str, name: str = "location_lines") -> str:
    path = f"{folder}/{name}.parquet"
    pq.write_table(pa.table({"line": pa.array(lines, pa.string())}), path)
    return path
