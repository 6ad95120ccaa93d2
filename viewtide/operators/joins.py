"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# The product-location table follows the product catalogue (about 65,000
# lines at full size), not the event volume.  A table is sent to every executor
# only while it stays under this size; above it, a shuffle join runs.
MAX_BROADCAST_BYTES = 64 << 20


def planned_bytes(df: DataFrame) -> int:
    """How large the planner takes ``df`` to be, from the sizes of its files.  Runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_bytes`` bytes.

    Otherwise the planner chooses, and may still broadcast a table that turns
    out small.  Streaming DataFrames are returned unchanged.
    """
    return F.broadcast(df) if not df.isStreaming and planned_bytes(df) <= max_bytes else df
