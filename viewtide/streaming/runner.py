"""Running a streaming query to the end of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def drain(query_writer, timeout_s: int | None = None):
    """Start a query with the ``availableNow`` trigger and wait until it has
    processed everything present at start."""
    q = query_writer.trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()
    return q


def append_to_parquet(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None):
    """A file sink writer: exactly-once appends tracked in the checkpoint."""
    w = stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w


def read_sink(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
