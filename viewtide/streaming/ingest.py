"""Streaming ingest: raw records to the typed event table.

Two queries share the record stream.  One writes the flat events as Parquet
partitioned by arrival date; the other writes undecodable records to the
quarantine table with their coordinates and raw bytes.  Both use the file
sink, whose metadata log makes every committed batch visible exactly once,
so a restart resumes from the committed offsets without loss or duplicates.
A topic subscription delivers each record once; record files can hold copies,
which are equal rows and are dropped when a replay's tables are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from viewtide.functions.times import utc_day_folder
from viewtide.operators.decode import quarantine
from viewtide.operators.events import ingest


def event_table_stream(records: DataFrame) -> DataFrame:
    events = ingest(records)
    return events.withColumn("dt", utc_day_folder(F.col("arrival_ts")))


def quarantine_stream(records: DataFrame) -> DataFrame:
    return quarantine(records)


def start_ingest(spark: SparkSession, records: DataFrame, root: str, available_now: bool = False,
                 trigger_seconds: int = 10):
    """Start both queries; returns them (events, quarantine)."""
    def sink(df, name, partition_by=None):
        w = df.writeStream.format("parquet").option("path", f"{root}/{name}").option(
            "checkpointLocation", f"{root}/checkpoint/{name}"
        )
        if partition_by:
            w = w.partitionBy(*partition_by)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{trigger_seconds} seconds")
        return w.start()

    return sink(event_table_stream(records), "events", ["dt"]), sink(quarantine_stream(records), "quarantine")


def run_ingest(spark: SparkSession, records: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Drain ``records`` into the event and quarantine tables and read them."""
    for q in start_ingest(spark, records, root, available_now=True):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return spark.read.parquet(f"{root}/events").distinct(), spark.read.parquet(f"{root}/quarantine").distinct()
