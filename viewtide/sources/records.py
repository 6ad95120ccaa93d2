"""Raw tracking records: ``key, value, topic, partition, offset, timestamp``.

The live source is a Kafka topic; for replay and tests the same columns are
read from Parquet files, in batch or as a file stream.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from viewtide.schemas import RECORD
from viewtide.sources.tables import read_table, table_stream_source

#: Files that a replay reads in one micro-batch.
REPLAY_FILES = 32
#: The path of the file that a row was read from, as an expression.
SOURCE_FILE = "_metadata.file_path as file"
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def read_records(spark: SparkSession, data_dir: str, table: str = "tracking_records") -> DataFrame:
    """Batch read of a record table; only the columns the jobs use."""
    return read_table(spark, data_dir, table).select(*RECORD_COLUMNS)


def read_record_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                             file_filter: str | None = None, with_file: bool = False) -> DataFrame:
    """A file stream of Parquet record files, oldest files first; ``with_file`` adds their paths as ``file``."""
    reader = spark.readStream.schema(RECORD).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(path).selectExpr(*RECORD_COLUMNS, *([SOURCE_FILE] if with_file else []))


def record_table_stream(spark: SparkSession, data_dir: str, table: str = "tracking_records",
                        max_files_per_trigger: int | None = REPLAY_FILES, with_file: bool = False) -> DataFrame:
    folder, file_filter = table_stream_source(spark, data_dir, table)
    return read_record_files_stream(spark, folder, max_files_per_trigger, file_filter, with_file)


def from_time(records: DataFrame, appended: DataFrame, start: datetime) -> DataFrame:
    """``records`` (batch or stream) from the first one created at ``start`` or later in each partition.

    All records behind that offset are read, whatever their create time; a
    partition without such a record isn't.  ``appended`` holds the topic so far,
    in batch form; it gives one offset per partition.
    """
    first = appended.where(F.col("timestamp") >= F.lit(start)).groupBy("topic", "partition").agg(F.min("offset").alias("first_offset"))
    return records.join(F.broadcast(first), ["topic", "partition"]).where("offset >= first_offset").select(*records.columns)


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str | datetime = "latest",
                  consumer_group: str | None = None, max_offsets_per_trigger: int | None = None) -> dict:
    """Options of a Kafka subscription to the tracking topic.

    ``starting_offsets`` is ``"latest"`` for a new live consumer and
    ``"earliest"`` for a replay; a time (with its zone) starts each partition
    at its first record created then or later.  Offsets are tracked in the
    query's checkpoint, so a restart resumes after the last committed batch,
    whatever the starting position.
    """
    if isinstance(starting_offsets, datetime):
        if starting_offsets.tzinfo is None:
            raise ValueError("a starting time needs a time zone")
        start = {"startingTimestamp": str(int(starting_offsets.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}
    elif starting_offsets in ("earliest", "latest"):
        start = {"startingOffsets": starting_offsets}
    else:
        raise ValueError("starting_offsets must be 'earliest', 'latest' or a time")
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        **start,
        "failOnDataLoss": "true",
        "includeHeaders": "false",
    }
    if consumer_group:
        opts["kafka.group.id"] = consumer_group
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str | datetime = "latest",
                      consumer_group: str | None = None, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the tracking topic.  Needs the spark-sql-kafka package."""
    opts = kafka_options(bootstrap_servers, topic, starting_offsets, consumer_group, max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**opts).load().select(*RECORD_COLUMNS)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Re-read copies of a record are equal in every column, so a plain
    ``distinct`` keeps one; it runs as a hash aggregation with map-side
    combining (``dropDuplicates`` on the coordinates would have to carry
    the binary payload through a sort-based aggregate).
    """
    return records.distinct()


def with_copies(records: DataFrame) -> DataFrame:
    """Distinct records with ``copies``, the number of rows carrying each
    coordinate triple."""
    return records.groupBy("topic", "partition", "offset").agg(
        F.first("key").alias("key"),
        F.first("value").alias("value"),
        F.first("timestamp").alias("timestamp"),
        F.count(F.lit(1)).alias("copies"),
    )
