"""The daily view archive as a stream: each view once, in a folder per day.

Every micro-batch adds files of its own to the folders of the days it touches
and never changes those of other batches.  The coordinates of archived views
are kept beside them, by day, so a copy of a record in a later batch adds
nothing.  A batch looks up only its own days, however old the archive is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from viewtide.functions.times import utc_day_folder
from viewtide.operators.events import distinct_events, ingest, product_views
from viewtide.schemas import EVENT_COORDINATES
from viewtide.session import run_folder
from viewtide.sinks.archive import archive_rows
from viewtide.sources.records import REPLAY_FILES, record_table_stream
from viewtide.sources.tables import file_status
from viewtide.streaming.runner import drain


def archive_batch(records: DataFrame, batch_id: int, root: str) -> None:
    """Add the views of one micro-batch; a retried batch replaces its own files."""
    spark = records.sparkSession
    views = distinct_events(product_views(ingest(records))).withColumn("dt", utc_day_folder(F.col("arrival_ts"))).persist()
    found = views
    # As many rows as the batch has days.
    days = [r.dt for r in views.select("dt").distinct().collect()]
    if file_status(spark, f"{root}/archived") is not None:
        schema = spark.createDataFrame([], views.schema).select(*EVENT_COORDINATES, "dt").schema.add("batch", "long")
        archived = spark.read.schema(schema).parquet(f"{root}/archived").where(
            F.col("dt").isin(days) & (F.col("batch") < batch_id))
        views = views.join(archived, [*EVENT_COORDINATES, "dt"], "left_anti")
    views = views.withColumn("batch", F.lit(batch_id).cast("long")).persist()
    lines = archive_rows(views).select("dt", F.lit(batch_id).alias("batch"), F.col("line").alias("value"))
    for rows, name, kind in ((lines, "archive", "text"), (views.select(*EVENT_COORDINATES, "dt", "batch"), "archived", "parquet")):
        (rows.write.format(kind).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt", "batch").save(f"{root}/{name}"))
    views.unpersist()
    found.unpersist()


def run_archive(spark: SparkSession, data_dir: str, root: str | None = None,
                max_files_per_trigger: int | None = REPLAY_FILES) -> DataFrame:
    """Replay the record table into the archive; returns ``dt, line``."""
    root = root or run_folder(spark, "daily_view_archive")
    stream = record_table_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    drain(stream.writeStream.foreachBatch(lambda batch, batch_id: archive_batch(batch, batch_id, root))
          .option("checkpointLocation", f"{root}/checkpoint"))
    lines = spark.read.schema("value string, dt string, batch long").text(f"{root}/archive")
    return lines.select("dt", F.col("value").alias("line"))
