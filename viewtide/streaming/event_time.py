"""Product views per 10-minute window of the events' own time, as a stream.

A view counts when its event time is neither after its record's create time
nor more than 4 hours before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from viewtide.operators.alerts import EVENT_WINDOW_S, event_time_counts, with_event_time
from viewtide.operators.events import distinct_events, ingest, product_views
from viewtide.session import run_folder
from viewtide.sources.records import REPLAY_FILES, record_table_stream
from viewtide.streaming.replay import stored_rows

#: Records are appended up to 3 hours after they were created, and their events
#: may be 4 hours older still: a window stays open until both have passed.
WATERMARK = "7 hours"


def event_time_counts_stream(records: DataFrame, window_s: int = EVENT_WINDOW_S, watermark: str = WATERMARK) -> DataFrame:
    """The live form over a topic subscription, which delivers each record once."""
    views = with_event_time(product_views(ingest(records, extra=["event_ts_text"])))
    return (
        views.withWatermark("event_ts", watermark)
        .groupBy(F.window("event_ts", f"{window_s} seconds").alias("w"), "products")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(F.col("w.start").alias("window_start"), "products", "cnt")
    )


def replay_event_time_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                             max_files_per_trigger: int | None = REPLAY_FILES) -> DataFrame:
    """Replay the record table as a stream; the final counts."""
    def views(batch: DataFrame) -> DataFrame:
        return distinct_events(product_views(ingest(batch, ["event_ts_text"])), ["arrival_ts", "products", "event_ts_text"])

    stream = record_table_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    return event_time_counts(stored_rows(stream, root or run_folder(spark, "event_time_counts"), views))
