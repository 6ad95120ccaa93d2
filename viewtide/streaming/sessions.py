"""Visitor sessions as a stream, with Spark's session windows.

A session window of gap ``g`` around an event at ``t`` is ``[t, t + g)`` and
windows that overlap merge, so two events join when the second comes less
than ``g`` after the first.  Sessions here break only when the silence is
longer than 30 minutes, so the gap is 30 minutes plus one microsecond (the
timestamp resolution).  A session closes when the watermark passes its last
event by the gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from viewtide.operators.events import distinct_events, ingest
from viewtide.operators.sessions import visitor_sessions
from viewtide.session import run_folder
from viewtide.sources.records import REPLAY_FILES, record_table_stream
from viewtide.streaming.replay import stored_rows
from viewtide.streaming.runner import append_to_parquet

GAP = "1800000001 microseconds"


def session_stream(events: DataFrame, gap: str = GAP) -> DataFrame:
    """Sessions of an event stream with a watermark on ``arrival_ts``."""
    view = F.col("coreProductView") == F.lit("1")
    return (
        events.where(F.col("visitorId").isNotNull())
        .groupBy("visitorId", F.session_window("arrival_ts", gap).alias("s"))
        .agg(
            F.min("arrival_ts").alias("session_start"),
            F.max("arrival_ts").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(view, F.lit(1))).alias("views"),
            # Bounded by the products one visitor views in one session.
            F.size(F.collect_set(F.when(view, F.col("products")))).cast("long").alias("products"),
        )
        .select("visitorId", "session_start", "session_end", "events", "views", "products")
    )


def start_sessions(records: DataFrame, path: str, checkpoint: str, lateness: str = "3 hours"):
    """The live job: append each session to ``path`` once it has closed.

    A session closes 30 minutes and ``lateness`` after its last event.  Records
    of the topic come up to 3 hours late, measured by create time; with a
    shorter ``lateness`` some of them are dropped.
    """
    events = ingest(records).withWatermark("arrival_ts", lateness)
    return append_to_parquet(session_stream(events), path, checkpoint).start()


def replay_sessions(spark: SparkSession, data_dir: str, root: str | None = None,
                    max_files_per_trigger: int | None = REPLAY_FILES) -> DataFrame:
    """Replay the record table as a stream; all its sessions, open ones included."""
    def events(batch: DataFrame) -> DataFrame:
        return distinct_events(ingest(batch), ["arrival_ts", "visitorId", "coreProductView", "products"])

    stream = record_table_stream(spark, data_dir, max_files_per_trigger=max_files_per_trigger)
    return visitor_sessions(stored_rows(stream, root or run_folder(spark, "visitor_sessions"), events))
