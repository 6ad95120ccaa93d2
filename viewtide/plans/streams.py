"""Jobs that run as Structured Streaming queries over a replay of the input.

Each drains its stream with the ``availableNow`` trigger into a new folder
under the shared checkpoint root and returns what the sink holds.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from viewtide.plans import inputs
from viewtide.session import run_folder
from viewtide.sources.records import from_time, read_records, record_table_stream
from viewtide.sources.tables import table_stream_source
from viewtide.streaming import archive, event_time, live, sessions
from viewtide.streaming.records import replay_records


def read_tracking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracking records delivered once each, read as a stream."""
    return replay_records(spark, data_dir)


def _locations(data_dir: str):
    # Re-read at every batch, so edits to the file apply to later ticks.
    return lambda s: inputs.locations(s, data_dir)


def live_replay(spark: SparkSession, data_dir: str, keys=None, with_locations: bool = True) -> live.TrailingHourJob:
    folder, file_filter = table_stream_source(spark, data_dir, "tracking_records")
    return live.replay(spark, folder, _locations(data_dir) if with_locations else None,
                       run_folder(spark, "trailing_hour"), file_filter=file_filter, keys=keys)


def publish_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages the live job wrote, read back from its file sink."""
    return live_replay(spark, data_dir).messages(spark)


def trailing_hour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The located rows the live job published over a replay of the records."""
    return live_replay(spark, data_dir).published(spark)


#: When the new consumer of ``trailing_hour_new_consumer`` starts.
CONSUMER_START = datetime(2026, 6, 2, tzinfo=timezone.utc)


def trailing_hour_new_consumer(spark: SparkSession, data_dir: str, start: datetime = CONSUMER_START,
                               root: str | None = None) -> DataFrame:
    """The located rows of a live job that starts as a new consumer at ``start``.

    Its trailing hour fills from empty, and ticks go on until the last views
    leave the window.
    """
    stream = from_time(record_table_stream(spark, data_dir), read_records(spark, data_dir), start)
    job = live.TrailingHourJob(root or run_folder(spark, "new_consumer"), _locations(data_dir), messages=False, reports=False,
                               rejects=False)
    return live.run_replay(stream, job, start).published(spark)


def trailing_hour_genre_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tick genre counts published by the live job without a location join."""
    return live_replay(spark, data_dir, keys=["genreId", "genre"], with_locations=False).published(spark)


def replay_trailing_hour_product_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-hour located counts from a file stream of the replay dumps."""
    folder, file_filter = table_stream_source(spark, data_dir, "tracking_envelopes")
    job = live.replay_envelopes(spark, folder, _locations(data_dir), run_folder(spark, "replay_trailing_hour"),
                                file_filter=file_filter)
    return job.published(spark)


def daily_view_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive the streaming file sink wrote, read back."""
    return archive.run_archive(spark, data_dir)


def event_time_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time window counts after the stream is drained."""
    return event_time.replay_event_time_counts(spark, data_dir)


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions from the streaming session-window aggregation."""
    return sessions.replay_sessions(spark, data_dir)


def approx_distinct_visitors_trailing_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product viewers per tick, published by the streaming job."""
    from viewtide.streaming.live_metrics import DistinctVisitorsJob, replay_job

    job = DistinctVisitorsJob(run_folder(spark, "distinct_visitors"))
    return replay_job(record_table_stream(spark, data_dir), job)


def product_view_spikes(spark: SparkSession, data_dir: str, min_views: int = 50, factor: float = 3.0) -> DataFrame:
    """Spike alerts the streaming job published once per closed slot."""
    from viewtide.streaming.live_metrics import SpikeAlertJob, replay_job

    job = SpikeAlertJob(run_folder(spark, "view_spikes"), min_views, factor)
    return replay_job(record_table_stream(spark, data_dir), job)
