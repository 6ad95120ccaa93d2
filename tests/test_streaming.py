"""Streaming jobs equal their batch definitions, across restarts."""

import datetime as dt
import os
import shutil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from viewtide.operators.decode import quarantine
import pytest

from viewtide.plans import history, inputs, reports, streams, ticks
from viewtide.sources.locations import locations_from_lines, read_location_lines
from viewtide.streaming import archive, event_time, live, sessions
from viewtide.streaming.live import replay
from viewtide.sources.records import read_record_files_stream
from viewtide.streaming.records import replay_records

SMALL = data_dir("sf0.001")


def _split_by_time(src: str, folder: str, parts: int) -> list[str]:
    """Write the record table as ``parts`` files, each a range of create times."""
    t = pq.read_table(f"{src}/tracking_records.parquet").sort_by("timestamp")
    n = t.num_rows
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), p)
        paths.append(p)
    return paths


def _arrive(paths, folder, first):
    """Copy files into the watched folder with increasing modification times,
    as files arrive one after another; the stream reads oldest first."""
    base = 1_700_000_000
    for i, p in enumerate(paths, start=first):
        dst = shutil.copy(p, folder)
        os.utime(dst, (base + i, base + i))


def _multiset(df, cols):
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


def test_replay_in_batches_with_restart_equals_batch(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    staged = os.path.join(scratch, "staged")
    os.makedirs(incoming)
    os.makedirs(staged)
    paths = _split_by_time(SMALL, staged, 4)
    locs = lambda s: locations_from_lines(read_location_lines(s, SMALL))
    root = os.path.join(scratch, "live")
    _arrive(paths[:2], incoming, 0)
    replay(spark, incoming, locs, root, max_files_per_trigger=1)
    _arrive(paths[2:], incoming, 2)
    job = replay(spark, incoming, locs, root, max_files_per_trigger=1)
    cols = ["window_end", "genreId", "genre", "products", "cnt", "location"]
    expected = ticks.trailing_hour_product_locations(spark, SMALL)
    got = job.published(spark)
    assert _multiset(got, cols) == _multiset(expected, cols)
    assert job.quarantined(spark).count() == quarantine(inputs.records(spark, SMALL)).count()


COLUMNS = ["window_end", "genreId", "genre", "products", "cnt", "location"]


def _files(folder, order, backlog_h=0):
    """The record table as one file per topic partition or in append order,
    optionally with a first file whose records are all ``backlog_h`` older."""
    t = pq.read_table(f"{SMALL}/tracking_records.parquet").to_pandas().sort_values(["offset", "partition"])
    groups = [g for _, g in t.groupby("partition")] if order == "partition" else [t[k:k + 100] for k in range(0, len(t), 100)]
    if backlog_h:
        old = groups[0].assign(topic="backlog", timestamp=groups[0]["timestamp"] - pd.Timedelta(hours=backlog_h))
        groups.append(old)
    schema = pq.read_schema(f"{SMALL}/tracking_records.parquet")
    data = os.path.join(folder, "tracking_records.parquet")
    os.makedirs(data)
    for i, g in enumerate(groups):
        path = os.path.join(data, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pandas(g, schema=schema, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    shutil.copy(f"{SMALL}/location_lines.parquet", folder)
    return folder


@pytest.mark.parametrize("order,backlog_h", [("partition", 0), ("append", 0), ("partition", 30)])
def test_replays_equal_batch_in_any_file_order(spark, scratch, order, backlog_h):
    folder = _files(scratch, order, backlog_h)
    want = inputs.records(spark, folder)
    got = replay_records(spark, folder, max_files_per_trigger=1)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0
    for stream, batch, cols in (
        (live.replay(spark, f"{folder}/tracking_records.parquet", lambda s: inputs.locations(s, folder),
                     os.path.join(scratch, "live"), max_files_per_trigger=1).published(spark),
         ticks.trailing_hour_product_locations(spark, folder), COLUMNS),
        (archive.run_archive(spark, folder, max_files_per_trigger=1), ticks.daily_view_archive(spark, folder), ["dt", "line"]),
        (event_time.replay_event_time_counts(spark, folder, max_files_per_trigger=1),
         ticks.event_time_view_counts(spark, folder), ["window_start", "products", "cnt"]),
        (sessions.replay_sessions(spark, folder, max_files_per_trigger=1), reports.visitor_sessions(spark, folder),
         ["visitorId", "session_start", "session_end", "events", "views", "products"]),
    ):
        assert _rows(stream, cols) == _rows(batch, cols)


def test_streams_read_a_folder_behind_a_uri(spark, scratch):
    folder = "file://" + _files(scratch, "partition")
    assert streams.read_tracking_stream(spark, folder).count() == inputs.records(spark, folder).count()
    assert streams.daily_view_archive(spark, folder).count() == inputs.views(spark, folder).count()


def test_rerun_with_only_old_records_repeats_nothing(spark, scratch):
    folder = _files(scratch, "append")
    root = os.path.join(scratch, "live")
    run = lambda: live.replay(spark, f"{folder}/tracking_records.parquet", lambda s: inputs.locations(s, folder), root)
    first = _rows(run().published(spark), COLUMNS)
    assert _rows(run().published(spark), COLUMNS) == first
    lines = archive.run_archive(spark, folder, os.path.join(scratch, "archive")).count()
    assert archive.run_archive(spark, folder, os.path.join(scratch, "archive")).count() == lines


def test_latest_start_delivers_only_later_files(spark, scratch):
    folder, out = _files(scratch, "append"), os.path.join(scratch, "out")
    assert replay_records(spark, folder, out, starting="latest").count() == 0
    shutil.copy(f"{folder}/tracking_records.parquet/part-000.parquet", f"{folder}/tracking_records.parquet/new.parquet")
    assert 0 < replay_records(spark, folder, out, starting="latest").count() <= 100


def test_heartbeats_alone_publish_new_ticks_after_a_restart(spark, scratch):
    start = dt.datetime(2026, 6, 1, 12, 0, 5, tzinfo=dt.timezone.utc)
    # Made-up records: one view, then only heartbeats.
    value = b'{"events":[{"properties":{"core:productView":"1","products":"p1"}}]}'
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    beat = lambda s: spark.createDataFrame([(None, None, live.HEARTBEAT_TOPIC, -1, s, start + dt.timedelta(seconds=s))], schema)
    root = os.path.join(scratch, "idle")
    live.TrailingHourJob(root, None).process(spark.createDataFrame([(None, value, "t", 0, 0, start)], schema), 0)
    live.TrailingHourJob(root, None).process(beat(20), 1)
    job = live.TrailingHourJob(root, None)
    job.process(beat(40), 2)
    assert job.published(spark).select(F.unix_seconds("window_end")).distinct().count() == 4


def test_registered_record_stream(spark):
    got = replay_records(spark, SMALL)
    raw = spark.read.parquet(f"{SMALL}/tracking_records.parquet")
    assert got.count() == raw.select("topic", "partition", "offset").distinct().count()
    assert got.columns == ["key", "value", "topic", "partition", "offset", "timestamp"]


def _rows(df, cols):
    import brute as B

    return B.bag(df.select(*cols).collect())


STREAM_PAIRS = {
    "genre": (lambda s, d: streams.trailing_hour_genre_stream(s, d), lambda s, d: ticks.trailing_hour_genre_counts(s, d),
              ["window_end", "genreId", "genre", "cnt"]),
    "envelopes": (lambda s, d: streams.replay_trailing_hour_product_locations(s, d),
                  lambda s, d: history.replay_trailing_hour_product_locations(s, d),
                  ["window_end", "genreId", "genre", "products", "cnt", "location"]),
    "archive": (lambda s, d: streams.daily_view_archive(s, d), lambda s, d: ticks.daily_view_archive(s, d), ["dt", "line"]),
    "event_time": (lambda s, d: streams.event_time_view_counts(s, d), lambda s, d: ticks.event_time_view_counts(s, d),
                   ["window_start", "products", "cnt"]),
    "sessions": (lambda s, d: streams.visitor_sessions(s, d), lambda s, d: reports.visitor_sessions(s, d),
                 ["visitorId", "session_start", "session_end", "events", "views", "products"]),
}


@pytest.mark.parametrize("name", sorted(STREAM_PAIRS))
def test_stream_equals_batch(spark, name):
    stream_fn, batch_fn, cols = STREAM_PAIRS[name]
    assert _rows(stream_fn(spark, SMALL), cols) == _rows(batch_fn(spark, SMALL), cols)


def _arrived_parts(src, scratch, parts):
    folder = os.path.join(scratch, "records")
    os.makedirs(folder)
    for i, p in enumerate(_split_by_time(src, folder, parts)):
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_distinct_visitor_job_in_several_batches(spark, scratch):
    from viewtide.streaming.live_metrics import DistinctVisitorsJob, replay_job

    folder = _arrived_parts(SMALL, scratch, 4)
    job = DistinctVisitorsJob(os.path.join(scratch, "dv"))
    got = replay_job(read_record_files_stream(spark, folder, 1), job)
    assert _rows(got, ["window_end", "visitors_est"]) == _rows(
        ticks.approx_distinct_visitors_trailing_hour(spark, SMALL), ["window_end", "visitors_est"])


def test_spike_job_alerts_once_per_closed_slot(spark, scratch):
    from viewtide.operators.alerts import view_spikes
    from viewtide.streaming.live_metrics import SpikeAlertJob, replay_job

    folder = _arrived_parts(data_dir("odd"), scratch, 4)
    job = SpikeAlertJob(os.path.join(scratch, "spikes"), min_views=3)
    got = replay_job(read_record_files_stream(spark, folder, 1), job)
    cols = ["slot_start", "products", "cur", "base"]
    want = view_spikes(inputs.views(spark, data_dir("odd")), min_views=3)
    assert _rows(got, cols) == _rows(want, cols)


def test_retried_batch_rewrites_instead_of_adding(spark, scratch):
    from viewtide.sources.records import RECORD_COLUMNS
    from viewtide.streaming.live import TrailingHourJob

    locs = lambda s: locations_from_lines(read_location_lines(s, SMALL))
    root = os.path.join(scratch, "retry")
    batch = spark.read.parquet(f"{SMALL}/tracking_records.parquet").select(*RECORD_COLUMNS).distinct()
    def run(job):
        job.process(batch, 0)
        job.publish_rest(spark)

    run(TrailingHourJob(root, locs))
    once = (TrailingHourJob(root, locs).published(spark).count(), TrailingHourJob(root, locs).messages(spark).count())
    # A restarted job retries batch 0 with the same records.
    again = TrailingHourJob(root, locs)
    run(again)
    assert (again.published(spark).count(), again.messages(spark).count()) == once
    panes = spark.read.parquet(f"{root}/panes")
    assert panes.agg({"cnt": "sum"}).first()[0] == inputs.views(spark, SMALL).count()
