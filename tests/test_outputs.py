"""Written outputs: event table, quarantine, rejects tables, re-read
locations and connector options."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from records_util import write_lines
from test_streaming import _arrive, _split_by_time
from viewtide.operators.archive import ArchiveHistory
from viewtide.operators.decode import quarantine
from viewtide.plans import history, inputs, stats, ticks
from viewtide.sinks import tables
from viewtide.sinks.messages import kafka_writer_options
from viewtide.sources.locations import locations_from_lines, read_location_lines
from viewtide.sources.records import kafka_options, read_record_files_stream
from viewtide.streaming.ingest import run_ingest
from viewtide.streaming import live

SMALL = data_dir("sf0.001")


def test_ingest_stream_writes_event_table_by_day_once(spark, scratch):
    staged, incoming = os.path.join(scratch, "staged"), os.path.join(scratch, "in")
    os.makedirs(staged)
    os.makedirs(incoming)
    paths = _split_by_time(SMALL, staged, 3)
    root = os.path.join(scratch, "ingest")
    _arrive(paths[:2], incoming, 0)
    run_ingest(spark, read_record_files_stream(spark, incoming, 1), root)
    _arrive(paths[2:], incoming, 2)
    events, quarantined = run_ingest(spark, read_record_files_stream(spark, incoming, 1), root)
    assert any(n.startswith("dt=") for n in os.listdir(os.path.join(root, "events")))
    want = ticks.inputs.events(spark, SMALL)
    assert events.drop("dt").count() == want.count()
    assert events.groupBy("topic", "partition", "offset", "event_index").count().where("count > 1").count() == 0
    assert quarantined.count() == quarantine(inputs.records(spark, SMALL)).count()
    assert events.where(F.col("dt") != F.date_format(F.col("arrival_ts"), "yyyyMMdd")).count() == 0


def test_report_writers(spark, scratch):
    tables.write_daily_report(spark, SMALL, os.path.join(scratch, "daily"))
    rows = spark.read.parquet(os.path.join(scratch, "daily", "rows"))
    rejects = spark.read.parquet(os.path.join(scratch, "daily", "rejects"))
    assert rejects.where(F.col("location").isNotNull() & (F.col("location") != "")).count() == 0
    tables.write_locations(spark, SMALL, os.path.join(scratch, "loc"))
    assert spark.read.parquet(os.path.join(scratch, "loc", "rejects")).count() == stats.location_line_rejects(spark, SMALL).count()
    out = os.path.join(scratch, "compact")
    tables.write_compacted_records(spark, SMALL, out)
    tables.write_compacted_records(spark, SMALL, out)
    assert spark.read.parquet(out).agg(F.sum("copies")).first()[0] == spark.read.parquet(
        f"{SMALL}/tracking_records.parquet").count()


def test_history_merge_is_order_free_and_sets_rejects_aside(spark, scratch):
    lines = inputs.archive_lines(spark, SMALL)
    folders = sorted(r[0] for r in lines.select("dt").distinct().collect())
    h = ArchiveHistory(spark, os.path.join(scratch, "hist"))
    for dt in folders[::-1] + folders[:2]:
        h.merge(lines.where(F.col("dt") == dt))
    cols = history.archive_distinct_views(spark, SMALL).columns
    want = history.archive_distinct_views(spark, SMALL)
    assert sorted(map(tuple, h.table().select(*cols).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert h.rejects().count() == history.archive_rejected_lines(spark, SMALL).count()


def test_location_edits_apply_to_later_ticks(spark, scratch):
    staged, incoming, locdir = (os.path.join(scratch, x) for x in ("staged", "in", "loc"))
    for d in (staged, incoming, locdir):
        os.makedirs(d)
    paths = _split_by_time(SMALL, staged, 2)
    lines = [r.line for r in inputs.location_lines(spark, SMALL).collect()]
    write_lines(lines, locdir)
    locs = lambda s: locations_from_lines(read_location_lines(s, locdir))
    root = os.path.join(scratch, "live")
    _arrive(paths[:1], incoming, 0)
    run = lambda job: live.start(spark, read_record_files_stream(spark, incoming, 1), job, f"{root}/checkpoint",
                                 available_now=True).awaitTermination()
    run(live.TrailingHourJob(root, locs))
    os.remove(os.path.join(locdir, "location_lines.parquet"))
    write_lines([line.replace(",", ",moved-", 1) if "," in line else line for line in lines], locdir)
    _arrive(paths[1:], incoming, 1)
    job = live.TrailingHourJob(root, locs)
    run(job)
    pub = job.published(spark)
    moved = pub.where(F.col("location").startswith("moved-"))
    assert moved.count() > 0 and pub.count() > moved.count()


def test_connector_options():
    opts = kafka_options("b1:9092,b2:9092", "tracking", "earliest", consumer_group="g1", max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "tracking" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.group.id"] == "g1" and opts["maxOffsetsPerTrigger"] == "1000"
    with pytest.raises(ValueError):
        kafka_options("b:9092", "t", "newest")
    w = kafka_writer_options("b:9092", "stats")
    assert w == {"kafka.bootstrap.servers": "b:9092", "topic": "stats", "kafka.acks": "1"}


def test_referer_pattern_and_console_sink(spark, scratch):
    from viewtide.operators.events import enrich_referer
    from viewtide.sinks.messages import console_messages

    df = spark.createDataFrame([("https://shop.example/genre/101/x?ref=1",), ("https://shop.example/c/7",), (None,)],
                               "referer string")
    got = [r.genreIdDetail for r in enrich_referer(df, "parse", r"/c/([0-9]+)").collect()]
    assert got == [None, "7", None]
    stream = spark.readStream.format("rate").option("rowsPerSecond", "1").load().selectExpr("CAST(value AS STRING) AS value")
    q = console_messages(stream, 2, os.path.join(scratch, "console")).trigger(availableNow=True).start()
    q.awaitTermination()
    assert q.exception() is None
