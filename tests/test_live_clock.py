"""The live job's clock and state, with a backlog in several batches.  All records are made up."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from records_util import record, ts, write_records
from viewtide.sources.records import RECORD_COLUMNS
from viewtide.streaming.clock import TopicClock, kafka_reading
from viewtide.streaming.live import HEARTBEAT_TOPIC, TrailingHourJob


def view(when, offset, partition=0, product="P1"):
    return record({"events": [{"properties": {"core:productView": "1", "products": product}}]}, when, offset, partition=partition)


def beat(when):
    return record(None, when, 0, key=None, partition=-1, topic=HEARTBEAT_TOPIC)


def rows(spark, folder, *records):
    os.makedirs(folder, exist_ok=True)
    return spark.read.parquet(write_records(list(records), folder, f"batch-{len(os.listdir(folder))}")).select(*RECORD_COLUMNS)


def published(spark, job):
    return sorted((r.t, r.products, r.cnt) for r in job.published(spark).select(F.unix_seconds("window_end").alias("t"), "products", "cnt").collect())


def test_a_backlog_in_several_batches_gives_the_ticks_of_one(spark, scratch):
    old, older, now = view(ts(12, 0, 5), 0), view(ts(11, 0, 5), 0, partition=1), ts(14, 0, 0)
    one = TrailingHourJob(f"{scratch}/one", None)
    one.process(rows(spark, f"{scratch}/in", old, older), 0)
    one.process(rows(spark, f"{scratch}/in", beat(now)), 1)
    several = f"{scratch}/several"
    for batch_id, records in enumerate([[old], [older, beat(now)], [beat(now)]]):
        job = TrailingHourJob(several, None)  # every batch after a restart
        job.process(rows(spark, f"{scratch}/in", *records), batch_id)
    got = published(spark, job)
    assert len(got) == 720 and got == published(spark, one)


def test_a_slow_partition_holds_the_clock(spark, scratch):
    job = TrailingHourJob(scratch, None)
    job.process(rows(spark, f"{scratch}/in", view(ts(12, 0, 5), 0), view(ts(12, 0, 5), 0, partition=1)), 0)
    job.process(rows(spark, f"{scratch}/in", beat(ts(12, 0, 30))), 1)
    # Partition 0 goes on, partition 1 has a backlog that is still to be read.
    job.process(rows(spark, f"{scratch}/in", view(ts(12, 10, 0), 1), beat(ts(12, 10, 0))), 2)
    assert len(published(spark, job)) == 3
    job.process(rows(spark, f"{scratch}/in", view(ts(12, 0, 45), 1, partition=1), beat(ts(12, 10, 10))), 3)
    assert len(published(spark, job)) == 4  # up to 12:00:40


def progress(read, latest):
    return json.dumps({"timestamp": "2026-06-01T12:00:00.000Z", "sources": [
        {"description": "RateStreamV2[...]", "endOffset": 3, "latestOffset": 3},
        {"description": "KafkaV2[Subscribe[t]]", "endOffset": {"t": read}, "latestOffset": {"t": latest}}]})


def test_partitions_read_to_their_end_follow_real_time():
    noon = int(ts(12, 0, 0).timestamp())
    clock = TopicClock()
    clock.advance({"t/0": noon + 60}, noon + 70, kafka_reading(progress({"0": 5, "1": 7}, {"0": 5, "1": 7, "2": 4})))
    assert clock.slowest() == 0  # partition 2 wasn't read yet
    clock.advance({"t/0": noon + 70}, noon + 80, kafka_reading(progress({"0": 6, "1": 7, "2": 4}, {"0": 6, "1": 7, "2": 4})))
    assert clock.slowest() == noon and clock.latest() == noon + 70
    assert kafka_reading(None) is None and kafka_reading(json.dumps({"sources": []})) is None


def test_a_restart_reads_the_last_snapshot_and_what_follows(spark, scratch):
    root, start = f"{scratch}/job", ts(12, 0, 0)
    plain = TrailingHourJob(f"{scratch}/plain", None)
    for batch_id in range(11):
        job = job if batch_id % 4 else TrailingHourJob(root, None, snapshot_batches=3)
        when = start + dt.timedelta(seconds=20 * (batch_id // 2))
        batch = rows(spark, f"{scratch}/in", beat(when) if batch_id % 2 else view(when, batch_id))
        for each in (job, plain):
            each.process(batch, batch_id)
    job = TrailingHourJob(root, None, snapshot_batches=3)
    assert [os.path.basename(f) for f in job.store.files(spark, 10)] == ["batch_id=8", "batch_id=9", "batch_id=10"]
    job.process(rows(spark, f"{scratch}/in", view(ts(12, 0, 5), 99)), 8)  # a batch tried again reads what came before it
    assert published(spark, job) == published(spark, plain)
    assert len(os.listdir(f"{root}/clock")) <= 2 * 4 and len(os.listdir(f"{root}/snapshots")) <= 4


def test_kafka_messages_carry_their_tick_and_an_id(spark):
    from viewtide.sinks.messages import kafka_messages

    noon = ts(12, 0, 0)
    messages = spark.createDataFrame([(noon, "a"), (noon, "a"), (noon, "b"), (ts(12, 0, 10), "a")], "window_end timestamp, value string")
    sent = [(r.key, r.value, {h.key: bytes(h.value).decode() for h in r.headers}) for r in kafka_messages(messages).collect()]
    assert sorted(value for _, value, _ in sent) == ["a", "a", "a", "b"] and {key for key, _, _ in sent} == {None}
    assert sorted(h["window_end"] for _, _, h in sent) == ["2026-06-01T12:00:00Z"] * 3 + ["2026-06-01T12:00:10Z"]
    ids = {h["message_id"] for _, _, h in sent}
    again = {bytes(r.headers[1].value).decode() for r in kafka_messages(messages.repartition(3)).collect()}
    assert len(ids) == 4 and again == ids


def test_an_interrupted_latest_start_delivers_no_old_record(spark, scratch):
    from viewtide.sources.records import record_table_stream
    from viewtide.streaming.replay import start_fence, stored_rows
    from viewtide.streaming.records import replay_records

    table, out = f"{scratch}/tracking_records.parquet", f"{scratch}/out"
    os.makedirs(table)
    for i in range(3):
        write_records([view(ts(12, i, 0), i)], table, f"old-{i}")
    fence = start_fence(spark.read.parquet(table).selectExpr("_metadata.file_path as file"), out)
    batches = []

    def breaks_off(batch):
        batches.append(batch)
        if len(batches) == 2:
            raise RuntimeError("stopped in the second batch")
        return batch

    try:
        stored_rows(record_table_stream(spark, scratch, max_files_per_trigger=1, with_file=True), out, breaks_off, fence)
    except Exception:
        pass
    assert len(batches) == 2
    write_records([view(ts(13, 0, 0), 3)], table, "new")
    assert [r.offset for r in replay_records(spark, scratch, out, starting="latest").collect()] == [3]


def test_location_file_is_parsed_again_only_after_a_change(spark, scratch):
    from viewtide.sources.locations import LocationFile

    path = f"{scratch}/locations.txt"
    with open(path, "w") as f:
        f.write("P1,Lima\n")
    locations = LocationFile(path)
    first = locations(spark)
    assert locations(spark) is first and first.first().location == "Lima"
    with open(path, "w") as f:
        f.write("P1,Quito and more\n")
    assert locations(spark).first().location == "Quito and more"


def test_intermediate_tables_go_when_their_block_ends(spark, scratch):
    from viewtide.session import checkpoint_root, intermediate_tables, materialize

    folder = f"{checkpoint_root(spark)}/viewtide/kept-and-gone".removeprefix("file://")
    kept = materialize(spark.range(3), "kept-and-gone")
    with intermediate_tables(spark):
        materialize(spark.range(3), "kept-and-gone").write.parquet(f"{scratch}/result")
        assert len(os.listdir(folder)) == 2
    assert len(os.listdir(folder)) == 1 and kept.count() == spark.read.parquet(f"{scratch}/result").count() == 3
