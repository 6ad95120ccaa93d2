"""The live job: trailing-hour product counts, joined to locations, every tick.

Records stream in (Kafka live, Parquet files for replay).  Each micro-batch
goes through ``foreachBatch``:

1. undecodable records are written to the quarantine table;
2. the batch's views are counted in 10-second panes, which go to a durable
   store under the batch id (``pane_store``);
3. the clock follows the slowest partition of the topic (``clock``), and every
   tick between the previous clock and the new one is published: its window's
   counts are swept from the stored panes, joined to the location file
   (whose edits apply to later ticks), and the located rows
   go out as JSON messages while the unlocated rows go to a rejects table.

A backlog may thus come in any number of batches: its ticks are published once
all partitions were read past them.  In live mode a ``rate`` heartbeat keeps the
clock moving while the topic is idle.  A tick, once published, is not revised by
records that arrive later.  Every output is written per batch id with overwrite,
and the clock is stored after each batch, so a restart resumes from the last
committed batch without loss or double counts.  The topic's offsets in the
checkpoint deliver each record once.

A replay of files has all its input: it stores the views of every batch and
publishes all ticks once at the end, so file order and batch size don't matter.
"""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from viewtide.functions.times import floor_to
from viewtide.operators import stats, windows
from viewtide.operators.decode import quarantine
from viewtide.operators.events import ingest, product_views
from viewtide.schemas import EVENT_COORDINATES, STAT_KEYS
from viewtide.session import build_session, intermediate_tables, materialize
from viewtide.sinks.messages import publish_kafka, write_message_files
from viewtide.sources.locations import LocationFile
from viewtide.sources.records import REPLAY_FILES, read_kafka_stream, read_record_files_stream
from viewtide.sources.tables import batch_folders
from viewtide.streaming.clock import Reading, TopicClock, kafka_reading
from viewtide.streaming.pane_store import SNAPSHOT_BATCHES, PaneStore
from viewtide.streaming.replay import stored_rows
from viewtide.streaming.runner import drain

HEARTBEAT_TOPIC = "__heartbeat__"


def with_heartbeat(spark: SparkSession, records: DataFrame, rows_per_second: int = 1) -> DataFrame:
    """Union a ``rate`` stream so that micro-batches fire while the topic is idle."""
    beat = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    beat = beat.select(
        F.lit(None).cast("binary").alias("key"),
        F.lit(None).cast("binary").alias("value"),
        F.lit(HEARTBEAT_TOPIC).alias("topic"),
        F.lit(-1).alias("partition"),
        F.col("value").alias("offset"),
        F.col("timestamp"),
    )
    return records.unionByName(beat)


class TrailingHourJob:
    """State and outputs of one live job under ``root``.

    Layout: the pane store's folders, ``published_spans``, ``messages``, ``rejects``,
    ``reports`` and ``quarantine``, each per batch id.  A published row mostly stays
    the same over many ticks, so ``published_spans`` holds it once with its first tick
    and the one after its last; ``published`` gives a row per tick.
    """

    #: Columns that tell one view from another; equal rows are copies.
    identity = EVENT_COORDINATES

    def __init__(self, root: str, locations: Callable[[SparkSession], DataFrame] | None, length_s: int = windows.LENGTH_S,
                 slide_s: int = windows.SLIDE_S, kafka: tuple[str, str] | None = None, console_rows: int = 0,
                 keys: list[str] | None = None, views: Callable[[DataFrame], DataFrame] | None = None,
                 quarantine: bool = True, messages: bool = True, reports: bool = True, rejects: bool = True,
                 snapshot_batches: int = SNAPSHOT_BATCHES):
        """``locations`` loads the location table (None: publish the counts
        without a join); ``keys`` are the count keys; ``views`` turns a
        micro-batch into view rows with ``arrival_ts`` (default: decode raw
        records)."""
        if length_s % slide_s:
            raise ValueError("window length must be a multiple of the slide")
        self.root = root.rstrip("/")
        # Where published rows, messages, rejects and reports go.
        self.out = self.root
        self.locations = locations
        self.keys = list(keys or STAT_KEYS)
        self.views = views or (lambda batch: product_views(ingest(batch)))
        self.keep_quarantine = quarantine
        self.write_messages = messages
        self.write_reports = reports
        self.write_rejects = rejects
        self.store = PaneStore(self.root, self.keys, snapshot_batches)
        # What is known of the source beyond the batches themselves.
        self.reading: Callable[[], Reading | None] = lambda: None
        self.length_s = length_s
        self.slide_s = slide_s
        self.kafka = kafka
        self.console_rows = console_rows

    # -- one batch -------------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch and publish the ticks that it completes."""
        clock = self.take_in(batch, batch_id)
        self._publish_upto(batch.sparkSession, batch_id, clock, clock.slowest())

    def take_in(self, batch: DataFrame, batch_id: int) -> TopicClock:
        """Store the panes of a micro-batch; returns the clock after it."""
        spark = batch.sparkSession
        batch = batch.persist()
        clock = replace(self.store.clock_before(spark, batch_id))
        clock.partitions = dict(clock.partitions)
        partition, time, data = F.lit("all"), "arrival_ts", batch
        if "topic" in batch.columns:
            partition, time, data = F.concat_ws("/", "topic", "partition"), "timestamp", batch.where(F.col("topic") != HEARTBEAT_TOPIC)
        # One row per topic partition.
        spans = dict(batch.groupBy(partition).agg(F.max(F.unix_seconds(floor_to(F.col(time), self.slide_s)))).collect())
        beat = spans.pop(f"{HEARTBEAT_TOPIC}/-1", None)
        clock.advance(spans, beat, self.reading())
        if self.keep_quarantine:
            quarantine(data).write.mode("overwrite").parquet(f"{self.root}/quarantine/batch_id={batch_id}")
        first = self.store.write(self.pane_rows(self.views(data)), batch_id)
        batch.unpersist()
        if first is not None:
            clock.first_pane = min(first, clock.first_pane if clock.first_pane is not None else first)
        self.store.save_clock(spark, batch_id, clock)
        return clock

    def publish_rest(self, spark: SparkSession) -> None:
        """Publish up to the latest record, once a source was read to its end and stopped."""
        last = max(batch_folders(spark, f"{self.root}/clock"), default=None)
        if last is not None:
            clock = self.store.clock_before(spark, last + 1)
            self._publish_upto(spark, last, clock, clock.latest())

    def _publish_upto(self, spark: SparkSession, batch_id: int, clock: TopicClock, upto: int | None) -> None:
        after = clock.published if clock.published is not None else clock.first_pane
        if upto is not None:
            upto = upto // self.slide_s * self.slide_s
            if after is not None and upto > after:
                with intermediate_tables(spark):
                    self.publish(spark, batch_id, after, upto)
            clock.published = max(upto, upto if after is None else after)
            self.store.save_clock(spark, batch_id, clock)
        oldest = clock.published if clock.published is not None else clock.first_pane
        if oldest is not None:
            self.store.snapshot(spark, batch_id, oldest + self.slide_s - self.horizon_s())

    def _panes(self, spark: SparkSession, upto_batch: int, lo_s: int, hi_s: int) -> DataFrame:
        return self.store.read(spark, upto_batch, lo_s, hi_s)

    def pane_rows(self, views: DataFrame) -> DataFrame:
        """What a batch adds to the pane store: counts per pane and key."""
        return windows.pane_counts(views, self.keys, self.slide_s)

    def horizon_s(self) -> int:
        """How far back from a tick the panes it needs reach."""
        return self.length_s

    def view_rows(self, batch: DataFrame) -> DataFrame:
        """The views of a batch with what tells them apart and what is counted."""
        views = self.views(batch)
        return views.select(*[c for c in self.identity if c in views.columns], "arrival_ts", *self.keys)

    def publish_all(self, spark: SparkSession, views: DataFrame, after: datetime | None = None) -> None:
        """Publish every tick (later than ``after``) whose window holds one of ``views``, in a new folder."""
        with intermediate_tables(spark):
            panes = materialize(self.pane_rows(views), "replayed-panes")
            span = panes.agg(F.min(F.unix_seconds("pane_start")), F.max(F.unix_seconds("pane_start"))).first()
            self.out = f"{self.root}/replayed/{uuid.uuid4().hex}"
            first, last = (0, -self.length_s) if span[0] is None else span
            if after is not None:
                first = max(first, int(after.timestamp()) // self.slide_s * self.slide_s)
            self.publish(spark, 0, first, last + self.length_s, panes)

    def publish(self, spark: SparkSession, batch_id: int, after_s: int, upto_s: int, panes: DataFrame | None = None) -> None:
        """Publish the ticks ``after_s < T <= upto_s`` from ``panes`` or, if None, the pane store."""
        if upto_s <= after_s and panes is None:
            return
        panes = panes if panes is not None else self._panes(spark, batch_id, after_s + self.slide_s - self.length_s, upto_s - self.slide_s)
        levels = windows.between_ticks(windows.sliding_levels(panes, self.keys, self.length_s, self.slide_s), after_s, upto_s, self.slide_s)
        spans = f"{self.out}/published_spans/batch_id={batch_id}"
        if self.locations is None:
            levels.write.mode("overwrite").parquet(spans)
            return
        joined = stats.join_locations(levels, self.locations(spark)).persist()
        stats.located(joined).write.mode("overwrite").parquet(spans)
        if self.write_rejects:
            rejects = windows.expand_ticks(stats.unlocated(joined), self.keys, slide_s=self.slide_s, carry=("location",))
            rejects.write.mode("overwrite").parquet(f"{self.out}/rejects/batch_id={batch_id}")
        if self.write_messages or self.kafka or self.console_rows:
            # The text of a message is made once for all its ticks.
            texts = stats.messages(spark.read.parquet(spans).withColumn("cnt", F.col("level")), carry=["t", "next_t", "level"])
            msgs = windows.expand_ticks(texts, ["value"], slide_s=self.slide_s).select("window_end", "value")
            if self.write_messages:
                write_message_files(msgs, f"{self.out}/messages/batch_id={batch_id}")
            if self.kafka:
                publish_kafka(msgs, *self.kafka)
            if self.console_rows:
                msgs.show(self.console_rows, truncate=False)
        if self.write_reports:
            self._report(spark, joined, batch_id, after_s, upto_s)
        joined.unpersist()

    def _report(self, spark: SparkSession, joined: DataFrame, batch_id: int, after_s: int, upto_s: int) -> None:
        """Per tick: views in the window, rows sent and rows skipped."""
        per_key = joined.groupBy(*self.keys, "t", "next_t").agg(
            F.first("level").alias("views"),
            F.count(F.when(stats.usable_location(), F.lit(1))).alias("sent"),
            F.count(F.when(~F.coalesce(stats.usable_location(), F.lit(False)), F.lit(1))).alias("skipped"),
        )
        per_tick = windows.totals_per_tick(per_key, ["views", "sent", "skipped"], self.slide_s)
        ticks = spark.range(after_s + self.slide_s, upto_s + self.slide_s, self.slide_s).select(
            F.timestamp_seconds("id").alias("window_end")
        )
        report = ticks.join(per_tick, "window_end", "left").select(
            "window_end",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("views", "sent", "skipped")],
        ).withColumn("has_data", F.col("views") > 0)
        report.write.mode("overwrite").parquet(f"{self.out}/reports/batch_id={batch_id}")

    # -- outputs ---------------------------------------------------------
    def published(self, spark: SparkSession) -> DataFrame:
        carry = () if self.locations is None else ("location",)
        return windows.expand_ticks(spark.read.parquet(f"{self.out}/published_spans"), self.keys, slide_s=self.slide_s, carry=carry)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out}/rejects").drop("batch_id")

    def reports(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out}/reports").drop("batch_id")

    def messages(self, spark: SparkSession) -> DataFrame:
        from viewtide.sinks.messages import read_message_files

        return read_message_files(spark, f"{self.out}/messages")

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/quarantine").drop("batch_id").distinct()


def start(spark: SparkSession, records: DataFrame, job: TrailingHourJob, checkpoint: str,
          trigger_seconds: int | None = 10, available_now: bool = False):
    """Start the streaming query that feeds ``job`` one micro-batch at a time.

    ``records`` must deliver each record once, as a topic subscription does.
    With ``available_now``, read what is there, publish up to the latest record
    and return the ended query.
    """
    if available_now:
        q = drain(records.writeStream.foreachBatch(lambda batch, n: job.take_in(batch, n)).option("checkpointLocation", checkpoint))
        job.publish_rest(spark)
        return q
    w = records.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint)
    if trigger_seconds:
        w = w.trigger(processingTime=f"{trigger_seconds} seconds")
    query = w.start()
    job.reading = lambda: kafka_reading(query.lastProgress.json if query.lastProgress else None)
    return query


def replay(spark: SparkSession, records_path: str, locations: Callable[[SparkSession], DataFrame] | None, root: str,
           file_filter: str | None = None, max_files_per_trigger: int | None = REPLAY_FILES,
           length_s: int = windows.LENGTH_S, slide_s: int = windows.SLIDE_S,
           keys: list[str] | None = None) -> TrailingHourJob:
    """Read record files until all are read, then publish every tick.

    Rerunning with the same ``root`` reads only new files and publishes the
    ticks of all files so far anew."""
    job = TrailingHourJob(root, locations, length_s, slide_s, keys=keys)
    return run_replay(read_record_files_stream(spark, records_path, max_files_per_trigger, file_filter), job)


def replay_envelopes(spark: SparkSession, envelopes_path: str, locations: Callable[[SparkSession], DataFrame] | None,
                     root: str, file_filter: str | None = None, max_files_per_trigger: int | None = REPLAY_FILES,
                     length_s: int = windows.LENGTH_S, slide_s: int = windows.SLIDE_S) -> TrailingHourJob:
    """The same over replay dumps of decoded envelopes, clocked by
    ``arrival_ts``; an envelope loaded twice counts once."""
    from viewtide.functions.flags import is_view
    from viewtide.operators.backfill import envelope_digest, flatten_envelopes
    from viewtide.sources.envelopes import envelope_files_stream

    def views(batch: DataFrame) -> DataFrame:
        digested = batch.withColumn("envelope", envelope_digest())
        return flatten_envelopes(digested, ["envelope"]).where(is_view(F.col("coreProductView")))

    job = TrailingHourJob(root, locations, length_s, slide_s, views=views, quarantine=False, messages=False,
                          reports=False, rejects=False)
    job.identity = ["envelope", "event_index"]
    return run_replay(envelope_files_stream(spark, envelopes_path, max_files_per_trigger, file_filter), job)


def run_replay(stream: DataFrame, job: TrailingHourJob, after: datetime | None = None) -> TrailingHourJob:
    """Store the views of all of ``stream``, then publish their ticks (those later than ``after``)."""
    if job.keep_quarantine:
        def rows(batch: DataFrame) -> DataFrame:
            quarantine(batch).write.mode("append").parquet(f"{job.root}/quarantine")
            return job.view_rows(batch)
    else:
        rows = job.view_rows
    job.publish_all(stream.sparkSession, stored_rows(stream, job.root, rows), after)
    return job


def starting_position(text: str) -> str | datetime:
    return text if text in ("earliest", "latest") else datetime.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Trailing-hour product view counts, every tick, joined to locations.")
    p.add_argument("--bootstrap-servers", required=True)
    p.add_argument("--topic", required=True)
    p.add_argument("--consumer-group")
    p.add_argument("--starting-offsets", default="latest", type=starting_position,
                   help="where a new consumer starts: earliest, latest or an ISO time with its zone")
    p.add_argument("--output-topic", required=True)
    p.add_argument("--locations", required=True, help="product,location text file")
    p.add_argument("--root", required=True, help="shared folder for state and outputs")
    p.add_argument("--max-offsets-per-trigger", type=int, default=5_000_000, help="records that one batch of a backlog holds")
    p.add_argument("--window-seconds", type=int, default=windows.LENGTH_S)
    p.add_argument("--slide-seconds", type=int, default=windows.SLIDE_S)
    p.add_argument("--console-rows", type=int, default=0)
    a = p.parse_args(argv)
    spark = build_session(app_name="viewtide-live")
    records = read_kafka_stream(spark, a.bootstrap_servers, a.topic, a.starting_offsets, a.consumer_group, a.max_offsets_per_trigger)
    job = TrailingHourJob(a.root, LocationFile(a.locations),
                          a.window_seconds, a.slide_seconds, kafka=(a.bootstrap_servers, a.output_topic),
                          console_rows=a.console_rows)
    q = start(spark, with_heartbeat(spark, records), job, f"{a.root}/checkpoint", trigger_seconds=a.slide_seconds)
    q.awaitTermination()


if __name__ == "__main__":
    main()
