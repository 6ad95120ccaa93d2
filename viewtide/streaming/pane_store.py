"""Durable pane counts and clock of a live job.

Each micro-batch writes its panes and the clock after it under its batch id, so
a retried batch replaces what it wrote.  Every so many batches the panes that
ticks still need are written together as a snapshot.  A reader needs the last
snapshot and the batches after it, however long the job has run.

A job deletes what it wrote itself and no batch needs any more; what an earlier
run left is passed over.
"""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, functions as F

from viewtide.session import delete_folder
from viewtide.sources.tables import batch_folders
from viewtide.streaming.clock import TopicClock

#: Batches between two snapshots.
SNAPSHOT_BATCHES = 60


class PaneStore:
    """Layout under ``root``: ``panes``, ``snapshots`` and ``clock``, each with folders ``batch_id=N``."""

    def __init__(self, root: str, keys: list[str], snapshot_batches: int = SNAPSHOT_BATCHES):
        self.root = root
        self.keys = keys
        self.snapshot_batches = snapshot_batches
        self._clock: tuple[int, TopicClock] | None = None
        self._made: set[tuple[str, int]] = set()
        # Last snapshot and the batches after it, once they were listed.
        self._parts: tuple[int | None, list[int]] | None = None

    def _path(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/batch_id={batch_id}"

    def clock_before(self, spark: SparkSession, batch_id: int) -> TopicClock:
        """The clock after the last batch before ``batch_id``; from memory while the job runs."""
        if self._clock is None or self._clock[0] >= batch_id:
            earlier = [b for b in batch_folders(spark, f"{self.root}/clock") if b < batch_id]
            text = spark.read.text(self._path("clock", max(earlier))).first()[0] if earlier else "{}"
            self._clock = max(earlier, default=-1), TopicClock(**json.loads(text))
        return self._clock[1]

    def save_clock(self, spark: SparkSession, batch_id: int, clock: TopicClock) -> None:
        spark.createDataFrame([(json.dumps(asdict(clock)),)], "value string").coalesce(1).write.mode("overwrite").text(
            self._path("clock", batch_id))
        self._clock = batch_id, clock
        self._made.add(("clock", batch_id))

    def write(self, panes: DataFrame, batch_id: int) -> int | None:
        """Store the panes of a batch; returns the start of the first one."""
        spark, path = panes.sparkSession, self._path("panes", batch_id)
        self._forget(spark, batch_id)
        panes.write.mode("overwrite").parquet(path)
        self._made.add(("panes", batch_id))
        snapshot, batches = self._listed(spark, batch_id)
        self._parts = snapshot, [b for b in batches if b < batch_id] + [batch_id]
        return spark.read.parquet(path).agg(F.min(F.unix_seconds("pane_start"))).first()[0]

    def _listed(self, spark: SparkSession, batch_id: int) -> tuple[int | None, list[int]]:
        snapshot, batches = self._parts or (None, [])
        if self._parts is None or snapshot is not None and snapshot >= batch_id:
            snapshot = max((b for b in batch_folders(spark, f"{self.root}/snapshots") if b < batch_id), default=None)
            batches = sorted(b for b in batch_folders(spark, f"{self.root}/panes") if snapshot is None or b > snapshot)
        return snapshot, batches

    def files(self, spark: SparkSession, upto_batch: int) -> list[str]:
        """The folders that hold all panes up to a batch."""
        snapshot, batches = self._listed(spark, upto_batch + 1)
        start = [] if snapshot is None else [self._path("snapshots", snapshot)]
        return start + [self._path("panes", b) for b in batches if b <= upto_batch]

    def read(self, spark: SparkSession, upto_batch: int, first_s: int, last_s: int | None = None) -> DataFrame:
        """Panes of all batches up to ``upto_batch`` that begin between two times, counts added up."""
        schema = f"pane_start timestamp, {', '.join(f'{k} string' for k in self.keys)}, cnt long"
        stored = spark.read.schema(schema).parquet(*self.files(spark, upto_batch))
        wanted = F.col("pane_start") >= F.timestamp_seconds(F.lit(first_s))
        if last_s is not None:
            wanted &= F.col("pane_start") <= F.timestamp_seconds(F.lit(last_s))
        return stored.where(wanted).groupBy("pane_start", *self.keys).agg(F.sum("cnt").alias("cnt"))

    def snapshot(self, spark: SparkSession, batch_id: int, first_s: int) -> None:
        """Every ``snapshot_batches`` batches, write all panes from ``first_s`` on together."""
        if (batch_id + 1) % self.snapshot_batches:
            return
        self.read(spark, batch_id, first_s).write.mode("overwrite").parquet(self._path("snapshots", batch_id))
        self._made.add(("snapshots", batch_id))
        self._parts = batch_id, []

    def _forget(self, spark: SparkSession, batch_id: int) -> None:
        """Delete what only batches before ``batch_id`` needed: those are committed."""
        snapshot, _ = self._listed(spark, batch_id)
        for kind, b in sorted(self._made):
            if b < batch_id - 1 if kind == "clock" else snapshot is not None and (b < snapshot or b == snapshot and kind == "panes"):
                delete_folder(spark, self._path(kind, b))
                self._made.discard((kind, b))
