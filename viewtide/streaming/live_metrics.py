"""Other per-tick jobs on the live job's pane store.

``DistinctVisitorsJob`` publishes, at every tick, the exact number of
distinct visitors who viewed a product in the trailing hour; its pane store
holds the distinct visitors of each pane.  ``SpikeAlertJob`` keeps 10-minute
slot counts per product and, once a slot has closed, publishes the products
whose views in it jumped far above their previous hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from viewtide.operators import windows
from viewtide.operators.alerts import spikes_from_slots
from viewtide.streaming.live import TrailingHourJob, run_replay


class MetricJob(TrailingHourJob):
    """A live job whose published rows are stored as they are."""

    def published(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.out}/published").drop("batch_id")


class DistinctVisitorsJob(MetricJob):
    def __init__(self, root: str, length_s: int = windows.LENGTH_S, slide_s: int = windows.SLIDE_S):
        super().__init__(root, None, length_s, slide_s, keys=["visitorId"])

    def pane_rows(self, views: DataFrame) -> DataFrame:
        return windows.member_panes(views, "visitorId", self.slide_s)

    def publish(self, spark: SparkSession, batch_id: int, after_s: int, upto_s: int, panes: DataFrame | None = None) -> None:
        if upto_s <= after_s and panes is None:
            return
        panes = panes if panes is not None else self._panes(spark, batch_id, after_s + self.slide_s - self.length_s, upto_s - self.slide_s)
        ticks = windows.distinct_from_panes(panes, "visitorId", self.length_s, self.slide_s, out="visitors_est").where(
            (F.col("window_end") > F.timestamp_seconds(F.lit(after_s)))
            & (F.col("window_end") <= F.timestamp_seconds(F.lit(upto_s)))
        )
        ticks.write.mode("overwrite").parquet(f"{self.out}/published/batch_id={batch_id}")


class SpikeAlertJob(MetricJob):
    """Alerts per closed 10-minute slot.  The clock is the start of the open
    slot; a slot is published once, when the clock passes its end."""

    def __init__(self, root: str, min_views: int = 50, factor: float = 3.0, slot_s: int = 600, history_slots: int = 6):
        super().__init__(root, None, length_s=slot_s, slide_s=slot_s, keys=["products"])
        self.min_views, self.factor, self.history_slots = min_views, factor, history_slots

    def pane_rows(self, views: DataFrame) -> DataFrame:
        return windows.pane_counts(views.where(F.col("products").isNotNull()), ["products"], self.slide_s)

    def horizon_s(self) -> int:
        return (self.history_slots + 1) * self.slide_s

    def publish(self, spark: SparkSession, batch_id: int, after_s: int, upto_s: int, panes: DataFrame | None = None) -> None:
        if upto_s <= after_s and panes is None:
            return
        slot = self.slide_s
        # Slots closing now: after - slot < S <= upto - slot, plus their history.
        panes = panes if panes is not None else self._panes(spark, batch_id, after_s - self.history_slots * slot, upto_s - slot)
        slots = panes.select(F.col("pane_start").alias("slot_start"), "products", F.col("cnt").alias("cur"))
        alerts = spikes_from_slots(slots, self.min_views, self.factor, slot, self.history_slots).where(
            (F.col("slot_start") > F.timestamp_seconds(F.lit(after_s - slot)))
            & (F.col("slot_start") <= F.timestamp_seconds(F.lit(upto_s - slot)))
        )
        alerts.write.mode("overwrite").parquet(f"{self.out}/published/batch_id={batch_id}")


def replay_job(records: DataFrame, job: TrailingHourJob) -> DataFrame:
    """Run a finite record stream through ``job``; returns what it published."""
    return run_replay(records, job).published(records.sparkSession)
