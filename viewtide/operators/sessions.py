"""Sessions: a visitor's events cut at silences longer than a gap.

A crawler can send a large share of all events, so raw events are never sorted
by visitor.  They are first summed up in 10-second panes, within which no
session can end; gaps are then found between the panes of a visitor and hour,
and between the hours of a visitor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from viewtide.session import materialize

GAP_S = 1800
PANE_S = 10
SLICE_S = 3600


def pane_sessions(panes: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """``panes`` (visitorId, pane, first, last in microseconds) with
    ``session_no``: 1 for a visitor's first session, counting up.

    A new session starts when a pane's first event comes more than ``gap_s``
    after the visitor's last event before it.
    """
    gap = gap_s * 1_000_000
    rows = panes.withColumn("slice", F.floor(F.col("pane") * PANE_S / SLICE_S))
    in_slice = Window.partitionBy("visitorId", "slice").orderBy("pane")
    silence = F.col("first") - F.lag("last").over(in_slice)
    rows = rows.withColumn("breaks", F.coalesce((silence > gap).cast("int"), F.lit(0)))
    rows = rows.withColumn("within", F.sum("breaks").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    # Read by the slice summary and by the join: written once.
    rows = materialize(rows, "sessions")
    by_slice = Window.partitionBy("visitorId").orderBy("slice")
    slices = rows.groupBy("visitorId", "slice").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("breaks").alias("breaks")
    )
    opens = F.coalesce((F.col("first") - F.lag("last").over(by_slice) > gap).cast("int"), F.lit(1))
    slices = slices.withColumn("opens", opens)
    # Sessions up to and including the one that the slice starts in.
    before = F.sum("breaks").over(by_slice.rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select("visitorId", "slice", (F.coalesce(before, F.lit(0)) + F.sum("opens").over(by_slice)).alias("base"))
    return rows.join(slices, ["visitorId", "slice"]).withColumn("session_no", F.col("base") + F.col("within")).drop(
        "slice", "breaks", "within", "base")


def visitor_sessions(events: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """One row per session: start, end, events, views and distinct viewed products."""
    if gap_s < PANE_S:
        raise ValueError(f"the gap must be at least {PANE_S} seconds")
    time, view = F.unix_micros("arrival_ts"), F.col("coreProductView") == "1"
    events = materialize(
        events.where(F.col("visitorId").isNotNull())
        .groupBy("visitorId", F.floor(time / (PANE_S * 1_000_000)).alias("pane"), F.when(view, F.col("products")).alias("product"))
        .agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("events"), F.count_if(view).alias("views")),
        "sessions",
    )
    panes = events.groupBy("visitorId", "pane").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    numbered = pane_sessions(panes, gap_s).select("visitorId", "pane", "session_no")
    per_product = events.join(numbered, ["visitorId", "pane"]).groupBy("visitorId", "session_no", "product").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("views").alias("views"))
    return per_product.groupBy("visitorId", "session_no").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("events").alias("events"), F.sum("views").alias("views"), F.count("product").alias("products"),
    ).select("visitorId", "session_start", "session_end", "events", "views", "products")


def landing_and_exit_pages(events: DataFrame, gap_s: int = GAP_S) -> DataFrame:
    """Per page: sessions that saw it, began with it, ended with it or saw no other page.

    Events without a page keep a session going.  Copies of an event change
    neither a first, a last nor a set of pages.
    """
    time = F.unix_micros("arrival_ts")
    order = F.struct(time.alias("time"), "topic", "partition", "offset", "event_index")
    seen = materialize(
        events.where(F.col("visitorId").isNotNull())
        .groupBy("visitorId", F.floor(time / (PANE_S * 1_000_000)).alias("pane"), "pageName")
        .agg(F.min(order).alias("first"), F.max(order).alias("last")), "session-pages")
    panes = seen.groupBy("visitorId", "pane").agg(F.min("first.time").alias("first"), F.max("last.time").alias("last"))
    numbered = pane_sessions(panes, gap_s).select("visitorId", "pane", "session_no")
    pages = materialize(
        seen.where(F.col("pageName").isNotNull()).join(numbered, ["visitorId", "pane"])
        .groupBy("visitorId", "session_no", "pageName").agg(F.min("first").alias("first"), F.max("last").alias("last")), "session-pages")
    ends = pages.groupBy("visitorId", "session_no").agg(
        F.min(F.struct("first", "pageName"))["pageName"].alias("entry"), F.max(F.struct("last", "pageName"))["pageName"].alias("exit"),
        (F.count(F.lit(1)) == 1).cast("long").alias("single"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    def counted(page, entries, exits, bounces):
        return F.struct(page.alias("pageName"), entries.alias("entries"), exits.alias("exits"), bounces.alias("bounces"))

    both = F.array(counted(F.col("entry"), one, none, F.col("single")), counted(F.col("exit"), none, one, none))
    rows = ends.select(F.inline(both)).withColumn("sessions", none).unionByName(
        pages.select("pageName", one.alias("sessions"), none.alias("entries"), none.alias("exits"), none.alias("bounces")))
    return rows.groupBy("pageName").agg(*[F.sum(c).alias(c) for c in ("sessions", "entries", "exits", "bounces")])
