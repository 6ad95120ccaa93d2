"""Trailing windows over arrival time.

A tick ``T`` is a multiple of the slide (10 s) since the epoch; the window of
``T`` holds the rows that arrived in ``[T - length, T)`` (length 1 h).  Views
are first counted in tumbling panes of one slide.  Spark's native sliding
``window()`` would copy every row ``length / slide`` (360) times; instead a
pane ``P`` is turned into two change points, ``+cnt`` at ``P + slide`` and
``-cnt`` at ``P + length + slide``, and a running sum over the change points
of each key gives its window count between them.  Only the ticks where a
key's count is non-zero are then written out, so the work is proportional
to the result, not to 360 times the input.

The running sum is a window function per key.  Its partition holds at most
two rows per pane of the time span, however many views a hot key has.  The
key-less sweep (totals over all keys) runs in day-sized chunks with a
prefix sum over the chunk totals, so no single task sees the whole stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from viewtide.functions.times import epoch_s, floor_to
from viewtide.session import materialize

SLIDE_S = 10
LENGTH_S = 3600
CHUNK_S = 86_400


def reuse(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so the
    plans that read it more than once compute it once."""
    return materialize(df, "windows")


def pane_counts(rows: DataFrame, keys: list[str], slide_s: int = SLIDE_S, ts: str = "arrival_ts") -> DataFrame:
    """Rows per tumbling pane ``[P, P + slide)`` and key: ``pane_start, *keys, cnt``."""
    return rows.groupBy(floor_to(F.col(ts), slide_s).alias("pane_start"), *keys).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def change_points(panes: DataFrame, keys: list[str], length_s: int = LENGTH_S, slide_s: int = SLIDE_S,
                  value: str = "cnt") -> DataFrame:
    """``keys, t, d``: the window count of each key changes by ``d`` at tick ``t`` (epoch s)."""
    if length_s % slide_s:
        raise ValueError("window length must be a multiple of the slide")
    p = epoch_s(F.col("pane_start"))
    pts = F.array(
        F.struct((p + F.lit(slide_s)).alias("t"), F.col(value).alias("d")),
        F.struct((p + F.lit(length_s + slide_s)).alias("t"), (-F.col(value)).alias("d")),
    )
    return (
        panes.select(*keys, F.explode(pts).alias("x"))
        .select(*keys, F.col("x.t").alias("t"), F.col("x.d").alias("d"))
        .groupBy(*keys, "t")
        .agg(F.sum("d").alias("d"))
    )


def keyed_levels(points: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, t, level, next_t``: the level holds from ``t`` until ``next_t``."""
    w = Window.partitionBy(*keys).orderBy("t")
    return points.withColumn("level", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "next_t", F.lead("t").over(w)
    )


def keyless_levels(points: DataFrame, chunk_s: int = CHUNK_S, values: list[str] | None = None) -> DataFrame:
    """``t, level, next_t`` for change points without keys, swept in chunks.

    With ``values``, each named change column ``c`` gets its own running
    level ``level_c`` in the same sweep.
    """
    cols = values or ["d"]
    lv = {c: ("level" if values is None else f"level_{c}") for c in cols}
    # At most two change points per pane of the span: written once, then
    # read by both the chunk summary and the sweep.
    pts = reuse(points.withColumn("chunk", F.floor(F.col("t") / F.lit(chunk_s))))
    # One row per chunk of the time span: bounded by span / chunk, not by data.
    summary = pts.groupBy("chunk").agg(*[F.sum(c).alias(f"_sum_{c}") for c in cols], F.min("t").alias("first_t"))
    wc = Window.orderBy("chunk")
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        "chunk",
        *[F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)).alias(f"_base_{c}") for c in cols],
        F.lead("first_t").over(wc).alias("next_first_t"),
    )
    w = Window.partitionBy("chunk").orderBy("t")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    out = pts.join(F.broadcast(summary), "chunk")
    for c in cols:
        out = out.withColumn(lv[c], F.col(f"_base_{c}") + F.sum(c).over(running))
    return out.withColumn("next_t", F.coalesce(F.lead("t").over(w), F.col("next_first_t"))).select(
        "t", *lv.values(), "next_t"
    )


def levels(points: DataFrame, keys: list[str]) -> DataFrame:
    return keyed_levels(points, keys) if keys else keyless_levels(points)


def expand_ticks(levels_df: DataFrame, keys: list[str], out: str = "cnt", slide_s: int = SLIDE_S,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per tick of every segment with a non-zero level; ``carry``
    names further columns to keep."""
    ticks = F.sequence(F.col("t"), F.col("next_t") - F.lit(slide_s), F.lit(slide_s))
    return (
        levels_df.where(F.col("level") > 0)
        .select(F.explode(ticks).alias("_tick"), *keys, F.col("level").cast("long").alias(out), *carry)
        .select(F.timestamp_seconds("_tick").alias("window_end"), *keys, out, *carry)
    )


def sliding_levels(panes: DataFrame, keys: list[str], length_s: int = LENGTH_S, slide_s: int = SLIDE_S) -> DataFrame:
    """``*keys, t, next_t, level``: the segments in which a key's window count is constant and not zero.

    The panes (already combined map-side) are hash-partitioned by the keys
    once; the change-point aggregation and the per-key sweep both reuse that
    partitioning, so no further shuffle runs.  Join other tables to these
    segments, before ``expand_ticks`` turns each into up to 360 rows.
    """
    if keys:
        panes = panes.repartition(*keys)
    pts = change_points(panes, keys, length_s, slide_s)
    return levels(pts, keys).where(F.col("level") > 0).select(*keys, "t", "next_t", "level")


def between_ticks(levels_df: DataFrame, after_s: int, upto_s: int, slide_s: int = SLIDE_S) -> DataFrame:
    """The parts of segments whose ticks ``T`` have ``after_s < T <= upto_s``."""
    start, end = F.greatest("t", F.lit(after_s + slide_s)), F.least("next_t", F.lit(upto_s + slide_s))
    return levels_df.withColumns({"t": start, "next_t": end}).where(F.col("t") < F.col("next_t"))


def sliding_counts(panes: DataFrame, keys: list[str], length_s: int = LENGTH_S, slide_s: int = SLIDE_S,
                   out: str = "cnt") -> DataFrame:
    """``window_end, *keys, cnt`` for every tick whose window holds a row of the key."""
    return expand_ticks(sliding_levels(panes, keys, length_s, slide_s), keys, out, slide_s)


def sliding_view_counts(views: DataFrame, keys: list[str], length_s: int = LENGTH_S, slide_s: int = SLIDE_S) -> DataFrame:
    return sliding_counts(pane_counts(views, keys, slide_s), keys, length_s, slide_s)


def window_totals(views: DataFrame, length_s: int = LENGTH_S, slide_s: int = SLIDE_S) -> DataFrame:
    """``window_end, total_views`` for every tick whose window holds a view."""
    return sliding_counts(pane_counts(views, [], slide_s), [], length_s, slide_s, out="total_views")


def totals_from_panes(panes: DataFrame, length_s: int = LENGTH_S, slide_s: int = SLIDE_S) -> DataFrame:
    """Window totals from keyed pane counts, summed over the keys."""
    per_pane = panes.groupBy("pane_start").agg(F.sum("cnt").alias("cnt"))
    return sliding_counts(per_pane, [], length_s, slide_s, out="total_views")


def totals_per_tick(segments: DataFrame, values: list[str], slide_s: int = SLIDE_S) -> DataFrame:
    """``window_end, *values``: the ``values`` of all segments (t, next_t) added up per tick.

    Only the ends of segments are summed, not every segment at every tick.  The
    first of ``values`` must be over zero in every segment.
    """
    ends = F.array(F.struct(F.col("t"), F.lit(1).alias("sign")), F.struct(F.col("next_t").alias("t"), F.lit(-1).alias("sign")))
    changes = segments.select(F.explode(ends).alias("end"), *values).groupBy(F.col("end.t").alias("t")).agg(
        *[F.sum(F.col(v) * F.col("end.sign")).alias(v) for v in values])
    running = keyless_levels(changes, values=values).withColumnsRenamed({f"level_{v}": v for v in values[1:]})
    return expand_ticks(running.withColumnRenamed(f"level_{values[0]}", "level"), [], values[0], slide_s, tuple(values[1:]))


def distinct_per_tick(rows: DataFrame, member: str, length_s: int = LENGTH_S, slide_s: int = SLIDE_S,
                      out: str = "members") -> DataFrame:
    """Exact number of distinct ``member`` values in each tick's window.

    A member is inside the window of ``T`` while it has a row in the
    trailing hour; its in-window stretches come from a sweep over its own
    panes.  Each stretch adds one at its start and removes one at its end,
    and a key-less sweep over those changes counts the members per tick.
    """
    return distinct_from_panes(member_panes(rows, member, slide_s), member, length_s, slide_s, out)


def member_panes(rows: DataFrame, member: str, slide_s: int = SLIDE_S) -> DataFrame:
    """One row per pane and distinct non-null ``member`` seen in it."""
    return rows.where(F.col(member).isNotNull()).groupBy(
        floor_to(F.col("arrival_ts"), slide_s).alias("pane_start"), member
    ).agg(F.lit(1).cast("long").alias("cnt"))


def distinct_from_panes(panes: DataFrame, member: str, length_s: int = LENGTH_S, slide_s: int = SLIDE_S,
                        out: str = "members") -> DataFrame:
    """Distinct members per tick from (pane, member) rows (see ``distinct_per_tick``)."""
    panes = panes.groupBy("pane_start", member).agg(F.lit(1).cast("long").alias("cnt"))
    lv = keyed_levels(change_points(panes, [member], length_s, slide_s), [member])
    w = Window.partitionBy(member).orderBy("t")
    inside = (F.col("level") > 0).cast("int")
    flips = lv.select(
        "t", (inside - F.coalesce(F.lag(inside).over(w), F.lit(0))).alias("d")
    ).where(F.col("d") != 0)
    pts = flips.groupBy("t").agg(F.sum("d").alias("d"))
    return expand_ticks(keyless_levels(pts), [], out, slide_s)


def presence_flips(panes: DataFrame, keys: list[str], length_s: int = LENGTH_S, slide_s: int = SLIDE_S) -> DataFrame:
    """``keys, t, d``: ``d = +1`` at the tick where a key enters the trailing
    window (has a row in it again) and ``-1`` where it leaves."""
    if keys:
        panes = panes.repartition(*keys)
    lv = keyed_levels(change_points(panes, keys, length_s, slide_s), keys)
    w = Window.partitionBy(*keys).orderBy("t")
    inside = (F.col("level") > 0).cast("int")
    return lv.select(*keys, "t", (inside - F.coalesce(F.lag(inside).over(w), F.lit(0))).alias("d")).where(
        F.col("d") != 0
    )


def weighted_presence(flips: DataFrame, weight, out: str, slide_s: int = SLIDE_S) -> DataFrame:
    """Per tick, the sum of ``weight`` over the keys inside the window;
    ticks where it is zero give no row."""
    pts = flips.groupBy("t").agg(F.sum(F.col("d") * weight).alias("d"))
    return expand_ticks(keyless_levels(pts), [], out, slide_s)


def in_window(rows: DataFrame, end_ts, length_s: int = LENGTH_S, ts: str = "timestamp") -> DataFrame:
    """Rows whose ``ts`` lies in ``[end - length, end)``; pushed to the scan."""
    end = F.lit(end_ts).cast("timestamp")
    return rows.where((F.col(ts) >= end - F.expr(f"INTERVAL {length_s} SECONDS")) & (F.col(ts) < end))


def late_tick_corrections(views: DataFrame, keys: list[str], length_s: int = LENGTH_S, slide_s: int = SLIDE_S) -> DataFrame:
    """Ticks whose count was too low when sent: ``window_end, *keys, cnt_sent, cnt_final``.

    ``known_ts`` says when a view could first be counted.  A view is missing
    from the ticks of its hour that are not after that time, so it adds a second
    pair of change points, which the same sweep turns into the missing count.
    """
    panes = views.groupBy(
        epoch_s(floor_to(F.col("arrival_ts"), slide_s)).alias("pane"), epoch_s(floor_to(F.col("known_ts"), slide_s)).alias("known"), *keys
    ).agg(F.count(F.lit(1)).alias("cnt"))
    enters, leaves = F.col("pane") + slide_s, F.col("pane") + slide_s + length_s
    point = lambda t, views, missing: F.struct(t.alias("t"), views.alias("d"), missing.alias("m"))
    none = F.lit(0).cast("long")
    # A view known in time enters and leaves the missing count at one tick: no change.
    points = F.array(point(enters, F.col("cnt"), F.col("cnt")), point(F.least(F.col("known") + slide_s, leaves), none, -F.col("cnt")),
                     point(leaves, -F.col("cnt"), none))
    changes = (
        panes.repartition(*keys).select(*keys, F.explode(points).alias("x")).groupBy(*keys, F.col("x.t").alias("t"))
        .agg(F.sum("x.d").alias("d"), F.sum("x.m").alias("m"))
    )
    missing = F.sum("m").over(Window.partitionBy(*keys).orderBy("t").rowsBetween(Window.unboundedPreceding, 0))
    segments = keyed_levels(changes, keys).withColumn("missing", missing).where(F.col("missing") > 0)
    return expand_ticks(segments, keys, "cnt_final", slide_s, ("missing",)).select(
        "window_end", *keys, (F.col("cnt_final") - F.col("missing")).alias("cnt_sent"), "cnt_final"
    )
