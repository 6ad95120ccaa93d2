"""Session cuts at exactly the gap, across hour slices, batch and stream."""

import datetime as dt
import inspect
import os

import pyarrow as pa
import pyarrow.parquet as pq

from viewtide.operators.sessions import visitor_sessions
from viewtide.streaming.sessions import session_stream, start_sessions

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 6, 1, 0, 50, tzinfo=UTC)
# Made-up events of two visitors: a at 0, +30 min exactly (same session),
# +60 min 1 ms (new session); b one event.
EVENTS = [
    ("a", T0, "1", "P1"),
    ("a", T0 + dt.timedelta(minutes=30), "1", "P2"),
    ("a", T0 + dt.timedelta(minutes=60, milliseconds=1), "0", "P1"),
    ("b", T0, "1", None),
]
EXPECTED = {
    ("a", T0, T0 + dt.timedelta(minutes=30), 2, 2, 2),
    ("a", T0 + dt.timedelta(minutes=60, milliseconds=1), T0 + dt.timedelta(minutes=60, milliseconds=1), 1, 0, 0),
    ("b", T0, T0, 1, 1, 0),
}


def _norm(rows):
    return {(r[0], round(r[1].timestamp() * 1000), round(r[2].timestamp() * 1000), r[3], r[4], r[5]) for r in rows}


def test_batch_sessions_at_the_gap(spark):
    df = spark.createDataFrame(EVENTS, "visitorId string, arrival_ts timestamp, coreProductView string, products string")
    assert _norm(visitor_sessions(df).collect()) == _norm(EXPECTED)


def test_stream_sessions_at_the_gap(spark, scratch):
    folder = os.path.join(scratch, "events")
    os.makedirs(folder)
    table = pa.table({
        "visitorId": [e[0] for e in EVENTS], "arrival_ts": pa.array([e[1] for e in EVENTS], pa.timestamp("us", tz="UTC")),
        "coreProductView": [e[2] for e in EVENTS], "products": [e[3] for e in EVENTS],
    })
    pq.write_table(table, os.path.join(folder, "part-0.parquet"))
    stream = spark.readStream.schema(
        "visitorId string, arrival_ts timestamp, coreProductView string, products string"
    ).parquet(folder).withWatermark("arrival_ts", "6 hours")
    q = (session_stream(stream).writeStream.outputMode("complete").format("memory").queryName("session_boundary")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert _norm(spark.table("session_boundary").collect()) == _norm(EXPECTED)


def test_live_sessions_wait_for_records_three_hours_late():
    assert inspect.signature(start_sessions).parameters["lateness"].default == "3 hours"
