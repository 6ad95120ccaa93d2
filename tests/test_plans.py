"""Shape of the physical plans: no Python in the hot path, filters at the
scan, aggregation before the join, broadcast of the checked dimension."""

import pytest

from conftest import data_dir
from viewtide.plans import ingest, reports, stats, ticks

SMALL = data_dir("sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    ingest.tracking_event_ingest, stats.located_stats, ticks.sliding_view_counts, ticks.report_batches,
    reports.visitor_sessions, reports.hourly_product_views, reports.referer_host_views,
])
def test_no_python_udf(spark, job):
    plan = _plan(job(spark, SMALL))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_snapshot_filter_reaches_the_scan(spark):
    plan = _plan(ticks.trailing_hour_snapshot(spark, SMALL))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(stats.read_locations(spark, SMALL))
    assert "ReadSchema: struct<line:string>" in plan
    plan = _plan(ingest.partition_offset_ranges(spark, SMALL))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan


def test_join_is_above_the_aggregate_and_broadcast(spark):
    df = stats.join_locations(spark, SMALL)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join LeftOuter")
    assert plan.index("Aggregate", join_at) > join_at
    assert "BroadcastHashJoin" in _plan(df) or "broadcast" in plan.lower()


def test_payloads_stay_out_of_shuffles(spark):
    from viewtide.plans import history, ingest

    for job, columns in ((ingest.repeated_payloads, ("value",)), (history.visitor_retention_daily, ("events", "source_file"))):
        plan = job(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
        below = [line for line in plan.split("\n") if "partial_" in line or "HashAggregate(keys" in line]
        assert below and not any(f"{c}#" in line for c in columns for line in below)
