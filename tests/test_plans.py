"""Plan shape: partial aggregation before shuffles, pruned scans, no Python."""

from __future__ import annotations

from stationstats import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_means_plan(spark, sf0001):
    plan = Q.station_means(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Only the needed columns of the landed table are read.
    assert "received_at" not in plan.split("FileScan")[1].split("ReadSchema")[1].split("\n")[0]
    # The per-station aggregate has a partial step below its shuffle.
    assert plan.count("partial_avg") >= 2


def test_time_series_keeps_partial_aggregates(spark, sf0001):
    plan = Q.station_time_series(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "partial_collect_list" in plan
    assert "partial_avg" in plan
