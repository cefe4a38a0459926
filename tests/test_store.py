"""The upsert job: committed batches only, nothing counted twice on reruns."""

from __future__ import annotations

import datetime as dt
import os

from compare import diff_rows

from stationstats import queries as Q
from stationstats.plans import store as ST
from stationstats.sources import tables as T
from stationstats.sources.workspace import fresh_dir


def test_first_run_matches_query_and_rerun_adds_nothing(spark, sf001):
    out = fresh_dir(spark, "store-test")
    landed = T.landed_lines(spark, sf001)
    prior, log = T.prior_summaries(spark, sf001), T.batch_log(spark, sf001)
    first = ST.upsert(landed, prior, log, out)
    expected = Q.upsert_station_year_store(spark, sf001).collect()
    assert diff_rows(ST.read_store(spark, out).collect(), expected) == []
    second = ST.upsert(landed, prior, log, out)
    assert second == first + 1
    assert diff_rows(ST.read_store(spark, out).collect(), expected) == []


def test_stopped_batch_is_redone_once(spark, sf001):
    out = fresh_dir(spark, "store-crash")
    landed = T.landed_lines(spark, sf001)
    prior, log = T.prior_summaries(spark, sf001), T.batch_log(spark, sf001)
    # A batch that logged its start and wrote rows, then stopped (made up for the test).
    stopped = spark.createDataFrame(
        [(9_999_999, "started", dt.datetime(2026, 7, 1), ["daily/by_year/1953/00-0000.csv"])],
        ST.LOG_SCHEMA,
    )
    stopped.write.parquet(os.path.join(out, ST.LOG))
    spark.createDataFrame(
        [("XX", 1990, 1.0, 1, 2.0, 1)],
        "station_id string, year int, tmin_sum double, tmin_count bigint, tmax_sum double, tmax_count bigint",
    ).write.parquet(os.path.join(out, ST.SUMMARIES, "batch_id=9999999"))
    ST.upsert(landed, prior, log, out)
    expected = Q.upsert_station_year_store(spark, sf001).collect()
    assert diff_rows(ST.read_store(spark, out).collect(), expected) == []


def test_covered_file_filter_same_with_and_without_broadcast(spark, sf001):
    from stationstats.operators import batches as B

    landed, log = T.landed_lines(spark, sf001), T.batch_log(spark, sf001)
    broadcast = B.uncovered_lines(landed, log).select("source_file", "line_no", "received_at")
    shuffled = B.uncovered_lines(landed, log, max_broadcast=0).select("source_file", "line_no", "received_at")
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
    assert diff_rows(broadcast.collect(), shuffled.collect()) == []
    covered = {r.source_file for r in B.covered_files(log).collect()}
    assert covered and not ({r.source_file for r in broadcast.select("source_file").distinct().collect()} & covered)


def test_store_stays_readable_when_a_run_stops_before_its_commit(spark, sf001, monkeypatch):
    out = fresh_dir(spark, "store-stop")
    landed = T.landed_lines(spark, sf001)
    prior, log = T.prior_summaries(spark, sf001), T.batch_log(spark, sf001)
    half = landed.where("line_no % 2 = 0 and source_file < 'daily/by_year/1990'")
    ST.upsert(half, prior, log, out)
    before = ST.read_store(spark, out).collect()
    # The run stops right after writing its store version, made to fail for the test.
    real = ST.B.COMMITTED
    monkeypatch.setattr(ST.B, "COMMITTED", "stopped")
    ST.upsert(landed, prior, log, out)
    monkeypatch.setattr(ST.B, "COMMITTED", real)
    assert diff_rows(ST.read_store(spark, out).collect(), before) == []
