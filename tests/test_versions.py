"""Versions of the summary store read the same before, during and after merging and expiry."""

from __future__ import annotations

import datetime as dt

import pytest

from stationstats.plans.versions import SummaryVersions, maintain_summary_store
from stationstats.sources.workspace import fresh_dir

LOG = "batch_id bigint, status string, logged_at timestamp"
ROWS = "batch_id bigint, station_id string, year int, tmin_sum double, tmin_count bigint, tmax_sum double, tmax_count bigint"


def tables(spark, days):
    """A log with a commit on each of ``days`` (batch ids fall as the days rise) and one row for all but the first batch."""
    start = dt.datetime(2026, 1, 1)
    log = [(100 - day, status, start + dt.timedelta(days=day)) for day in days for status in ("started", "committed", "committed")]
    log.append((1, "started", start))
    rows = [(100 - day, "S", 2000 + day % 2, float(day), 1, 1.0, 2) for day in days[1:] for _ in range(2)] + [(1, "S", 1990, 9.0, 1, 9.0, 1)]
    return spark.createDataFrame(rows, ROWS), spark.createDataFrame(log, LOG)


def contents(df):
    return sorted(map(tuple, df.drop("version").collect()))


def test_versions_stay_as_they_are(spark):
    store = SummaryVersions(spark, fresh_dir(spark, "versions-test"))
    store.add_batches(*tables(spark, [0, 10, 20]))
    store.add_batches(*tables(spark, [0, 10, 20, 75]))
    before = {v: contents(store.read(v)) for v in (1, 2, 3, 4)}
    assert [len(before[v]) for v in (1, 2, 3, 4)] == [0, 1, 2, 3]

    began_earlier = store.read(3)
    store.merge_folders()
    assert {v: contents(store.read(v)) for v in before} == before
    store.expire(dt.timedelta(days=65))
    assert contents(began_earlier) == before[3]
    assert len(store.unused()) == 3
    store.remove_unused()
    assert store.unused() == []
    assert contents(store.read(2)) == before[2]
    with pytest.raises(LookupError):
        store.read(1)
    totals = [tuple(r)[0:2] + tuple(r)[3:] for r in store.totals().orderBy("version").collect()]
    assert totals == [(2, 90, 1, 10.0, 1, 1.0, 2), (3, 80, 1, 30.0, 2, 2.0, 4), (4, 25, 2, 105.0, 3, 3.0, 6)]


def test_rerun_after_a_stop_loses_nothing(spark, monkeypatch):
    out = fresh_dir(spark, "versions-stop")
    maintain_summary_store(*tables(spark, [0, 10]), out)
    before = contents(SummaryVersions(spark, out).read())
    # The run stops after writing rows, before its catalog; made to fail for the test.
    with monkeypatch.context() as stopped:
        stopped.setattr(SummaryVersions, "_publish", lambda self, catalog: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            maintain_summary_store(*tables(spark, [0, 10, 20]), out)
    assert contents(SummaryVersions(spark, out).read()) == before
    store = maintain_summary_store(*tables(spark, [0, 10, 20]), out)
    assert len(contents(store.read())) == 2
    assert [r.version for r in maintain_summary_store(*tables(spark, [0, 10, 20]), out).totals().orderBy("version").collect()] == [1, 2, 3]


def test_expired_batches_are_not_added_again(spark):
    out = fresh_dir(spark, "versions-expired")
    for _ in range(2):
        store = maintain_summary_store(*tables(spark, [0, 1, 100]), out)
        assert [(r.version, r.batch_id) for r in store.totals().collect()] == [(3, 0)]
        assert len(contents(store.read())) == 2


def test_empty_store(spark):
    log, rows = spark.createDataFrame([], LOG), spark.createDataFrame([], ROWS)
    assert maintain_summary_store(rows, log, fresh_dir(spark, "versions-empty")).totals().collect() == []
