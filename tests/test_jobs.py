"""Whole jobs: report files, their layout rules, and an idempotent ingest."""

from __future__ import annotations

import glob
import os

import pytest
from compare import diff_rows
from conftest import landed

from stationstats import queries as Q
from stationstats.plans import ingest as I
from stationstats.plans import jobs as J
from stationstats.plans import reports as R
from stationstats.sources import tables as T
from stationstats.sources.workspace import fresh_dir


def _part_files(path: str) -> list[list[str]]:
    out = []
    for name in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(name, encoding="utf-8", newline="") as fh:
            text = fh.read()
        out.append([line for line in text.split("\n") if line])
    return out


def test_means_report_layout(spark, sf0001):
    out = fresh_dir(spark, "report-test")
    R.station_means_report(T.landed_lines(spark, sf0001), out, num_files=4)
    files = _part_files(out)
    ids = [line.split(",", 1)[0] for lines in files for line in lines]
    assert len(ids) == len(set(ids))
    for lines in files:
        keys = [line.split(",", 1)[0].encode("utf-8") for line in lines]
        assert keys == sorted(keys)
    expected = Q.format_means(spark, sf0001).collect()
    assert diff_rows(R.read_report(spark, out).collect(), expected) == []
    with pytest.raises(Exception):
        R.station_means_report(T.landed_lines(spark, sf0001), out, num_files=4)


def test_time_series_report_matches_formatted_lines(spark, sf0001):
    got = J.station_time_series_report(spark, sf0001).collect()
    assert diff_rows(got, Q.format_time_series(spark, sf0001).collect()) == []


def test_empty_input_gives_no_lines(spark):
    out = fresh_dir(spark, "empty-report")
    R.station_means_report(landed(spark, ["X,19910101,PRCP,5"]), out)
    assert sum(len(x) for x in _part_files(out)) == 0


def test_ingest_rerun_is_unchanged(spark, sf0001):
    out = fresh_dir(spark, "ingest-test")
    src = T.landed_lines(spark, sf0001)
    I.ingest_observations(src, out)
    first = I.read_observations(spark, out).collect()
    quarantine = spark.read.parquet(os.path.join(out, I.QUARANTINE)).collect()
    I.ingest_observations(src, out)
    assert diff_rows(I.read_observations(spark, out).collect(), first) == []
    assert diff_rows(spark.read.parquet(os.path.join(out, I.QUARANTINE)).collect(), quarantine) == []
    assert diff_rows(first, Q.parse_observations(spark, sf0001).collect()) == []
    counts = spark.read.parquet(os.path.join(out, I.COUNTS)).collect()
    assert diff_rows(counts, Q.record_counts(spark, sf0001).collect()) == []


def test_report_job_quarantines_malformed_lines(spark, sf0001):
    out = fresh_dir(spark, "report-quarantine")
    R.station_means_report(T.landed_lines(spark, sf0001), out)
    bad = spark.read.parquet(os.path.join(out, R.QUARANTINE))
    assert diff_rows(bad.collect(), Q.malformed_records(spark, sf0001).collect()) == []
