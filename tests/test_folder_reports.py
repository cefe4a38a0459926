"""Reports per folder of text files, report sizes, and means by delivery month. Lines are made up for these tests."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import pytest
from compare import diff_rows
from conftest import LANDED_SCHEMA

from stationstats import queries as Q
from stationstats.operators import history as H
from stationstats.plans import folder_reports as FR
from stationstats.plans import reports as R
from stationstats.sources import tables as T
from stationstats.sources.workspace import fresh_dir

LINES = {
    "2020/a.csv": ["S,20200101,TMAX,10", "S,20200101,TMIN,1", "T,19990101,TMAX,7"],
    "2020/b.csv": ["S,20200102,TMAX,20", "junk", ""],
    "2021/a.csv": ["S,20200103,TMAX,90"],
}
MEANS = [("2020", "S", 1.0, 15.0), ("2020", "T", None, 7.0), ("2021", "S", None, 90.0)]


def write_files(folder: str, end: str) -> str:
    for name, lines in LINES.items():
        os.makedirs(os.path.join(folder, os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.write("".join(line + end for line in lines))
    return folder


def means(spark, out):
    return sorted((tuple(r) for r in FR.read_folder_reports(spark, out).collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"], ids=["LF", "CR", "CRLF"])
def test_any_line_end(spark, tmp_path, end):
    out = fresh_dir(spark, "folder-reports")
    FR.report_text_files(spark, write_files(str(tmp_path), end), out)
    assert means(spark, out) == MEANS
    with open(glob.glob(os.path.join(out, "folder=2021", "part-*"))[0], encoding="utf-8") as file:
        assert file.read() == "S, NULL, 90.0\n"


def test_file_or_pattern_and_no_second_report(spark, tmp_path):
    source, out = write_files(str(tmp_path), "\n"), fresh_dir(spark, "folder-reports")
    FR.report_text_files(spark, f"{source}/202[0]/*.csv", out)
    assert [m for m in means(spark, out)] == [m for m in MEANS if m[0] == "2020"]
    with pytest.raises(FileExistsError, match="2020"):
        FR.report_text_files(spark, source, out)
    assert not os.path.exists(os.path.join(out, "folder=2021"))
    FR.report_text_files(spark, f"{source}/2021/a.csv", out)
    assert ("", "S", None, 90.0) in means(spark, out)
    with pytest.raises(FileExistsError):
        FR.report_text_files(spark, f"{source}/2020/b.csv", out)


def test_stored_rows_with_carriage_returns(spark):
    at = dt.datetime(2026, 1, 1)
    lines = ["S,20200101,TMAX,10\r", "S,20200101,TMAX,20\rS,20200101,TMAX,30", "\rT,20200101,TMIN,4\r\r", "x"]
    rows = spark.createDataFrame([("d/e/f.csv", i, line, at) for i, line in enumerate(lines)], LANDED_SCHEMA)
    out = fresh_dir(spark, "folder-reports")
    FR.write_folder_reports(FR.stored_text_lines(rows.unionByName(rows)), out)
    assert means(spark, out) == [("d/e", "S", None, 20.0), ("d/e", "T", 4.0, None)]


def test_part_files_are_even_and_measured_as_written(spark, sf001):
    out = fresh_dir(spark, "report-files")
    R.station_means_report(T.landed_lines(spark, sf001), out, num_files=9)
    rows = {r.file: r for r in R.file_balance(spark, out, 9).collect()}
    assert sorted(rows) == list(range(9))
    sizes = {int(os.path.basename(p)[5:10]): os.path.getsize(p) for p in glob.glob(os.path.join(out, "part-*"))}
    assert {k: r.bytes for k, r in rows.items()} == {k: sizes.get(k, 0) for k in rows}
    lines = [r.line for r in Q.format_means(spark, sf001).collect()]
    assert sum(r.stations for r in rows.values()) == len(lines)
    assert sum(r.bytes for r in rows.values()) == sum(len(line.encode()) + 1 for line in lines)
    even = len(lines) / 9
    assert all(r.even_stations == pytest.approx(even) and abs(r.stations - even) <= 6 * math.sqrt(even) + 1 for r in rows.values())


def test_history_ends_with_the_means_in_any_time_zone(spark, sf0001):
    landed = T.landed_lines(spark, sf0001)
    first = H.station_means_history(landed.unionByName(landed)).collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert diff_rows(H.station_means_history(landed).collect(), first) == []
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    last: dict = {}
    for row in sorted(first, key=lambda r: r.month):
        last[row.station_id] = (row.station_id, row.mean_tmin, row.mean_tmax)
    assert diff_rows(last.values(), Q.station_means(spark, sf0001).collect()) == []


def test_history_by_hand(spark):
    utc = dt.timezone.utc
    jan, feb, apr = dt.datetime(2026, 1, 31, 23, 59, tzinfo=utc), dt.datetime(2026, 2, 1, tzinfo=utc), dt.datetime(2026, 4, 9, tzinfo=utc)
    rows = [
        ("a", 1, "S,20200101,TMAX,10", jan), ("a", 1, "S,20200101,TMAX,10", apr), ("b", 1, "S,20200102,TMAX,20", feb),
        ("b", 2, "S,20200102,TMIN,2", feb), ("c", 1, "S,20200103,PRCP,2", apr), ("d", 1, "S,20200101,TMAX,60", apr),
    ]
    found = H.station_means_history(spark.createDataFrame(rows, LANDED_SCHEMA)).orderBy("month").collect()
    assert [tuple(r) for r in found] == [
        ("S", "2026-01", 1, 1, None, 10.0), ("S", "2026-02", 2, 3, 2.0, 15.0), ("S", "2026-04", 1, 4, 2.0, 30.0),
    ]
