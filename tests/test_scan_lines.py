"""Text files read back as numbered lines, across many small read splits.

The files are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from stationstats.sources.text import scan_lines
from stationstats.sources.workspace import fresh_dir


@pytest.mark.parametrize("max_broadcast", [1_000_000, 0])
def test_line_numbers_across_blocks(spark, max_broadcast):
    root = fresh_dir(spark, "scan-test")
    os.makedirs(os.path.join(root, "by_year", "1990"))
    contents = {
        "by_year/1990/a.csv": [f"S{i % 7},1990010{i % 9 + 1},TMAX,{i},,,S," for i in range(5000)],
        "by_year/1990/b.csv": ["x,19900101,TMIN,1\r", "", "y,19900101,TMAX,2"],
    }
    for name, lines in contents.items():
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = scan_lines(spark, root, max_broadcast_splits=max_broadcast).collect()
        got = {(r.source_file, r.line_no): r.line for r in rows}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {(f, i + 1): text for f, lines in contents.items() for i, text in enumerate(lines)}
    assert got == want


def _write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def test_no_line_is_lost_when_split_settings_change(spark):
    root = fresh_dir(spark, "scan-splits")
    _write(os.path.join(root, "a.csv"), [f"line {i}" for i in range(5000)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = scan_lines(spark, root)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "9999")
        spark.conf.set("spark.sql.files.minPartitionNum", "3")
        rows = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert {(r.line_no, r.line) for r in rows} == {(i + 1, f"line {i}") for i in range(5000)}


def test_names_of_single_files_globs_and_paths_with_spaces(spark):
    root = os.path.join(fresh_dir(spark, "scan-names"), "my dir")
    _write(os.path.join(root, "y1", "a b+c.csv"), ["x"])
    _write(os.path.join(root, "y2", "d.csv"), ["y"])
    names = lambda path: sorted((r.source_file, r.line_no, r.line) for r in scan_lines(spark, path).collect())
    assert names(root) == [("y1/a b+c.csv", 1, "x"), ("y2/d.csv", 1, "y")]
    assert names(os.path.join(root, "y*", "*.csv")) == [("y1/a b+c.csv", 1, "x"), ("y2/d.csv", 1, "y")]
    assert names(os.path.join(root, "y1", "a b+c.csv")) == [("a b+c.csv", 1, "x")]


def test_file_names_are_worked_out_once_for_a_block(spark):
    root = fresh_dir(spark, "scan-once")
    _write(os.path.join(root, "a b.csv"), ["x", "y"])
    lines = scan_lines(spark, root)
    assert {r.source_file for r in lines.collect()} == {"a b.csv"}
    plan = lines._jdf.queryExecution().toString().lower()
    assert "regexp_replace" not in plan
