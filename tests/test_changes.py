"""Differences between two reports, and unified station ids. The stations are made up for these tests."""

from __future__ import annotations

import os

from conftest import landed

from stationstats.operators import lines as L
from stationstats.plans import changes as CH
from stationstats.plans import station_ids as SI
from stationstats.sources.workspace import fresh_dir

MEANS = "station_id string, mean_tmin double, mean_tmax double"
NAN, INF = float("nan"), float("inf")


def compared(spark, old, new):
    out = fresh_dir(spark, "changes-test")
    CH.report_changes(spark.createDataFrame(old, MEANS), spark.createDataFrame(new, MEANS), out)
    counts = spark.read.parquet(os.path.join(out, "counts")).first().asDict()
    return {r.station_id: tuple(r)[1:] for r in CH.read_changes(spark, out).collect()}, counts


OLD = [("gone", 1.0, None), ("A, B,", 1.0, 2.0), ("near", 1.0, 2.0), ("nan", NAN, 1.0), ("inf", INF, -INF), ("lost", 1.0, 1.0), ("flip", INF, 1.0)]
NEW = [("", None, 3.0), ("A, B,", 1.0, 2.5), ("near", 1.0000005, 2.0), ("nan", NAN, 1.0), ("inf", INF, -INF), ("lost", None, 1.0), ("flip", NAN, 1.0)]


def test_changes_and_counts(spark):
    found, counts = compared(spark, OLD, NEW)
    assert set(found) == {"gone", "", "A, B,", "lost", "flip"}
    assert found["gone"] == ("gone", 1.0, None, None, None)
    assert found[""] == ("new", None, None, None, 3.0)
    assert found["A, B,"] == ("changed", 1.0, 1.0, 2.0, 2.5)
    assert found["lost"] == ("changed", 1.0, None, 1.0, 1.0)
    assert counts == {"new": 1, "gone": 1, "changed": 3, "unchanged": 3}


def test_swapping_and_equal_reports(spark):
    swapped, _ = compared(spark, NEW, OLD)
    assert swapped["gone"][0] == "new" and swapped[""][0] == "gone"
    assert swapped["A, B,"] == ("changed", 1.0, 1.0, 2.5, 2.0)
    assert compared(spark, OLD, OLD) == ({}, {"new": 0, "gone": 0, "changed": 0, "unchanged": len(OLD)})


def test_spellings_meet_in_one_id(spark):
    ids = ["ab1", " AB1\t", "ΑΒ1", "αβ1", "", " ", "straße", "STRASSE"]
    rows = landed(spark, [f"{name},20200101,TMAX,{i}" for i, name in enumerate(ids)])
    out = fresh_dir(spark, "ids-test")
    SI.unify_station_ids(L.temperature_readings(rows.unionByName(rows)), out)
    found = {r.unified_id: (r.spellings, r.readings, r.mean_tmin, r.mean_tmax) for r in SI.unified_means(SI.read_spellings(spark, out)).collect()}
    assert found == {
        "AB1": (sorted(ids[:4], key=str.encode), 4, None, 1.5),
        "": (["", " "], 2, None, 4.5),
        "STRASSE": (["STRASSE", "straße"], 2, None, 6.5),
    }
