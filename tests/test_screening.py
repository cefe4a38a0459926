"""Every verdict, and every pair that competes for a reading. Lines are made up for these tests."""

from __future__ import annotations

import os

import pytest
from conftest import landed

from stationstats.operators import aggregates as A
from stationstats.plans import screening as SC
from stationstats.sources.workspace import fresh_dir

FLAG = ",,X,"


def verdicts(spark, *lines):
    out = fresh_dir(spark, "screening-test")
    rows = landed(spark, list(lines))
    SC.screen_temperature_readings(rows.unionByName(rows), out)
    found = {r.line_no: r.verdict for r in SC.read_screened(spark, out).collect()}
    return out, [found.get(i + 1) for i in range(len(lines))]


CASES = {
    "accepted": (["S,20200101,TMAX,10", "S,20200101,TMIN,5", "S,20200102,TMAX,10"], ["accepted"] * 3),
    "flagged": ([f"S,20200101,TMAX,10{FLAG}"], ["flagged"]),
    "impossible": (["S,20200101,TMAX,601", "S,20200102,TMAX,-900.5", "S,20200103,TMAX,NaN", "S,20200104,TMIN,600", "S,20200104,TMAX,600"],
                   ["impossible"] * 3 + ["accepted"] * 2),
    "conflict": (["S,20200101,TMAX,10", "S,20200101,TMAX,11", "S,20200101,TMAX,10", "S,20200101,TMIN,3"], ["conflict"] * 3 + ["accepted"]),
    "inverted": (["S,20200101,TMAX,10", "S,20200101,TMIN,11", "S,20200101,TMIN,11"], ["inverted"] * 3),
    "repeat": (["S,20200101,TMAX,10", "S,20200101,tmax,10.0"], ["accepted", "repeat"]),
    "flagged before impossible": ([f"S,20200101,TMAX,9999{FLAG}"], ["flagged"]),
    "flagged before conflict": ([f"S,20200101,TMAX,10{FLAG}", "S,20200101,TMAX,11"], ["flagged", "accepted"]),
    "flagged before inverted": ([f"S,20200101,TMAX,10{FLAG}", "S,20200101,TMIN,11"], ["flagged", "accepted"]),
    "flagged before repeat": ([f"S,20200101,TMAX,10{FLAG}", "S,20200101,TMAX,10"], ["flagged", "accepted"]),
    "impossible before conflict": (["S,20200101,TMAX,700", "S,20200101,TMAX,11"], ["impossible", "accepted"]),
    "impossible before inverted": (["S,20200101,TMAX,-901", "S,20200101,TMIN,11"], ["impossible", "accepted"]),
    "impossible before repeat": (["S,20200101,TMAX,700", "S,20200101,TMAX,700"], ["impossible", "impossible"]),
    "conflict before inverted": (["S,20200101,TMAX,10", "S,20200101,TMAX,3", "S,20200101,TMIN,11"], ["conflict", "conflict", "accepted"]),
    "conflict before repeat": (["S,20200101,TMAX,10", "S,20200101,TMAX,10", "S,20200101,TMAX,9"], ["conflict"] * 3),
    "inverted before repeat": (["S,20200101,TMAX,1", "S,20200101,TMAX,1", "S,20200101,TMIN,2"], ["inverted"] * 3),
}


def test_each_verdict_and_each_pair(spark):
    # Each case has a station of its own, so that one run screens them all.
    lines, want = [], []
    for i, (own, verdict) in enumerate(CASES.values()):
        lines += [line.replace("S,", f"S{i},", 1) for line in own]
        want += verdict
    out, got = verdicts(spark, *lines)
    assert list(zip(lines, got, strict=True)) == list(zip(lines, want, strict=True))

    accepted = spark.read.parquet(os.path.join(out, SC.ACCEPTED))
    means = spark.read.parquet(os.path.join(out, SC.MEANS))
    assert sorted(map(tuple, means.collect())) == sorted(map(tuple, A.station_means(accepted).collect()))
    counts = dict(map(tuple, spark.read.parquet(os.path.join(out, SC.COUNTS)).collect()))
    assert counts == {v: want.count(v) for v in set(want)}
    assert not [name for name in os.listdir(os.path.dirname(out)) if name.startswith(os.path.basename(out) + "-staging")]


def test_output_must_be_new(spark):
    out, _ = verdicts(spark, "S,20200101,TMAX,10")
    with pytest.raises(FileExistsError):
        SC.screen_temperature_readings(landed(spark, ["S,20200101,TMAX,10"]), out)
