"""The daily table: corrections, reruns and the years a run touches. Lines are made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

from conftest import LANDED_SCHEMA

from stationstats.plans import daily as D
from stationstats.sources.workspace import fresh_dir


def delivery(spark, day: int, file: str, *lines: str):
    at = dt.datetime(2026, 1, day)
    return spark.createDataFrame([(file, i + 1, line, at) for i, line in enumerate(lines)], LANDED_SCHEMA)


def days(spark, out):
    return sorted(tuple(r) for r in D.read_daily(spark, out).collect())


def files(out):
    return {
        os.path.join(top, name): os.stat(os.path.join(top, name)).st_mtime_ns
        for top, _, names in os.walk(os.path.join(out, D.DAILY)) for name in names if name.endswith(".parquet")
    }


def test_a_correction_changes_single_values_of_its_year(spark):
    out = fresh_dir(spark, "daily-test")
    first = delivery(
        spark, 1, "a.csv", "S,20200101,TMAX,10", "S,20200101,TMIN,-3", "S,20200101,prcp,7", "S,20210101,SNOW,1",
        "S,20210101,TAVG,1", "S,20210101,TMAX,-9999", "S,20200230,TMAX,1", "S,2020,TMAX,1", "broken",
    )
    D.update_daily_table(first, out)
    d20, d21 = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    assert days(spark, out) == [("S", d20, 10.0, -3.0, 7.0, None, None), ("S", d21, None, None, None, 1.0, None)]
    before = files(out)

    correction = delivery(spark, 2, "b.csv", "S,20200101,TMAX,12", "T,20200101,SNWD,5")
    D.update_daily_table(correction, out)
    corrected = [("S", d20, 12.0, -3.0, 7.0, None, None), ("S", d21, None, None, None, 1.0, None), ("T", d20, None, None, None, None, 5.0)]
    assert days(spark, out) == corrected
    untouched = {path: at for path, at in before.items() if "year=2021" in path}
    assert untouched and untouched.items() <= files(out).items()

    # The old file lands once more: its lines are no newer for that.
    D.update_daily_table(delivery(spark, 3, "a.csv", "S,20200101,TMAX,10", "S,20200101,TMIN,-3"), out)
    assert days(spark, out) == corrected
    D.update_daily_table(first.unionByName(correction).unionByName(first), out)
    assert days(spark, out) == corrected
    quarantine = spark.read.parquet(os.path.join(out, D.QUARANTINE)).collect()
    assert [tuple(r) for r in quarantine] == [("a.csv", 9, "broken", "missing_field")]
    assert spark.read.parquet(os.path.join(out, D.OBSERVATIONS)).count() == 6


def test_the_newest_observation_counts(spark):
    out = fresh_dir(spark, "daily-test")
    same_time = delivery(spark, 1, "b.csv", "S,20200101,TMAX,1", "S,20200101,TMAX,2").unionByName(
        delivery(spark, 1, "a.csv", "S,20200101,TMAX,3", "S,20200101,TMAX,4", "S,20200101,TMAX,5")
    )
    D.update_daily_table(same_time, out)
    assert days(spark, out)[0][2] == 2.0


def test_deliveries_in_any_order_and_one_by_one(spark):
    rounds = [
        delivery(spark, day, f"{name}.csv", *[f"S,2020010{1 + (day + i) % 4},TMAX,{day * 10 + i}" for i in range(3)])
        for day, name in ((4, "x"), (1, "y"), (3, "x"), (2, "z"))
    ]
    # Copies of a file line hold the same text, so both deliveries of x do.
    rounds[2] = delivery(spark, 3, "x.csv", *[r.line for r in rounds[0].orderBy("line_no").collect()])
    apart, together = fresh_dir(spark, "daily-test"), fresh_dir(spark, "daily-test")
    for landed in rounds:
        D.update_daily_table(landed, apart)
    whole = rounds[0]
    for landed in rounds[1:]:
        whole = whole.unionByName(landed)
    D.update_daily_table(whole, together)
    assert days(spark, apart) == days(spark, together)


def test_no_lines(spark):
    out = fresh_dir(spark, "daily-test")
    D.update_daily_table(spark.createDataFrame([], LANDED_SCHEMA), out)
    assert days(spark, out) == []


def test_observations_are_shuffled_once_for_their_days(spark):
    rows = [("a.csv", 1, dt.datetime(2026, 1, day), "S", dt.date(2020, 1, 1), "TMAX", 1.0) for day in (1, 3)]
    rows.append(("b.csv", 1, dt.datetime(2026, 1, 2), "S", dt.date(2020, 1, 1), "TMAX", 2.0))
    found = D.corrected_days(spark.createDataFrame(rows, D.OBSERVED.removesuffix(", year int")))
    assert [tuple(r)[:3] for r in found.collect()] == [("S", dt.date(2020, 1, 1), 2.0)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Repartition") == 1
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("Exchange") == 1
    assert plan.count("- Sort ") == 1


def test_years_are_noted_while_lines_are_staged(spark):
    lines = ["S,20200101,TMAX,12", "S,20210101,TMAX,-9999", "S,19990101,TAVG,1", "broken", "S,20180101,SNOW,0"]
    landed = delivery(spark, 1, "a.csv", *lines)
    staged, years = D._stage_lines(landed.unionByName(landed), fresh_dir(spark, "staged"))
    assert years == [2018, 2020]
    assert sorted(r.line_no for r in staged.collect()) == [1, 4, 5]
    assert D._stage_lines(landed.where("line = 'broken'"), fresh_dir(spark, "staged"))[1] == []
    assert D._stage_lines(landed.where("false"), fresh_dir(spark, "staged"))[1] == []


def test_lines_without_a_file_or_number(spark):
    out = fresh_dir(spark, "daily-test")
    at = [dt.datetime(2026, 1, day) for day in (1, 2)]
    rows = [(None, 1, "S,20200101,TMAX,1", at[0]), ("a.csv", None, "S,20200102,TMAX,2", at[1]), (None, None, None, at[0])]
    D.update_daily_table(spark.createDataFrame(rows + rows, LANDED_SCHEMA), out)
    assert [r[1:3] for r in days(spark, out)] == [(dt.date(2020, 1, 1), 1.0), (dt.date(2020, 1, 2), 2.0)]
