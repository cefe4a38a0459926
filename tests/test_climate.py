"""Climate reports on lines made up for these tests, with rows worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from stationstats.operators import climate as C

LANDED = "source_file string, line_no bigint, line string, received_at timestamp"


def landed(spark, *lines):
    rows = [("a.csv", i, line, datetime(2020, 1, 1)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows + rows[:2], LANDED)  # the first lines land twice


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_climate_indices(spark):
    df = landed(
        spark, "S,20200101,TMIN,-5", "S,20200101,tmin,-7", "S,20200102,TMIN,201", "S,20200102,TMIN,NaN",
        "S,20200101,TMAX,-1", "S,20200103,TMAX,251", "S,20200104,TMAX,NaN", "S,20200105,TMAX,-9999", "S,20210101,TMIN,0",
    )
    assert rows(C.climate_indices(df)) == [("S", 2020, 2, 3, 1, 1, 1, 1), ("S", 2021, 1, 0, 0, 0, 0, 0)]


def test_heat_waves_cross_months_and_end_at_gaps(spark):
    days = ["20200630", "20200701", "20200702", "20200704", "20200705", "20200732"]
    df = landed(spark, *[f"S,{day},TMAX,{301 + i}" for i, day in enumerate(days)], "S,20200703,TMAX,300", "S,20200701,TMAX,350")
    assert rows(C.heat_waves(df)) == [("S", date(2020, 6, 30), date(2020, 7, 2), 3, 350.0)]


def test_precipitation_counts_repeats_but_not_deliveries_again(spark):
    df = landed(spark, "S,20200101,PRCP,10", "S,20200101,prcp,4", "S,20200102,PRCP,9", "S,20200103,PRCP,-9999", "S,20200103, PRCP,50")
    assert rows(C.precipitation_totals(df)) == [("S", 2020, 3, 23.0, 1)]


def test_element_that_stopped_is_behind(spark):
    df = landed(spark, "S,20200101,TMAX,1", "S,20200103,tmax,1", "S,20200301,PRCP,1", "S,20200230,PRCP,1", "S,2020,SNOW,1")
    assert rows(C.station_element_span(df)) == [
        ("S", "PRCP", date(2020, 3, 1), date(2020, 3, 1), 0), ("S", "TMAX", date(2020, 1, 1), date(2020, 1, 3), 58),
    ]


def test_averages_are_compared_with_the_midpoint(spark):
    df = landed(
        spark, "S,20200101,TAVG,100", "S,20200101,TMIN,0", "S,20200101,TMIN,20", "S,20200101,TMAX,80", "S,20200101,TAVG,50",
        "S,20200101,TAVG,50", "S,20200102,TAVG,5", "T,20200102,TAVG,5",
    )
    found = {r.station_id: tuple(r)[1:] for r in C.tavg_consistency(df).collect()}
    assert found == {"S": (4, 3, 1, pytest.approx(80 / 3)), "T": (1, 0, 0, None)}


def test_break_between_two_levels(spark):
    years = [("S", 2000 + i, 10.0 if i < 4 else 30.0) for i in range(10)]
    flat = [("F", 2000 + i, 7.0) for i in range(12)] + [("N", 2000 + i, float(i)) for i in range(9)]
    found = C.series_breaks(spark.createDataFrame(years + flat, "station_id string, year int, mean_tmax double"))
    assert rows(found) == [("S", 10, 2003, pytest.approx(10.0), pytest.approx(20.0))]
