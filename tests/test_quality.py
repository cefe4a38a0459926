"""Quality reports on hand-written lines (all made up for the test)."""

from __future__ import annotations

from conftest import landed

from stationstats.operators import lines as L
from stationstats.operators import quality as Q


def test_case_colliding_ids(spark):
    lines = [
        "usc1,19910101,TMAX,1",
        "USC1,19910101,TMAX,2",
        " USC1\t,19910101,TMAX,3",
        "USC1 ,19910101,TMAX,4",
        "ΑΒ1,19910101,TMAX,5",
        "AB1,19910101,TMAX,6",
        "straße,19910101,TMIN,7",
        "STRASSE,19910101,TMIN,8",
    ]
    readings = L.temperature_readings(landed(spark, lines))
    got = {r.folded_id: (list(r.variants), r.readings) for r in Q.case_colliding_station_ids(readings).collect()}
    # A no-break space is not trimmed; Greek capitals do not fold to Latin ones.
    assert got == {
        "USC1": ([" USC1\t", "USC1", "usc1"], 3),
        "STRASSE": (["STRASSE", "straße"], 2),
    }


def test_duplicate_readings_treat_nan_as_equal(spark):
    lines = [
        "A,19910101,TMAX,NaN",
        "A,19910101,TMAX,NaN",
        "A,19910102,TMAX,5",
        "A,19910102,TMAX,5.0",
        "A,19910103,TMAX,5",
        "A,19910103,TMAX,6",
        "A,19910104,TMAX,7",
    ]
    readings = L.temperature_readings(landed(spark, lines), ["date"])
    got = {r.date: (r.copies, r.distinct_values) for r in Q.duplicate_readings(readings).collect()}
    assert got == {"19910101": (2, 1), "19910102": (2, 1), "19910103": (2, 2)}


def test_min_above_max_ignores_nan(spark):
    lines = [
        "A,19910101,TMIN,30",
        "A,19910101,TMAX,20",
        "A,19910101,TMAX,NaN",
        "B,19910101,TMIN,NaN",
        "B,19910101,TMAX,-5",
        "C,19910101,TMIN,1",
        "C,19910101,TMAX,1",
    ]
    readings = L.temperature_readings(landed(spark, lines), ["date"])
    got = [(r.station_id, r.max_tmin, r.min_tmax) for r in Q.min_above_max_days(readings).collect()]
    assert got == [("A", 30.0, 20.0)]


def test_element_census_keeps_spelling(spark):
    lines = ["A,19910101,tmax,1", "A,19910101, TMAX,2", "A,19910101,TMAX,-9999", "A,19910101,PRCP,0", "x"]
    parsed = L.parsed_lines(landed(spark, lines), ["element_raw"])
    got = {r.element: (r.element_upper, r.lines, r.missing, r.temperature) for r in Q.element_census(parsed).collect()}
    assert got == {
        "tmax": ("TMAX", 1, 0, True),
        " TMAX": (" TMAX", 1, 0, False),
        "TMAX": ("TMAX", 1, 1, True),
        "PRCP": ("PRCP", 1, 0, False),
    }
