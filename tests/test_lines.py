"""Line classification and the two reports on hand-written edge-case lines.

All lines below are made up for the test; each probes one parsing rule.
"""

from __future__ import annotations

from conftest import landed

from stationstats.operators import aggregates as A
from stationstats.operators import lines as L
from stationstats.plans import reports as R

# (line, expected class or malformed reason)
EDGE_LINES = [
    ("A,19930101,TMAX,40,,,S,", "kept"),
    ("A,19910101,TMAX,10,,,S,", "kept"),
    ("A,19910101,TMAX,10,,,S,", "kept"),
    ("A,19910102,tmin,-5", "kept"),
    ("A,19920101,TMAX,-9999,,,S,", "missing"),
    ("A,19920102,TMIN,-9999.0", "missing"),
    ("A,19910101,PRCP,-9999", "other_element"),
    ("A,19910101, TMAX,99", "other_element"),
    ("a,19910101,TMIN,0", "kept"),
    (",19910101,TMAX,1", "kept"),
    ("B,1991xxxx,TMAX, 1e2 ,,X,S,", "kept"),
    ("C,19910101,TMIN,-9999", "missing"),
    ("D,19910101,TMIN,50000", "kept"),
    ("D,19910101,TMAX,0.0005", "kept"),
    ("E,19910101,TMAX,NaN", "kept"),
    ("E,19910102,TMAX,nan", "bad_value"),
    ("F,19910101,TMAX", "missing_field"),
    ("F,19910101,TMAX,,,,S,", "bad_value"),
    ('F,19910101,TMAX,"5"', "bad_value"),
    ("F,19910101,PRCP,x", "bad_value"),
    ("id,date,element,value", "bad_value"),
    ("F, 1991010,TMAX,5", "bad_date"),
    ("F,199,TMAX,5", "bad_date"),
    ("F,19910101,TMAX,,,,", "missing_field"),
    ("", "missing_field"),
    ("G,19910101,TMAX,12d", "kept"),
    ("G,19910101,TMAX,0x1p3", "kept"),
    ("G,19910101,TMAX,inf", "bad_value"),
    ("G,19910101,TMAX,-Infinity", "kept"),
    ("G,19910101,TMAX,12\r", "kept"),
    ("G,+991,TMIN,3", "kept"),
    ("G,١٩٩١0101,TMAX,5", "bad_date"),
    ("H;19910101;TMAX;5", "missing_field"),
]


def test_classes_and_reasons(spark):
    df = landed(spark, [line for line, _ in EDGE_LINES])
    got = {
        r.line_no: (r.reason or r["class"])
        for r in L.line_classes(df).collect()
    }
    expected = {i + 1: want for i, (_, want) in enumerate(EDGE_LINES)}
    assert got == expected


def test_parsed_fields(spark):
    df = landed(spark, ["B,1991xxxx,TMAX, 1e2 ,,X,S,", "G,+991,TMIN,3", "a,19910101,tmin,-0"])
    rows = {r.line_no: r for r in L.parse_observations(df).collect()}
    assert (rows[1].station_id, rows[1].year, rows[1].element, rows[1].value) == ("B", 1991, "TMAX", 100.0)
    assert rows[2].year == 991
    assert rows[3].element == "TMIN" and str(rows[3].value) == "-0.0"


def test_repeated_deliveries_count_once(spark):
    import datetime as dt

    at1, at2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    rows = [
        ("f.csv", 1, "A,19910101,TMAX,10", at1),
        ("f.csv", 1, "A,19910101,TMAX,10", at1),
        ("f.csv", 2, "A,19910101,TMAX,10", at1),
        ("f.csv", 1, "A,19910101,TMAX,10", at2),
        ("f.csv", 2, "A,19910101,TMAX,10", at2),
    ]
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string, received_at timestamp")
    assert L.temperature_readings(df).count() == 2


Q1_EXPECTED = {
    "": ", NULL, 1.0",
    "A": "A, -5.0, 20.0",
    "B": "B, NULL, 100.0",
    "D": "D, 50000.0, 5.0E-4",
    "E": "E, NULL, NaN",
    "a": "a, 0.0, NULL",
}

Q2_EXPECTED = {
    "": ", [(1991, NULL, 1.0)]",
    "A": "A, [(1991, -5.0, 10.0), (1993, NULL, 40.0)]",
    "B": "B, [(1991, NULL, 100.0)]",
    "D": "D, [(1991, 50000.0, 5.0E-4)]",
    "E": "E, [(1991, NULL, NaN)]",
    "a": "a, [(1991, 0.0, NULL)]",
}


def _first_fixture(spark):
    return landed(spark, [line for line, _ in EDGE_LINES[:23]])


def test_station_means_report_lines(spark):
    readings = L.temperature_readings(_first_fixture(spark))
    got = {r.station_id: r.line for r in R.format_means(A.station_means(readings)).collect()}
    assert got == Q1_EXPECTED


def test_time_series_report_lines(spark):
    readings = L.temperature_readings(_first_fixture(spark))
    yearly = A.station_year_means(readings)
    got = {r.station_id: r.line for r in R.format_yearly_series(yearly).collect()}
    assert got == Q2_EXPECTED


def test_time_series_structure(spark):
    readings = L.temperature_readings(_first_fixture(spark))
    series = {r.station_id: r.series for r in A.station_time_series(readings).collect()}
    assert [e.year for e in series["A"]] == [1991, 1993]
    assert series["A"][1].mean_tmin is None and series["A"][1].mean_tmax == 40.0


def test_series_table_renders_like_flat_rows(spark, sf0001):
    from compare import diff_rows

    from stationstats.sources import tables as T

    readings = L.temperature_readings(T.landed_lines(spark, sf0001))
    from_series = R.format_time_series(A.station_time_series(readings))
    from_rows = R.format_yearly_series(A.station_year_means(readings))
    assert diff_rows(from_series.collect(), from_rows.collect()) == []
    fixture = L.temperature_readings(_first_fixture(spark))
    got = {r.station_id: r.line for r in R.format_time_series(A.station_time_series(fixture)).collect()}
    assert got == Q2_EXPECTED


def test_small_input_is_deduplicated_by_as_many_tasks_as_large_input(spark):
    # Two files across several stretches, each line landed three times.
    n = 2 * L.STRETCH + 5
    landed = spark.range(n * 6).selectExpr("concat('f', id % 2) source_file", f"id div 2 % {n} + 1 line_no")
    distinct = L.distinct_lines(landed)
    assert distinct.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert distinct.columns == ["source_file", "line_no"]
    assert distinct.count() == distinct.distinct().count() == 2 * n


def test_large_input_is_deduplicated_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(L, "ROWS_PER_TASK", 100)
    # Lines of two files, each landed twice.
    line = "concat('S', id % 7, ',18000101,TMAX,', id % 50, ',,,E,') line"
    landed = spark.range(6000).selectExpr("concat('f', id % 2) source_file", "id % 3000 line_no", line)
    readings = L.temperature_readings(landed)
    assert readings.rdd.getNumPartitions() == 60
    assert readings.count() == readings.select(*L.LINE_KEY).distinct().count() == 3000
