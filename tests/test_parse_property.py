"""Random delivered lines: Spark's classification equals the DuckDB restatement.

Lines are generated from tricky pieces (made up for the test): odd station
ids, short and non-ASCII dates, padded and misspelled numbers, element codes
in any case, extra and missing fields.
"""

from __future__ import annotations

import datetime as dt
import os

from compare import diff_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stationstats.operators import lines as L
from stationstats.reference_sql import LINE_CLASSES_SQL
from stationstats.sources.workspace import fresh_dir

STATIONS = st.sampled_from(["USC001", "usc001", " USC001", "", "ΑΒ0001", "X,Y", "St\t1"])
DATES = st.sampled_from([
    "19910101", "1991xxxx", "+991", "-991", "199", "", " 1991", "١٩٩١0101", "2024", "19910", "abcd",
])
ELEMENTS = st.sampled_from(["TMAX", "tmin", "Tmax", " TMAX", "TMAX ", "PRCP", "", "TMıN", "SNWD"])
VALUES = st.one_of(
    st.sampled_from([
        "12", "-9999", "-9999.0", "-9999e0", " 12 ", "12e0", "1.5", ".5", "5.", "1e", "e5", "12d",
        "12f", "0x1p3", "0x1.8P1", "NaN", "nan", "-NaN", "Infinity", "-Infinity", "inf", '"12"',
        "", " ", "1_0", "+7", "--1", "12\r", "\t3", "1e400", "-0",
    ]),
    st.integers(-20000, 20000).map(str),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
)
TAILS = st.sampled_from(["", ",,,S,", ",A,B,C,0700", ",", ",,,", ",x" + "y" * 300])


@st.composite
def lines(draw):
    if draw(st.integers(0, 9)) == 0:
        return draw(st.sampled_from(["", "a,b", "a,b,c", "a,b,c,", "a;b;c;d", "ID,DATE,ELEMENT,VALUE"]))
    return ",".join([draw(STATIONS), draw(DATES), draw(ELEMENTS), draw(VALUES)]) + draw(TAILS)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines(), min_size=50, max_size=200))
def test_random_lines_match_reference(spark, sample):
    at = dt.datetime(2026, 1, 1)
    rows = [("r.csv", i + 1, text, at) for i, text in enumerate(sample)]
    folder = fresh_dir(spark, "random-lines")
    df = spark.createDataFrame(rows, "source_file string, line_no bigint, line string, received_at timestamp")
    df.write.parquet(os.path.join(folder, "obs_lines.parquet"))
    for name in ("prior_summaries", "batch_log"):
        os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
    got = L.line_classes(spark.read.parquet(os.path.join(folder, "obs_lines.parquet"))).collect()
    _, ref = duckdb_rows_lines(folder)
    assert diff_rows(got, ref) == []


def duckdb_rows_lines(folder: str):
    import duckdb

    con = duckdb.connect()
    path = os.path.join(folder, "obs_lines.parquet")
    con.execute(f"CREATE VIEW obs_lines AS SELECT * FROM read_parquet('{path}/*.parquet')")
    cur = con.execute(LINE_CLASSES_SQL)
    return [d[0] for d in cur.description], cur.fetchall()
