"""Each query with reference SQL matches it, at sf0.01 and on the odd-rows copy."""

from __future__ import annotations

import inspect

import pytest
from compare import diff_rows, duckdb_rows

from stationstats import queries as Q
from stationstats import reference_sql as RS
from stationstats.plans import jobs as J

PAIRS = sorted(
    (name, getattr(RS, name.upper() + "_SQL"))
    for module in (Q, J)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and hasattr(RS, name.upper() + "_SQL") and (module is Q or not hasattr(Q, name))
)


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sf001(spark, sf001, name, sql):
    df = getattr(Q, name, None) or getattr(J, name)
    df = df(spark, sf001)
    cols, ref = duckdb_rows(sf001, sql)
    assert df.columns == cols
    assert diff_rows(df.collect(), ref) == []


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_odd(spark, odd, name, sql):
    df = getattr(Q, name, None) or getattr(J, name)
    df = df(spark, odd)
    _, ref = duckdb_rows(odd, sql)
    assert diff_rows(df.collect(), ref) == []
