"""Row-set comparison of Spark results against DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("obs_lines", "prior_summaries", "batch_log")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    """Plain comparable values: rows and structs to tuples, UTC-naive timestamps."""
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(value):
    if value is None:
        return (0, "")
    if isinstance(value, tuple):
        return (1, tuple(_sort_key(v) for v in value))
    if isinstance(value, float):
        if math.isnan(value):
            return (2, "nan")
        return (3, float(f"{value:.6g}"))
    if isinstance(value, (int, bool)):
        return (3, float(value))
    return (4, str(value))


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(spark_rows, ref_rows, limit: int = 5) -> list[str]:
    """Differences between two row multisets; empty when they match."""
    left = sorted((normalize(r) for r in spark_rows), key=_sort_key)
    right = sorted((normalize(r) for r in ref_rows), key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} vs reference {len(right)}")
        lset, rset = set(map(repr, left)), set(map(repr, right))
        problems += [f"only spark: {r}" for r in sorted(lset - rset)[:limit]]
        problems += [f"only reference: {r}" for r in sorted(rset - lset)[:limit]]
        return problems
    for a, b in zip(left, right):
        if not close(a, b):
            problems.append(f"spark {a} != reference {b}")
            if len(problems) >= limit:
                break
    return problems
