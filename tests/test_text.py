"""Java-style shortest text of doubles against a model built on Python's repr."""

from __future__ import annotations

import decimal
import math
import random

from pyspark.sql import functions as F

from stationstats.functions.text import java_double_text, text_or_null


def java_text_model(x: float) -> str:
    if x != x:
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign, digits, exp = decimal.Decimal(repr(x)).as_tuple()
    digits = list(digits)
    while len(digits) > 1 and digits[-1] == 0:
        digits.pop()
        exp += 1
    e = len(digits) - 1 + exp
    ds = "".join(map(str, digits))
    s = "-" if sign else ""
    if -3 <= e < 7:
        if e >= 0:
            return s + ds[: e + 1].ljust(e + 1, "0") + "." + (ds[e + 1:] or "0")
        return s + "0." + "0" * (-e - 1) + ds
    return s + ds[0] + "." + (ds[1:] or "0") + "E" + str(e)


SPECIAL = [
    5e-4, 1e7, 0.001, 9.999e-4, 9999999.0, 1e23, 2.82879384806159e17, 6.639582015738558e18,
    -0.0, 0.0, float("nan"), float("inf"), float("-inf"), 4.9e-324, 1.7976931348623157e308,
    100.0, -1.5e-7, 1 / 3, 123456789.0, 50000.0,
]


def test_matches_model(spark):
    rng = random.Random(7)
    values = SPECIAL + [rng.uniform(-1000, 1000) for _ in range(2000)]
    values += [rng.randint(-5000, 5000) / rng.randint(1, 400) for _ in range(2000)]
    values += [10.0 ** rng.randint(-300, 300) * rng.random() for _ in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = df.select("v", java_double_text(F.col("v")).alias("t")).collect()
    bad = [(r.v, r.t) for r in rows if r.t != java_text_model(r.v)]
    assert bad == []


def test_null_prints_null(spark):
    df = spark.createDataFrame([(None,), (2.5,)], "v double")
    assert [r.t for r in df.select(text_or_null(F.col("v")).alias("t")).collect()] == ["NULL", "2.5"]
