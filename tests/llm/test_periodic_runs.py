"""Runs of repeated words against a scan of all periods."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationstats.llm import periodic_runs as P


def all_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if i + period - start >= max(least, 2 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=60), min_size=1, max_size=5), st.integers(2, 12))
def test_all_runs_of_all_texts(texts, least):
    words = np.array([w for text in texts for w in text], np.int64)
    sizes = [len(text) for text in texts]
    start, length, period = P.find_runs(words, np.repeat(np.arange(len(texts)), sizes), least)
    first = np.cumsum([0, *sizes])
    want = [(first[i] + s, n, p) for i, text in enumerate(texts) for s, n, p in all_runs(text, least)]
    assert list(zip(start.tolist(), length.tolist(), period.tolist(), strict=True)) == want


def test_long_loops_and_looks_in_small_parts(monkeypatch):
    monkeypatch.setattr(P, "LOOKS_AT_ONCE", 7)
    rng = random.Random(3)
    words = [rng.randrange(50) for _ in range(300)]
    words = words[:100] + words[100:123] * 12 + [7] * 400 + words[200:]
    found = P.find_runs(np.array(words), np.zeros(len(words), np.int64), 12)
    assert list(zip(*(x.tolist() for x in found), strict=True)) == all_runs(words, 12)


def test_texts_are_collapsed(spark):
    menu = "home news sport " * 5
    rows = [(1, f"a\tb  {menu}end"), (1, f"a\tb  {menu}end"), (2, None), (3, " \n"), (4, "x " * 50000), (5, "one two")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("runs", F.lit("kept"))
    found = docs.select("doc_id", "runs", P.repeated_runs(F.col("text")).alias("found")).orderBy("doc_id").collect()
    assert [(r.doc_id, [tuple(x) for x in r.found.runs], r.found.collapsed) for r in found] == [
        (1, [(2, 15, 3)], "a b home news sport end"), (1, [(2, 15, 3)], "a b home news sport end"),
        (2, [], ""), (3, [], ""), (4, [(0, 50000, 1)], "x"), (5, [], "one two"),
    ]
    assert {r.runs for r in found} == {"kept"}
    assert docs.limit(0).select(P.repeated_runs(F.col("text"))).count() == 0
