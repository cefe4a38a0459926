"""Benchmark passages in documents against a comparison of all windows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from stationstats.llm import contamination as C

DOCS, ITEMS = "doc_id bigint, text string", "item_id bigint, text string"


def all_passages(docs, items, window=10):
    windows: dict[tuple, set[str]] = {}
    for item_id, text in items:
        words = C.words_of(text)
        n = min(window, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).update(() if item_id is None else {str(item_id)})
    for doc_id, text in docs:
        words, hit, found = C.words_of(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(words[i : i + n])]
        yield doc_id, len(words), len(hit), sorted(found)


def test_shared_windows_of_few_words_are_all_found(spark):
    rng = random.Random(11)
    some = lambda kinds, n: " ".join(rng.choice(kinds) for _ in range(n))
    items = [(i, some("abc", rng.choice([0, 1, 3, 7, 9, 10, 11, 30]))) for i in range(12)]
    items = [(i, text) for i, text in items if len(text.split()) != 1] + [(40, "Über-Maß 7"), (40, "Über-Maß 7"), (41, None), (None, some("xyz", 12))]
    docs = [(i, some("abcd", rng.randrange(0, 200))) for i in range(40)]
    docs += [(50, "ein ÜBER maß über MASS"), (51, "x, Über; maß (7)!"), (52, None), (53, " .;"), (54, f"w {items[-1][1]} w")]
    docs += [(3, docs[3][1]), (55, " ".join(["a b c d"] * 20000))]
    got = C.find_passages(spark.createDataFrame(docs, DOCS).withColumn("row", F.lit(1)), spark.createDataFrame(items, ITEMS))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()) == sorted(all_passages(docs, items))


def test_every_window_holds_a_kept_string():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 5, 3000).astype(np.uint64)
    for span in range(1, 14):
        places, prints = C.winnow(hashes, span)
        k = C.string_words(span)
        for i in range(len(hashes) - span + 1):
            inside = (places >= i) & (places + k <= i + span)
            own, found = C.winnow(hashes[i : i + span], span)
            assert (own[0] + i, found[0]) in set(zip(places[inside].tolist(), prints[inside].tolist(), strict=True))


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], DOCS), spark.createDataFrame([(1, "a b")], ITEMS)
    assert C.find_passages(docs.limit(0), items).count() == 0
    row = C.find_passages(docs, items.limit(0)).first()
    assert (row.n_words, row.n_hit, row.spans, row["items"]) == (2, 0, [], [])
