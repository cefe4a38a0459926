"""The suffix tree of running words against plain counting. All texts are made up for these tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from stationstats.llm import suffix_tree as S

DOCS = "doc_id bigint, text string, counted boolean"


def plain_scores(rows, max_context, min_count):
    """Scores by a tree that retains every frequent state."""
    texts = [(["<edge>"], (text or "").lower().split() + ["<edge>"], counted) for _, text, counted in rows]
    uses, follows = Counter(), defaultdict(Counter)
    for edge, words, counted in texts:
        if counted:
            uses.update(words)
            line = edge + words
            for i in range(1, len(line)):
                for n in range(1, max_context + 1):
                    if i - n >= 0:
                        follows[tuple(line[i - n : i])][line[i]] += 1
    tokens, kinds = sum(uses.values()), len(uses)
    for edge, words, _ in texts:
        line, score = edge + words, 0.0
        for i in range(1, len(line)):
            p = (uses[line[i]] + 0.1) / (tokens + 0.1 * (kinds + 1))
            for n in range(1, max_context + 1):
                after = follows.get(tuple(line[i - n : i])) if i - n >= 0 else None
                # A text may begin with a context of one word, its edge, that many texts share.
                if not after or sum(after.values()) < min_count:
                    break
                kept = {w: c - S.DISCOUNT for w, c in after.items() if c > 1}
                total = sum(after.values())
                p = kept.get(line[i], 0) / total + (1 - sum(kept.values()) / total) * p
            score += math.log10(p)
        yield score


@pytest.mark.parametrize("block_chars, bucket_chars, shared_count", [(10**9, 10**9, 10**9), (700, 900, 60), (700, 900, 0)])
def test_scores_equal_plain_counting(spark, block_chars, bucket_chars, shared_count):
    rng = random.Random(2)
    speech = [[rng.choice("abcdefghij") * rng.randrange(1, 4) for _ in range(12)] for _ in range(3)]
    rows = [(i, " ".join(rng.choice(speech[i % 3]) for _ in range(rng.randrange(0, 90))), i % 7 != 0) for i in range(120)]
    rows += [(200, None, True), (201, " \n", True), (202, "Never seen BEFORE", False), (5, rows[5][1], True), (203, "x " * 3000, False)]
    found = S.score_texts(
        spark.createDataFrame(rows, DOCS), min_count=5, min_gain=-1e9,
        block_chars=block_chars, bucket_chars=bucket_chars, shared_count=shared_count,
    )
    got = sorted((r.doc_id, r.n_tokens, r.score) for r in found.collect())
    want = sorted((row[0], len((row[1] or "").split()) + 1, score) for row, score in zip(rows, plain_scores(rows, 3, 5), strict=True))
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert [g[2] for g in got] == pytest.approx([w[2] for w in want])


def test_states_need_to_diverge_and_stay_as_the_corpus_grows(spark):
    # State 1 predicts like its suffix, 2 far better, 3 is rare; all occur again in a corpus twice as large.
    like_suffix = 40 * (math.log(40) - math.log(0.4))
    sums = [(1, 100, 39.25, 40, like_suffix), (2, 100, 39.25, 40, 40 * (math.log(40) - math.log(0.01))), (3, 4, 3.25, 4, 90.0)]
    states = lambda rows: {r.state for r in S.retained_states(spark.createDataFrame(rows, "state long, total long, kept double, known long, fit double"), 20, 12.0).collect()}
    assert states(sums) == {2}
    assert states(sums + sums) >= states(sums)


def test_contexts_predict_new_texts(spark):
    rng = random.Random(8)
    speech = [[f"{letter}{i}" for i in range(30)] for letter in "pqr"]
    rows = [(i, " ".join(rng.choice(speech[i % 3]) for _ in range(60)), i < 250) for i in range(300)]
    new = [r for r in S.score_texts(spark.createDataFrame(rows, DOCS)).collect() if r.doc_id >= 250]
    # Each of three vocabularies is a third of the corpus. One word of context tells which, worth log10(3) a
    # word at best; the model has to learn most of that from some 170 occurrences of each word.
    gains = [(r.score - r.base_score) / r.n_tokens for r in new]
    assert min(gains) > 0.2 and 0.3 < sum(gains) / len(gains) <= math.log10(3)


def test_stored_texts_and_values_are_not_moved_again(spark, capsys):
    S.score_texts(spark.createDataFrame([(i, "to and fro " * 20, i > 3) for i in range(40)], DOCS)).explain()
    plan = capsys.readouterr().out
    assert "FlatMapCoGroupsInArrow" in plan and "Exchange" not in plan


def test_next_words_are_packed_as_differences_within_a_state():
    states, nexts = np.array([3, 3, 3, 7, 9, 9]), np.array([0, 5, 1 << 35, 2, 0, 6])
    assert S.unpack_nexts(states, S.pack_nexts(states, nexts)).tolist() == nexts.tolist()
    many = np.arange(1 << 20, (1 << 20) + 50_000)
    assert len(S.pack_nexts(np.ones(len(many), np.int64), many)) < len(S.pack_ids(many)) / 10
