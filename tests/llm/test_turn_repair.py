"""Conversation repair against a search that compares whole edit strings. All turns are made up for these tests."""

from __future__ import annotations

import random

import pytest

from stationstats.llm import turn_repair as T

ROWS = "conv_id bigint, turn int, role string, text string"


def best_repair(marks: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest edits by keeping a whole edit string for each state."""

    def close(ways):
        open_states = list(ways)
        while open_states:
            state = open_states.pop()
            cost, edits = ways[state]
            after = T.MOVES[state][T.ROLES[state][0]]
            if (cost + 2, edits + "I") < ways.get(after, (1 << 60, "")):
                ways[after] = cost + 2, edits + "I"
                open_states.append(after)
        return ways

    ways = close({T.START: (0, "")})
    for role, fault in marks:
        offers = []
        for state, (cost, edits) in ways.items():
            offers.append((state, cost + 3, edits + "D"))
            if fault not in (T.BLANK, T.REPEATED):
                cost += fault == T.CUT_OFF
                offers.append((T.MOVES[state][T.ROLES[state][0]], cost + 2, edits + "R"))
                if role in T.MOVES[state]:
                    offers.append((T.MOVES[state][role], cost, edits + "K"))
        ways = {}
        for state, cost, edits in offers:
            ways[state] = min(ways.get(state, (1 << 60, "")), (cost, edits))
        close(ways)
    return min(ways[state] for state in T.COMPLETE if state in ways)


def test_any_marks_in_any_pieces():
    rng = random.Random(5)
    for _ in range(400):
        faults = rng.choice([T.SOUND, T.SOUND + T.CUT_OFF, T.SOUND + T.CUT_OFF + T.BLANK + T.REPEATED])
        marks = [(rng.choice("sua-"), rng.choice(faults)) for _ in range(rng.randrange(0, 150))]
        text = "".join(role + fault for role, fault in marks)
        cut = 2 * rng.randrange(0, len(marks) + 1)
        pieces = [T.search(text[:cut], (T.START,)), T.search(text[cut:], tuple(range(4)))]
        cost, parts = T.chain(pieces)
        assert (cost, "".join(p["edits"] for p in parts)) == best_repair(marks)


def test_settled_edits_leave_the_tree():
    survivors = T.Survivors(T.START)
    for i in range(5000):
        survivors.read("ua"[i % 2], T.SOUND)
    held = {id(edit) for _, edit in survivors.ways.values()}
    for _, edit in list(survivors.ways.values()):
        while edit is not survivors.root:
            edit = edit.before
            held.add(id(edit))
    assert len(held) < 300
    assert survivors.all_ways()[T.PAIR] == (0, "K" * 5000)


@pytest.mark.parametrize("piece_turns", [1, 3, 1000])
def test_repairs_do_not_depend_on_pieces(spark, piece_turns):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello"), (1, 5, "assistant", " \n"),
        (2, 7, "assistant", "Yes."), (2, 9, "user", "Why?"), (2, 8, "tool", "None."), (2, None, "user", "Is it?"),
        (3, None, None, None), (3, None, "user", ""),
        (4, 4, "user", "Same."), (4, 6, "assistant", "Other."), (4, 12, "user", "Same."),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "You."),
    ]
    report, turns = T.repair_conversations(spark.createDataFrame(rows, ROWS), piece_turns)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert found == {
        1: (2, 1, 1, 1, 2, 7, "KKDKD"),
        2: (0, 0, 0, 0, 2, 4, "KKRR"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (6, 0, 1, 0, 0, 3, "KKD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    texts: dict = {}
    for r in turns.orderBy("conv_id", "piece").collect():
        texts.setdefault(r.conv_id, []).extend((t.role, t.text) for t in r.turns)
    assert texts[1] == [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello")]
    assert texts[3] == [] and texts[4] == [("user", "Same."), ("assistant", "Other.")]
    assert [role for role, _ in texts[2]] == ["user", "assistant"] * (len(texts[2]) // 2)


def test_no_rows(spark):
    report, turns = T.repair_conversations(spark.createDataFrame([], ROWS))
    assert report.count() == 0 and turns.count() == 0
