"""Repair conversations with the cheapest edits that make their roles alternate.

A conversation should have a system turn at most, then pairs of a user and an
assistant turn. Turns are taken in order and kept, given another role or
deleted, and empty turns may be inserted; blank turns and turns seen before
are always deleted. Of equally cheap repairs, the one whose edits spell the
least string wins.

The search keeps the best way, the survivor, to each state of the pattern.
Survivors are paths in a tree of edits that point back and count their
references. Once all survivors share an edit, everything before it is settled
and leaves the tree, so that only what is still open is held. Ties are decided
by all edits since the two ways parted.

A long conversation is cut into pieces by turn number, so that no task gets
all of it. A piece is searched from each state that it may begin in, and the
pieces' ways are then chained per conversation by the same rule.

Defined results for odd rows: turns without a number come first; turns of one
number are taken by role and text; a null role or text counts as empty. Rows
that are equal in all of these are counted before they are moved. Rows without
a conversation id form one conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationstats.llm.staging import stage

#: Turn numbers in a piece of a conversation.
PIECE_TURNS = 1000
#: Edits that survivors may hold before they are first looked through for shared ones.
FIRST_LOOK = 32

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: States of the pattern, and where the first letter of a role leads from each.
START, SYSTEM, USER, PAIR = range(4)
MOVES = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": PAIR}, PAIR: {"u": USER}}
#: The only role that an inserted or changed turn can have in each state.
ROLES = {START: "user", SYSTEM: "user", USER: "assistant", PAIR: "user"}
COMPLETE = (START, PAIR)

#: Second letters of a turn's mark; the first one is that of its role.
SOUND, CUT_OFF, BLANK, REPEATED = ".~ ="

WAYS = "array<struct<entry:int,exit:int,cost:bigint,edits:string>>"
Way = tuple[int, str]


class Edit:
    """An edit that points back to the one before it; ``uses`` counts those that point here."""

    __slots__ = ("before", "depth", "letter", "uses")

    def __init__(self, before: Edit | None, letter: str) -> None:
        self.before, self.letter, self.uses = before, letter, 0
        self.depth = before.depth + 1 if before else 0
        if before:
            before.uses += 1


def release(edit: Edit | None) -> None:
    """Drop an edit that no survivor uses, and those that only led to it."""
    while edit is not None and edit.uses == 0:
        before, edit.before = edit.before, None
        if before is not None:
            before.uses -= 1
        edit = before


def spelled_less(a: Edit, b: Edit) -> bool:
    """Whether the edits up to ``a`` spell less than those up to ``b``, since the two parted."""
    x, y = [], []
    while a is not b:
        deeper_a, deeper_b = a.depth >= b.depth, b.depth >= a.depth
        if deeper_a:
            x.append(a.letter)
            a = a.before
        if deeper_b:
            y.append(b.letter)
            b = b.before
    return x[::-1] < y[::-1]


class Survivors:
    """The best way to each state, with the edits that are not settled yet."""

    def __init__(self, entry: int) -> None:
        self.root = Edit(None, "")
        self.ways: dict[int, tuple[int, Edit]] = {}
        self.settled: list[str] = []
        self.look_at = FIRST_LOOK
        self._offer(self.ways, entry, 0, self.root)
        self._insert(self.ways)

    def _offer(self, ways: dict[int, tuple[int, Edit]], state: int, cost: int, edit: Edit) -> bool:
        """Let ``edit`` lead to ``state`` if that is cheaper, or as cheap and spelled less."""
        held = ways.get(state)
        if held and (cost > held[0] or cost == held[0] and not spelled_less(edit, held[1])):
            release(edit)
            return False
        edit.uses += 1
        ways[state] = cost, edit
        if held:
            held[1].uses -= 1
            release(held[1])
        return True

    def _insert(self, ways: dict[int, tuple[int, Edit]]) -> None:
        """Add the ways that insert turns here."""
        open_states = list(ways)
        while open_states:
            state = open_states.pop()
            cost, edit = ways[state]
            after = MOVES[state][ROLES[state][0]]
            if self._offer(ways, after, cost + INSERT_COST, Edit(edit, INSERT)):
                open_states.append(after)

    def read(self, role: str, fault: str) -> None:
        """Take the next turn, of the role that begins with ``role``."""
        ways: dict[int, tuple[int, Edit]] = {}
        for state, (cost, edit) in self.ways.items():
            self._offer(ways, state, cost + DELETE_COST, Edit(edit, DELETE))
            if fault in (BLANK, REPEATED):
                continue
            cost += TRUNCATED_COST * (fault == CUT_OFF)
            if role in MOVES[state]:
                self._offer(ways, MOVES[state][role], cost, Edit(edit, KEEP))
            self._offer(ways, MOVES[state][ROLES[state][0]], cost + REROLE_COST, Edit(edit, REROLE))
        self._insert(ways)
        self._drop_outdone(ways)
        for _, edit in self.ways.values():
            edit.uses -= 1
            release(edit)
        self.ways = ways
        if next(iter(ways.values()))[1].depth - self.root.depth >= self.look_at:
            self._settle()

    def _drop_outdone(self, ways: dict[int, tuple[int, Edit]]) -> None:
        """Drop ways that kept no pair yet and have cost too much to win any more.

        Whatever turns follow, a way that ends with a pair can go on like one
        without any, but for a system turn that it has to delete.
        """
        for state, lead in ((START, DELETE_COST), (SYSTEM, 0)):
            if PAIR in ways and state in ways and ways[state][0] > ways[PAIR][0] + lead:
                _, edit = ways.pop(state)
                edit.uses -= 1
                release(edit)

    def _settle(self) -> None:
        """Emit the edits that all survivors share, and forget them."""
        path = [next(iter(self.ways.values()))[1]]
        while path[-1] is not self.root:
            path.append(path[-1].before)
        held = {id(edit) for _, edit in self.ways.values()}
        while len(path) > 1 and path[-1].uses == 1 and id(path[-1]) not in held:
            path.pop()
            self.root = path[-1]
            self.settled.append(self.root.letter)
            self.root.before = None
        # Look again once the open part has doubled, so that looks stay cheap.
        self.look_at = max(FIRST_LOOK, 2 * len(path))

    def all_ways(self) -> dict[int, Way]:
        """Cost and edits of the best way to each state."""
        found = {}
        for state, (cost, edit) in self.ways.items():
            letters = []
            while edit is not self.root:
                letters.append(edit.letter)
                edit = edit.before
            found[state] = cost, "".join(self.settled) + "".join(reversed(letters))
        return found


def search(marks: str, entries: tuple[int, ...]) -> list[dict]:
    """The best ways through the marked turns, from each of ``entries`` to each state."""
    found = []
    for entry in entries:
        survivors = Survivors(entry)
        for role, fault in zip(marks[::2], marks[1::2], strict=True):
            survivors.read(role, fault)
        found += [{"entry": entry, "exit": s, "cost": c, "edits": e} for s, (c, e) in survivors.all_ways().items()]
    return found


def chain(pieces: list[list[dict]]) -> tuple[int, list[dict]]:
    """The cheapest way through all pieces of a conversation: its cost, and its part in each piece."""
    best: dict[int, tuple[int, list[str], list[int]]] = {START: (0, [], [])}
    for ways in pieces:
        after: dict[int, tuple[int, list[str], list[int]]] = {}
        for way in ways:
            if way["entry"] in best:
                cost, edits, entries = best[way["entry"]]
                new = cost + way["cost"], [*edits, way["edits"]], [*entries, way["entry"]]
                held = after.get(way["exit"])
                if held is None or (new[0], "".join(new[1])) < (held[0], "".join(held[1])):
                    after[way["exit"]] = new
        best = after
    cost, edits, entries = min((best[s] for s in COMPLETE if s in best), key=lambda x: (x[0], "".join(x[1])))
    return cost, [{"entry": s, "edits": e} for s, e in zip(entries, edits, strict=True)]


def apply_edits(entry: int, edits: str, turns: list[dict]) -> list[dict]:
    """The repaired turns of a piece that begins in the state ``entry``."""
    state, repaired, rows = entry, [], iter(turns)
    for letter in edits:
        turn = None if letter == INSERT else next(rows)
        if letter == DELETE:
            continue
        role = turn["role"] if letter == KEEP else ROLES[state]
        state = MOVES[state][role[0]]
        repaired.append({"role": role, "text": turn["text"] if turn else ""})
    return repaired


def mark_turns(turns: DataFrame, piece_turns: int) -> DataFrame:
    """``conv_id, piece, marks, turns`` and counts for each piece of each conversation."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")).rowsBetween(Window.unboundedPreceding, -1)
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(last == "", BLANK)
        .when(F.count(F.lit(1)).over(seen) > 0, REPEATED)
        .when(last.isin(".", "!", "?"), SOUND)
        .otherwise(CUT_OFF)
    )
    first = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    again = F.when(fault == BLANK, BLANK).otherwise(REPEATED)
    marks = F.concat(first, fault, F.repeat(F.concat(first, again), F.col("copies") - 1))
    rows = rows.withColumn("marks", marks).withColumn("piece", F.coalesce(F.floor(F.col("turn") / piece_turns), F.lit(-(2**62))))
    # Only turns that can stay are needed whole.
    row = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "role", "text", "marks", "copies")
    pieces = rows.groupBy("conv_id", "piece").agg(
        F.sort_array(F.collect_list(row)).alias("rows"),
        F.min("turn").alias("first_turn"),
        F.max("turn").alias("last_turn"),
        F.count_distinct("turn").alias("n_turns"),
    )
    return pieces.select(
        "conv_id", "piece", "first_turn", "last_turn", "n_turns",
        F.array_join("rows.marks", "").alias("marks"),
        F.flatten(F.transform("rows", lambda r: F.array_repeat(F.struct(r["role"].alias("role"), r["text"].alias("text")), r["copies"]))).alias("turns"),
    )


def best_ways(marks: Column, is_first: Column) -> Column:
    """:func:`search` over columns; a conversation's first piece begins at the start of the pattern."""

    @F.pandas_udf(WAYS)
    def find(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for marks, first in batches:
            yield pd.Series([search(m, (START,) if f else (START, SYSTEM, USER, PAIR)) for m, f in zip(marks, first, strict=True)])

    return find(marks, is_first)


def chained(ways: Column) -> Column:
    """:func:`chain` over a column."""
    part = pa.struct([("entry", pa.int32()), ("edits", pa.string())])
    result = pa.struct([("cost", pa.int64()), ("parts", pa.list_(part))])

    @F.arrow_udf("cost bigint, parts array<struct<entry:int,edits:string>>")
    def join(conversations: pa.Array) -> pa.Array:
        found = [chain(pieces) for pieces in conversations.to_pylist()]
        return pa.array([{"cost": cost, "parts": parts} for cost, parts in found], result)

    return join(ways)


def repaired(entry: Column, edits: Column, turns: Column) -> Column:
    """:func:`apply_edits` over columns."""

    @F.pandas_udf("array<struct<role:string,text:string>>")
    def apply(entries: pd.Series, edits: pd.Series, turns: pd.Series) -> pd.Series:
        return pd.Series([apply_edits(e, x, list(t)) for e, x, t in zip(entries, edits, turns, strict=True)])

    return apply(entry, edits, turns)


def repair_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> tuple[DataFrame, DataFrame]:
    """Repair the rows ``conv_id, turn, role, text``.

    Returns two tables. The first has a row for each conversation: ``gaps``,
    the turn numbers missing between its first and last; how many turns are
    ``blank``, else ``duplicate``, else ``truncated``; ``illegal``, how many
    neighbours have roles that may not follow each other; and the repair's
    ``cost`` and ``edits``. The second has the repaired ``turns`` of each
    ``conv_id, piece``.
    """
    pieces = stage(mark_turns(turns, piece_turns), "conversation-pieces")
    numbered = F.row_number().over(Window.partitionBy("conv_id").orderBy("piece"))
    searched = stage(
        pieces.drop("turns").withColumn("number", numbered).withColumn("ways", best_ways(F.col("marks"), F.col("number") == 1)),
        "conversation-ways",
    )
    count = lambda fault: F.regexp_count("marks", F.lit(f".[{fault}]")).cast("bigint")
    roles = F.regexp_replace("marks", "(?s)(.).", "$1")
    parts = F.sort_array(F.collect_list(F.struct("number", "piece", "roles", "ways")))
    found = (
        searched.withColumn("roles", roles)
        .groupBy("conv_id")
        .agg(
            (F.max("last_turn") - F.min("first_turn") + 1 - F.sum("n_turns")).alias("gaps"),
            *[F.sum(count(fault)).alias(name) for name, fault in (("blank", BLANK), ("duplicate", REPEATED), ("truncated", CUT_OFF))],
            F.sum(illegal(F.col("roles"))).alias("inside"),
            parts.alias("parts"),
        )
        .withColumn("repair", chained(F.col("parts.ways")))
    )
    found = stage(found.drop("ways"), "conversation-repairs")
    ends = F.transform("parts", lambda p: F.concat(F.substring(p["roles"], 1, 1), F.right(p["roles"], F.lit(1))))
    between = illegal(F.substring(F.array_join(ends, ""), 2, 1 << 30), every=2)
    report = found.select(
        "conv_id",
        F.coalesce("gaps", F.lit(0)).alias("gaps"),
        "blank", "duplicate", "truncated",
        (F.col("inside") + between).alias("illegal"),
        "repair.cost",
        F.array_join("repair.parts.edits", "").alias("edits"),
    )
    decided = found.select("conv_id", F.inline(F.zip_with("parts", "repair.parts", lambda p, r: F.struct(p["piece"].alias("piece"), r.alias("part")))))
    joined = pieces.alias("p").join(decided.alias("d"), F.expr("p.conv_id <=> d.conv_id and p.piece = d.piece"))
    return report, joined.select("p.conv_id", "p.piece", repaired(F.col("part.entry"), F.col("part.edits"), F.col("turns")).alias("turns"))


def illegal(roles: Column, every: int = 1) -> Column:
    """How many neighbours among the first letters of roles may not follow each other."""
    last = F.length(roles) - 1
    pairs = F.when(last > 0, F.transform(F.sequence(F.lit(1), last, F.lit(every)), lambda i: F.substring(roles, i, F.lit(2)))).otherwise(F.array())
    return F.size(F.filter(pairs, lambda pair: ~pair.isin("su", "ua", "au"))).cast("bigint")
