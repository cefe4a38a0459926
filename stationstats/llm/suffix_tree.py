"""Score texts by a probabilistic suffix tree over their running words.

A state of the tree is the string of one to ``MAX_CONTEXT`` words just before
the next one, or the beginning of a text. States grow word by word: only a
string that the training texts hold ``MIN_COUNT`` times can be a state or be
part of a longer one. A state is retained if the words that follow it diverge
enough from what its own suffix, the context without its first word, predicts.
Its counts are smoothed by a discount, whose share goes to the suffix's
distribution, and so on down to the frequencies of single words. Each word of a
text is scored by the longest retained state before it.

Both thresholds are fixed, so a larger corpus keeps every state that a smaller
one had counted often enough, and adds more.

Documents are blocks of numbered words; see :mod:`stationstats.llm.word_blocks`.
For each length of context, every block lists its distinct pairs of state and
next word once. The lists meet by the hash of the pair, so that a state that is
everywhere is counted by many tasks; sums per state make up the table of
states, which is joined to the blocks that hold them. No part of the tree
passes through the driver.

Lists and values are most of what the job moves, so they hold no more than the
next step needs. Frequent words have small ids, and ids travel as differences. A
next word that follows a context less than twice can't follow a longer one more
often, so longer contexts only count such words, all together. Values go to
their blocks once and are stored there for all later steps.

Defined results for odd rows: a null or blank text has the end token alone;
repeated rows count and are scored as often as they occur.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.llm.staging import read_staged, remove_staged, stage, write_staged
from stationstats.llm.word_blocks import (
    BUCKET_CHARS,
    beside_dictionary,
    block_rows,
    bucket_lists,
    count_buckets,
    pack_numbers,
    sum_counts,
    unpack_numbers,
)
from stationstats.sources.workspace import fresh_dir

#: Characters of text in a block, at most, unless one document is longer. Reading one takes some 25 bytes for each.
BLOCK_CHARS = 8_000_000
#: Words in a context, at most. On invented prose in four languages, few longer ones diverge from their suffixes.
MAX_CONTEXT = 3
#: Times that a context must occur in the training texts.
MIN_COUNT = 20
#: From this count on, the pairs of a state are dealt out to all buckets.
SHARED_COUNT = 1_000_000
#: Log-likelihood, in nats, that a state must add over its suffix.
MIN_GAIN = 12.0
#: What each count of a next word gives up for the suffix's distribution. ``SHARES`` times that is a whole number.
DISCOUNT, SHARES = 0.75, 4

#: Ids of words and states: 0 is no state, or a next word seen less than twice, be it at all or after the context's suffix; 1 is the beginning or the end of a text.
NONE, EDGE, FIRST_ID = 0, 1, 2
UNSEEN = 0.1
#: Steps of a nat in which lists give the suffix's probability.
STEPS = 8
LOW = (1 << 40) - 1

TEXTS = "block bigint, doc_ids array<bigint>, trained array<bigint>, lengths array<bigint>, numbers binary, ids binary, uses binary"
LISTS = "block bigint, bucket int, states binary, nexts binary, counts binary, suffix binary, shared array<bigint>"
SUMS = "array<struct<state:bigint,total:bigint,kept:double,known:bigint,fit:double>>"
VALUES = "block bigint, bucket int, counts binary, children binary, rests binary, shared array<bigint>"
RETAINED = "array<struct<state:bigint,rest:double>>"

NUMBERED = ["block", "doc_ids", "trained", "lengths", "numbers", "ids", "uses"]
IDS = pa.list_(pa.int64())
BINARY = pa.binary()


def words_of(text: str) -> list[bytes]:
    """The words of a text in UTF-8, A-Z in lower case, cut at ASCII white space."""
    return text.encode().lower().split()


def pack_ids(ids: np.ndarray) -> bytes:
    """Ids as a packed column, and one more if any is beyond 32 bits; see :func:`unpack_ids`."""
    low, high = pack_numbers(ids & 0xFFFFFFFF), ids >> 32
    return len(low).to_bytes(4, "little") + low + (pack_numbers(high) if high.any() else b"")


def unpack_ids(packed: bytes) -> np.ndarray:
    end = 4 + int.from_bytes(packed[:4], "little")
    low = unpack_numbers(packed[4:end]).astype(np.int64)
    return low | unpack_numbers(packed[end:]).astype(np.int64) << 32 if end < len(packed) else low


def pack_nexts(states: np.ndarray, nexts: np.ndarray) -> bytes:
    """Ids that ascend within each of the ordered ``states``, as differences; see :func:`unpack_nexts`."""
    return pack_ids(np.where(np.diff(states, prepend=-1) != 0, nexts, np.diff(nexts, prepend=0)))


def unpack_nexts(states: np.ndarray, packed: bytes) -> np.ndarray:
    steps, first = unpack_ids(packed), np.diff(states, prepend=-1) != 0
    sums = np.cumsum(steps)
    return sums - (sums - steps)[first][np.cumsum(first) - 1]


def score_texts(
    docs: DataFrame,
    max_context: int = MAX_CONTEXT,
    min_count: int = MIN_COUNT,
    min_gain: float = MIN_GAIN,
    block_chars: int = BLOCK_CHARS,
    bucket_chars: int = BUCKET_CHARS,
    shared_count: int = SHARED_COUNT,
) -> DataFrame:
    """Score the rows ``doc_id, text, counted``; the model learns from the counted ones.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``:
    the words and the end of each text, how many of them occur in the counted
    texts, all tokens there, and the text's log10 probability by word
    frequency alone and by the suffix tree.
    """
    spark, buckets = docs.sparkSession, count_buckets(docs, bucket_chars)
    # Blocks keep a number with each document: here, whether it trains.
    dealt = block_rows(docs.withColumn("position", F.col("counted").cast("bigint")), words_of, block_chars, False, buckets)
    path = write_staged(dealt, "word-blocks")
    blocks = read_staged(dealt, path)
    dictionary = stage(sum_counts(bucket_lists(blocks)), "dictionary")
    texts = docs.where("counted").count()
    total, distinct = dictionary.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("seen"), F.lit(0))).first()
    model = Model(texts, total + texts, distinct + (texts > 0), buckets, min_count, min_gain, shared_count)
    numbered = _number_words(blocks, dictionary, model)
    remove_staged(spark, path)
    found, values = spark.createDataFrame([], f"{VALUES}, retained {RETAINED}, length int"), BlockTable(spark, "context-values")
    for length in range(1, max_context + 1):
        lists = _with_blocks(numbered, found, lambda row, levels: _pair_lists(row, _read(row, levels, model), model), LISTS)
        path = write_staged(_sum_lists(lists, length < max_context, model), "context-sums")
        sums = spark.read.schema(f"{VALUES}, sums {SUMS}").parquet(path)
        found = values.append(_look_up(sums, length, model).repartition(values.parts, "block"))
        remove_staged(spark, path)
    columns = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    scored = _with_blocks(numbered, found, lambda row, levels: _scores(row, _read(row, levels, model), model), columns)
    return scored.withColumn("train_tokens", F.lit(model.tokens).cast("bigint"))


class Model(NamedTuple):
    """The training texts, their tokens, the distinct ones among these, and the buckets that share the counting, and thresholds of states."""

    texts: int
    tokens: int
    kinds: int
    buckets: int
    min_count: int
    min_gain: float
    shared_count: int

    def probability(self, uses: np.ndarray) -> np.ndarray:
        """That of tokens which occur ``uses`` times, whatever the context."""
        return (uses + UNSEEN) / (self.tokens + UNSEEN * (self.kinds + 1))


class Tokens(NamedTuple):
    """The tokens of a block: words and ends of texts, one after another."""

    nexts: np.ndarray  # ids, as far as they can matter to the states
    uses: np.ndarray  # how often they occur in training texts
    starts: np.ndarray  # where texts begin
    trained: np.ndarray  # whether each is in a training text
    states: np.ndarray  # the longest context before each that may be a state
    sizes: np.ndarray  # how often that occurs
    chance: np.ndarray  # the probability of each, by its retained states so far


def _number_words(blocks: DataFrame, dictionary: DataFrame, model: Model) -> DataFrame:
    """The blocks with ids and frequencies of their words.

    The table is stored by block, so that later joins don't move the texts.
    """

    def meet(bucket: int, words: list[bytes], uses: np.ndarray) -> Callable[[list[bytes]], bytes]:
        place = {word: i for i, word in enumerate(words)}
        rank = np.empty(len(uses), np.int64)
        rank[np.argsort(-uses, kind="stable")] = np.arange(len(uses))
        ids = np.where(uses > 1, FIRST_ID + bucket + model.buckets * rank, NONE)

        def values(listed: list[bytes]) -> bytes:
            chosen = np.fromiter(map(place.__getitem__, listed), np.int64, len(listed))
            counts = pack_numbers(uses[chosen])
            return len(counts).to_bytes(4, "little") + counts + pack_ids(ids[chosen])

        return values

    def number(block: pa.Table, lists: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        places = unpack_numbers(row["places"])
        values = lists.sort_by("bucket")["values"].to_pylist()
        ends = [4 + int.from_bytes(v[:4], "little") for v in values]
        uses = _joined([unpack_numbers(v[4:e]) for v, e in zip(values, ends, strict=True)])[places]
        ids = _joined([unpack_ids(v[e:]) for v, e in zip(values, ends, strict=True)])[places]
        columns = [row["block"], row["doc_ids"], row["positions"], row["lengths"], row["numbers"], pack_ids(ids), pack_numbers(uses)]
        types = [pa.int64(), IDS, IDS, IDS, BINARY, BINARY, BINARY]
        return pa.Table.from_arrays([pa.array([c], t) for c, t in zip(columns, types, strict=True)], NUMBERED)

    values = beside_dictionary(bucket_lists(blocks), dictionary, meet)
    own = blocks.select("block", "doc_ids", "positions", "lengths", "numbers", "places")
    numbered = own.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(number, TEXTS)
    return BlockTable(blocks.sparkSession, "numbered-texts").append(numbered)


class BlockTable:
    """A table stored by block, so that joins with other such tables move no rows."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.name = f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
        self.path, self.parts = fresh_dir(spark, name), int(spark.conf.get("spark.sql.shuffle.partitions"))

    def append(self, rows: DataFrame) -> DataFrame:
        """Add rows; returns the whole table."""
        writer = rows.write.mode("append").bucketBy(self.parts, "block").sortBy("block").option("compression", "zstd")
        writer.option("path", self.path).saveAsTable(self.name)
        return rows.sparkSession.table(self.name)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)


def _read(row: dict, levels: dict[int, tuple[list[dict], pa.Array]], model: Model) -> Tokens:
    """The tokens of a block, read with the states of all ``levels`` of context looked up so far."""
    numbers, lengths = unpack_numbers(row["numbers"]), np.array(row["lengths"], np.int64)
    ends = np.cumsum(lengths)
    nexts = np.insert(unpack_ids(row["ids"])[numbers], ends, EDGE)
    uses = np.insert(unpack_numbers(row["uses"]).astype(np.int64)[numbers], ends, model.texts)
    starts = ends - lengths + np.arange(len(lengths))
    trained = np.repeat(np.array(row["trained"], bool), lengths + 1)
    states = _after(np.where(uses >= model.min_count, nexts, NONE), starts, EDGE)
    tokens = Tokens(nexts, uses, starts, trained, states, _after(uses, starts, model.texts), model.probability(uses))
    for _, level in sorted(levels.items()):
        tokens = _apply(tokens, *level, model)
    return tokens


def _after(values: np.ndarray, starts: np.ndarray, first: int) -> np.ndarray:
    """What each token has before it: the value of the last token, or ``first`` where a text begins."""
    moved = np.concatenate([[first], values[:-1]])[: len(values)]
    moved[starts] = first
    return moved


class Pairs(NamedTuple):
    """The distinct pairs of state and next word in a block."""

    places: np.ndarray  # of the tokens that have a state
    which: np.ndarray  # the pair of each of them
    states: np.ndarray
    nexts: np.ndarray
    shared: np.ndarray  # whether the state's pairs are dealt out to all buckets
    order: np.ndarray  # of the pairs by bucket, state and next word
    bucket: np.ndarray  # of each pair in that order


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the place there of each key."""
    which, found = pd.factorize(keys)
    order = np.argsort(found)
    rank = np.empty(len(found), np.int64)
    rank[order] = np.arange(len(found))
    return found[order], rank[which]


def _pairs(tokens: Tokens, model: Model) -> Pairs:
    places = np.flatnonzero(tokens.states)
    states, known = tokens.states[places], None
    if states.max(initial=0) >> 23:  # beside the next word's 40 bits, a key has room for 23
        known, states = _distinct(states)
    found, which = _distinct(states << 40 | tokens.nexts[places])
    states, nexts = found >> 40, found & LOW
    states = states if known is None else known[states]
    shared = np.zeros(len(found), bool)
    shared[which] = tokens.sizes[places] >= model.shared_count
    mixed = states.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= np.where(shared, nexts, 0).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    bucket = ((mixed >> np.uint64(32)) % np.uint64(model.buckets)).astype(np.int64)
    order = np.argsort(bucket.astype(np.min_scalar_type(model.buckets)), kind="stable")  # small types sort faster
    return Pairs(places, which, states, nexts, shared, order, bucket[order])


def _pair_lists(row: dict, tokens: Tokens, model: Model) -> pa.Table:
    """The pairs of a block in lists by bucket, with their counts in training texts."""
    pairs = _pairs(tokens, model)
    counts = np.bincount(pairs.which, tokens.trained[pairs.places], len(pairs.states)).astype(np.int64)
    suffix = np.zeros(len(pairs.states))
    suffix[pairs.which] = -np.log(tokens.chance[pairs.places]) * STEPS
    suffix[pairs.nexts == NONE] = 0
    edges = np.flatnonzero(np.diff(pairs.bucket, prepend=-1, append=model.buckets))
    lists = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        own = pairs.order[a:b]
        states = pairs.states[own]
        packed = pack_ids(np.diff(states, prepend=0)), pack_nexts(states, pairs.nexts[own]), pack_numbers(counts[own])
        lists.append((row["block"], int(pairs.bucket[a]), *packed, pack_numbers(np.rint(suffix[own]).astype(np.int64)), np.unique(states[pairs.shared[own]])))
    types = [pa.int64(), pa.int32(), BINARY, BINARY, BINARY, BINARY, IDS]
    columns = zip(*lists, strict=True) if lists else [[]] * len(types)
    names = ["block", "bucket", "states", "nexts", "counts", "suffix", "shared"]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _sum_lists(lists: DataFrame, grows: bool, model: Model) -> DataFrame:
    """What the pairs of each bucket add up to, with numbers for longer states if the tree ``grows``."""
    return lists.groupBy("bucket").applyInArrow(lambda table: _sum_pairs(table, grows, model), f"{VALUES}, sums {SUMS}")


def _look_up(found: DataFrame, length: int, model: Model) -> DataFrame:
    """For each block, what its pairs and states of contexts of ``length`` words are worth.

    A bucket decides on the states that it has alone. Those shared by all
    buckets are summed up in a table and joined to the blocks that hold them.
    """
    tree = retained_states(found.where("block is null").select(F.inline("sums")), model.min_count, model.min_gain)
    own = found.select("block", F.explode("shared").alias("state")).distinct().join(tree, "state")
    own = own.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("state", "rest"))).alias("retained"))
    values = found.where("block is not null").drop("sums").unionByName(own.withColumn("bucket", F.lit(-1)), allowMissingColumns=True)
    return values.withColumn("length", F.lit(length))


def retained_states(sums: DataFrame, min_count: int, min_gain: float) -> DataFrame:
    """``state, total, rest`` of the states that are frequent and diverge from their suffixes.

    ``rest`` is the share of the suffix's distribution in that of the state.
    """
    states = sums.groupBy("state").agg(*[F.sum(name).alias(name) for name in ("total", "kept", "known", "fit")])
    rest = 1 - F.col("kept") / F.col("total")
    gain = F.col("fit") - F.col("known") * F.log("total") + (F.col("total") - F.col("known")) * F.log(rest)
    frequent = states.where(F.col("total") >= min_count)
    return frequent.where(gain >= min_gain).select("state", "total", rest.alias("rest"))


def _sum_pairs(lists: pa.Table, grows: bool, model: Model) -> pa.Table:
    """Add up a bucket's pairs over all blocks: each list gets its values back, and shared states a row of their sums."""
    rows = lists.to_pylist()
    bucket = rows[0]["bucket"]
    states = [np.cumsum(unpack_ids(row["states"])) for row in rows]
    known, state = _distinct(np.concatenate(states))
    nexts = np.concatenate([unpack_nexts(own, row["nexts"]) for own, row in zip(states, rows, strict=True)])
    found, which = _distinct(state << 40 | nexts)
    n = np.bincount(which, np.concatenate([unpack_numbers(row["counts"]) for row in rows]), len(found)).astype(np.int64)
    suffix = np.zeros(len(found))
    suffix[which] = np.concatenate([unpack_numbers(row["suffix"]) for row in rows]) / -STEPS
    owner, again = found >> 40, (n > 1) & (found & LOW != NONE)
    counts, frequent = np.where(again, n, 0), again & (n >= model.min_count) & grows
    children = np.cumsum(frequent)
    add = lambda weights: np.bincount(owner, weights, len(known))
    total, kept, seen = add(n), add(np.where(again, n - DISCOUNT, 0)), add(counts)
    fit = add(np.where(again, n * (np.log(np.maximum(n - DISCOUNT, 1)) - suffix), 0))
    rest = 1 - kept / np.maximum(total, 1)
    gain = fit - seen * np.log(np.maximum(total, 1)) + (total - seen) * np.log(rest)
    shared = np.isin(known, np.concatenate([np.array(row["shared"], np.int64) for row in rows]))
    retained = ~shared & (total >= model.min_count) & (gain >= model.min_gain)
    # Blocks know how often a state occurs. What it leaves to its suffix is a whole number of shares; 0 is no retained state.
    rests = np.where(retained, np.rint((total - kept) * SHARES), 0).astype(np.int64)
    # Where a state isn't retained nor extended by the word, it matters only whether the word follows at least twice.
    exact = (retained | shared)[owner] | frequent
    counts = np.where(exact, counts, np.minimum(counts, 2))

    sums = [known[shared], total[shared].astype(np.int64), kept[shared], seen[shared].astype(np.int64), fit[shared]]
    sums = pa.StructArray.from_arrays([pa.array(c) for c in sums], ["state", "total", "kept", "known", "fit"])
    values, start = [], 0
    for row, listed in zip(rows, states, strict=True):
        own = which[start : start + len(listed)]
        first = owner[own[np.diff(listed, prepend=-1) != 0]]
        steps = np.zeros(len(own), np.int64)
        steps[frequent[own]] = np.diff(children[own[frequent[own]]], prepend=0)
        packed = pack_numbers(counts[own]), pack_numbers(steps), pack_ids(rests[first])
        values.append((row["block"], bucket, *packed, row["shared"]))
        start += len(listed)
    values.append((None, bucket, None, None, None, None))
    types = [pa.int64(), pa.int32(), BINARY, BINARY, BINARY, IDS]
    columns = [pa.array(c, t) for c, t in zip(zip(*values, strict=True), types, strict=True)]
    nothing = pa.array([[]] * len(rows), pa.list_(sums.type))
    columns.append(pa.concat_arrays([nothing, pa.ListArray.from_arrays(pa.array([0, len(sums)], pa.int32()), sums)]))
    return pa.Table.from_arrays(columns, ["block", "bucket", "counts", "children", "rests", "shared", "sums"])


def _children(steps: np.ndarray, bucket: int, model: Model) -> np.ndarray:
    """The ids of longer states that a bucket numbered, from the differences of their numbers; 0 is none."""
    return np.where(steps > 0, FIRST_ID + bucket + model.buckets * (np.cumsum(steps, dtype=np.int64) - 1), NONE)


def _apply(tokens: Tokens, values: list[dict], shared: pa.Array, model: Model) -> Tokens:
    """Read tokens by their retained states, and go on to states one word longer."""
    pairs = _pairs(tokens, model)
    states = pairs.states[pairs.order]
    counts = _joined([unpack_numbers(v["counts"]) for v in values])
    children = _joined([_children(unpack_numbers(v["children"]), v["bucket"], model) for v in values])
    # Rests are listed once for each state of a bucket.
    listed = np.cumsum((np.diff(states, prepend=-1) != 0) | (np.diff(pairs.bucket, prepend=-1) != 0)) - 1
    rest = _joined([unpack_ids(v["rests"]) for v in values])[listed]
    total = np.zeros(len(states), np.int64)
    total[pairs.which] = tokens.sizes[pairs.places]
    total = np.maximum(total[pairs.order], 1)
    retained, rest = rest > 0, rest / SHARES / total
    state, own_rest = (shared.field(i).to_numpy(zero_copy_only=False) for i in range(2))
    if len(state):
        place = np.minimum(np.searchsorted(state, states), len(state) - 1)
        known = state[place] == states
        retained, rest = retained | known, np.where(known, own_rest[place], rest)
    share, suffix, longer, sizes = np.zeros(len(states)), np.ones(len(states)), np.zeros(len(states), np.int64), np.zeros(len(states), np.int64)
    share[pairs.order] = np.where(retained & (counts > 0), (counts - DISCOUNT) / total, 0)
    suffix[pairs.order] = np.where(retained, rest, 1)
    longer[pairs.order], sizes[pairs.order] = children, counts
    chance = tokens.chance.copy()
    chance[pairs.places] = share[pairs.which] + suffix[pairs.which] * chance[pairs.places]
    nexts = tokens.nexts.copy()
    nexts[pairs.places[sizes[pairs.which] == 0]] = NONE
    after = np.zeros((2, len(chance)), np.int64)
    after[:, pairs.places] = longer[pairs.which], sizes[pairs.which]
    return tokens._replace(nexts=nexts, states=_after(after[0], tokens.starts, NONE), sizes=_after(after[1], tokens.starts, 0), chance=chance)


def _with_blocks(numbered: DataFrame, values: DataFrame, read: Callable[[dict, dict], pa.Table], schema: str) -> DataFrame:
    """Apply ``read`` to each block and the values of its pairs and states, by length of context."""

    def together(block: pa.Table, found: pa.Table) -> pa.Table:
        levels = {}
        for length in pc.unique(found["length"]).to_pylist():
            level = found.filter(pc.equal(found["length"], length)).sort_by("bucket")
            lists = level.filter(pc.greater_equal(level["bucket"], 0)).select(["bucket", "counts", "children", "rests"]).to_pylist()
            levels[length] = lists, level["retained"].combine_chunks().flatten()
        return read(block.to_pylist()[0], levels)

    own = numbered.select("block", "doc_ids", "trained", "lengths", "numbers", "ids", "uses")
    return own.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(together, schema)


def _scores(row: dict, tokens: Tokens, model: Model) -> pa.Table:
    """One row per text of a block."""
    lengths = np.array(row["lengths"], np.int64) + 1
    text = np.repeat(np.arange(len(lengths)), lengths)
    add = lambda values: np.bincount(text, values, len(lengths))
    columns = [
        pa.array(row["doc_ids"], pa.int64()), pa.array(lengths), pa.array(add(tokens.uses > 0).astype(np.int64)),
        pa.array(add(np.log10(model.probability(tokens.uses)))), pa.array(add(np.log10(tokens.chance))),
    ]
    return pa.Table.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])
