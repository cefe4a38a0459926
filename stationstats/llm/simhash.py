"""Near-duplicate documents by 64-bit SimHash fingerprints, compared bit-sliced.

A fingerprint bit is set when more than half of the hashes of a document's
word shingles have it set, so texts that share most shingles differ in few
bits. Documents whose fingerprints differ in at most ``radius`` bits are
linked, and links form groups.

Equal fingerprints are merged first. The others are cut into ``radius + 2``
bands: two fingerprints within the radius agree on at least two bands, so
each pair of bands gives one table of buckets, and only fingerprints of one
bucket are compared. Within a task, bit ``i`` of all fingerprints forms one
bit plane; a plane XORed with itself shifted by ``s`` places compares every
fingerprint with the one ``s`` places on, 64 pairs to a machine word. The
differences are added up in bit-sliced counters with carries, and words
whose pairs are all beyond the radius are dropped before the last plane.

Buckets beyond ``bucket_limit`` fingerprints are dealt as pairs of cells
over several tasks, so no group is ever compared by one task alone, and
every pair is still compared.

Defined results for odd rows: a null or blank text has fingerprint 0 and is
linked like any other; a document without an id gets the group of its equals;
repeated rows come back repeated.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationstats.llm.components import connected_components
from stationstats.llm.staging import stage

SEED = 42
BITS = 64
HASHES_AT_ONCE = 65536


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of ``text`` as a signed 64-bit integer."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    n = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        octets = hashes[i : i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """:func:`fingerprint` of a text column, as BIGINT."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, bucket_limit: int = 16384
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at
    most ``radius`` differing bits.
    """
    marked = docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint"))
    marked = stage(marked, "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = stage(distinct, "distinct-fingerprints")
    components = connected_components(fingerprint_links(groups.where("first_id is not null"), radius, bucket_limit))
    labelled = groups.join(components, groups.first_id == components.node, "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return marked.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_links(distinct: DataFrame, radius: int, bucket_limit: int) -> DataFrame:
    """Links ``a, b`` between the ids of distinct fingerprints ``fingerprint, first_id``.

    They connect whatever lies within ``radius`` bits, without listing every
    pair of a group: a bucket of ``n`` fingerprints gives at most ``n - 1``.
    """
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    bands = [sum(1 << bit for bit in range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [(a | b) - (1 << BITS if (a | b) >> (BITS - 1) else 0) for a, b in combinations(bands, 2)]
    keys = F.array(*[F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(m).alias("key")) for i, m in enumerate(masks)])
    keyed = distinct.select("fingerprint", "first_id", F.inline(keys))
    large = keyed.groupBy("band", "key").count().where(F.col("count") > bucket_limit)
    cells = F.coalesce(F.ceil(F.col("count") / bucket_limit), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("cells")).cast("int")
    dealt = (
        keyed.join(large, ["band", "key"], "left")
        .withColumn("cells", cells)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
        .select("band", "key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "fingerprint", "first_id")
    )
    bucket = ["band", "key", "x", "y"]
    return (
        dealt.repartition(*bucket)
        .sortWithinPartitions(*bucket, "first_id")
        .mapInArrow(lambda batches: _compare(batches, radius), "a bigint, b bigint")
    )


def _compare(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare sorted buckets; a bucket cut by the end of a batch waits for the next."""
    kept = None
    for batch in batches:
        table = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(6)])
        table = table if kept is None else np.concatenate([kept, table])
        if len(table) == 0:
            continue
        last = (table[:, :4] == table[-1, :4]).all(axis=1)
        kept = table[last]
        yield _links(table[~last], radius)
    if kept is not None:
        yield _links(kept, radius)


def _links(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    ids = rows[:, 5]
    bucket = np.cumsum(np.r_[False, (rows[1:, :4] != rows[:-1, :4]).any(axis=1)]) if len(rows) else rows[:, 0]
    found = spanning_links(rows[:, 4].view(np.uint64) if len(rows) else np.zeros(0, np.uint64), bucket, radius)
    return pa.RecordBatch.from_arrays([pa.array(ids[found[:, k]], pa.int64()) for k in (0, 1)], ["a", "b"])


def spanning_links(prints: np.ndarray, bucket: np.ndarray, radius: int) -> np.ndarray:
    """Index pairs that connect all prints of one bucket within ``radius`` bits.

    ``bucket`` numbers the buckets in order. Steps compare each print with
    the one ``s`` places on; buckets of at most ``s`` prints drop out as
    ``s`` doubles.
    """
    sizes = np.bincount(bucket) if len(bucket) else np.zeros(1, int)
    parent = np.arange(len(prints))
    links: list[tuple[int, int]] = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    step, rest = 1, np.arange(len(prints))
    while step < sizes.max(initial=0):
        rest = rest[sizes[bucket[rest]] > step]
        planes = _bit_planes(np.ascontiguousarray(prints[rest]))
        for s in range(step, min(2 * step, int(sizes.max()))):
            pairs = np.flatnonzero(bucket[rest[:-s]] == bucket[rest[s:]])
            near = _within(planes, s, len(rest) - s, radius)
            pairs = pairs[near[pairs]]
            for i, j in zip(rest[pairs].tolist(), rest[pairs + s].tolist(), strict=True):
                a, b = root(i), root(j)
                if a != b:
                    parent[max(a, b)] = min(a, b)
                    links.append((i, j))
        step *= 2
    return np.array(links, np.int64).reshape(-1, 2)


def _bit_planes(prints: np.ndarray) -> np.ndarray:
    """Row ``i``: bit ``i`` of all prints, packed 64 to a word, with a spare word."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    words = -(-len(prints) // 64) + 1
    padded = np.zeros((BITS, words * 64), np.uint8)
    padded[:, : len(prints)] = bits.T
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _within(planes: np.ndarray, s: int, n: int, radius: int) -> np.ndarray:
    """For each of ``n`` places: is the print ``s`` places on within ``radius`` bits?"""
    skip, shift = divmod(s, 64)
    live = np.arange(-(-n // 64))
    width = (radius + 1).bit_length()
    counter = [np.zeros(len(live), np.uint64) for _ in range(width)]
    beyond = np.zeros(len(live), np.uint64)
    result = np.zeros(len(live), np.uint64)
    down, up = np.uint64(shift), np.uint64(64 - shift)
    for i, plane in enumerate(planes):
        other = plane[live + skip]
        if shift:
            after = np.minimum(live + skip + 1, len(plane) - 1)
            other = (other >> down) | (plane[after] << up)
        carry = plane[live] ^ other
        for k in range(width):
            counter[k], carry = counter[k] ^ carry, counter[k] & carry
        beyond |= carry
        if i % 8 == 7:
            over = beyond | _above(counter, radius)
            stay = over != np.uint64(2**64 - 1)
            if i == BITS - 1:
                result[live] = ~over
            elif not stay.all():
                live, beyond = live[stay], beyond[stay]
                counter = [c[stay] for c in counter]
            if not len(live):
                break
    return np.unpackbits(result.view(np.uint8), bitorder="little")[:n].astype(bool)


def _above(counter: list[np.ndarray], limit: int) -> np.ndarray:
    """Bit mask of the lanes whose bit-sliced count exceeds ``limit``."""
    above, equal = np.zeros_like(counter[0]), ~np.zeros_like(counter[0])
    for k in reversed(range(len(counter))):
        if limit >> k & 1:
            equal = equal & counter[k]
        else:
            above = above | (equal & counter[k])
            equal = equal & ~counter[k]
    return above
