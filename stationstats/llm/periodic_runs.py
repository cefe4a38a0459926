"""Find stretches of text that repeat themselves, by suffix arrays.

A run is a stretch of words in which words ``period`` places apart are equal,
for the smallest such period; it is at least two periods long and can't be
extended to either side. Runs show loops of generated text and menus or lines
copied over and over.

Every run ends in a square: two equal strings side by side whose next words
differ. In a suffix array, the two suffixes where the halves begin share just
one half, so they meet where the array's common prefixes are exactly that
long. At each such meeting only the suffixes on the smaller side are looked
at: is the suffix one half further on, or one half back, on the other side?
That takes ``n log n`` looks. Each square is then rotated to the left as far
as words agree, which gives its run, and squares of the same run are merged.

The suffix array is built only over words that can be in a run: those in
strings of half the least length that occur twice in their text. Texts of a
batch share one array, which never mixes them.

Defined results for odd rows: a null or blank text has no runs, and its
collapsed text is empty; repeated rows come back repeated.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words whose suffixes are sorted together, unless one text has more.
WORDS_AT_ONCE = 500_000
#: Pairs of suffixes that are looked at together.
LOOKS_AT_ONCE = 2_000_000

RUNS = "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def repeated_runs(text: Column, min_words: int = 12) -> Column:
    """``runs, collapsed`` of a text, whose words are cut at ASCII white space.

    ``runs`` have ``min_words`` or more and are sorted by start and period.
    ``collapsed`` keeps the first period of each run and all words outside
    runs, joined by one space.
    """

    @F.pandas_udf(RUNS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([row for part in _parts(texts) for row in _collapse(part, min_words)], columns=["runs", "collapsed"])

    return find(text)


def _parts(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in parts of bounded size."""
    part, n = [], 0
    for text in texts:
        words = (text or "").encode().split()
        if part and n + len(words) > WORDS_AT_ONCE:
            yield part
            part, n = [], 0
        part.append(words)
        n += len(words)
    if part:
        yield part


def _collapse(texts: list[list[bytes]], min_words: int) -> Iterator[tuple[list[dict], str]]:
    """The runs of each text, and the text without repetitions."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    words = np.fromiter((numbers[w] for text in texts for w in text), np.int64, int(sizes.sum()))
    ends = np.cumsum(sizes)
    start, length, period = find_runs(words, np.repeat(np.arange(len(texts)), sizes), min_words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    kept = np.cumsum(edges) == 0
    own = np.searchsorted(ends, start, side="right")
    for i, text in enumerate(texts):
        first = int(ends[i] - sizes[i])
        lo, hi = np.searchsorted(own, [i, i + 1])
        if lo == hi:
            yield [], b" ".join(text).decode()
            continue
        runs = zip((start[lo:hi] - first).tolist(), length[lo:hi].tolist(), period[lo:hi].tolist(), strict=True)
        rest = [text[j] for j in np.flatnonzero(kept[first : ends[i]]).tolist()]
        yield [{"start": s, "length": n, "period": p} for s, n, p in runs], b" ".join(rest).decode()


def find_runs(words: np.ndarray, text: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs, sorted by start and period.

    ``words`` are the numbered words of several texts, one after another, and
    ``text`` is the number of the text that each belongs to.
    """
    none = np.zeros(0, np.int64)
    places = _in_repeated_strings(words, text, -(-min_words // 2))
    if not len(places):
        return none, none, none
    stretch = np.cumsum((np.diff(places, prepend=-2) > 1) | (np.diff(text[places], prepend=-1) != 0))
    ranks = _ranks(stretch * (int(words.max()) + 1) + words[places])
    start, half = _squares(ranks)
    back = _common(ranks, start, start + half, -1)
    found = pd.DataFrame({"start": start - back, "end": start + 2 * half, "period": half})
    found = found[found["end"] - found["start"] >= min_words]
    # A run of short periods is also one of their multiples.
    runs = found.groupby(["start", "end"], as_index=False)["period"].min().sort_values(["start", "period"])
    return places[runs["start"].to_numpy()], (runs["end"] - runs["start"]).to_numpy(), runs["period"].to_numpy()


def _in_repeated_strings(words: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Places of words in strings of ``size`` words that occur again in their text.

    A run without its last period occurs again one period on, and the two
    cover the run. Strings are told apart by hashes: a clash adds places,
    which changes no result.
    """
    n = len(words) - size + 1
    if n < 2:
        return np.zeros(0, np.int64)
    hashed = text[:n].astype(np.uint64)
    for i in range(size):
        hashed = (hashed ^ words[i : i + n].astype(np.uint64)) * MULTIPLIER
        hashed ^= hashed >> np.uint64(32)
    first = np.flatnonzero(text[:n] == text[size - 1 :])
    first = first[pd.Series(hashed[first]).duplicated(keep=False).to_numpy()]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[first] += 1
    edges[first + size] -= 1
    return np.flatnonzero(np.cumsum(edges)[:-1])


def _ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Row ``k``: the rank of the string of ``2**k`` symbols that begins at each place.

    All ranks of the last row differ, so it is the inverse of the suffix
    array. Strings end with the symbols. Each row has one more rank, below
    all others, for the place behind the last symbol.
    """
    n, size = len(symbols), 1
    key = symbols
    rows = []
    while True:
        order = np.argsort(key)
        rank = np.empty(n + 1, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
        rank[n] = -1
        rows.append(rank)
        if rank[order[-1]] == n - 1:
            return rows
        after = np.minimum(np.arange(n) + size, n)
        key = rank[:n] * (n + 1) + rank[after] + 1
        size *= 2


def _common(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, way: int = 1) -> np.ndarray:
    """How many symbols agree from the places ``a`` and ``b`` on, or before them if ``way`` is -1."""
    found = np.zeros(len(a), np.int64)
    for k in reversed(range(len(ranks) - 1)):
        size = 1 << k
        if way > 0:
            same = ranks[k][a + found] == ranks[k][b + found]
        else:
            x, y = a - found - size, b - found - size
            same = (x >= 0) & (y >= 0) & (ranks[k][x] == ranks[k][y])
        found += same * size
    return found


def _squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of all squares that can't be moved one place on."""
    rank = ranks[-1]
    n = len(rank) - 1
    order = np.empty(n, np.int64)
    order[rank[:n]] = np.arange(n)
    # Place r stands between the suffixes r - 1 and r of the array.
    shared = np.concatenate([[-1], _common(ranks, order[:-1], order[1:]), [-1]])
    meet = np.flatnonzero(shared > 0)
    low, high = _reach(shared, meet)
    left, right = meet - low, high - meet
    small = np.minimum(left, right)
    first = np.where(left <= right, low, meet)
    other_low, other_high = np.where(left <= right, meet, low), np.where(left <= right, high, meet)
    found = []
    upto = np.cumsum(small)
    a = 0
    while a < len(meet):
        b = max(a + 1, int(np.searchsorted(upto, (upto[a - 1] if a else 0) + LOOKS_AT_ONCE)))
        part = np.repeat(np.arange(a, b), small[a:b])
        inner = np.arange(len(part)) - np.repeat(upto[a:b] - small[a:b] - (upto[a - 1] if a else 0), small[a:b])
        suffix, half = order[first[part] + inner], shared[meet[part]]
        for place, square in ((suffix + half, suffix), (suffix - half, suffix - half)):
            there = rank[np.clip(place, 0, n)]
            hit = (place >= 0) & (there >= other_low[part]) & (there < other_high[part])
            found.append(np.stack([square[hit], half[hit]]))
        a = b
    start, half = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    return start, half


def _reach(shared: np.ndarray, meet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes ``low`` to ``high`` (exclusive) that share what those at ``meet`` share.

    Of several places with the same common prefix the last one takes all.
    """
    least = [shared]
    while 2 << (len(least) - 1) <= len(shared):
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    value = shared[meet]
    low, high = meet.copy(), meet + 1
    for k in reversed(range(len(least))):
        size = 1 << k
        before = np.maximum(low - size, 0)
        low -= size * ((low >= size) & (least[k][np.minimum(before, len(least[k]) - 1)] >= value))
        fits = high + size <= len(shared)
        high += size * (fits & (least[k][np.minimum(high, len(least[k]) - 1)] > value))
    return low - 1, high
