"""Find benchmark passages in documents by winnowed fingerprints.

Texts are words of letters and digits, A-Z in lower case. A window is
``window`` consecutive words of a benchmark item; an item with fewer words is
one window as a whole. A document's word is hit if it lies in a window that
the document contains word for word.

For each window length, strings of ``k`` words (half a window) are hashed, and
of every ``window - k + 1`` neighbouring strings the one with the smallest hash
is kept. Two texts that share a window keep the same string of it, so a join
of the kept strings misses no shared window. Each match is then extended word
by word to both sides, up to the window's reach, and counts if it covers a
whole window; beyond that reach other matches take over.

Only kept strings that the benchmark may have too leave a document, with the
words around them. For that, each task gets a table of bits, one set for each
fingerprint of the benchmark. Its size is fixed: a larger benchmark only lets
more strings through to the join, which decides.

Defined results for odd rows: a null text has no words and no hits; a null
item id is not listed, but its text hits; repeated documents come back
repeated, and repeated items are listed once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationstats.llm.staging import stage

#: The table of the benchmark's fingerprints has 2 to this power bits (16 MB).
TABLE_BITS = 27
#: Strings of the benchmark, at most, that are broadcast with the words around them; about 200 bytes each.
MAX_BROADCAST_STRINGS = 100_000
#: Distinct words whose hashes a task remembers.
REMEMBERED_WORDS = 1_000_000

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Letters, digits and all bytes of other characters stay; the rest separates words.
SEPARATED = bytes(c if chr(c).isalnum() and c < 128 or c >= 128 else 32 for c in LOWER)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

STRING = "struct<print:bigint,span:int,at:int,left:array<string>,own:string,right:array<string>>"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8: letters A-Z in lower case, digits and characters beyond ASCII."""
    return (text or "").encode().translate(SEPARATED).split()


class WordHashes(dict[bytes, int]):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxh64_intdigest(word)
        return found


def string_words(span: int) -> int:
    """Words of a fingerprinted string, for windows of ``span`` words."""
    return -(-span // 2)


def winnow(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the kept strings of a text begin, and their fingerprints.

    ``hashes`` are those of its words. Every ``span`` words in a row hold a
    kept string, and which one depends on these words alone.
    """
    k = string_words(span)
    if len(hashes) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    strings = np.full(len(hashes) - k + 1, span, np.uint64)
    for i in range(k):
        strings = (strings ^ hashes[i : i + len(strings)]) * MULTIPLIER
        strings ^= strings >> np.uint64(29)
    near = np.lib.stride_tricks.sliding_window_view(strings, span - k + 1)
    # The last of equal ones, so that the places never go back.
    places = np.arange(len(near)) + span - k - near[:, ::-1].argmin(axis=1)
    places = places[np.diff(places, prepend=-1) > 0]
    return places, strings[places].view(np.int64)


def kept_strings(text: Column, spans: Callable[[int], list[int]], marked: Broadcast | None = None) -> Column:
    """``n_words, strings`` of a text: its kept strings with the words around them.

    ``spans`` gives the window lengths to winnow a text of so many words by. With ``marked``, a table of bits from :func:`print_table`, only strings
    whose fingerprints may be in it are returned.
    """

    @F.pandas_udf(f"n_words bigint, strings array<{STRING}>")
    def keep(texts: pd.Series) -> pd.DataFrame:
        remembered = WordHashes()
        rows = []
        for text in texts:
            words = words_of(text)
            hashes = np.fromiter(map(remembered.__getitem__, words), np.uint64, len(words))
            found = []
            for span in spans(len(words)):
                places, prints = winnow(hashes, span)
                if marked is not None:
                    slots = prints & (2**TABLE_BITS - 1)
                    chosen = marked.value[slots >> 6] >> (slots & 63) & 1 == 1
                    places, prints = places[chosen], prints[chosen]
                found += [string(words, at, span, value) for at, value in zip(places.tolist(), prints.tolist(), strict=True)]
            rows.append((len(words), found))
        return pd.DataFrame(rows, columns=["n_words", "strings"])

    return keep(text)


def print_table(strings: DataFrame) -> np.ndarray:
    """A table with a bit for each ``print`` of ``strings``, in words of 64 bits."""
    slot = F.col("print").bitwiseAND(2**TABLE_BITS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.bitwiseAND(63).cast("int"))
    words = strings.select(F.shiftright(slot, 6).alias("place"), bit.alias("bit")).groupBy("place").agg(F.bit_or("bit").alias("bits"))
    table = np.zeros(2 ** (TABLE_BITS - 6), np.int64)
    for part in words.toArrow().to_batches():
        table[part["place"].to_numpy()] = part["bits"].to_numpy()
    return table


def string(words: list[bytes], at: int, span: int, value: int) -> dict:
    """A kept string and the words on both sides that a window around it can reach, nearest first."""
    k = string_words(span)
    reach = span - k
    text = lambda part: [word.decode() for word in part]
    return {
        "print": value,
        "span": span,
        "at": at,
        "left": text(words[max(0, at - reach) : at][::-1]),
        "own": b" ".join(words[at : at + k]).decode(),
        "right": text(words[at + k : at + k + reach]),
    }


def agreeing(a: str, b: str) -> Column:
    """How many words the lists ``a`` and ``b`` have in common from their beginnings."""
    unlike = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(unlike > 0, unlike - 1).otherwise(F.size(a)).cast("int")


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, spans, items`` for every row of ``docs``.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.
    ``spans`` are the stretches ``start, end`` of words found in windows, by
    place, which may overlap; ``n_hit`` counts their words once. ``items`` are
    the ids, as text, of the items with a window in the document.
    """
    passages = stage(benchmark_strings(benchmark, window), "benchmark-strings")
    spans = [row.span for row in passages.select("span").distinct().collect()]
    marked = docs.sparkSession.sparkContext.broadcast(print_table(passages))
    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", kept_strings(F.col("text"), lambda n: spans, marked).alias("found"))
    # Staged, so that a row keeps its number.
    found = stage(found.select("row", "doc_id", "found.*"), "document-strings")
    if passages.count() <= MAX_BROADCAST_STRINGS:
        passages = F.broadcast(passages)
    hits = extended(found.select("row", F.inline("strings")), passages)
    per_row = hits.groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    return found.select("row", "doc_id", "n_words").join(per_row, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce(covered("spans"), F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_strings(benchmark: DataFrame, window: int) -> DataFrame:
    """The kept strings of all items, each once with the items that hold it.

    An item shorter than ``window`` is winnowed by its own length.
    """
    strings = kept_strings(F.col("text"), lambda n: [min(n, window)] if n else [])["strings"]
    listed = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.inline(strings))
    return listed.groupBy("print", "span", "left", "own", "right").agg(F.collect_set("item_id").alias("items"))


def extended(strings: DataFrame, passages: DataFrame) -> DataFrame:
    """``row, start, end, items``: stretches that documents share with the benchmark, of a window or more."""
    benchmark = passages.select("print", "span", "own", F.col("left").alias("left_"), F.col("right").alias("right_"), "items")
    joined = strings.join(benchmark, ["print", "span", "own"])
    k = F.ceil(F.col("span") / 2).cast("int")
    grown = joined.withColumn("before", agreeing("left", "left_")).withColumn("after", agreeing("right", "right_"))
    whole = grown.where(F.col("before") + k + F.col("after") >= F.col("span"))
    return whole.select("row", (F.col("at") - F.col("before")).alias("start"), (F.col("at") + k + F.col("after")).alias("end"), "items")


def covered(spans: str) -> Column:
    """How many words lie in the sorted ``spans``, each counted once."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))

    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], seen["upto"]), F.lit(0))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["upto"], span["end"]).alias("upto"))

    return F.aggregate(spans, start, add, lambda seen: seen["n"])
