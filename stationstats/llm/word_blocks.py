"""Documents as numbered words, so that each distinct word is handled once.

Most words of a corpus repeat. Each task deals its documents into blocks of
bounded size. A block keeps every document as the numbers of its words by
position, and lists its distinct words once, dealt into buckets by hash. All
lists of a bucket meet in one shuffle, where each distinct word gets its
value; the values go back to the blocks, and every document is put together
again by position. The text itself is never shuffled, and a word that is in
every document is listed once per block, not once per document.

Word numbers, lists and values travel as compressed columns of bytes, since
they are most of what the job writes.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationstats.llm.staging import stage

#: Characters of text in a block, at most, unless one document is longer.
BLOCK_CHARS = 32_000_000

#: Characters of all texts for each bucket. One task holds the distinct words
#: of one bucket, so the number of buckets follows the corpus.
BUCKET_CHARS = 4_000_000

#: Packs numbers as small as zlib does, in a fraction of the time, and finds repeats that are far apart.
NUMBER_CODEC = pa.Codec("zstd", compression_level=3)

BLOCK_SCHEMA = (
    "block bigint, doc_ids array<bigint>, positions array<bigint>, lengths array<bigint>, numbers binary, places binary, "
    "lists array<struct<bucket:int,words:binary,counts:binary>>"
)


def count_buckets(docs: DataFrame, bucket_chars: int = BUCKET_CHARS) -> int:
    """How many buckets share the distinct words of the texts."""
    chars = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    return max(1, -(-chars // bucket_chars))


def deal_blocks(
    docs: DataFrame,
    split: Callable[[str], list[str] | list[bytes]],
    block_chars: int = BLOCK_CHARS,
    count_documents: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Staged blocks of the documents ``doc_id, text, counted``.

    ``counts`` in a list holds how often each word occurs in the block's
    ``counted`` documents, or in how many of them with ``count_documents``. A
    null text has no words. A column ``position`` of ``docs`` is kept with
    each document. The words are dealt into ``buckets``, by default as many as
    :func:`count_buckets` says.
    """
    return stage(block_rows(docs, split, block_chars, count_documents, buckets or count_buckets(docs)), "word-blocks")


def block_rows(
    docs: DataFrame, split: Callable[[str], list[str] | list[bytes]], block_chars: int, count_documents: bool, buckets: int
) -> DataFrame:
    """:func:`deal_blocks`, not staged yet."""
    position = F.col("position") if "position" in docs.columns else F.lit(None)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, block, chars = count(TaskContext.get().partitionId() << 32), _Block(count_documents), 0
        for batch in batches:
            for doc_id, text, counted, at in zip(*(batch.column(i) for i in range(4)), strict=True):
                text = text.as_py() or ""
                if chars and chars + len(text) > block_chars:
                    yield block.record(next(blocks), buckets)
                    block, chars = _Block(count_documents), 0
                block.add(doc_id.as_py(), split(text), counted.as_py(), at.as_py())
                chars += len(text) + 1
        if chars:
            yield block.record(next(blocks), buckets)

    return docs.select("doc_id", "text", "counted", position.cast("bigint")).mapInArrow(deal, BLOCK_SCHEMA)


class _Block:
    """Documents of a block while it fills up."""

    def __init__(self, count_documents: bool) -> None:
        self.count_documents = count_documents
        self.numbers: dict[str | bytes, int] = defaultdict(count().__next__)
        self.docs: list[tuple[int | None, int | None, int]] = []
        self.rows = [np.zeros(0, np.uint32)]
        self.counted = [np.zeros(0, np.uint32)]

    def add(self, doc_id: int | None, words: list[str] | list[bytes], counted: bool, position: int | None = None) -> None:
        row = np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words))
        self.docs.append((doc_id, position, len(words)))
        self.rows.append(row)
        if counted:
            self.counted.append(np.unique(row) if self.count_documents else row)

    def record(self, block: int, buckets: int) -> pa.RecordBatch:
        words = [word.encode() if isinstance(word, str) else word for word in self.numbers]
        rows = np.concatenate(self.rows)
        self.rows.clear()
        # Frequent words get small numbers, which pack best.
        by_use = np.argsort(-np.bincount(rows, minlength=len(words)), kind="stable")
        rank = np.empty(len(words), np.uint32)
        rank[by_use] = np.arange(len(words))
        ranked = rank[rows]
        del rows
        bucket = np.fromiter((zlib.crc32(w) % buckets for w in words), np.int32, len(words))
        listed = pa.table({"bucket": bucket, "word": pa.array(words, pa.binary())})
        order = pc.sort_indices(listed, sort_keys=[("bucket", "ascending"), ("word", "ascending")]).to_numpy()
        place = np.empty(len(words), np.uint32)
        place[rank[order]] = np.arange(len(words))
        counts = np.bincount(np.concatenate(self.counted), minlength=len(words))[order]
        edges = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=buckets))
        lists = [
            {
                "bucket": int(bucket[order[a]]),
                "words": pack_pieces([words[i] for i in order[a:b].tolist()]),
                "counts": pack_numbers(counts[a:b]),
            }
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)
        ]
        ids, positions, lengths = zip(*self.docs, strict=True)
        row = {
            "block": block,
            "doc_ids": ids,
            "positions": positions,
            "lengths": lengths,
            "numbers": pack_numbers(ranked),
            "places": pack_numbers(place),
            "lists": lists,
        }
        return pa.RecordBatch.from_pylist([row], _arrow_schema())


def _arrow_schema() -> pa.Schema:
    ids = pa.list_(pa.int64())
    lists = pa.list_(pa.struct([("bucket", pa.int32()), ("words", pa.binary()), ("counts", pa.binary())]))
    fields = [("doc_ids", ids), ("positions", ids), ("lengths", ids), ("numbers", pa.binary()), ("places", pa.binary()), ("lists", lists)]
    return pa.schema([("block", pa.int64()), *fields])


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32 as compressed bytes, small ones in one byte.

    First bytes, second bytes and so on are kept apart. A first byte below
    192 is the number, below 248 it has one more byte, else four more. The size
    of all these bytes comes first.
    """
    numbers = numbers.astype("<u4", copy=False)
    middle, large = (numbers >= 192) & (numbers < 14528), numbers >= 14528
    first = numbers.astype(np.uint8)
    first[large] = 248
    first[middle] = 192 + ((numbers[middle] - 192) >> 8)
    second = (numbers[middle] - 192).astype(np.uint8)
    rest = numbers[large].view(np.uint8).reshape(-1, 4).T
    head = np.array([len(numbers), len(second)], "<i8").tobytes()
    octets = head + first.tobytes() + second.tobytes() + rest.tobytes()
    return len(octets).to_bytes(8, "little") + NUMBER_CODEC.compress(octets, asbytes=True)


def unpack_numbers(packed: bytes) -> np.ndarray:
    """The numbers that :func:`pack_numbers` was given."""
    size = int.from_bytes(packed[:8], "little")
    octets = np.frombuffer(NUMBER_CODEC.decompress(packed[8:], size), np.uint8)
    n, m = octets[:16].view("<i8").tolist()
    numbers = octets[16 : 16 + n].astype("<u4")
    middle, large = (numbers >= 192) & (numbers < 248), numbers == 248
    numbers[middle] = ((numbers[middle] - 192) << 8) + octets[16 + n : 16 + n + m] + 192
    rest = octets[16 + n + m :].reshape(4, -1).T
    numbers[large] = np.ascontiguousarray(rest).view("<u4").ravel()
    return numbers


def pack_pieces(pieces: list[bytes]) -> bytes:
    """Byte strings as one compressed column; see :func:`unpack_pieces`."""
    sizes = pack_numbers(np.fromiter(map(len, pieces), np.int64, len(pieces)))
    return len(sizes).to_bytes(4, "little") + sizes + zlib.compress(b"".join(pieces), 6)


def unpack_pieces(packed: bytes) -> tuple[np.ndarray, bytes]:
    """The sizes of the byte strings, and all of them put together."""
    end = 4 + int.from_bytes(packed[:4], "little")
    return unpack_numbers(packed[4:end]), zlib.decompress(packed[end:])


def unpack_words(packed: bytes) -> list[bytes]:
    """The byte strings that :func:`pack_pieces` was given."""
    sizes, joined = unpack_pieces(packed)
    ends = np.cumsum(sizes)
    return [joined[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]


def bucket_lists(blocks: DataFrame) -> DataFrame:
    """``block, bucket, words, counts``: what each block lists in each bucket."""
    return blocks.select("block", F.inline("lists"))


def sum_counts(lists: DataFrame) -> DataFrame:
    """One row per bucket: its distinct words and their counts over all blocks."""

    def record(bucket: int, counts: Counter) -> pa.RecordBatch:
        uses = np.fromiter(counts.values(), np.int64, len(counts))
        row = [bucket, pack_pieces(list(counts)), pack_numbers(uses), int(uses.sum()), int((uses > 0).sum())]
        types = [pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
        columns = [pa.array([v], t) for v, t in zip(row, types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "words", "counts", "total", "seen"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, Counter()
        for batch in batches:
            for bucket, words, uses in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                if bucket != current and current is not None:
                    yield record(current, counts)
                    counts = Counter()
                current = bucket
                for word, n in zip(unpack_words(words), unpack_numbers(uses).tolist(), strict=True):
                    counts[word] += n
        if current is not None:
            yield record(current, counts)

    lists = lists.select("bucket", "words", "counts").repartition("bucket").sortWithinPartitions("bucket")
    return lists.mapInArrow(add_up, "bucket int, words binary, counts binary, total bigint, seen bigint")


def beside_dictionary(
    lists: DataFrame, dictionary: DataFrame, meet: Callable[[int, list[bytes], np.ndarray], Callable[[list[bytes]], bytes]]
) -> DataFrame:
    """``block, bucket, values`` for every list of words of every block.

    ``meet`` gets a bucket with its distinct words and their counts, and
    returns what packs the values of a list. Lists stream past the dictionary
    of their bucket, so a task holds one of each, however many blocks there are.
    """

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = None
        for batch in batches:
            found = []
            for bucket, block, words, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if block is None:
                    values = meet(bucket, unpack_words(words), unpack_numbers(counts).astype(np.int64))
                else:
                    found.append((block, bucket, values(unpack_words(words))))
            columns = zip(*found, strict=True) if found else ([], [], [])
            types = (pa.int64(), pa.int32(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["block", "bucket", "values"])

    known = dictionary.select("bucket", F.lit(None).cast("bigint").alias("block"), "words", "counts")
    both = known.unionByName(lists.select("bucket", "block", "words", F.lit(None).cast("binary").alias("counts")))
    ordered = both.repartition("bucket").sortWithinPartitions("bucket", F.asc_nulls_first("block"))
    return ordered.mapInArrow(answer, "block bigint, bucket int, values binary")


def rebuild_documents(
    blocks: DataFrame,
    values: DataFrame,
    rebuild: Callable[[list[bytes], np.ndarray, np.ndarray], list[pa.Array]],
    schema: str,
    with_position: bool = False,
) -> DataFrame:
    """Put documents together from the values of their words.

    ``values`` has ``block, bucket, values`` for every list of every block.
    ``rebuild(values, places, lengths)`` gets the block's packed values in
    the order of the buckets, the place in them of every word of its
    documents one after another, and the documents' lengths; it returns one
    array per column that ``schema`` adds to ``doc_id``, and to ``position`` if
    that is wanted.
    """
    own_columns = {"doc_id": "doc_ids"} | ({"position": "positions"} if with_position else {})
    names = [part.split()[0] for part in schema.split(",")]

    def together(lists: pa.Table, block: pa.Table) -> pa.Table:
        packed = lists.sort_by("bucket")["values"].to_pylist()
        row = block.to_pylist()[0]
        places = unpack_numbers(row["places"])[unpack_numbers(row["numbers"])]
        columns = rebuild(packed, places, np.array(row["lengths"], np.int64))
        kept = [pa.array(row[listed], pa.int64()) for listed in own_columns.values()]
        return pa.Table.from_arrays([*kept, *columns], [*own_columns, *names])

    own = blocks.select("block", *own_columns.values(), "lengths", "numbers", "places")
    return own.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(
        lambda block, lists: together(lists, block), ", ".join([*(f"{name} bigint" for name in own_columns), schema])
    )
