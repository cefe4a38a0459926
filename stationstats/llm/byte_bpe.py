"""Encode texts with a byte-level BPE vocabulary, and decode them.

The vocabulary is a file of ranks: one token per line, its bytes in base64
and its id. The split pattern cuts a text into pre-tokens, which are encoded
separately. Each distinct pre-token of the corpus is encoded once, in one
shuffle of the distinct words; see :mod:`stationstats.llm.word_blocks`.

Encoded texts are packed as little-endian unsigned 32-bit ids, the layout
that training shards use. Defined results for odd rows: a null or empty text
has no ids; repeated rows are encoded as often as they occur; control
strings in a text are ordinary text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationstats.llm.word_blocks import (
    BLOCK_CHARS,
    bucket_lists,
    deal_blocks,
    pack_numbers,
    rebuild_documents,
    unpack_numbers,
    unpack_words,
)

#: Contractions, words, numbers and punctuation with one leading space, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_ranks_file() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    block_chars: int = BLOCK_CHARS,
    with_decoded: bool = False,
) -> DataFrame:
    """``doc_id, ids`` for every row ``doc_id, text``; the ids are packed.

    ``with_decoded`` adds ``decoded``, the bytes that the ids stand for, read
    back from them in the same task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def split(text: str) -> list[str]:
        import regex

        return regex.findall(pattern, text)

    def encode_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tiktoken import Encoding

        encoding = Encoding("ranks", pat_str=pattern, mergeable_ranks=shared.value, special_tokens={})
        current, known = None, {}
        for batch in batches:
            packed = []
            for bucket, words in zip(batch["bucket"].to_pylist(), batch["words"].to_pylist(), strict=True):
                if bucket != current:
                    current, known = bucket, {}
                pieces = []
                for word in unpack_words(words):
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = np.array(encoding.encode_ordinary(word.decode()), "<u4")
                    pieces.append(ids)
                sizes = pack_numbers(np.fromiter(map(len, pieces), np.int64, len(pieces)))
                packed.append(len(sizes).to_bytes(4, "little") + sizes + pack_numbers(np.concatenate(pieces)))
            columns = [batch["block"], batch["bucket"], pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "bucket", "values"])

    def rebuild(values: list[bytes], places: np.ndarray, lengths: np.ndarray) -> list[pa.Array]:
        ends = [4 + int.from_bytes(v[:4], "little") for v in values]
        none = np.zeros(0, "<u4")
        sizes = np.concatenate([none, *(unpack_numbers(v[4:end]) for v, end in zip(values, ends, strict=True))])
        ids = np.concatenate([none, *(unpack_numbers(v[end:]) for v, end in zip(values, ends, strict=True))])
        packed = _join_pieces(ids, sizes, places, lengths)
        if not with_decoded:
            return [packed]
        table = {rank: token for token, rank in shared.value.items()}
        return [packed, pa.array((bytes_of(p.as_py(), table) for p in packed), pa.binary(), size=len(packed))]

    with_position = "position" in docs.columns
    own = ["doc_id", "text", *["position"] * with_position]
    blocks = deal_blocks(docs.select(*own, F.lit(False).alias("counted")), split, block_chars)
    lists = bucket_lists(blocks).select("block", "bucket", "words").repartition("bucket").sortWithinPartitions("bucket")
    encoded = lists.mapInArrow(encode_lists, "block bigint, bucket int, values binary")
    schema = "ids binary, decoded binary" if with_decoded else "ids binary"
    return rebuild_documents(blocks, encoded, rebuild, schema, with_position)


def _join_pieces(ids: np.ndarray, sizes: np.ndarray, places: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """For each document, the ids of the words at its places, put together."""
    sizes = sizes.astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    ends = np.cumsum(lengths)
    joined = []
    for begin, end in zip((ends - lengths).tolist(), ends.tolist(), strict=True):
        own = places[begin:end]
        size = sizes[own]
        before = np.cumsum(size) - size
        joined.append(ids[np.repeat(starts[own] - before, size) + np.arange(size.sum())])
    offsets = np.cumsum([0, *(4 * len(part) for part in joined)]).astype("<i8")
    flat = np.concatenate([np.zeros(0, "<u4"), *joined])
    packed = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
    return packed.cast(pa.binary())


def bytes_of(ids: bytes, table: dict[int, bytes]) -> bytes:
    """The bytes of packed ids, looked up in the table of token bytes."""
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that packed ``ids`` stand for, looked up in the table of token bytes.

    The table is as large as the vocabulary, whatever the corpus. An id
    outside it fails the job.
    """
    table = {rank: token for token, rank in ranks.items()}

    @F.pandas_udf("binary")
    def of(packed: pd.Series) -> pd.Series:
        return packed.map(lambda ids: bytes_of(ids, table))

    return of(ids)


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode ``doc_id, text``, decode the ids, and digest both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``. A text whose
    own digest differs from ``decoded_sha256`` was not encoded losslessly.
    """
    encoded = encode(docs, ranks, with_decoded=True)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
