"""Interleave the documents of several sources by target weights.

Each source's documents are shuffled and cut into blocks. Block ``j`` of a
source with weight ``w`` may be placed from slot ``(j - 1) / w`` on and is due
by slot ``j / w``; each slot takes the released block that is due first. At
every slot, each source is then less than one block away from its weight,
however long the mix, until it has run out.

The slots of all blocks are worked out in one pass that holds one block of each
source at a time. Documents are numbered by many tasks, split by hash, so that
a source may hold most of them.

Defined results for odd rows: documents without a source form a source of
their own; repeated rows are placed as often as they occur; sources without a
given weight share a thousandth of the mix. Every document is placed exactly
once: a slot for which no block is released stays empty.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationstats.llm.staging import stage

#: Share of the mix, at most, for all sources without a given weight.
UNWEIGHTED_SHARE = 0.001
#: Weights are counted in parts of this size, so that no rounding adds up.
PARTS = 1 << 40
ROWS_AT_ONCE = 50_000


def balanced_weights(sizes: Sequence[int], power: float = 0.5) -> list[float]:
    """Weights between equal shares (power 0) and shares by size (power 1)."""
    return [n**power for n in sizes]


def target_shares(weights: Sequence[float | None]) -> list[float]:
    """Weights as shares of the mix; those that are missing or not positive share :data:`UNWEIGHTED_SHARE`."""
    given = [max(w or 0.0, 0.0) for w in weights]
    total, without = sum(given), given.count(0.0)
    if not total:
        return [1 / len(given)] * len(given)
    spare = UNWEIGHTED_SHARE if without else 0.0
    return [(1 - spare) * w / total if w else spare / without for w in given]


def schedule(blocks: Sequence[int], shares: Sequence[float]) -> Iterator[tuple[int, int, int]]:
    """``source, block, slot`` for all blocks in order of their slots, the earliest due first.

    ``blocks`` has the number of blocks of each source.
    """
    parts = [max(1, round(share * PARTS)) for share in shares]
    total = sum(parts)
    waiting = [(0, i, 0) for i, n in enumerate(blocks) if n]  # by release
    ready: list[tuple[int, int, int]] = []  # by deadline
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, i, block = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * total // parts[i]), i, block))
        _, i, block = heapq.heappop(ready)
        yield i, block, slot
        slot += 1
        if block + 1 < blocks[i]:
            heapq.heappush(waiting, ((block + 1) * total // parts[i], i, block + 1))


def plan_slots(sizes: DataFrame, weights: Mapping[str | None, float] | None, block_docs: int) -> DataFrame:
    """``_source, _block, _slot, _weight`` for all blocks of the sources ``source, count``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(2)), strict=True)),
            key=lambda row: (row[0] is not None, row[0] or ""),
        )
        names, counts = [row[0] for row in rows], [row[1] for row in rows]
        shares = target_shares([weights.get(name) for name in names] if weights else balanced_weights(counts)) if rows else []
        placed = schedule([-(-n // block_docs) for n in counts], shares)
        while some := list(islice(placed, ROWS_AT_ONCE)):
            source, block, slot = zip(*some, strict=True)
            columns = [
                pa.array([names[i] for i in source], pa.string()),
                pa.array(block, pa.int64()),
                pa.array(slot, pa.int64()),
                pa.array([shares[i] for i in source], pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["_source", "_block", "_slot", "_weight"])

    schema = "_source string, _block bigint, _slot bigint, _weight double"
    return sizes.select("source", "count").repartition(1).mapInArrow(place, schema)


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_docs: int = 50) -> DataFrame:
    """``docs`` with ``target_weight, block, slot, place``, in no order.

    The mix is the order of ``slot``, then ``place``. ``weights`` maps
    sources to target weights; by default they are balanced between equal
    shares and sizes.
    """
    sizes = stage(docs.groupBy("source").count(), "source-sizes")
    plan = stage(plan_slots(sizes, weights, block_docs), "source-slots")
    # Number each source's documents in hash order, part by part.
    parts = max(64, (sizes.agg(F.sum("count")).first()[0] or 0) // 50_000)
    hashed = docs.withColumn("_hash", F.xxhash64("doc_id")).withColumn("_part", F.pmod("_hash", F.lit(parts)))
    before = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        hashed.groupBy("source", "_part")
        .count()
        .select(F.col("source").alias("_s"), F.col("_part").alias("_p"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    )
    inside = Window.partitionBy("source", "_part").orderBy("_hash", "doc_id")
    numbered = hashed.withColumn("_n", F.row_number().over(inside))
    numbered = numbered.join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_p")))
    number = F.col("_before") + F.col("_n") - 1
    placed = (
        numbered.withColumn("block", F.floor(number / block_docs))
        .withColumn("place", number % block_docs)
        .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
    )
    return placed.select(*docs.columns, F.col("_weight").alias("target_weight"), "block", F.col("_slot").alias("slot"), "place")
