"""Fingerprint documents by what follows their common words.

Articles, prepositions and the like are spread evenly over natural prose and
are rare in tables, menus and other boilerplate. Each of them anchors a chain
of the content words that follow it, and the set of a text's chains is its
fingerprint. Two fingerprints are as alike as their sets overlap (Jaccard).
Sets can only be alike if their lengths are: the shorter one's share of the
longer one bounds the overlap, so sets fall into partitions by length, and a
comparison that cannot reach the wanted likeness is not made.

Defined results for odd rows: a text with few anchors is fingerprinted by the
chains at all of its words; a null or wordless text has an empty fingerprint,
which is like an empty one (1) and no other (0).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "the a an of to in is that it for on was be with as by are at from this or "
    "der die das und den des dem ein eine nicht von mit ist im auf für zu "
    "le la les de un une et est dans que qui pour sur du aux par "
    "el los las del y en se por con una para al"
).split()

MARK = "\u0001"


def signatures(text: Column, anchors: Sequence[str] = ANCHORS, chain: int = 3, enough: float = 0.06) -> Column:
    """The text's distinct chains as sorted 32-bit hashes, ``array<bigint>``.

    If fewer than the share ``enough`` of the words follow an anchor, every
    word starts a chain.
    """
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]++", " ")
    spaced = F.concat(F.lit(" "), words, F.lit(" "))
    marked = F.regexp_replace(spaced, f"(?<= )(?:{'|'.join(sorted(set(anchors)))}) ", MARK)
    content = F.split(F.trim(marked), " ")

    def chains(content: Column, anchored: bool) -> Column:
        def following(word: Column, i: Column) -> Column:
            parts = [word, *[F.get(content, i + k) for k in range(1, chain)]]
            hashed = F.xxhash64(F.translate(F.concat_ws(" ", *parts), MARK, "")).bitwiseAND(0xFFFFFFFF)
            return F.when(word.startswith(MARK) if anchored else word != "", hashed)

        return F.sort_array(F.array_distinct(F.array_compact(F.transform(content, following))))

    def chosen(content: Column) -> Column:
        anchors = F.size(F.filter(content, lambda word: word.startswith(MARK)))
        return F.when(anchors >= enough * F.size(content), chains(content, True)).otherwise(chains(content, False))

    # A one-element array binds the words, so that they are cut only once.
    return F.get(F.transform(F.array(content), chosen), 0)


def fingerprint_text(signature: Column) -> Column:
    """The signature set as text, eight hex digits for each chain."""
    return F.array_join(F.transform(signature, lambda s: F.lower(F.lpad(F.hex(s), 8, "0"))), "")


def length_partition(signature: Column, least: float = 0.8) -> Column:
    """The partition of a set's length.

    Sets with a likeness of ``least`` or more lie in the same partition or in
    neighbouring ones.
    """
    return F.floor(F.log(F.greatest(F.size(signature), F.lit(1))) / -F.log(F.lit(least))).cast("int")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """The Jaccard likeness of two signature sets; 0 if it is below ``least``.

    Sets whose lengths rule out ``least`` are not compared.
    """
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    exact = common / (shorter + longer - common)
    return (
        F.when(longer == 0, F.lit(1.0))
        .when((shorter == 0) | (shorter < least * longer), F.lit(0.0))
        .otherwise(F.when(exact >= least, exact).otherwise(0.0))
    )
