"""Identify the language of a text: its family first, then the language within it.

A text is described by its three-byte sequences, hashed into a fixed number
of features. Linear support vector machines, one for each pair of classes,
vote for the language family; those for each pair of languages of that
family vote for the language. Closely related languages are thus told apart
by models that saw nothing else.

The models are fitted on a sample of at most about ``per_language`` labelled
texts of each language, which bounds the cost of fitting; every text is read
whole when it is identified.

Defined results for odd rows: a null text or one without a letter is
``und`` with score 0, and so is every text if no labelled text is given; a
language outside ``FAMILIES`` is a family of its own; rows without a
language teach nothing.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk pl cs sk bg sr hr sl mk be",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz",
    "indo-aryan": "hi bn mr ur pa gu ne",
}
UNKNOWN = "und"
FEATURES = 2048

#: Everything but letters of ASCII text is a gap between words.
_GAPS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))

#: One machine: the class it votes for above zero, the other one, weights, intercept.
Machine = tuple[str, str, np.ndarray, float]


def family_of(language: str) -> str:
    """The family of a language code."""
    return next((name for name, codes in FAMILIES.items() if language in codes.split()), language)


def describe(text: str | None) -> np.ndarray | None:
    """The features of a text, of length one; nothing if it has no letter."""
    import regex

    if not text or not regex.search(r"\p{L}", text):
        return None
    octets = np.frombuffer(b" " + text.lower().encode().translate(_GAPS) + b" ", np.uint8).astype(np.uint32)
    places = octets[:-2] * np.uint32(0x9E3779B1) + octets[1:-1] * np.uint32(0x85EBCA6B) + octets[2:] * np.uint32(0xC2B2AE35)
    features = np.sqrt(np.bincount(places >> np.uint32(21), minlength=FEATURES))
    return features / np.linalg.norm(features)


def fit(labelled: DataFrame, per_language: int = 1000) -> tuple[list[Machine], dict[str, list[Machine]]]:
    """Fit the machines on rows ``doc_id, text, lang``: between families, and within each."""
    labelled = labelled.where("lang is not null")
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().toLocalIterator()}
    if not sizes:
        return [], {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(describe)

    sample = labelled.where(drawn).select("lang", features(F.col("text")).alias("values")).where("values is not null")
    sample = sample.select("lang", array_to_vector("values").alias("features")).persist()
    languages = sorted(row.lang for row in sample.select("lang").distinct().toLocalIterator())
    members = defaultdict(list)
    for language in languages:
        members[family_of(language)].append(language)
    between = [_machine(sample, members[a], members[b], a, b) for a, b in combinations(sorted(members), 2)]
    within = {
        family: [_machine(sample, [a], [b], a, b) for a, b in combinations(codes, 2)] or [(codes[0], codes[0], np.zeros(FEATURES), 9.0)]
        for family, codes in members.items()
    }
    sample.unpersist()
    if not between:
        between = [(family, family, np.zeros(FEATURES), 9.0) for family in members]
    return between, within


def _machine(sample: DataFrame, ours: list[str], theirs: list[str], a: str, b: str) -> Machine:
    rows = sample.where(F.col("lang").isin(ours + theirs))
    rows = rows.select("features", F.col("lang").isin(ours).cast("double").alias("label"))
    model = LinearSVC(maxIter=40, regParam=0.001, standardization=False).fit(rows)
    return a, b, model.coefficients.toArray(), model.intercept


def vote(machines: list[Machine], features: np.ndarray) -> tuple[str, float]:
    """The class that wins the pairwise votes, and its mean share of them."""
    shares: dict[str, list[float]] = defaultdict(list)
    for a, b, weights, intercept in machines:
        share = 1 / (1 + np.exp(-2 * (weights @ features + intercept)))
        shares[a].append(share)
        if a != b:
            shares[b].append(1 - share)
    winner = max(sorted(shares), key=lambda name: sum(shares[name]) / len(shares[name]))
    return winner, float(np.mean(shares[winner]))


def identify(text: Column, machines: tuple[list[Machine], dict[str, list[Machine]]]) -> Column:
    """``lang_pred, score`` of a text column; the score lies between 0 and 1."""
    between, within = machines

    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            features = describe(text) if between else None
            if features is None:
                found.append((UNKNOWN, 0.0))
                continue
            family, sure = vote(between, features)
            language, share = vote(within[family], features)
            found.append((language, sure * share))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return of(text)
