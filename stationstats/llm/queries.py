"""The operators of this package over the tables of a folder.

Every function takes a Spark session and a folder and covers whole tables
and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationstats.llm import (
    byte_bpe,
    contamination,
    language_id,
    line_templates,
    personal_data,
    simhash,
    source_mixing,
    suffix_tree,
)
from stationstats.sources.tables import read_table


def hex_fingerprint(fingerprint: Column) -> Column:
    """A 64-bit fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of its near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", hex_fingerprint(F.col("fingerprint")))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document encoded with the public 50k vocabulary, and decoded again."""
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks_file())
    return byte_bpe.round_trip(read_table(spark, folder, "documents"), ranks)


def suffix_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability by a suffix tree learned from nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(True))
    scored = suffix_tree.score_texts(docs.select("doc_id", "text", (~held_out).alias("counted")))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, as learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    machines = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), machines).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's slot in a mix of all sources by balanced weights."""
    return source_mixing.mix_sources(read_table(spark, folder, "documents").select("doc_id", "source"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the lines that recur across documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's text holds personal data."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)],
        F.sha2(personal_data.span_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        personal_data.span_text(F.sort_array(F.concat("base", "found"))).alias("spans"),
        F.size("found").cast("bigint").alias("n_discovered"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document has passages of, and how many of its words they cover."""
    found = contamination.find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
