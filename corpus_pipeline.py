"""Turn the documents of a folder into token ids for training, stage by stage.

Each stage is a function of a session, the documents that the stage before
it kept, and the folder; its result is written as Parquet and read again as
the next stage's documents. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationstats.llm import byte_bpe, language_id, line_templates, simhash, source_mixing
from stationstats.llm.staging import stage
from stationstats.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text has a language, which those without a label get; texts without any letter go."""
    predicted = language_id.identify(F.col("text"), language_id.fit(docs))["lang_pred"]
    named = docs.select("*", predicted.alias("predicted language")).where(F.col("predicted language") != language_id.UNKNOWN)
    return named.withColumn("lang", F.coalesce("lang", "predicted language")).select(*docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that recur across them."""
    kept = line_templates.drop_recurring_lines(docs)
    shortened = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", shortened.cast("bigint")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, once if its row is repeated."""
    found = simhash.near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    others = found.where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns).distinct()


def mix_in_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in the order of the mix: part file by part file, row by row."""
    return source_mixing.mix_sources(docs).orderBy("slot", "place").select(*docs.columns)


def in_file_order(docs: DataFrame) -> DataFrame:
    """``docs``, read from part files, with each row's ``position`` in them all."""
    placed = docs.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # Part numbers beyond five digits make the name longer.
    before = Window.orderBy(F.length("_name"), "_name").rowsBetween(Window.unboundedPreceding, -1)
    files = placed.groupBy(F.col("_file").alias("_name")).agg(F.count(F.lit(1)).alias("_rows"))
    files = files.select("_name", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    joined = placed.join(F.broadcast(files), F.col("_file") == F.col("_name"))
    return joined.select(*docs.columns, (F.col("_before") + F.col("_row")).alias("position"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's ``position`` in the mix and token ids, packed as little-endian unsigned 32-bit integers.

    The position counts from 0 through the rows of the part files that
    ``docs`` is read from, in their order.
    """
    return byte_bpe.encode(in_file_order(docs), byte_bpe.read_ranks(byte_bpe.default_ranks_file()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_identified),
    ("recurring lines", drop_boilerplate),
    ("near-duplicates", keep_one_of_each_group),
    ("source mixing", mix_in_order),
    ("byte-level BPE encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
