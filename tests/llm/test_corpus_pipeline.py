"""The corpus pipeline's last stages. All texts are made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from stationstats.llm import source_mixing
from stationstats.llm.staging import stage


def test_the_result_holds_the_order_of_the_mix(spark):
    rows = [(i, f"text number {i}", "en", "web" if i % 3 else "books", 10) for i in range(400)]
    docs = stage(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"), "made-up")
    wanted = [r.doc_id for r in source_mixing.mix_sources(docs).orderBy("slot", "place").collect()]
    mixed = stage(corpus_pipeline.mix_in_order(spark, docs, ""), "mixed")
    encoded = corpus_pipeline.encode_texts(spark, mixed, "").collect()
    assert sorted(r.position for r in encoded) == list(range(400))
    assert [r.doc_id for r in sorted(encoded, key=lambda r: r.position)] == wanted


ENGLISH = "the cat sat on the mat and the dog ran over the hill with a stick in the morning while it was raining"
GERMAN = "der hund und die katze liefen durch den wald weil es am morgen auf dem berg noch nicht geregnet hatte"
NOTICE = "this notice stands under every single page of ours"


def made_up_documents(spark):
    words, rng = {"en": ENGLISH.split(), "de": GERMAN.split()}, random.Random(4)
    rows = []
    for i in range(60):
        lang = "en" if i % 2 else "de"
        own = " ".join(rng.choice(words[lang]) for _ in range(60))
        rows.append((i, f"{own}\n{NOTICE}", lang if i > 3 else None, "web" if i % 3 else "books", 10))
    rows += [(100, "12345 ... 678", "en", "web", 13), (101, rows[7][1], "en", "web", 10), rows[8]]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")


def test_every_stage_takes_effect(spark):
    docs = stage(made_up_documents(spark), "made-up")
    named = stage(corpus_pipeline.keep_identified(spark, docs, ""), "named")
    langs = {r.doc_id: r.lang for r in named.collect()}
    assert 100 not in langs and len(langs) == 61
    assert [langs[i] for i in range(4)] == ["de", "en", "de", "en"]

    shortened = stage(corpus_pipeline.drop_boilerplate(spark, named, ""), "shortened")
    assert shortened.where(F.col("text").contains(NOTICE)).count() == 1

    single = stage(corpus_pipeline.keep_one_of_each_group(spark, named, ""), "single")
    assert sorted(r.doc_id for r in single.collect()) == list(range(60))
    assert single.columns == docs.columns
