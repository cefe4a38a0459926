"""The corpus operators against brute force and exact round trips.

All texts are made up for these tests, personal data included.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationstats.llm import (
    byte_bpe,
    chat,
    components,
    language_id,
    line_templates,
    personal_data,
    simhash,
    source_mixing,
    spot_signatures,
    suffix_tree,
    word_blocks,
)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PROSE = "the quick fox of the north ran over a frozen lake and into the dark wood with a hare"
ODD_TEXTS = [None, "", " \n\t", PROSE, PROSE, "x" * 50_000, "wort " * 20_000, "a\x00b \U0001f600 é", "<|end|> \\ <\\|"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, text, None, None if i % 2 else "web", None) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[3:4], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_encoding_equals_the_tokenizer_and_decodes_exactly(spark, odd_docs):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(odd_docs, ranks, block_chars=60_000)
    rows = encoded.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("back")).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        text = ODD_TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_packed_numbers_read_back():
    numbers = np.array([0, 191, 192, 14527, 14528, 2**32 - 1, 5], np.uint32)
    assert word_blocks.unpack_numbers(word_blocks.pack_numbers(numbers)).tolist() == numbers.tolist()
    assert word_blocks.unpack_words(word_blocks.pack_pieces([b"", b"ab", b"c"])) == [b"", b"ab", b"c"]
    # A text that comes again much later takes hardly more space.
    text = np.random.default_rng(1).integers(0, 190, 100_000)
    assert len(word_blocks.pack_numbers(np.tile(text, 2))) < 1.1 * len(word_blocks.pack_numbers(text))


@pytest.mark.parametrize("limit", [10_000, 7])
def test_fingerprint_links_equal_brute_force(spark, limit):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
    prints = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres for a, b in rng.integers(0, 63, (25, 2))}
    rows = [(p, i) for i, p in enumerate(sorted(prints))]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "fingerprint bigint, first_id bigint"), 2, limit)
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for p, i in rows:
        for q, j in rows[:i]:
            if (p ^ q).bit_count() <= 2:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    assert all(got.get(i, i) == root(i) for _, i in rows)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(odd_docs).collect()}
    assert found[0] == found[1] == found[2] == (0, 0)
    assert found[3][1] == found[4][1] == 3
    assert simhash.near_duplicates(no_docs).count() == 0


def test_conversations_read_back(spark):
    turns = [("user", "a <|end|> b"), ("assistant", "<\\|x"), (None, None), ("assistant", "c<")]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(turns)]
    texts = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_conversations(texts.withColumn("parts", chat.text_part(F.col("text"))))
    row = formatted.select(
        chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    ).first()
    assert [tuple(t) for t in row.turns] == [(r or "", t or "") for r, t in turns]
    assert row.loss == "<\\|xc<"


def test_attachments_become_placeholders_in_order(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2), ("audio", None, "b.wav", None), ("map", None, "c", 3)]
    rows = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id bigint, turn bigint, role string, parts array<{chat.PART_TYPE}>")
    row = chat.format_conversations(rows).first()
    assert row.formatted == "<|turn|>user<|text|>see <|image|><|audio|><|attachment|><|end|>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 1152), ("audio", "b.wav", 25), ("map", "c", 3)]
    assert row.attachment_tokens == 1180


def test_recurring_lines_keep_their_first_place(spark, odd_docs, no_docs):
    notice = "this page was printed on day {} by our press"
    texts = ["one\n" + notice.format(1), notice.format(22) + "\ntwo", "three\n" + notice.format(3) + "\nfour", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.n_dropped) for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("two", 1), 2: ("three\nfour", 1), 3: (None, 0)}
    assert line_templates.drop_recurring_lines(odd_docs).count() == odd_docs.count()
    assert line_templates.drop_recurring_lines(no_docs).count() == 0


def test_patterns_discover_unlisted_identifiers(spark, no_docs):
    values = ["bob@x.org", "amy@y.org", "10.0.0.1", "+1 (234) 555-1234", "QX-8812-77"]
    rows = [(i, f"hello\nmy badge number {v} today") for i, v in enumerate(values)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"))
    got = {r.doc_id: ([tuple(s)[1:] for s in r.base], [tuple(s)[1:] for s in r.found]) for r in found.collect()}
    for i, value in enumerate(values):
        span = [(22, 22 + len(value))]
        assert got[i] == ((span, []) if i < 4 else ([], span))
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_each_source_stays_within_one_block_of_its_weight():
    given = {"a": 0.33, "b": 0.0123, "c": 1e-5} | {f"s{i}": (1 - 0.33 - 0.0123 - 1e-5) / 17 for i in range(17)}
    weights = source_mixing.target_shares(list(given.values()))
    assert weights == pytest.approx(list(given.values()))
    seen = [0] * len(weights)
    for n, (source, block, slot) in enumerate(source_mixing.schedule([20_000] * len(weights), weights)):
        assert (block, slot) == (seen[source], n)
        seen[source] += 1
        # Weights such as 0.33 have no exact binary form, so a whole block may be exceeded by rounding.
        assert all(abs(k - w * (n + 1)) < 1 + 1e-6 for k, w in zip(seen, weights, strict=True))
        if n == 30_000:
            break


def test_mixing_takes_any_number_of_sources_and_reports_their_weights(spark):
    docs = spark.range(20_100).selectExpr("id as doc_id", "cast(id as string) as source")
    assert source_mixing.mix_sources(docs).select("slot").distinct().count() == 20_100
    few = docs.where("doc_id < 2")
    rows = source_mixing.mix_sources(few, {"0": 0.12345, "1": 0.87655}).collect()
    assert {r.source: r.target_weight for r in rows} == pytest.approx({"0": 0.12345, "1": 0.87655})


def test_mixing_places_every_document_once(odd_docs, no_docs):
    rows = source_mixing.mix_sources(odd_docs, block_docs=2).collect()
    assert len(rows) == odd_docs.count() == len({(r.slot, r.place) for r in rows})
    assert source_mixing.mix_sources(no_docs).count() == 0


def test_languages_of_held_out_texts(spark, sf001, no_docs):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    machines = language_id.fit(docs.where("doc_id % 2 = 0"))
    found = docs.where("doc_id % 2 = 1").select("lang", language_id.identify(F.col("text"), machines).alias("f"))
    assert found.select(F.avg((F.col("lang") == F.col("f.lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(None,), ("12 34 !",)], "text string").select(language_id.identify(F.col("text"), machines).alias("f"))
    assert [tuple(r.f) for r in odd.collect()] == [("und", 0.0)] * 2
    assert language_id.fit(no_docs) == ([], {})


def test_text_scores_are_probabilities_and_count_tokens(odd_docs, no_docs):
    rows = {r.doc_id: r for r in suffix_tree.score_texts(odd_docs.withColumn("counted", F.col("doc_id") != 5)).collect()}
    assert rows[0].n_tokens == rows[2].n_tokens == 1
    assert rows[3].n_tokens == len(PROSE.split()) + 1
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows.values())
    assert suffix_tree.score_texts(no_docs.withColumn("counted", F.lit(True))).count() == 0


def test_spot_signatures(spark):
    rows = [(PROSE, PROSE), (PROSE, PROSE + " again"), (None, ""), (PROSE, "")]
    sets = spark.createDataFrame(rows, "a string, b string").select(
        *[spot_signatures.signatures(F.col(c)).alias(c) for c in "ab"]
    )
    got = [r[0] for r in sets.select(spot_signatures.likeness(F.col("a"), F.col("b"))).collect()]
    assert got[0] == 1.0 and 0.5 < got[1] <= 1.0 and got[2:] == [1.0, 0.0]
