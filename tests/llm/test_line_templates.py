"""Recurring lines of any length. All texts are made up for these tests."""

from __future__ import annotations

from stationstats.llm import line_templates


def test_short_lines_recur_if_enough_documents_share_them(spark):
    texts = [f"text{chr(97 + i)}\nAll rights reserved.\nYes.\n{i} {i}" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {i: text if i == 0 else text.replace("All rights reserved.\n", "") for i, text in enumerate(texts)}
    few = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs.where("doc_id < 10")).collect()}
    assert few == dict(enumerate(texts[:10]))


def test_a_leaf_holds_several_templates(spark):
    names = ["ann", "bob", "cat", "dan", "eve"]
    forms = ["the user called {} has signed in from home", "the user called {} was refused at our gate", "the user called {} lost all of their files"]
    texts = [f"{name} is here\n" + "\n".join(form.format(name) for form in forms) for name in names]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {i: texts[0] if i == 0 else f"{name} is here" for i, name in enumerate(names)}
