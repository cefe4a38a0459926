"""Discovery of identifiers. All personal data is made up for these tests."""

from __future__ import annotations

from stationstats.llm import personal_data


def test_weak_patterns_make_instances_of_others_likelier(spark):
    known = ["bob@x.org", "amy@y.org", "eve@z.org"]
    unlisted = [f"QX-88{i}-K" for i in range(10, 27)]
    staff = [f"the staff number {value} again" for value in known + unlisted]
    weak = [f"a {pair} {value} again" for pair in ("badge code", "entry pass") for value in known * 36 + unlisted + ["word"] * 55]
    docs = spark.createDataFrame(list(enumerate(staff + weak)), "doc_id bigint, text string")
    found = personal_data.find_personal_data(docs).where("size(found) > 0").collect()
    assert sorted(r.doc_id for r in found) == list(range(3, 20))


def test_discovered_identifiers_induce_further_patterns(spark):
    known = ["bob@x.org", "amy@y.org", "eve@z.org", "kim@x.org", "lee@y.org", "ann@z.org", "joe@x.org"]
    first = ["QX-8810-K", "QX-8811-K", "QX-8812-K"]
    staff = [f"the staff number {value} again" for value in known + first]
    # Only identifiers without a known form stand after these words.
    badge = [f"a badge code {value} again" for value in [*first * 3, "ZZ/77/10"]]
    plain = ["a room label AB-1234 again", "a badge holder spoke again"]
    docs = spark.createDataFrame(list(enumerate(staff + badge + plain)), "doc_id bigint, text string")
    found = personal_data.find_personal_data(docs).where("size(found) > 0").collect()
    assert sorted(r.doc_id for r in found) == list(range(7, 20))
    (last,) = [r for r in found if r.doc_id == 19]
    assert [(s.start, s.end) for s in last.found] == [(13, 21)]


def test_odd_texts_have_spans_of_their_own(spark):
    rows = [(1, None), (2, "mail bob@x.org"), (2, "mail bob@x.org"), (3, "word 1234567 " * 20_000), (None, "to amy@y.org")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, len(r.base), len(r.found)) for r in found) == [(0, 1, 0), (1, 0, 0), (2, 1, 0), (2, 1, 0), (3, 0, 0)]
