"""Brief grounding on documents and texts with hand-traced results."""

import json

from funnelcraft.operators import grounding as g


def test_facts_and_spellings_of_one_document(spark):
    # A document made up for the test; the expected spellings are written out by hand.
    doc = json.dumps({"rate": 0.25, "users": [1500, None, True], "label": "Week 4 of 12"})
    docs = spark.createDataFrame([(1, doc), (2, '{"cut": 1')], "doc_id bigint, doc_json string")
    facts = g.metric_facts(docs)
    assert {(r.doc_id, r.kind, r.value) for r in facts.collect()} == {
        (1, "float", "0.25"), (1, "int", "1500"), (1, "text", "Week 4 of 12")}
    assert {r.spelling for r in g.allowed_numbers(facts).collect()} >= {"0.25", "25", "25.0", "25.00", "1500", "1,500", "4", "12"}


def test_hand_traced_vectors(spark):
    # Facts and texts made up for the test.
    doc = json.dumps({"a": 0.5159, "b": 8234, "c": -8.1, "d": "Sep 2025"})
    docs = spark.createDataFrame([(1, doc)], "doc_id bigint, doc_json string")
    spell = g.allowed_numbers(g.metric_facts(docs))
    texts = ["51.6% of 8,234", "51.60%", "rose 8.1 in 2025, again", "37% in week 4",
             "51.7% of 1,234", "800 users"]
    briefs = spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)],
                                   "brief_id bigint, doc_id bigint, text string")
    loose = {r.brief_id: list(r.ungrounded) for r in g.ungrounded_numbers(briefs, spell).collect()}
    strict = {r.brief_id: list(r.ungrounded) for r in g.ungrounded_numbers(briefs, spell, True).collect()}
    assert loose == {0: [], 1: [], 2: [], 3: [], 4: ["1,234", "51.7"], 5: []}
    assert strict[5] == ["800"]


def test_unicode_digits_and_missing_document(spark):
    # Texts made up for the test: Arabic-Indic and full-width digits.
    docs = spark.createDataFrame([(1, json.dumps({"x": 4521}))], "doc_id bigint, doc_json string")
    spell = g.allowed_numbers(g.metric_facts(docs))
    briefs = spark.createDataFrame(
        [(1, 1, "٤٥٢١ users and ٣٧"), (2, 9, "4521 users"), (3, 1, None)],
        "brief_id bigint, doc_id bigint, text string")
    got = {r.brief_id: list(r.ungrounded) for r in g.ungrounded_numbers(briefs, spell).collect()}
    assert got == {1: ["٤٥٢١"], 2: ["4521"]}


def test_token_budget_boundary(spark):
    # Requests made up for the test: the default budget fits 26,003 characters but not 26,004.
    docs = spark.createDataFrame([(1, "x" * 26003), (2, "x" * 26004)], "doc_id bigint, doc_json string")
    briefs = spark.createDataFrame([(10, 1, "unknown/m"), (11, 2, "unknown"), (12, 3, "Acme/x")],
                                   "brief_id bigint, doc_id bigint, model string")
    limits = spark.createDataFrame([("acme", 10, 20)], "provider string, max_tokens int, token_budget int")
    rows = {r.brief_id: r for r in g.token_budget(briefs, docs, limits).collect()}
    assert rows[10].total_tokens == 8000 and not rows[10].over_budget
    assert rows[11].total_tokens == 8001 and rows[11].over_budget
    assert rows[12].provider == "Acme" and rows[12].max_tokens == 1500 and rows[12].input_tokens == 0
