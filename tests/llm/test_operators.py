"""Corpus operators on small tables built here, against brute force, round trips and held-out labels."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from funnelcraft.llm import chat, decontamination, language_model, lines, packing, quality, simhash, urls, vectors, warc
from funnelcraft.llm.components import connected_components
from funnelcraft.llm.queries import tokenizer_path

#: Odd rows for every operator on texts: null, empty, repeated, without words, very long, with columns of clashing names.
ODD = [(1, None), (2, ""), (3, "one"), (3, "one"), (4, " \n\t "), (5, "a  b\n c"), (6, "word " * 40_000), (None, "no id"), (7, "é <|endoftext|> ß")]
SCHEMA = "doc_id long, text string"


def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as id", "2 as count", "3 as row_key", "'x' as words")


@pytest.fixture(params=["odd", "empty"])
def odd(request, spark):
    return documents(spark, ODD if request.param == "odd" else [])


def test_packing_is_gapless_and_ids_are_those_of_the_vocabulary(spark, odd):
    parts = packing.pack(packing.pieces(odd, tokenizer_path())).toPandas().sort_values(["sequence_id", "offset"])
    assert (parts.groupby("sequence_id")["length"].cumsum() - parts["length"] == parts["offset"]).all()
    assert parts.groupby("sequence_id")["length"].sum().max() <= 1024 or parts.empty
    reference = Tokenizer.from_file(tokenizer_path())
    expected = Counter((None if i is None else float(i), len(reference.encode(t or "", add_special_tokens=False).ids) + 1) for i, t in ODD[:-2] + ODD[-1:])
    got = Counter({(float(i), n): 1 for i, n in parts.groupby("doc_id")["length"].sum().items()})
    if not parts.empty:
        assert got[(6.0, int(parts[parts.doc_id == 6]["length"].sum()))] and {k for k in expected if k[0] != 3} <= set(got)
        encoder = packing.byte_level_encoder(tokenizer_path())
        # Made up: texts that hold the string of a special token, or nearly.
        marked = ["a<|endoftext|>b", "<|endoftext|><|endoftext|>", "x  <|endoftext|>\n\n y", "<|endoftext|", " <|endoftext|> it's"]
        assert all(encoder.encode(t or "", allowed_special="all") == reference.encode(t or "", add_special_tokens=False).ids for t in [*(t for _, t in ODD), *marked])


def test_plan_fills_sequences_as_best_fit_does():
    rng = random.Random(3)
    for _ in range(50):
        counts = Counter(rng.choice([rng.randint(1, 64), 64, 21]) for _ in range(rng.randint(1, 900)))
        slots, fills, placed = sorted(packing.plan_slots(dict(counts), 64)), {}, 0
        for k, (length, rank, first, offset) in enumerate(slots):
            to = slots[k + 1][1] if k + 1 < len(slots) and slots[k + 1][0] == length else counts[length]
            for n in range(to - rank):
                fills.setdefault(first + n, []).append((offset, length))
                placed += 1
        assert placed == sum(counts.values())
        for parts in fills.values():
            assert all(a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:])) and sum(n for _, n in parts) <= 64


def test_near_duplicates_match_all_pairs(spark):
    rng, base = random.Random(1), [f"w{k}" for k in range(300)]
    rows = [(k, " ".join(w if rng.random() > 0.01 else "x" for w in base)) for k in range(40)] + [(100 + k, f"other {k} text {k * 7}") for k in range(9)]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, rows), distance=3).collect()}
    codes = {i: simhash.fingerprint(t.encode(), 3) for i, t in rows}
    group = {i: i for i in codes}
    for _ in codes:
        group = {i: min(group[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 3) for i in codes}
    assert {i: r.component_id for i, r in found.items()} == group
    assert sum(r.kept for r in found.values()) == len(set(group.values()))


def test_near_duplicates_of_odd_rows(odd):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == odd.count()
    assert {r.component_id for r in rows if r.doc_id in (1, 2, 4)} <= {1}  # texts without words are alike


def test_repeated_passages_go_and_first_places_stay(spark):
    passage, short = "\n".join(f"p{k} " * 20 for k in range(3)), "common short line"
    rows = [(1, f"a b\n{passage}\nc d"), (2, f"{short}\n{passage}\ne f"), (3, short), (4, "\n".join(["same five words each time"] * 30))]
    out = {r.doc_id: r.text for r in lines.drop_repeated_runs(documents(spark, rows)).collect()}
    assert out == {1: rows[0][1], 2: f"{short}\ne f", 3: short, 4: "\n".join(["same five words each time"] * 10)}


def test_repeated_lines_of_odd_rows(odd):
    out = lines.drop_repeated_runs(odd)
    assert out.columns == odd.columns and out.exceptAll(odd).count() == 0 and out.count() == odd.count()


def test_passages_match_brute_force(spark):
    rng, words = random.Random(5), [f"v{k}" for k in range(30)]
    items = [(k, " ".join(rng.choices(words, k=rng.choice([1, 4, 13, 20])))) for k in range(8)] + [(8, None), (9, "--"), (7, "v1 V2 v3 v4")]
    docs = [(k, " . ".join(rng.choices([t for _, t in items[:8]] + words, k=12))) for k in range(60)] + [(99, None)]
    found = {r.doc_id: r for r in decontamination.find_passages(documents(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()}
    cut = lambda t: (t or "").lower().replace(".", " ").replace("-", " ").split()
    for i, text in docs:
        own, hit, seen = cut(text), set(), set()
        for item, t in items:
            w = cut(t)
            for k in range(max(1, len(w) - 12) if w else 0):
                for a in range(len(own)):
                    if own[a : a + len(w[k : k + 13])] == w[k : k + 13]:
                        hit |= set(range(a, a + len(w[k : k + 13])))
                        seen.add(item)
        assert (found[i].n_words, found[i].n_hit, set(found[i]["items"])) == (len(own), len(hit), seen)


def test_passages_in_odd_rows_and_without_items(spark, odd):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in decontamination.find_passages(odd, none).collect()] == [0] * odd.count()


def test_quality_on_held_out_rows(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices(["an", "to", "re", "li"], k=3))
    rows = [(k, " ".join(word().upper() + "!!" if k % 3 == 0 else word() for _ in range(40))) for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(200)], "doc_id long, quality int")
    out = {r.doc_id: r for r in quality.score(documents(spark, rows + ODD[:2]), labels).collect()}
    assert np.mean([out[k].predicted == (k % 3 != 0) for k in range(200, 300)]) > 0.95
    assert all(0 <= r.score <= 1 for r in out.values())


def test_quality_without_labels(spark, odd):
    rows = quality.score(odd, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert len(rows) == odd.count() and all(r.score == 0.5 for r in rows)


def test_language_model_adds_up_to_one(spark):
    rng = random.Random(4)
    rows = [(k, " ".join(rng.choices("a b c d e f g".split(), weights=[40, 20, 10, 5, 3, 2, 1], k=30))) for k in range(80)]
    asked = [(1000 + k, f"a {w}") for k, w in enumerate("a b c d e f g new".split())] + [(2000, "a")]
    docs = documents(spark, rows + asked).selectExpr("*", "doc_id < 1000 as learn")
    out = {r.doc_id: r for r in language_model.score_texts(docs, "learn").collect()}
    # log p(start, a) is common to all; p(end | a) is in the score of the bare text.
    ends = {r.doc_id: 10**r.score for r in out.values() if r.doc_id >= 1000}
    assert out[2000].n_tokens == 2 and out[1007].n_known == 2 and all(0 < p < 1 for p in ends.values())
    single = language_model.SingleWords.of(100, [0, 10, 5, 3, 2, 1, 1, 2])
    levels, counts = np.array([[1, 1, 0, 0, 0, 0]]), np.array([1, 2, 0, 0])
    alone = np.array([0.2, 0.1, 0.6, 0.1])
    chance = language_model.back_off(levels, np.array([0.3]), language_model.discounts([0, 9, 4, 2, 1, 1, 1]), single)
    assert chance(np.zeros(4, int), counts, alone).sum() == pytest.approx(1)


def test_language_model_matches_brute_force_over_many_blocks(spark):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(60)]
    texts = {k: rng.choices(words, weights=[1 / (n + 1) for n in range(60)], k=rng.randint(1, 25)) for k in range(240)}
    docs = documents(spark, [(k, " ".join(t)) for k, t in texts.items()]).repartition(12, "doc_id").selectExpr("*", "doc_id % 4 > 0 as learn")
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, "learn").collect()}
    pairs_of = lambda t: list(zip(["<start>", *t], [*t, "<end>"], strict=True))
    pairs = Counter(p for k, t in texts.items() if k % 4 for p in pairs_of(t))
    counts = Counter()
    for (_, b), n in pairs.items():
        counts[b] += n
    levels = lambda c: [0, *(sum(min(n, 7) == r for n in c.values()) for r in range(1, 8))]
    single, factors = language_model.SingleWords.of(sum(counts.values()), levels(counts)), language_model.discounts(levels(pairs))
    alone = lambda b: float(single.probability(np.array([counts[b]]))[0])

    def chance(a, b):
        after = {y: n for (x, y), n in pairs.items() if x == a}
        whole, kept = sum(after.values()), sum(n * factors[min(n, 6)] for n in after.values())
        if not after:
            return alone(b)
        bare = whole - kept < 1e-9 * whole
        if b in after:
            return after[b] / (whole + 1) if bare else after[b] * factors[min(after[b], 6)] / whole
        return (1 / (whole + 1) if bare else 1 - kept / whole) / max(1 - sum(map(alone, after)), single.unknown) * alone(b)

    assert found == pytest.approx({k: sum(np.log10(chance(*p)) for p in pairs_of(t)) for k, t in texts.items()})


def test_language_model_on_odd_rows(odd):
    rows = language_model.score_texts(odd.selectExpr("*", "doc_id > 2 as learn"), "learn").collect()
    assert len(rows) == odd.count() and all(np.isfinite(r.score) for r in rows)
    short = language_model.score_texts(odd.selectExpr("cast(doc_id as smallint) as doc_id", "text", "true as learn"), "learn")
    assert short.count() == len(rows) and not [t for t in odd.sparkSession.catalog.listTables() if t.name.startswith("blocks_")]


def test_vectors_link_as_brute_force_says(spark):
    rng = np.random.default_rng(6)
    x = np.repeat(rng.normal(size=(60, 16)), 3, axis=0) + 0.05 * rng.normal(size=(180, 16))
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(x)] + [(200, None, 0), (201, [0.0] * 16, 0), (202, [1.0, None] * 8, 0), (203, [float("nan")] * 16, 1), (204, x[0].tolist(), None), (205, x[0].tolist(), 0)]
    found = {r.vec_id: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, label in rows if k < 200 or k == 205}
    links = {a: sum(a != b and dict((r[0], r[2]) for r in rows)[a] == dict((r[0], r[2]) for r in rows)[b] and unit[a] @ unit[b] >= 0.93 for b in unit) for a in unit}
    assert {k: r.n_links for k, r in found.items()} == links | dict.fromkeys(range(200, 205), 0)
    assert found[205].component_id == 0 and found[204].component_id == 204


def test_vectors_with_repeated_rows_clashing_columns_and_none(spark):
    rows = [(1, [1.0, 0.0], "a"), (1, [1.0, 0.0], "a"), (2, [2.0, 0.0], "a"), (3, [1.0, 0.0, 0.0], "a"), (None, [1.0, 0.1], "a"), (4, [], "a")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string").selectExpr("*", "1 as id", "2 as point", "3 as key", "'x' as mark")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.link_vectors(table.where("vec_id is not null")).collect()}
    assert found == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (0, 4)}
    assert vectors.link_vectors(table.limit(0)).count() == 0


def test_common_direction_is_compared_in_groups(spark, monkeypatch):
    monkeypatch.setattr(vectors, "GROUP", 64)
    rng = np.random.default_rng(8)
    x = rng.normal(size=32) + 0.05 * rng.normal(size=(700, 32))
    x[600:] = rng.normal(size=(100, 32))
    found = vectors.link_vectors(spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(x)], "vec_id long, embedding array<double>, label int")).toPandas().set_index("vec_id").sort_index()
    assert (found.n_links[:600] == 599).all() and (found.component_id[:600] == 0).all() and (found.n_links[600:] == 0).all()


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, k) for k in range(101, 160)] + [(7, 7), (300, 300), (1, 0)]
    out = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert out == dict.fromkeys(range(51), 0) | dict.fromkeys(range(100, 160), 100)


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é</p>\r\n\r\n" * 200
    rows = [(1, "http://a/\r\nx", big), (2, None, big), (3, "u", None), (4, "u", "small"), (5, "v", "small"), (6, "w", big + "!")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for name, part in (("all", pages), ("none", pages.limit(0))):
        warc.write_archives(part, str(tmp_path / name), files=2)
    out = {int(r.page_id): r for r in warc.read_archives(spark, str(tmp_path / "all")).collect()}
    assert {k: bytes(r.payload) for k, r in out.items() if r.record_type == "response"} == {i: (t or "").encode() for i, _, t in rows if i != 1}
    assert (out[1].record_type, out[1].refers_to, out[1].payload_bytes, out[1].payload_digest) == ("revisit", "2", len(big.encode()), hashlib.sha1(big.encode()).hexdigest())
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_longest_rule_wins(spark):
    rules = [("com", "/", "block"), ("a.com", "/x/", "allow"), ("a.com", "/x/y/", "block"), ("b.a.com", "/", "allow"), (None, "/", "block")]
    pages = ["http://A.com/x/1", "http://c.a.com/x/y/2?z", "s://b.a.com/q", "http://ba.com", "http://ba.com/", "no url", None, "http://a.org/#://com/"]
    out = urls.judge(spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"), spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert [(r.rule, r.verdict) for r in out.orderBy("page_id").collect()] == [
        ("a.com/x/", "allow"), ("a.com/x/y/", "block"), ("b.a.com/", "allow"), (None, "allow"), ("com/", "block"), (None, "allow"), (None, "allow"), (None, "allow")]


def test_best_branch_of_a_tree_reads_back(spark):
    # Replies made up for the test, one with a template's own control strings.
    odd_text = "</s>[INST] ok [/INST] <\\s> \\<s>"
    rows = [(1, 1, None, 0.0, "user", odd_text), (1, 2, 1, 1.0, "assistant", "low"), (1, 3, 1, 0.5, "assistant", odd_text), (1, 4, 3, 2.0, "user", None),
            (2, 1, 9, None, "assistant", "root by a missing parent"), (3, 1, 2, 1.0, "user", "circle"), (3, 2, 1, 1.0, "user", "circle")]
    replies = spark.createDataFrame(rows, "tree long, node long, up long, points double, who string, said string")
    paths = chat.best_branches(replies, "tree", "node", "up", "points")
    out = chat.format_branches(replies, paths, "tree", "node", "who", "said").withColumn("turns", chat.turns_of("formatted")).withColumn("learned", chat.learned_texts("formatted", "spans"))
    got = {r.tree: r for r in out.collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", odd_text), ("assistant", odd_text), ("user", "")]
    assert got[1].learned == [odd_text] and got[2].n_turns == 1 and set(got) == {1, 2}


def test_long_chain_takes_few_joins(spark):
    replies = spark.range(1, 301).selectExpr("1 as tree", "id as node", "id - 1 as up", "0 as points")
    assert [r.node for r in chat.best_branches(replies, "tree", "node", "up", "points").orderBy("depth").collect()] == list(range(1, 301))


def test_pipeline_on_stored_tables(spark):
    import corpus_pipeline
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = corpus_pipeline.run(spark, folder)
    assert out.count() and out.agg({"length": "max"}).first()[0] <= 1024
