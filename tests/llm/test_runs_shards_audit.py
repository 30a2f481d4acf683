"""Runs of repeated words, exact shards and the audit of filters, against brute force on rows built here."""

import hashlib
import random
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelcraft.llm import filter_audit, queries, repetition, sharding

#: Odd rows: null, empty, without words, repeated, very long, and without an id.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "a  a\ta\na a a"), (4, "a  a\ta\na a a"), (5, "word " * 30_000), (None, "é é é é é É"), (6, "x" * 500_000)]


def documents(spark, rows):
    """With more columns whose names the operators might use themselves."""
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as count", "3 as shard", "'x' as runs", "4 as slot")


def runs_by_hand(words):
    """Every run of ``words`` as (start, length, period), by trying all periods at all places."""
    n, found = len(words), []
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            stretch = words[i : j + p]
            smaller = any(all(a == b for a, b in zip(stretch, stretch[q:])) for q in range(1, p))
            if j > i and len(stretch) >= max(6, 4 * p) and not smaller:
                found.append((i, len(stretch), p))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force(spark):
    rng = random.Random(11)
    texts = [rng.choices("ab", k=rng.randint(0, 60)) for _ in range(300)]
    texts += [sum((rng.choices("abC", k=rng.randint(1, 9)) * rng.randint(1, 9) for _ in range(4)), []) for _ in range(300)]
    texts += ["A a A a A a A a".split(), ["x"] * 5, ["x"] * 6]
    docs = documents(spark, [(k, rng.choice(["", " "]) + rng.choice([" ", "\n", "\t "]).join(t)) for k, t in enumerate(texts)])
    out = {r.doc_id: r for r in repetition.collapse_runs(docs).collect()}
    digests = {r.doc_id: r for r in queries.digest_runs(docs).collect()}
    for k, words in enumerate(texts):
        runs = runs_by_hand(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        left = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert ([tuple(r) for r in out[k].runs], out[k].collapsed, out[k].n_words) == (runs, left, len(words))
        s, n, p = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
        d = digests[k]
        assert (d.n_runs, d.start, d.length, d.period, d.exponent_milli) == (len(runs), s, n, p, n and 1000 * n // p)
        assert d.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()


def test_runs_of_odd_rows(spark):
    rows = repetition.collapse_runs(documents(spark, ODD)).collect()
    got = Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in rows)
    assert got == Counter([(1, 0, (), ""), (2, 0, (), ""), (3, 0, (), ""), (4, 6, ((0, 6, 1),), "a"), (4, 6, ((0, 6, 1),), "a"),
                           (5, 30_000, ((0, 30_000, 1),), "word"), (None, 6, (), "é é é é é É"), (6, 1, (), "x" * 500_000)])
    assert repetition.collapse_runs(documents(spark, [])).count() == 0


def placed(df):
    """Rows by shard and slot, after a check that slots have no gaps and counts differ by one at most."""
    rows = sorted(df.collect(), key=lambda r: (r.shard, r.slot))
    sizes = Counter(r.shard for r in rows)
    assert [r.slot for r in rows] == [k for s in sorted(sizes) for k in range(sizes[s])]
    return rows, sizes


def test_shards_are_exact_and_complete(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BIN", 16)  # several bins per shard
    docs = documents(spark, [(k, f"t{k % 7}") for k in range(1003)]).repartition(5, "text")
    rows, sizes = placed(sharding.shuffle_into_shards(docs, 10))
    assert sorted(sizes.values()) == [100] * 7 + [101] * 3
    assert sorted(r.doc_id for r in rows) == list(range(1003)) and rows[0].asDict().keys() == set(docs.columns)
    again, _ = placed(sharding.shuffle_into_shards(docs, 10))
    other, _ = placed(sharding.shuffle_into_shards(docs, 10, seed=1))
    order = lambda out: [r.doc_id for r in out]
    assert order(rows) == order(again) != order(other)


def test_shards_of_odd_rows(spark):
    rows, sizes = placed(sharding.shuffle_into_shards(documents(spark, ODD), 3))
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(ODD) and sorted(sizes.values()) == [2, 3, 3]
    assert placed(sharding.shuffle_into_shards(documents(spark, ODD[:2]), 9))[1].total() == 2
    assert sharding.shuffle_into_shards(documents(spark, []), 3).count() == 0


def test_communication_matrix_has_given_sums_and_even_chances():
    edges, sizes, seen = np.array([0, 3, 3, 10, 12]), (4, 4, 4), []
    for seed in range(4000):
        matrix = np.array([sharding.rows_to_shards(edges, b, sizes, seed) for b in range(4)])
        assert (matrix >= 0).all() and tuple(matrix.sum(0)) == sizes and (matrix.sum(1) == np.diff(edges)).all()
        seen.append(matrix)
    assert np.abs(np.mean(seen, 0) - np.diff(edges)[:, None] / 3).max() < 0.05
    # Of 4 rows in a shard, how many come from the third block, which has 7 of the 12 rows.
    chance = [sum(m[2, 0] == k for m in seen) / 4000 for k in range(5)]
    assert chance == pytest.approx([5 / 495, 70 / 495, 210 / 495, 175 / 495, 35 / 495], abs=0.03)


def test_draws_of_very_large_counts():
    rng = np.random.default_rng(1)
    drawn = np.array([sharding._drawn(rng, 10**10, 3 * 10**10, 10**9) for _ in range(300)])
    sd = (10**9 * 0.25 * 0.75 * (39 / 40)) ** 0.5
    assert abs(drawn.mean() - 25 * 10**7) < 5 * sd / 300**0.5 and 0.8 < drawn.std() / sd < 1.2


def test_audit_matches_brute_force(spark, tmp_path):
    rng = random.Random(13)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", "Aa Bb", "a # b", " ".join(words[:99]), " ".join(words[:100]), " ".join(words[:80] * 2), " ".join(words[:80] + ["x"] * 20),
             " ".join(words[:79] + ["x"] * 21), "A" + "b" * 9, "A" + "b" * 8, " ".join(w.upper() for w in words[:150]), "a|b " + " ".join(words)]
    rows = [(k, rng.choice(texts), rng.choice(["en", "de", None, ""])) for k in rng.sample(range(1000), 250)] + [(2000, "Aa Bb", "en")] * 2
    marks = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k, *_ in rows[:200]] + [(5000, 1, 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as good", "2 as part", "3 as count").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in queries.audit_filters(spark, str(tmp_path)).collect()}

    label = {k: (q == 1, t == 1) for k, q, t in marks}
    firsts = {}
    for k, t, _ in rows:
        firsts[t or ""] = min(k, firsts.get(t or "", k))
    docs = []
    for k, t, lang in rows:
        t = t or ""
        w = t.split()
        fails = {"A": len(w) < 100, "B": 100 * len(set(w)) < 80 * len(w), "C": 100 * sum("A" <= c <= "Z" for c in t) > 10 * len(t),
                 "D": any(c in "#$%&*|" for c in t), "E": firsts[t] < k}
        docs.append((lang or "", {f for f in fails if fails[f]}, *label.get(k, (False, False))))
    expected = {}
    for part in {d[0] for d in docs}:
        of_filter = Counter()
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, f in enumerate(order, 1):
                gone, failing = [d for d in left if f in d[1]], [d for d in docs if d[0] == part and f in d[1]]
                left = [d for d in left if f not in d[1]]
                of_filter[f] += len(gone)
                expected[part, "".join(order), step] = (len(left), len(gone), len(failing) - len(gone), sum(d[1] == {f} for d in failing),
                                                        sum(d[2] for d in gone), sum(d[3] for d in gone))
        for order in permutations("ABCDE"):
            for step, f in enumerate(order, 1):
                expected[part, "".join(order), step] += (of_filter[f],)
    assert found == expected


def test_audit_of_odd_and_no_rows(spark):
    fails = {"long": F.length("text") > 10}
    none = {"good": F.lit(None).cast("boolean"), "toxic": F.lit(False)}
    count = lambda rows: filter_audit.count_failures(documents(spark, rows), fails, F.lit("all"), "doc_id", "text", none)
    # Null texts pass the condition; of the repeated row both copies have the smallest id.
    assert {(r.failed, r.rows, r.good) for r in count([*ODD, (7, None)]).collect()} == {(0, 3, 0), (1, 5, 0), (2, 1, 0)}
    assert filter_audit.audit_orders(count([]), "LE").count() == 0


def test_shard_query_describes_what_arrived(spark, tmp_path):
    documents(spark, ODD).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.shard_documents(spark, str(tmp_path), 3).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((k, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for k, t in ODD)
