"""Each stage of the corpus pipeline on its own: what must go goes, all else stays as it was."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n, of="word"):
    return " ".join(f"{of}{rng.randrange(5000)}" for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(k, t, "en", None, len(t or "")) for k, t in texts.items()], SCHEMA)


def run(spark, stage, texts, folder=""):
    docs = documents(spark, texts)
    out = stage(spark, docs, str(folder))
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(r.n_chars == len(r.text or "") for r in rows) and len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r.text for r in rows}


def test_rejected_documents_go(spark, tmp_path):
    rng = random.Random(1)
    good = {k: " ".join(rng.choices(["river", "stone", "walked", "evening", "letter", "the", "a", "of"], k=80)) for k in range(150)}
    junk = {k: " ".join(rng.choices(["CLICK", "$$$", "free!!!", "win", "xx", "BUY", "now", "###"], k=80)) for k in range(150, 300)}
    spark.createDataFrame([(k, int(k in good), 0) for k in range(0, 300, 2)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert run(spark, pipeline.keep_quality, good | junk, tmp_path) == good


def test_only_later_repeats_are_cut(spark):
    rng = random.Random(2)
    passage = "\n".join(prose(rng, 12) for _ in range(6))
    short = prose(rng, 20)
    texts = {1: "first\n" + passage, 2: passage + "\nnews " + prose(rng, 9), 3: short, 4: short + "\nmore", 5: None, 6: ""}
    assert run(spark, pipeline.drop_repeated_lines, texts) == texts | {2: texts[2].removeprefix(passage + "\n")}


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(3)
    texts = {k: prose(rng, 200) for k in range(20)}
    copies = {k + 100: texts[k % 4] for k in range(40)}
    assert run(spark, pipeline.keep_one_of_each, texts | copies) == texts


@pytest.mark.parametrize("around, stays", [(300, False), (700, True)])
def test_documents_go_from_a_twentieth_on(spark, tmp_path, around, stays):
    rng = random.Random(4)
    item = prose(rng, 20, "ask ")
    spark.createDataFrame([("i1", item), ("i2", None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    n = len(item.split())
    texts = {1: prose(rng, around) + " " + item.upper() + " " + prose(rng, around // 10), 2: prose(rng, 50), 3: None, 4: ""}
    assert (20 * n < around + n + around // 10) == stays
    assert run(spark, pipeline.drop_contaminated, texts, tmp_path) == {k: t for k, t in texts.items() if k > 1 or stays}
