"""Corpus jobs over a folder of stored tables: ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``documents``, ``labels``, ``benchmark``, ``pages``, ``embeddings`` and
``conversations`` as Parquet. Each job covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcraft.llm import chat, decontamination, filter_audit, language_model, lines, packing, quality, repetition, sharding, simhash, urls, vectors, warc
from funnelcraft.llm.staging import stage
from funnelcraft.sources.tables import read_table


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _held_out(parts: int, part: int) -> Column:
    """Documents that a model must not learn from: every ``parts``-th by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of at most 1024 tokens, packed into sequences of 1024."""
    return packing.pack(packing.pieces(read_table(spark, data_dir, "documents"), tokenizer_path())).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    labels = read_table(spark, data_dir, "labels").where(~_held_out(3, 1))
    scored = quality.score(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", "predicted")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id", "kept")


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that repeat 50 words or more of an earlier place."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_runs(docs, counted_as="n_removed_lines")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), decontamination.contaminated().alias("contaminated"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of equal label with a cosine of 0.93 or more: number of links, group, and one kept per group."""
    found = vectors.link_vectors(read_table(spark, data_dir, "embeddings"), least=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then list the records that the archives hold."""
    pages = read_table(spark, data_dir, "pages")
    path = warc.new_archive_dir(spark)
    warc.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return warc.read_archives(spark, path, with_payload=False).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind))


#: Hosts and paths that pages may or may not come from.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(read_table(spark, data_dir, "pages"), rules)


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document under a word model learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", (~_held_out(7, 2)).alias("learn"))
    return language_model.score_texts(docs, "learn").select(
        "doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def digest_chats(chats: DataFrame) -> DataFrame:
    """Format every conversation, then describe what can be read back from the result.

    ``chats`` has ``conv_id``, ``turn``, ``role`` and ``text``. Digests are SHA-256: of all
    roles and texts, each followed by a line feed, and of the texts under the loss mask.
    """
    replies = stage(chat.as_replies(chats), "turns")
    paths = chat.best_branches(replies, "conv_id", "reply", "answers", "score")
    formatted = chat.format_branches(replies, paths, "conv_id", "reply", "role", "text")
    read = formatted.withColumn("turns", chat.turns_of("formatted")).withColumn("learned", F.array_join(chat.learned_texts("formatted", "spans"), ""))
    lines_of = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines_of, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def digest_runs(docs: DataFrame) -> DataFrame:
    """Cut stretches that repeat a pattern of words, then describe per document what was found and what is left.

    ``docs`` has ``doc_id`` and ``text``. ``start``, ``length`` and ``period`` are those of the
    longest run. Digests are SHA-256: of all runs, one line each, and of the text that stays.
    """
    found = repetition.collapse_runs(docs).withColumn("longest", F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
                        F.floor((length * 1000 - F.pmod(length * 1000, period)) / period).alias("exponent_milli"),
                        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """All documents in random order in shards of equal counts, with size and checksum of what arrived there.

    ``law`` says what holds for the shards: counts of rows differ by one at most.
    """
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"), shards).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common document filters remove per language, in each of their 120 orders.

    A: fewer than 100 words. B: fewer than 80% of the words differ. C: more than 10% of the
    characters are A-Z. D: a character of ``#$%&*|``. E: a copy of a text with a smaller id.
    """
    marks = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    words = docs.withColumn("words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0))
    checked = words.select(
        "doc_id", "lang", F.sha2("text", 256).alias("digest"), F.size("words").alias("n_words"), F.size(F.array_distinct("words")).alias("n_distinct"),
        F.length("text").alias("n_chars"), F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("n_capitals"), F.col("text").rlike("[#$%&*|]").alias("marked"))
    fails = {"A": F.col("n_words") < 100, "B": F.col("n_distinct") * 100 < F.col("n_words") * 80,
             "C": F.col("n_capitals").cast("long") * 100 > F.col("n_chars").cast("long") * 10, "D": F.col("marked")}
    counts = filter_audit.count_failures(checked.join(marks, "doc_id", "left"), fails, F.coalesce("lang", F.lit("")), "doc_id", "digest",
                                         {"good": F.col("good"), "toxic": F.col("toxic")})
    return filter_audit.audit_orders(counts, "".join(fails) + "E")
