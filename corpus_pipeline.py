"""Prepare the stored documents for training: five stages, each on all that the one before kept.

``run(spark, data_dir)`` applies them to ``documents`` and returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcraft.llm import decontamination, lines, packing, quality, simhash
from funnelcraft.llm.queries import tokenizer_path
from funnelcraft.llm.staging import row_key, stage
from funnelcraft.sources.tables import read_table


def _rows_in(docs: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose ``row_key`` is (``left_semi``) or isn't (``left_anti``) in ``chosen``."""
    keys = chosen.select(F.col("row_key").alias("__chosen"))
    return docs.withColumn("__row", row_key("doc_id", "text")).join(keys, F.col("__row") == F.col("__chosen"), how).drop("__row")


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on all labels, doesn't reject."""
    scored = quality.score(docs, read_table(spark, data_dir, "labels"))
    return _rows_in(docs, scored.where("predicted = 0"), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without runs of lines that repeat an earlier passage of 50 words or more."""
    cleaned = lines.drop_repeated_runs(docs, counted_as="__removed_lines")
    return cleaned.withColumn("n_chars", F.when(F.col("__removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))).drop("__removed_lines")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates; of equal rows, one."""
    found = simhash.near_duplicates(docs, shingle=3, distance=2)
    chosen = stage(found.where("kept").groupBy("row_key").count(), "kept")
    once = _rows_in(docs, chosen.where("count = 1"), "left_semi")
    return once.union(_rows_in(docs, chosen.where("count > 1"), "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    found = decontamination.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return _rows_in(docs, found.where(decontamination.contaminated()), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of at most 1024 tokens with their places in sequences of 1024."""
    return packing.pack(packing.pieces(docs, tokenizer_path())).drop("row_key")


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
