"""Jobs that check briefs against the metrics documents they cite."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcraft.operators import grounding as g
from funnelcraft.sources.files import Table, write_versioned
from funnelcraft.sources.tables import new_work_dir, read_table


def _briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "briefs")


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_docs")


def extract_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric token of every brief."""
    return g.extract_numbers(_briefs(spark, data_dir))


def metric_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed leaf values of every stored metrics document."""
    return g.metric_facts(_docs(spark, data_dir))


def allowed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted spellings of every number in every document."""
    return g.allowed_numbers(g.metric_facts(_docs(spark, data_dir)))


def ungrounded_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures in each brief that match no spelling of its document's numbers."""
    spellings = g.allowed_numbers(g.metric_facts(_docs(spark, data_dir)))
    return g.ungrounded_numbers(_briefs(spark, data_dir), spellings).orderBy("brief_id")


def brief_grounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brief: its cited document, whether it exists, its figures and the ungrounded ones."""
    briefs = _briefs(spark, data_dir)
    docs = _docs(spark, data_dir)
    spellings = g.allowed_numbers(g.metric_facts(docs))
    bad = g.ungrounded_numbers(briefs, spellings)
    counts = g.extract_numbers(briefs).groupBy("brief_id").agg(F.count(F.lit(1)).alias("n_figures"))
    return (briefs.select("brief_id", "doc_id", "model")
            .join(docs.select("doc_id", F.lit(True).alias("doc_found")), "doc_id", "left")
            .join(counts, "brief_id", "left")
            .join(bad, "brief_id", "left")
            .select("brief_id", "doc_id", "model",
                    F.coalesce(F.col("doc_found"), F.lit(False)).alias("doc_found"),
                    F.coalesce(F.col("n_figures"), F.lit(0)).cast("bigint").alias("n_figures"),
                    "ungrounded", "n_ungrounded",
                    (F.col("n_ungrounded") == 0).alias("grounded"))
            .orderBy("brief_id"))


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two request messages for every stored metrics document."""
    return g.build_prompts(_docs(spark, data_dir))


def brief_token_budget(spark: SparkSession, data_dir: str, instruction: str = "") -> DataFrame:
    """Request size per brief and whether it exceeds its provider's budget."""
    return g.token_budget(_briefs(spark, data_dir), _docs(spark, data_dir),
                          read_table(spark, data_dir, "provider_limits"), instruction).orderBy("brief_id")


def brief_drift_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of ungrounded figures per model provider and month, to compare writers over time."""
    return g.grounding_drift(_briefs(spark, data_dir), _docs(spark, data_dir)).orderBy("provider", "month")


def publish_briefs(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Decide which briefs go out; write those with their text, and the others with the reason.

    ``dest`` gets the tables ``published`` and ``held_back``, which are replaced together.
    Returns the decision on every brief.
    """
    dest = dest or new_work_dir(spark, "publish_briefs")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(new_work_dir(spark, "brief_decisions"), name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    briefs = _briefs(spark, data_dir)
    decided = stored(g.choose_briefs(stored(g.judge_briefs(briefs, _docs(spark, data_dir)), "judged")), "decided")
    out = decided.where("status = 'published'").select("brief_id")
    write_versioned(spark, dest, Table("published", briefs.join(out, "brief_id", "left_semi")), Table("held_back", decided.where("status != 'published'")))
    return decided.orderBy("brief_id")
