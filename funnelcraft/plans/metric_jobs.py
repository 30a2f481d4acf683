"""Jobs for the per-user model and the metric tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcraft.operators import metrics, model as m, retention
from funnelcraft.plans.inputs import events, model, users
from funnelcraft.sources.tables import new_work_dir


def data_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observation horizon: latest usable event date."""
    return m.data_end(m.usable_events(events(spark, data_dir)))


def first_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """First time each account reached each of the four milestones."""
    return m.first_milestones(users(spark, data_dir), events(spark, data_dir))


def week4_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying events per account on days 22-28 after signup."""
    return m.window_activity(users(spark, data_dir), events(spark, data_dir))


def eligible_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which accounts the horizon has observed for 28 full days."""
    return m.eligible_cohort(users(spark, data_dir), events(spark, data_dir))


def user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user table of attributes and milestone flags (not stored)."""
    return model(spark, data_dir).user_funnel


def stored_user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user table, written once for jobs that read it many times."""
    path = new_work_dir(spark, "user_funnel")
    user_funnel(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def build_user_funnel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the per-user table, publish it as ``user_funnel`` and return it.

    The horizon is computed once inside the plan. The table is written to a
    fresh folder (replacing nothing another run is reading) and the catalog's view is
    re-pointed at it. With a lasting catalog, later sessions read the stored copy too.
    """
    out_dir = out_dir or new_work_dir(spark, "user_funnel")
    path = os.path.join(out_dir, "user_funnel")
    user_funnel(spark, data_dir).write.mode("overwrite").parquet(path)
    spark.catalog.dropTempView("user_funnel")
    spark.sql(f"CREATE OR REPLACE VIEW user_funnel AS SELECT * FROM parquet.`{path}`")
    return spark.read.parquet(path)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four headline rates over eligible (and activated) users."""
    return metrics.kpi_summary(user_funnel(spark, data_dir))


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-stage milestone reach among eligible users."""
    return metrics.funnel(user_funnel(spark, data_dir))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and latest signup of each monthly cohort."""
    return retention.cohort_sizes(m.accounts(users(spark, data_dir))).orderBy("cohort_month")


def observable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention cells the horizon has fully observed."""
    mod = model(spark, data_dir)
    return (retention.observable_cells(retention.cohort_sizes(mod.accounts), mod.data_end)
            .orderBy("cohort_month", "week_number"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention grid by monthly signup cohort."""
    return retention.cohort_retention(model(spark, data_dir))


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retention grid with sketch-based distinct counts."""
    return retention.cohort_retention(model(spark, data_dir), approximate=True)


def segment_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation by channel, device and plan."""
    return metrics.segment_activation(user_funnel(spark, data_dir))


def segment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion by channel, plan and company size."""
    return metrics.segment_conversion(user_funnel(spark, data_dir))


def segment_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion per value of every attribute, country included."""
    return metrics.segment_rates(user_funnel(spark, data_dir)).orderBy(
        "segment_type", F.col("segment_value").asc_nulls_first())


def feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early versus later core-feature adopters among activated users."""
    return metrics.feature_adoption(user_funnel(spark, data_dir))


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups, rates and activation change per signup month."""
    return metrics.monthly_trends(user_funnel(spark, data_dir))


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel by device leaderboard of cells with at least 100 eligible users."""
    return metrics.top_segments(user_funnel(spark, data_dir))


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel within each value of each attribute."""
    return metrics.funnel_by_segment(user_funnel(spark, data_dir))


def retention_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-4 retention per value of each attribute."""
    return metrics.retention_by_segment(user_funnel(spark, data_dir))


def signup_cohort_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five-stage funnel per monthly signup cohort, to follow onboarding over releases."""
    return metrics.cohort_funnel(user_funnel(spark, data_dir))


def channel_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention (weeks 1-8) per acquisition channel, over fully observed weeks."""
    return retention.segment_retention_curve(model(spark, data_dir), "acquisition_channel")
