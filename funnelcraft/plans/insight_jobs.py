"""Jobs for the order-aware funnel views, derived comparisons and KPI history."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcraft.operators import comparisons, history, insights, metrics, retention, sequence, survival
from funnelcraft.operators.metrics import KPI_DEFINITIONS
from funnelcraft.plans.inputs import model
from funnelcraft.plans.metric_jobs import user_funnel
from funnelcraft.sources import files
from funnelcraft.sources.tables import new_work_dir, shared_dir


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core-feature stage counted with and without onboarding order."""
    return sequence.ordered_funnel(model(spark, data_dir).enriched)


def order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible users reaching each milestone before, or without, the previous one."""
    return sequence.order_violations(model(spark, data_dir).enriched)


def adoption_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The early-adoption comparison for 7- and 28-day adoption windows."""
    return sequence.adoption_window_sensitivity(model(spark, data_dir).enriched)


def time_to_activation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of hours to first completion, per channel."""
    return sequence.time_to_activation_quantiles(model(spark, data_dir).enriched)


def signup_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup growth from the first to the last month with eligible users."""
    return insights.signup_growth(metrics.monthly_trends(user_funnel(spark, data_dir)))


def activation_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activation change in points over the months with eligible users."""
    return insights.activation_change(metrics.monthly_trends(user_funnel(spark, data_dir)))


def worst_monthly_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest month-on-month activation change."""
    return insights.worst_monthly_drop(metrics.monthly_trends(user_funnel(spark, data_dir)))


def worst_funnel_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """The in-product funnel stage with the lowest pass rate."""
    return insights.worst_funnel_step(metrics.funnel(user_funnel(spark, data_dir)))


def segment_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst activation segment within device and within channel."""
    return insights.segment_spread(metrics.segment_activation(user_funnel(spark, data_dir)))


def combo_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst leaderboard cell and their activation spread."""
    return insights.combo_spread(metrics.top_segments(user_funnel(spark, data_dir)))


def adoption_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early minus other adopters, in points, for conversion and retention."""
    return insights.adoption_gaps(metrics.feature_adoption(user_funnel(spark, data_dir)))


def leaderboard_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top and bottom three leaderboard cells."""
    return insights.leaderboard_extremes(metrics.top_segments(user_funnel(spark, data_dir)))


def retention_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks 1 and 4 of the cohort retention grid."""
    return insights.retention_checkpoints(retention.cohort_retention(model(spark, data_dir)))


def percent_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activation segment table with rates shown as percentages at one place."""
    seg = metrics.segment_activation(user_funnel(spark, data_dir))
    return insights.as_percentages(
        seg, ["segment_type", "segment_value", "eligible_users", "activated_users", "activation_rate",
              "share_of_signups"], {"activation_rate", "share_of_signups"})


def metrics_as_of(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 1, 31)) -> DataFrame:
    """The four headline KPIs as they stood at the end of ``as_of``."""
    return history.kpi_history(*history.calendar_counts(model(spark, data_dir)), [as_of])


BACKFILL_START = dt.date(2025, 10, 1)
BACKFILL_END = dt.date(2026, 2, 28)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def kpi_daily_backfill(spark: SparkSession, data_dir: str, history_dir: str | None = None,
                       start: dt.date = BACKFILL_START, end: dt.date = BACKFILL_END,
                       chunk_days: int = 31) -> DataFrame:
    """Rebuild the KPI history for every day from ``start`` to ``end``.

    Days are computed in chunks, all from one reading of the events, and appended to a
    history table partitioned by ``as_of``. A rerun skips days that have all their rows, so a
    stopped backfill resumes after the last completed day; rows of a day that was left
    half-written are appended again and count once. The default history folder is a
    stable place under the shared folder, one per state of the input tables, so changed
    input starts a new history.
    """
    if history_dir is None:
        state = "".join(files.table_state(spark, os.path.join(data_dir, f"{t}.parquet")) for t in ("app_users", "app_events"))
        key = hashlib.sha1(state.encode()).hexdigest()[:16]
        history_dir = os.path.join(shared_dir(spark), "funnelcraft", "kpi_history", key)
    wanted = history.day_range(start, end)
    done: set[dt.date] = set()
    try:
        stored = spark.read.parquet(history_dir)
        done = {r.as_of for r in stored.groupBy("as_of").agg(F.count_distinct("metric_name").alias("n"))
                .where(F.col("n") == len(KPI_DEFINITIONS)).collect()}
    except Exception as exc:
        # no history yet: the folder is missing or holds no table
        if not any(m in str(exc) for m in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
            raise
    todo = [d for d in wanted if d not in done]
    if todo:
        counts = [_stored(df, new_work_dir(spark, "kpi_counts")) for df in history.calendar_counts(model(spark, data_dir))]
        for i in range(0, len(todo), chunk_days):
            part = todo[i:i + chunk_days]
            (history.kpi_history(*counts, part)
             .write.mode("append").partitionBy("as_of").parquet(history_dir))
    out = spark.read.parquet(history_dir).filter(F.col("as_of").between(start, end))
    return (out.select("as_of", "metric_name", "display_order", "metric_value", "denominator")
            .dropDuplicates(["as_of", "metric_name"]).orderBy("as_of", "display_order"))


def stage_time_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours between consecutive funnel stages per signup cohort, to see which step slows down."""
    return sequence.stage_time_by_cohort(model(spark, data_dir).enriched)


def adjusted_adoption_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do early core-feature users do better than other accounts with the same attributes?"""
    return comparisons.adjusted_adoption_gap(user_funnel(spark, data_dir))


def segment_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each channel and device cell's activation gap could be chance."""
    return comparisons.rate_intervals(user_funnel(spark, data_dir))


def activation_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's change in activation, split into changed rates and changed signups per channel and device."""
    return comparisons.activation_change_drivers(user_funnel(spark, data_dir))


def conversion_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion by day since signup for every signup month, the most recent included."""
    return survival.conversion_survival(model(spark, data_dir))
