"""Jobs for the data-quality checks, profiles and the event quarantine."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcraft.operators import quality as q
from funnelcraft.operators.model import latest_rows
from funnelcraft.plans.inputs import events, users
from funnelcraft.sources.tables import new_work_dir, read_table


def duplicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account rows beyond one per user id."""
    return q.duplicate_users(users(spark, data_dir))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows beyond one per event id."""
    return q.duplicate_events(events(spark, data_dir))


def null_user_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account rows missing a required attribute."""
    return q.null_user_fields(users(spark, data_dir))


def null_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows missing a required field."""
    return q.null_event_fields(events(spark, data_dir))


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events pointing to no known account."""
    return q.orphan_events(users(spark, data_dir), events(spark, data_dir))


def events_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events dated before their account's signup day."""
    return q.events_before_signup(users(spark, data_dir), events(spark, data_dir))


def events_outside_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events dated outside the expected data window."""
    return q.events_outside_window(events(spark, data_dir))


def users_missing_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account rows with no signup event."""
    return q.users_missing_event(users(spark, data_dir), events(spark, data_dir), "signup")


def completed_before_started(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users completing onboarding without, or before, starting it."""
    return q.completed_before_started(events(spark, data_dir))


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine integrity checks as one table."""
    return q.integrity_report(users(spark, data_dir), events(spark, data_dir))


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the allowed sets, per checked column."""
    return q.domain_violations(users(spark, data_dir), events(spark, data_dir))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row volume profile of accounts and events."""
    return q.volume_profile(users(spark, data_dir), events(spark, data_dir))


def event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of events per name."""
    return q.event_mix(events(spark, data_dir))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of accounts per attribute value."""
    return q.segment_distribution(users(spark, data_dir))


TABLES = ("app_users", "app_events", "metric_docs", "briefs", "provider_limits", "segment_factors")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each input table."""
    return q.table_counts({t: read_table(spark, data_dir, t) for t in TABLES})


def quarantine_bad_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split raw events into a clean events table and a tagged quarantine table.

    Accounts and classified events are each written once. The
    clean table (laid out by event date), the quarantine table and the reason counts
    all come from the last, so events meet their accounts only once.
    """
    out_dir = out_dir or new_work_dir(spark, "quarantine")

    def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").options(**options).parquet(path)
        return spark.read.parquet(path)

    accounts = stored(latest_rows(users(spark, data_dir)).select("user_id", "signup_date"), "accounts")
    staged = stored(q.tag_repeats(q.tag_events(accounts, events(spark, data_dir))), "classified", compression="zstd")
    (staged.filter(F.col("reason").isNull()).drop("reason")
     .withColumn("event_date", F.to_date("event_timestamp"))
     .hint("rebalance", F.col("event_date"))
     .write.mode("overwrite").option("compression", "zstd").partitionBy("event_date").parquet(os.path.join(out_dir, "events")))
    (staged.filter(F.col("reason").isNotNull())
     .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine")))
    return q.quarantine_counts(staged)


def event_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector delay per event day and name (median, 95th percentile), to size lateness allowances."""
    return q.event_latency_profile(events(spark, data_dir))
