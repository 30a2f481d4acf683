"""Jobs for table preparation and the models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from funnelcraft.operators import modeling, prepare
from funnelcraft.operators.model import daily_activity, usable_events
from funnelcraft.plans.inputs import events, users
from funnelcraft.plans.metric_jobs import stored_user_funnel
from funnelcraft.sources.tables import new_work_dir, read_table

DEVICE_WEIGHTS = {"Desktop": 55, "Mobile": 35, "Tablet": 10}


def assign_weighted(spark: SparkSession, data_dir: str, weights: dict | None = None, seed: int = 42) -> DataFrame:
    """A reproducible category per account from unnormalised weights (device mix by default)."""
    return prepare.assign_weighted(users(spark, data_dir), "user_id", weights or DEVICE_WEIGHTS, seed)


def score_propensity(spark: SparkSession, data_dir: str, outcome: str = "conversion", base: float = 0.2) -> DataFrame:
    """Scenario propensity per account from the segment factor table."""
    return prepare.score_propensity(users(spark, data_dir), read_table(spark, data_dir, "segment_factors"),
                                    outcome, base)


def resequence_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense new event ids in global time order."""
    return prepare.resequence_events(spark, events(spark, data_dir))


def resequence_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense new account ids in signup order."""
    return prepare.resequence_users(spark, users(spark, data_dir))


def conversion_propensity_model(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Learned probability of paid conversion for every eligible account."""
    return modeling.conversion_propensity(stored_user_funnel(spark, data_dir), seed)


def segment_effect_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiplicative effect of each segment value on activation and conversion."""
    return modeling.segment_effects(stored_user_funnel(spark, data_dir))


def inactivity_risk_model(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2026, 1, 31)) -> DataFrame:
    """Probability that an account active in the four weeks up to ``as_of`` goes quiet in the next four."""
    path = new_work_dir(spark, "active_days")
    days = daily_activity(usable_events(events(spark, data_dir))).where("active").select("user_id", "event_date")
    days.write.parquet(path)
    return modeling.inactivity_risk(spark.read.schema(days.schema).parquet(path), as_of)
