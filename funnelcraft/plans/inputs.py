"""Loading the project's tables for a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from funnelcraft.operators.model import FunnelModel
from funnelcraft.sources.tables import read_table
from funnelcraft.spec import DEFAULT_SPEC, FunnelSpec


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_users")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_events")


def model(spark: SparkSession, data_dir: str, spec: FunnelSpec = DEFAULT_SPEC) -> FunnelModel:
    return FunnelModel(users(spark, data_dir), events(spark, data_dir), spec)
