"""Conversion by day since signup, for accounts observed for different lengths of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcraft.functions.dates import day_offset, month_start
from funnelcraft.functions.joins import with_scalars
from funnelcraft.operators.model import FunnelModel


def conversion_survival(model: FunnelModel, days: int = 28) -> DataFrame:
    """Share of each signup month's accounts converted by each day from 0 to ``days`` (product-limit estimate).

    An account counts on a day while it is observed and hasn't converted before. So
    accounts seen for less than ``days`` days add what is known of them. Each account is
    reduced to its last day and whether it converted then; what follows has at most one
    row per month and day.
    """
    observed = day_offset(F.col("data_end"), F.col("signup_date"))
    converted = day_offset(F.to_date("first_subscription_started"), F.col("signup_date"))
    converted = F.when(converted < 0, 0).otherwise(converted)  # NULL without a subscription
    last = F.least(observed, converted, F.lit(days))
    exits = (with_scalars(model.times.select("signup_date", "first_subscription_started"), model.data_end)
             .where(observed >= 0)
             .groupBy(month_start(F.col("signup_date")).alias("signup_month"), last.alias("last_day")).agg(
                 F.count("*").alias("accounts"), F.count_if(converted == last).alias("conversions")))
    by_month = Window.partitionBy("signup_month")
    per_day = (exits.select("signup_month", "last_day", "accounts", "conversions", F.explode(F.sequence(F.lit(0), "last_day")).alias("day"))
               .groupBy("signup_month", "day").agg(
                   F.sum("accounts").alias("at_risk"), F.sum(F.when(F.col("day") == F.col("last_day"), F.col("conversions")).otherwise(0)).alias("conversions")))
    staying = F.product(1 - F.col("conversions") / F.col("at_risk")).over(by_month.orderBy("day"))
    return per_day.withColumn("converted_share", 1 - staying).orderBy("signup_month", "day")
