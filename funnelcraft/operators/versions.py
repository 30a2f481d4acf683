"""Attributes as they were on a given day: account versions from repeated exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcraft.functions.timeline import carried_forward
from funnelcraft.operators.model import active_moments
from funnelcraft.spec import DEFAULT_SPEC, USER_ATTRIBUTES, FunnelSpec

VERSIONED = ("signup_date", *USER_ATTRIBUTES)


def distinct_exports(exports: DataFrame) -> DataFrame:
    """Exports without copies: one row per account and time of export."""
    return exports.select("user_id", "exported_at", *VERSIONED).dropDuplicates(["user_id", "exported_at"])


def account_versions(exports: DataFrame) -> DataFrame:
    """One row per account version, valid from the export that first shows it up to the next version.

    An export opens a version if any attribute differs from the export just before it. Text
    is compared exactly; NULL equals NULL only. A value that changes back opens a version again.
    """
    attributes = F.struct(*VERSIONED)
    rows = distinct_exports(exports).withColumn("_day", F.to_date("exported_at")).where("user_id is not null and exported_at is not null")
    in_day, by_time = (Window.partitionBy(*keys).orderBy("exported_at") for keys in (("user_id", "_day"), ("user_id",)))
    # Repeats within a day go first, so that an account exported very often has few rows left to order
    for order in (in_day, by_time):
        rows = rows.withColumn("_previous", F.lag(attributes).over(order)).where(~attributes.eqNullSafe(F.col("_previous"))).drop("_previous")
    return rows.select("user_id", F.row_number().over(by_time).alias("version"), *VERSIONED, F.col("exported_at").alias("valid_from"),
                       F.lead("exported_at").over(by_time).alias("valid_to"))


def activity_by_plan_of_day(exports: DataFrame, events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Events and active accounts per day and plan, each event under the plan its account had then.

    Versions and events of an account form one timeline along which the last plan is
    carried, so events are never paired with versions. An account's first plan also holds
    for earlier events. Events of accounts without any export have no plan to carry and drop out.
    """
    start = F.lit("0001-01-01 00:00:00").cast(exports.schema["exported_at"].dataType)
    plans = account_versions(exports).select(
        "user_id", F.when(F.col("version") == 1, start).otherwise(F.col("valid_from")).alias("at"), F.struct("plan").alias("known"), F.lit(0).alias("n"))
    moments = active_moments(events, spec).select(
        "user_id", F.col("event_timestamp").alias("at"), F.lit(None).cast(plans.schema["known"].dataType).alias("known"), F.lit(1).alias("n"))
    timeline = carried_forward(moments.unionByName(plans), "user_id", "at", "known")
    return (timeline.where("n > 0 and known is not null")
            .groupBy("user_id", F.to_date("at").alias("event_date"), F.col("known.plan").alias("plan")).agg(F.sum("n").alias("n"))
            .groupBy("event_date", "plan").agg(F.sum("n").alias("events"), F.count("*").alias("active_accounts"))
            .orderBy("event_date", "plan"))
