"""Headline KPIs as they stood at the end of past days.

Cutting off events after a day D changes three things: the horizon becomes
the latest usable event on or before D, a milestone counts only if its first
occurrence is on or before D, and week-4 activity counts only if a
qualifying event happened by D. Because the first occurrence after the
cut-off is the same as before it whenever it falls on or before D, every
as-of answer follows from a few dates per account:

* the day the account became activated (first completion within 7 days),
* the day it converted, the day it first showed week-4 activity, and the
  day it first used the core feature within 28 days.

Accounts are then reduced to counts per (signup day, milestone day): a table
bounded by the calendar, not by the number of accounts. Joining that to the
requested days answers all of them in one plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcraft.functions.dates import day_offset
from funnelcraft.functions.rounding import exact_rate
from funnelcraft.operators.metrics import KPI_DEFINITIONS
from funnelcraft.operators.model import FunnelModel
from funnelcraft.spec import DEFAULT_SPEC, FunnelSpec


def milestone_days(model: FunnelModel) -> DataFrame:
    """Per account: signup day and the day each KPI milestone was first met (or NULL)."""
    spec = model.spec
    days = model.days
    first_retained = F.min(F.when(F.col("active") & F.col("day").between(spec.retention_lo, spec.retention_hi),
                                  F.col("event_date")))
    per_account = days.groupBy("user_id", "signup_date").agg(
        F.min("first_onboarding_completed").alias("c"), F.min("first_subscription_started").alias("s"),
        F.min("first_core_feature_used").alias("k"), first_retained.alias("ret_date"))

    def met_on(ts: str, limit: int):
        d = F.to_date(F.col(ts))
        return F.when(day_offset(d, F.col("signup_date")) <= limit, d)

    return per_account.select(
        "signup_date",
        met_on("c", spec.activation_days).alias("act_date"),
        met_on("s", spec.milestone_days).alias("conv_date"),
        F.col("ret_date"),
        met_on("k", spec.milestone_days).alias("core_date"))


def calendar_counts(model: FunnelModel) -> tuple[DataFrame, DataFrame]:
    """All that the KPIs of any past day depend on: the days with usable events, and accounts
    counted by signup day and by the days on which they met each KPI's milestones.

    Both are bounded by the calendar. Store them to answer many days from one reading of the events.
    """
    per = milestone_days(model)
    # one row per account and KPI numerator, keyed by the day(s) it was met;
    # counted per (signup day, kind, day, day) - bounded by the calendar
    kinds = F.array(
        F.struct(F.lit(0).alias("kind"), F.lit(None).cast("date").alias("d1"), F.lit(None).cast("date").alias("d2")),
        F.struct(F.lit(1).alias("kind"), F.col("act_date").alias("d1"), F.lit(None).cast("date").alias("d2")),
        F.struct(F.lit(2).alias("kind"), F.col("conv_date").alias("d1"), F.lit(None).cast("date").alias("d2")),
        F.struct(F.lit(3).alias("kind"), F.col("ret_date").alias("d1"), F.lit(None).cast("date").alias("d2")),
        F.struct(F.lit(4).alias("kind"), F.col("act_date").alias("d1"), F.col("core_date").alias("d2")))
    met = (per.select("signup_date", F.inline(kinds))
           .filter((F.col("kind") == 0) | F.col("d1").isNotNull())
           .filter((F.col("kind") != 4) | F.col("d2").isNotNull())
           .groupBy("signup_date", "kind", "d1", "d2").agg(F.count(F.lit(1)).alias("n")))
    return model.daily.select("event_date").distinct(), met


def kpi_history(dates: DataFrame, met: DataFrame, as_of_days: list[dt.date], spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The four KPIs as of the end of each listed day: (as_of, metric_name, ...).

    ``dates`` and ``met`` come from :func:`calendar_counts`. ``as_of_days`` is a parameter
    list, so broadcasting it is bounded by the caller.
    """
    cal = dates.sparkSession.createDataFrame([(d,) for d in as_of_days], "as_of date")
    # horizon per day: latest usable event date on or before it
    horizon = (F.broadcast(cal).join(dates, F.col("event_date") <= F.col("as_of"), "left")
               .groupBy("as_of").agg(F.max("event_date").alias("data_end"))
               .withColumn("threshold", F.date_sub(F.col("data_end"), spec.eligibility_days)))
    grid = F.broadcast(horizon).join(met, F.col("signup_date") <= F.col("threshold"))
    reached = (F.coalesce(F.col("d1") <= F.col("as_of"), F.lit(True))
               & F.coalesce(F.col("d2") <= F.col("as_of"), F.lit(True)))

    def count_kind(k: int):
        return F.sum(F.when((F.col("kind") == k) & reached, F.col("n")).otherwise(F.lit(0))).cast("bigint")

    counts = grid.groupBy("as_of").agg(count_kind(0).alias("eligible"),
                                       *[count_kind(k).alias(f"n{k}") for k in (1, 2, 3, 4)])
    full = horizon.select("as_of").join(counts, "as_of", "left").na.fill(0, ["eligible", "n1", "n2", "n3", "n4"])
    rows = F.array(*[
        F.struct(F.lit(name).alias("metric_name"), F.lit(order).alias("display_order"),
                 F.col(f"n{order}").alias("num"),
                 F.col("n1" if label == "Activated users" else "eligible").alias("denominator"))
        for order, name, _, label, _ in KPI_DEFINITIONS])
    return (full.select("as_of", F.inline(rows))
            .select("as_of", "metric_name", F.col("display_order").cast("int"),
                    exact_rate(F.col("num"), F.col("denominator")).alias("metric_value"),
                    F.col("denominator").cast("bigint"))
            .orderBy("as_of", "display_order"))


def day_range(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
