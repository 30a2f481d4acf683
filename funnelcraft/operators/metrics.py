"""Headline metric tables computed from the per-user table.

Each table is one aggregate over the per-user table. Where several rows
share one input (the KPIs, the funnel stages) the counts come from a single
pass and ``inline`` turns the one row into many, instead of a union of
separate scans. Windows without a partition key only ever run over these
few aggregated rows, never over users or events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcraft.functions.dates import month_label
from funnelcraft.functions.joins import with_scalars
from funnelcraft.functions.rounding import (exact_gap_pp, exact_rate, fraction_sort_key,
                                            round_decimal_half_up)
from funnelcraft.spec import SEGMENT_LABELS

KPI_DEFINITIONS = (
    # display_order, metric_name, numerator flag, denominator label, definition
    (1, "Activation rate", "is_activated", "Eligible users",
     "Eligible users who completed onboarding within 7 days of signup"),
    (2, "Conversion rate", "converted", "Eligible users",
     "Eligible users who started a paid subscription within 28 days of signup"),
    (3, "Week-4 retention", "retained_week_4", "Eligible users",
     "Eligible users with any activity other than a cancellation on days 22 to 28"),
    (4, "Core feature adoption", "used_core_feature", "Activated users",
     "Eligible activated users who used the core feature within 28 days of signup"),
)

FUNNEL_STAGES = (
    (1, "Signed up", "is_eligible"),
    (2, "Started onboarding", "started_onboarding"),
    (3, "Completed onboarding", "completed_onboarding"),
    (4, "Used core feature", "used_core_feature"),
    (5, "Started subscription", "converted"),
)

EARLY_GROUP = "Reached core feature in first 7 days"
OTHER_GROUP = "Did not reach core feature in first 7 days"


def _count_if(c: Column) -> Column:
    return F.count_if(F.coalesce(c, F.lit(False))).cast("bigint")


def _one_window() -> Window:
    return Window.partitionBy(F.lit(0))


def kpi_summary(uf: DataFrame) -> DataFrame:
    """Four headline rates; always four rows, NULL rates on an empty denominator."""
    elig = F.col("is_eligible")
    act = elig & F.col("is_activated")
    counts = uf.agg(
        _count_if(elig).alias("eligible"),
        _count_if(act).alias("activated"),
        *[_count_if(elig & F.col(flag)).alias(f"n{order}")
          for order, _, flag, _, _ in KPI_DEFINITIONS[:3]],
        _count_if(act & F.col("used_core_feature")).alias("n4"),
    )
    rows = F.array(*[
        F.struct(F.lit(name).alias("metric_name"), F.lit(order).alias("display_order"),
                 F.col(f"n{order}").alias("num"),
                 F.col("activated" if label == "Activated users" else "eligible").alias("denominator"),
                 F.lit(label).alias("denominator_label"), F.lit(text).alias("definition"))
        for order, name, _, label, text in KPI_DEFINITIONS])
    return (counts.select(F.inline(rows))
            .select("metric_name", F.col("display_order").cast("int"),
                    exact_rate(F.col("num"), F.col("denominator")).alias("metric_value"),
                    "denominator", "denominator_label", "definition")
            .orderBy("display_order"))


def stage_counts(uf: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Reach of each stage among eligible users, one row per stage."""
    elig = F.col("is_eligible")
    counts = uf.agg(*[_count_if(elig & F.col(flag)).alias(f"s{order}") for order, _, flag in stages])
    rows = F.array(*[F.struct(F.lit(order).alias("stage_order"), F.lit(name).alias("stage_name"),
                              F.col(f"s{order}").alias("users")) for order, name, _ in stages])
    return counts.select(F.inline(rows)).withColumn("stage_order", F.col("stage_order").cast("int"))


def funnel(uf: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """Five-stage reach with share of the top, pass rate and users lost.

    Stages count reach, not order, so a pass rate may exceed 1 and a loss may
    be negative; neither is clamped.
    """
    by_stage = Window.partitionBy(F.lit(0)).orderBy("stage_order")
    top = F.first("users").over(by_stage.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.lag("users").over(by_stage)
    return (stage_counts(uf, stages)
            .select("stage_order", "stage_name", "users",
                    exact_rate(F.col("users"), top).alias("pct_of_signups"),
                    exact_rate(F.col("users"), prev).alias("pct_of_previous_stage"),
                    (prev - F.col("users")).alias("users_lost_at_step"))
            .orderBy("stage_order"))


def cohort_funnel(uf: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """The five-stage funnel within each monthly signup cohort.

    Only eligible users count, so every cohort is read over a full window;
    cohorts without eligible users have no rows. Counts come from one grouped
    aggregate (one row per month), and the stage-to-stage rates are windows
    over that small table.
    """
    elig = F.col("is_eligible")
    counts = (uf.filter(elig).groupBy("signup_month")
              .agg(*[_count_if(F.col(flag)).alias(f"s{order}") for order, _, flag in stages]))
    rows = F.array(*[F.struct(F.lit(order).alias("stage_order"), F.lit(name).alias("stage_name"),
                              F.col(f"s{order}").alias("users")) for order, name, _ in stages])
    by_stage = Window.partitionBy("signup_month").orderBy("stage_order")
    prev = F.lag("users").over(by_stage)
    return (counts.select("signup_month", F.col("s1").alias("_top"), F.inline(rows))
            .select("signup_month", F.col("stage_order").cast("int"), "stage_name", "users",
                    exact_rate(F.col("users"), F.col("_top")).alias("pct_of_signups"),
                    exact_rate(F.col("users"), prev).alias("pct_of_previous_stage"),
                    (prev - F.col("users")).alias("users_lost_at_step"))
            .orderBy("signup_month", "stage_order"))


def feature_adoption(uf: DataFrame) -> DataFrame:
    """Eligible activated users split by early core-feature use."""
    group = F.when(F.col("adopted_core_feature_early"), F.lit(EARLY_GROUP)).otherwise(F.lit(OTHER_GROUP))
    total = F.sum("users").over(_one_window())
    return (uf.filter(F.col("is_eligible") & F.col("is_activated"))
            .groupBy(group.alias("adoption_group"))
            .agg(F.count(F.lit(1)).alias("users"),
                 _count_if(F.col("retained_week_4")).alias("retained_week_4_users"),
                 _count_if(F.col("converted")).alias("converted_users"))
            .select("adoption_group", "users",
                    exact_rate(F.col("users"), total).alias("share_of_activated"),
                    "retained_week_4_users",
                    exact_rate(F.col("retained_week_4_users"), F.col("users")).alias("week_4_retention_rate"),
                    "converted_users",
                    exact_rate(F.col("converted_users"), F.col("users")).alias("conversion_rate"))
            .orderBy(F.col("adoption_group").desc()))


def monthly_trends(uf: DataFrame) -> DataFrame:
    """Per signup month: signups, eligible users, rates and the activation change.

    The change subtracts the rounded rates of consecutive rows, even across a
    month with no signups.
    """
    elig = F.col("is_eligible")
    by_month = Window.partitionBy(F.lit(0)).orderBy("signup_month")
    rate = F.col("activation_rate")
    return (uf.groupBy("signup_month")
            .agg(F.count(F.lit(1)).alias("signups"),
                 _count_if(elig).alias("eligible_users"),
                 _count_if(elig & F.col("is_activated")).alias("activated_users"),
                 _count_if(elig & F.col("converted")).alias("converted_users"))
            .select("signup_month", month_label(F.col("signup_month")).alias("month_label"),
                    "signups", "eligible_users", "activated_users",
                    exact_rate(F.col("activated_users"), F.col("eligible_users")).alias("activation_rate"),
                    "converted_users",
                    exact_rate(F.col("converted_users"), F.col("eligible_users")).alias("conversion_rate"))
            .withColumn("activation_rate_change_pp",
                        round_decimal_half_up((rate - F.lag(rate).over(by_month)) * 100, 1, 6))
            .orderBy("signup_month"))


def _dimension_columns(dims, labels):
    """``segment_type`` and ``segment_value`` of a grouping-sets row, one set per dimension."""
    n = len(dims)
    segment_type = None
    segment_value = None
    for i, d in enumerate(dims):
        hit = F.col("_gid") == F.lit((2 ** n - 1) ^ (1 << (n - 1 - i)))
        label = F.lit(labels[d])
        value = F.col(d).cast("string")
        segment_type = F.when(hit, label) if segment_type is None else segment_type.when(hit, label)
        segment_value = F.when(hit, value) if segment_value is None else segment_value.when(hit, value)
    return segment_type.alias("segment_type"), segment_value.alias("segment_value")


def segment_rates(uf: DataFrame, flag: str = "converted",
                  dims=("acquisition_channel", "device", "plan", "company_size", "country"),
                  labels: dict | None = None, count_name: str = "flagged_users",
                  rate_name: str = "rate") -> DataFrame:
    """Eligible users, flagged users, rate and share per value of each dimension.

    One grouping-sets aggregate computes every dimension in a single pass;
    NULL is a segment of its own, told apart from the rolled-up dimensions by
    ``grouping_id``.
    """
    labels = labels or {d: d for d in dims}
    elig = uf.filter(F.col("is_eligible")).select(*dims, flag)
    agg = (elig.groupingSets([[d] for d in dims], *dims)
           .agg(F.grouping_id().alias("_gid"),
                F.count(F.lit(1)).alias("eligible_users"),
                _count_if(F.col(flag)).alias(count_name)))
    # each dimension counts every eligible user once; the total reads the shuffled counts again, not the users
    totals = agg.agg((F.sum("eligible_users") / len(dims)).cast("bigint").alias("_all_eligible"),
                     F.sum(count_name).alias("_all_flagged"))
    counts = with_scalars(agg, totals)
    return (counts.select(*_dimension_columns(dims, labels), "eligible_users", count_name, "_all_eligible")
            .select("segment_type", "segment_value", "eligible_users", count_name,
                    exact_rate(F.col(count_name), F.col("eligible_users")).alias(rate_name),
                    exact_rate(F.col("eligible_users"), F.col("_all_eligible")).alias("share_of_signups")))


def _sorted_segments(df: DataFrame, rate_name: str) -> DataFrame:
    return df.orderBy(F.col("segment_type"), F.col(rate_name).desc_nulls_last(),
                      F.col("segment_value").asc_nulls_first())


def segment_activation(uf: DataFrame, dims=("acquisition_channel", "device", "plan")) -> DataFrame:
    """Activation among eligible users per channel, device and plan value."""
    df = segment_rates(uf, "is_activated", dims, SEGMENT_LABELS, "activated_users", "activation_rate")
    return _sorted_segments(df, "activation_rate")


def segment_conversion(uf: DataFrame, dims=("acquisition_channel", "plan", "company_size")) -> DataFrame:
    """Conversion among eligible users per channel, plan and company size value."""
    df = segment_rates(uf, "converted", dims, SEGMENT_LABELS, "converted_users", "conversion_rate")
    return _sorted_segments(df, "conversion_rate")


def retention_by_segment(uf: DataFrame,
                         dims=("acquisition_channel", "device", "plan", "company_size")) -> DataFrame:
    """Week-4 retention among eligible users per value of each dimension."""
    return (segment_rates(uf, "retained_week_4", dims, None, "retained_users", "retention_rate")
            .select("segment_type", "segment_value", "eligible_users", "retained_users", "retention_rate")
            .orderBy("segment_type", F.col("segment_value").asc_nulls_first()))


def funnel_by_segment(uf: DataFrame,
                      dims=("acquisition_channel", "device", "plan", "company_size"),
                      stages=FUNNEL_STAGES) -> DataFrame:
    """The five-stage funnel within each value of each dimension, in one pass."""
    elig = uf.filter(F.col("is_eligible"))
    agg = (elig.groupingSets([[d] for d in dims], *dims)
           .agg(F.grouping_id().alias("_gid"),
                *[_count_if(F.col(flag)).alias(f"s{order}") for order, _, flag in stages]))
    rows = F.array(*[F.struct(F.lit(order).alias("stage_order"), F.col(f"s{order}").alias("users"))
                     for order, _, _ in stages])
    return (agg.select(*_dimension_columns(dims, {d: d for d in dims}),
                       F.col("s1").alias("_top"), F.inline(rows))
            .select("segment_type", "segment_value", F.col("stage_order").cast("int"), "users",
                    exact_rate(F.col("users"), F.col("_top")).alias("pct_of_signups"))
            .orderBy("segment_type", F.col("segment_value").asc_nulls_first(), "stage_order"))


def top_segments(uf: DataFrame, dims=("acquisition_channel", "device"), min_users: int = 100) -> DataFrame:
    """Channel by device cells with at least ``min_users`` eligible users.

    The overall rate includes cells that are later dropped. Gap and rank use
    unrounded rates; the sort uses the rounded one.
    """
    a, b = dims
    cells = (uf.filter(F.col("is_eligible"))
             .groupBy(a, b)
             .agg(F.count(F.lit(1)).alias("eligible_users"),
                  _count_if(F.col("is_activated")).alias("activated_users"),
                  _count_if(F.col("converted")).alias("converted_users")))
    everything = Window.partitionBy(F.lit(0))
    with_overall = (cells
                    .withColumn("_all_eligible", F.sum("eligible_users").over(everything))
                    .withColumn("_all_activated", F.sum("activated_users").over(everything)))
    kept = with_overall.filter(F.col("eligible_users") >= min_users)
    exact_key = fraction_sort_key(F.col("activated_users"), F.col("eligible_users"))
    rank_w = Window.partitionBy(F.lit(0)).orderBy(F.col("_exact_num").desc())
    return (kept
            .withColumn("_exact_num", exact_key)
            .select(a, b,
                    F.concat(F.col(a), F.lit(" / "), F.col(b)).alias("segment_combination"),
                    "eligible_users", "activated_users",
                    exact_rate(F.col("activated_users"), F.col("eligible_users")).alias("activation_rate"),
                    exact_rate(F.col("converted_users"), F.col("eligible_users")).alias("conversion_rate"),
                    exact_gap_pp(F.col("activated_users"), F.col("eligible_users"),
                                 F.col("_all_activated"), F.col("_all_eligible")).alias("gap_vs_overall_pp"),
                    F.rank().over(rank_w).cast("bigint").alias("activation_rank"))
            .orderBy(F.col("activation_rate").desc(), F.col("segment_combination").asc_nulls_first()))
