"""Order-aware views of the funnel: whether milestones happened in sequence.

The main funnel counts reach, not order. These operators say how much of
that reach happened out of order, using each account's first milestone
times. Equal timestamps count as in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcraft.functions.dates import day_offset, micros_between
from funnelcraft.functions.rounding import exact_rate

MILESTONE_PAIRS = (
    (1, "onboarding_started", "onboarding_completed"),
    (2, "onboarding_completed", "core_feature_used"),
    (3, "core_feature_used", "subscription_started"),
)

REACH_FLAG = {
    "onboarding_started": "started_onboarding",
    "onboarding_completed": "completed_onboarding",
    "core_feature_used": "used_core_feature",
    "subscription_started": "converted",
}


def _count_if(c: Column) -> Column:
    return F.count_if(F.coalesce(c, F.lit(False))).cast("bigint")


def ordered_funnel(enriched: DataFrame) -> DataFrame:
    """The core-feature stage counted three ways among eligible accounts.

    Reached at all (within 28 days), any in-window use at or after the first
    onboarding completion, and a first use at or after it.
    """
    elig = enriched.filter(F.col("is_eligible"))
    reached = F.col("used_core_feature")
    done = F.col("first_onboarding_completed")
    return elig.agg(
        _count_if(reached).alias("reached_core"),
        _count_if(reached & (F.col("last_core_use_in_window") >= done)).alias("any_use_after_onboarding"),
        _count_if(reached & (F.col("first_core_feature_used") >= done)).alias("first_use_after_onboarding"))


def order_violations(enriched: DataFrame, pairs=MILESTONE_PAIRS) -> DataFrame:
    """Per consecutive milestone pair, eligible accounts that reached the later one first.

    An account counts when it reached the later milestone within the window
    and its first earlier milestone is missing or strictly later.
    """
    elig = F.col("is_eligible")
    aggs = [_count_if(elig).alias("eligible")]
    for order, earlier, later in pairs:
        e, l_ = F.col(f"first_{earlier}"), F.col(f"first_{later}")
        bad = elig & F.col(REACH_FLAG[later]) & (e.isNull() | (e > l_))
        aggs.append(_count_if(bad).alias(f"v{order}"))
    rows = F.array(*[F.struct(F.lit(order).alias("pair_order"), F.lit(earlier).alias("earlier_event"),
                              F.lit(later).alias("later_event"), F.col(f"v{order}").alias("users"))
                     for order, earlier, later in pairs])
    return (enriched.agg(*aggs)
            .select("eligible", F.inline(rows))
            .select(F.col("pair_order").cast("int"), "earlier_event", "later_event", "users",
                    exact_rate(F.col("users"), F.col("eligible")).alias("pct_of_eligible"))
            .orderBy("pair_order"))


def adoption_window_sensitivity(enriched: DataFrame, windows=(7, 28)) -> DataFrame:
    """The early-adoption comparison repeated for several adoption windows.

    Population: eligible activated accounts. One grouping per (window,
    adopted) present; the windows are exploded so all of them come from one
    aggregate.
    """
    base = enriched.filter(F.col("is_eligible") & F.col("is_activated"))
    core_day = day_offset(F.to_date("first_core_feature_used"), F.col("signup_date"))
    w = F.explode(F.array(*[F.lit(x) for x in windows])).alias("window_days")
    return (base.select(core_day.alias("core_day"), "converted", "retained_week_4", w)
            .withColumn("adopted", F.coalesce(F.col("core_day") <= F.col("window_days"), F.lit(False)))
            .groupBy("window_days", "adopted")
            .agg(F.count(F.lit(1)).alias("users"),
                 _count_if(F.col("converted")).alias("converted_users"),
                 _count_if(F.col("retained_week_4")).alias("retained_week_4_users"))
            .select(F.col("window_days").cast("int"), "adopted", "users", "converted_users",
                    exact_rate(F.col("converted_users"), F.col("users")).alias("conversion_rate"),
                    "retained_week_4_users",
                    exact_rate(F.col("retained_week_4_users"), F.col("users")).alias("week_4_retention_rate"))
            .orderBy("window_days", F.col("adopted").desc()))


def hours_to_first(enriched: DataFrame, milestone: str = "onboarding_completed") -> Column:
    """Hours from signup midnight to the first ``milestone``, as a double."""
    ts = F.col(f"first_{milestone}")
    start = F.col("signup_date").cast("timestamp_ntz")
    return micros_between(start, ts) / F.lit(3.6e9)


def time_to_activation_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hours to first completion, per channel.

    ``percentile_approx`` keeps a mergeable sketch per group, so a channel
    holding most accounts is summarised without gathering its values.
    With ``accuracy`` 10000 the rank error is at most 1/10000 of the group.
    """
    hours = hours_to_first(enriched)
    return (enriched.filter(F.col("first_onboarding_completed").isNotNull())
            .select("acquisition_channel", hours.alias("hours"))
            .groupBy("acquisition_channel")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("q"))
            .select("acquisition_channel", "accounts", F.col("q")[0].alias("p50_hours"),
                    F.col("q")[1].alias("p90_hours"))
            .orderBy(F.col("acquisition_channel").asc_nulls_first()))


# Consecutive funnel steps: (step order, earlier milestone, later milestone, earlier flag, later flag).
FUNNEL_STEPS = (
    (2, "onboarding_started", "onboarding_completed", "started_onboarding", "completed_onboarding"),
    (3, "onboarding_completed", "core_feature_used", "completed_onboarding", "used_core_feature"),
    (4, "core_feature_used", "subscription_started", "used_core_feature", "converted"),
)


def stage_time_by_cohort(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Hours between consecutive funnel stages per monthly signup cohort.

    Counts eligible accounts that reached both stages within the window. A
    later stage stamped before the earlier one is counted as out of order and
    left out of the quantiles. Each account adds one row per step (three at
    most), and the approximate median and 90th percentile come from
    mergeable ``percentile_approx`` summaries per (cohort, step).
    """
    steps = F.array(*[
        F.struct(F.lit(order).alias("step_order"), F.lit(a).alias("from_milestone"), F.lit(b).alias("to_milestone"),
                 (F.coalesce(F.col(fa), F.lit(False)) & F.coalesce(F.col(fb), F.lit(False))).alias("both"),
                 (micros_between(F.col(f"first_{a}"), F.col(f"first_{b}")) / F.lit(3.6e9)).alias("hours"))
        for order, a, b, fa, fb in FUNNEL_STEPS])
    rows = (enriched.filter(F.col("is_eligible"))
            .select("signup_month", F.inline(steps))
            .filter(F.col("both")))
    in_order = F.col("hours") >= 0
    return (rows.groupBy("signup_month", "step_order", "from_milestone", "to_milestone")
            .agg(F.count_if(in_order).alias("accounts"),
                 F.count_if(~in_order).alias("out_of_order"),
                 F.percentile_approx(F.when(in_order, F.col("hours")), [0.5, 0.9], accuracy).alias("q"))
            .select("signup_month", F.col("step_order").cast("int"), "from_milestone", "to_milestone",
                    "accounts", "out_of_order", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))
            .orderBy("signup_month", "step_order"))
