"""Derived comparisons for reports, chained onto the metric tables.

Figures here are quoted in prose, so they follow report rounding: the
4-place rates are taken as binary doubles, combined in double arithmetic and
rounded to one place as the correctly rounded decimal of the result. The
inputs are the small metric tables, so windows without a partition key run
over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcraft.functions.rounding import report_percent, report_round
from funnelcraft.operators.metrics import EARLY_GROUP, OTHER_GROUP


def _pp(a: Column, b: Column) -> Column:
    """``(a - b) * 100`` from two rates as doubles, rounded for a report."""
    return report_round((a.cast("double") - b.cast("double")) * F.lit(100.0), 1)


def _first_last_eligible(trend: DataFrame) -> DataFrame:
    """First and last signup month having eligible users, as structs; no row if none."""
    fields = F.struct("signups", "month_label", "activation_rate")
    return (trend.filter(F.col("eligible_users") > 0)
            .agg(F.min_by(fields, F.col("signup_month")).alias("first"),
                 F.max_by(fields, F.col("signup_month")).alias("last"))
            .filter(F.col("first").isNotNull()))


def signup_growth(trend: DataFrame) -> DataFrame:
    """Percentage growth in signups from the first to the last month with eligible users."""
    growth = (F.col("last.signups").cast("double") / F.col("first.signups").cast("double") - F.lit(1.0)) * 100.0
    return _first_last_eligible(trend).select(
        report_round(growth, 1).alias("growth_pct"),
        F.concat(F.col("first.month_label"), F.lit(" to "), F.col("last.month_label")).alias("months"))


def activation_change(trend: DataFrame) -> DataFrame:
    """Activation change in points from the first to the last month with eligible users."""
    return _first_last_eligible(trend).select(
        _pp(F.col("last.activation_rate"), F.col("first.activation_rate")).alias("change_pp"))


def worst_monthly_drop(trend: DataFrame) -> DataFrame:
    """Smallest month-on-month activation change among months with eligible users."""
    return (trend.filter(F.col("eligible_users") > 0)
            .agg(F.min("activation_rate_change_pp").cast("double").alias("worst_change_pp")))


def worst_funnel_step(funnel: DataFrame, stages=(2, 3, 4)) -> DataFrame:
    """The in-product stage with the lowest pass rate, its loss and the next stage's rate.

    The next stage's rate is looked up before the candidates are filtered, so
    the paywall's pass rate can be reported after the last in-product stage.
    """
    by_stage = Window.partitionBy(F.lit(0)).orderBy("stage_order")
    cand = (funnel.withColumn("next_stage_pass_rate", F.lead("pct_of_previous_stage").over(by_stage))
            .filter(F.col("stage_order").isin(*stages) & F.col("pct_of_previous_stage").isNotNull()))
    pick = Window.partitionBy(F.lit(0)).orderBy(F.col("pct_of_previous_stage").asc(), F.col("stage_order").asc())
    return (cand.withColumn("_rn", F.row_number().over(pick)).filter(F.col("_rn") == 1)
            .select("stage_name", "pct_of_previous_stage",
                    F.col("users_lost_at_step").alias("users_lost"), "next_stage_pass_rate"))


def segment_spread(segments: DataFrame, rate: str = "activation_rate",
                   types=("Device", "Acquisition channel")) -> DataFrame:
    """Best and worst value and their gap in points within each listed segment type.

    Ties go to the smaller segment value, NULL first.
    """
    rows = segments.filter(F.col(rate).isNotNull() & F.col("segment_type").isin(*types))
    best_w = Window.partitionBy("segment_type").orderBy(F.col(rate).desc(), F.col("segment_value").asc_nulls_first())
    worst_w = Window.partitionBy("segment_type").orderBy(F.col(rate).asc(), F.col("segment_value").asc_nulls_first())
    ranked = (rows.withColumn("_b", F.row_number().over(best_w))
              .withColumn("_w", F.row_number().over(worst_w)))
    return (ranked.groupBy("segment_type")
            .agg(F.max_by("segment_value", F.col("_b") == 1).alias("best_value"),
                 F.max(F.when(F.col("_b") == 1, F.col(rate))).alias("_best"),
                 F.max_by("segment_value", F.col("_w") == 1).alias("worst_value"),
                 F.max(F.when(F.col("_w") == 1, F.col(rate))).alias("_worst"))
            .select("segment_type", "best_value", "worst_value", _pp(F.col("_best"), F.col("_worst")).alias("gap_pp"))
            .orderBy("segment_type"))


def combo_spread(leaderboard: DataFrame) -> DataFrame:
    """Best and worst leaderboard cell and the activation spread between them."""
    best_w = Window.partitionBy(F.lit(0)).orderBy(F.col("activation_rate").desc(),
                                                  F.col("segment_combination").asc_nulls_first())
    worst_w = Window.partitionBy(F.lit(0)).orderBy(F.col("activation_rate").asc(),
                                                   F.col("segment_combination").asc_nulls_first())
    ranked = (leaderboard.withColumn("_b", F.row_number().over(best_w))
              .withColumn("_w", F.row_number().over(worst_w)))
    return (ranked.agg(F.max_by("segment_combination", F.col("_b") == 1).alias("best_combination"),
                       F.max(F.when(F.col("_b") == 1, F.col("activation_rate"))).alias("_best"),
                       F.max_by("segment_combination", F.col("_w") == 1).alias("worst_combination"),
                       F.max(F.when(F.col("_w") == 1, F.col("activation_rate"))).alias("_worst"),
                       F.count(F.lit(1)).alias("_n"))
            .filter(F.col("_n") > 0)
            .select("best_combination", "worst_combination",
                    _pp(F.col("_best"), F.col("_worst")).alias("spread_pp")))


def adoption_gaps(adoption: DataFrame) -> DataFrame:
    """Early minus other adopters in points; fails unless each group appears exactly once."""
    g = F.col("adoption_group")
    agg = adoption.agg(
        F.count_if(g == EARLY_GROUP).alias("_ne"), F.count_if(g == OTHER_GROUP).alias("_no"),
        F.max(F.when(g == EARLY_GROUP, F.col("conversion_rate"))).alias("_ec"),
        F.max(F.when(g == OTHER_GROUP, F.col("conversion_rate"))).alias("_oc"),
        F.max(F.when(g == EARLY_GROUP, F.col("week_4_retention_rate"))).alias("_er"),
        F.max(F.when(g == OTHER_GROUP, F.col("week_4_retention_rate"))).alias("_or"))
    ok = (F.col("_ne") == 1) & (F.col("_no") == 1)
    guard = F.when(ok, F.lit(0.0)).otherwise(
        F.raise_error(F.lit("adoption groups must each appear exactly once")).cast("double"))
    return agg.select((_pp(F.col("_ec"), F.col("_oc")) + guard).alias("conversion_gap_pp"),
                      (_pp(F.col("_er"), F.col("_or")) + guard).alias("retention_gap_pp"))


LEADERBOARD_COLUMNS = ("segment_combination", "eligible_users", "activation_rate", "conversion_rate",
                       "gap_vs_overall_pp", "activation_rank")


def leaderboard_extremes(leaderboard: DataFrame, k: int = 3) -> DataFrame:
    """Top and bottom ``k`` leaderboard cells, both listed from the highest rate down."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("activation_rate").desc(),
                                                 F.col("segment_combination").asc_nulls_first())
    ranked = (leaderboard.withColumn("_rn", F.row_number().over(order))
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))))
    top = ranked.filter(F.col("_rn") <= k).select(F.lit("top").alias("which"), F.col("_rn").alias("position"),
                                                   *LEADERBOARD_COLUMNS)
    start = F.greatest(F.col("_n") - F.lit(k), F.lit(0))
    bottom = ranked.filter(F.col("_rn") > start).select(F.lit("bottom").alias("which"),
                                                         (F.col("_rn") - start).alias("position"),
                                                         *LEADERBOARD_COLUMNS)
    return (top.unionByName(bottom).withColumn("position", F.col("position").cast("int"))
            .orderBy(F.col("which").desc(), "position"))


def retention_checkpoints(grid: DataFrame, weeks=(1, 4)) -> DataFrame:
    """The chosen weeks of the retention grid; unobserved cells stay absent."""
    return grid.filter(F.col("week_number").isin(*weeks)).orderBy("cohort_month", "week_number")


def as_percentages(df: DataFrame, columns, rate_columns) -> DataFrame:
    """Keep listed columns (skipping absent ones) and show rate columns as percentages.

    Each rate becomes its double times 100 rounded to one place; NULL stays NULL.
    """
    present = [c for c in columns if c in df.columns]
    return df.select(*[report_percent(F.col(c)).alias(c) if c in rate_columns else F.col(c) for c in present])
