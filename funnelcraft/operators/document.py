"""The nested metrics document handed to brief writers.

Every section is a small aggregate of a metric table folded into one array
with ``collect_list`` of ordered structs; the one-row sections are then
attached to each other as scalar subqueries and serialised with ``to_json``,
keeping NULL fields. The
document is built from the metric tables, never from raw rows, so it stays
the same size however much data there is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcraft.functions.joins import with_scalars
from funnelcraft.functions.rounding import report_percent
from funnelcraft.operators import insights
from funnelcraft.operators.metrics import EARLY_GROUP

UNITS = {
    "rates": "percent, one decimal place",
    "changes": "percentage points, one decimal place",
}

DEFINITIONS = {
    "eligible": "signed up at least 28 days before the latest event",
    "activation": "completed onboarding within 7 days of signup",
    "conversion": "started a paid subscription within 28 days of signup",
    "retention": "any activity other than a cancellation on days 22 to 28",
    "core_feature_adoption": "used the core feature within 28 days of signup",
}


def _section(df: DataFrame, name: str, order: Column, fields: list[Column]) -> DataFrame:
    """One row holding the table as an ordered array of structs."""
    packed = F.struct(order.alias("_o"), F.struct(*fields).alias("_v"))
    return df.agg(F.transform(F.sort_array(F.collect_list(packed)), lambda s: s["_v"]).alias(name))


def _pct(c: str) -> Column:
    return report_percent(F.col(c)).alias(c)


def _share(segments: DataFrame) -> list[Column]:
    """The segment's share of signups, where the table has it."""
    return [_pct("share_of_signups")] if "share_of_signups" in segments.columns else []


def _map_literal(d: dict) -> Column:
    return F.struct(*[F.lit(v).alias(k) for k, v in d.items()])


def metrics_document(uf: DataFrame, kpis: DataFrame, funnel: DataFrame, trend: DataFrame,
                     grid: DataFrame, activation: DataFrame, conversion: DataFrame,
                     adoption: DataFrame, leaderboard: DataFrame, data_end: DataFrame) -> DataFrame:
    """One row: the document as a struct column ``doc`` and as JSON text ``doc_json``."""
    dataset = (uf.agg(F.count(F.lit(1)).alias("users"),
                      F.count_if(F.coalesce(F.col("is_eligible"), F.lit(False))).alias("eligible_users"),
                      F.date_format(F.min("signup_month"), "MMM yyyy").alias("_first"),
                      F.date_format(F.max("signup_month"), "MMM yyyy").alias("_last"))
               .transform(lambda d: with_scalars(d, data_end))
               .select(F.struct("users", "eligible_users",
                                F.concat(F.col("_first"), F.lit(" to "), F.col("_last")).alias("date_range"),
                                F.date_format("data_end", "yyyy-MM-dd").alias("data_end")).alias("dataset")))
    sections = [
        dataset,
        _section(kpis, "kpis", F.col("display_order"),
                 [F.col("metric_name"), _pct("metric_value"),
                  F.col("denominator")]),
        _section(funnel, "funnel", F.col("stage_order"),
                 [F.col("stage_order"), F.col("stage_name"), F.col("users"), _pct("pct_of_signups"),
                  _pct("pct_of_previous_stage"), F.col("users_lost_at_step")]),
        _section(trend, "monthly_trends", F.col("signup_month"),
                 [F.col("month_label"), F.col("signups"), F.col("eligible_users"), _pct("activation_rate"),
                  _pct("conversion_rate"),
                  F.col("activation_rate_change_pp").cast("double").alias("activation_rate_change_pp")]),
        _section(insights.retention_checkpoints(grid), "retention_weeks_1_and_4",
                 F.struct("cohort_month", "week_number"),
                 [F.col("cohort_label"), F.col("week_number"), F.col("cohort_users"), _pct("retention_rate")]),
        _section(activation, "segment_activation",
                 F.struct("segment_type", -F.col("activation_rate"), "segment_value"),
                 [F.col("segment_type"), F.col("segment_value"), F.col("eligible_users"),
                  _pct("activation_rate"), *_share(activation)]),
        _section(conversion, "segment_conversion",
                 F.struct("segment_type", -F.col("conversion_rate"), "segment_value"),
                 [F.col("segment_type"), F.col("segment_value"), F.col("eligible_users"),
                  _pct("conversion_rate"), *_share(conversion)]),
        _section(adoption, "feature_adoption_early_7_days",
                 F.when(F.col("adoption_group") == EARLY_GROUP, F.lit(0)).otherwise(F.lit(1)),
                 [F.col("adoption_group"), F.col("users"), _pct("share_of_activated"),
                  _pct("week_4_retention_rate"), _pct("conversion_rate")]),
    ]
    ext = insights.leaderboard_extremes(leaderboard)
    for which in ("top", "bottom"):
        sections.append(_section(ext.filter(F.col("which") == which), f"channel_device_{which}_3",
                                 F.col("position"),
                                 [F.col("segment_combination"), F.col("eligible_users"), _pct("activation_rate"),
                                  _pct("conversion_rate"),
                                  F.col("gap_vs_overall_pp").cast("double").alias("gap_vs_overall_pp")]))
    spread = insights.segment_spread(activation)
    gaps = insights.adoption_gaps(adoption)
    worst = insights.worst_funnel_step(funnel)
    derived = (with_scalars(
                   insights.signup_growth(trend).agg(F.first(F.struct("growth_pct", "months")).alias("signup_growth")),
                   insights.activation_change(trend).agg(F.first("change_pp").alias("activation_change_pp")),
                   insights.worst_monthly_drop(trend),
                   worst.agg(F.first(F.struct(
                       "stage_name", report_percent(F.col("pct_of_previous_stage")).alias("pass_rate"),
                       "users_lost", _pct("next_stage_pass_rate")),
                       ignorenulls=True).alias("worst_step")),
                   spread.agg(
                       *[F.max(F.when(F.col("segment_type") == kind, F.struct("gap_pp", "best_value", "worst_value"))).alias(name)
                         for kind, name in (("Device", "device_gap"), ("Acquisition channel", "channel_gap"))]),
                   insights.combo_spread(leaderboard).agg(
                       F.first(F.struct("spread_pp", "best_combination", "worst_combination")).alias("combo_spread")),
                   gaps.agg(F.first("conversion_gap_pp").alias("early_adopter_conversion_gap_pp"),
                            F.first("retention_gap_pp").alias("early_adopter_retention_gap_pp")))
               .select(F.struct("signup_growth", "activation_change_pp", "worst_change_pp", "worst_step",
                                "device_gap", "channel_gap", "combo_spread",
                                "early_adopter_conversion_gap_pp", "early_adopter_retention_gap_pp")
                       .alias("derived_comparisons")))
    one = with_scalars(sections[0], *sections[1:], derived)
    doc = F.struct(F.col("dataset"), _map_literal(UNITS).alias("units"),
                   _map_literal(DEFINITIONS).alias("definitions"),
                   *[F.col(c) for c in ("kpis", "funnel", "monthly_trends", "retention_weeks_1_and_4",
                                        "segment_activation", "segment_conversion",
                                        "feature_adoption_early_7_days", "channel_device_top_3",
                                        "channel_device_bottom_3", "derived_comparisons")])
    return one.select(doc.alias("doc")).select(
        "doc", F.to_json(F.col("doc"), {"ignoreNullFields": "false"}).alias("doc_json"))
