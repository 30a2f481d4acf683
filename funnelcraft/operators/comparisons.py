"""Comparisons between groups of accounts that take account of who is in them and of chance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcraft.functions.joins import with_scalars


def adjusted_adoption_gap(user_funnel: DataFrame, alike: tuple[str, ...] = ("plan", "device", "company_size", "acquisition_channel"),
                          outcomes: tuple[str, ...] = ("retained_week_4", "converted")) -> DataFrame:
    """Outcomes of early core-feature users against other accounts with the same attributes.

    Eligible activated accounts are grouped by the ``alike`` attributes. A group with early
    and other users is matched. The others' share with an outcome, weighted by each group's
    early users, is what early users would be expected to reach. Early users without a
    match are counted apart.
    """
    early, other = F.col("adopted_core_feature_early"), ~F.col("adopted_core_feature_early")
    groups = user_funnel.where("is_eligible and is_activated").groupBy(*alike).agg(
        F.count_if(early).alias("early"), F.count_if(other).alias("other"),
        *[F.count_if(side & F.col(o)).alias(f"{name}_{o}") for o in outcomes for name, side in (("early", early), ("other", other))])
    matched = (F.col("early") > 0) & (F.col("other") > 0)
    total = lambda c: F.coalesce(F.sum(F.when(matched, c)), F.lit(0))
    sums = groups.agg(
        total(F.col("early")).alias("users"), F.coalesce(F.sum(F.when(~matched, F.col("early"))), F.lit(0)).alias("unmatched"),
        *[total(F.col(f"early_{o}")).alias(f"reached_{o}") for o in outcomes],
        *[total(F.col("early") * F.col(f"other_{o}") / F.col("other")).alias(f"expected_{o}") for o in outcomes])
    share = lambda c: F.when(F.col("users") > 0, F.col(c) / F.col("users"))
    rows = sums.select(F.inline(F.array(*[F.struct(
        F.lit(o).alias("outcome"), F.col("users").alias("early_users"), F.col("unmatched").alias("unmatched_early_users"),
        share(f"reached_{o}").alias("early_rate"), share(f"expected_{o}").alias("expected_rate")) for o in outcomes])))
    return rows.withColumn("adjusted_gap_pp", (F.col("early_rate") - F.col("expected_rate")) * 100)


def rate_intervals(user_funnel: DataFrame, flag: str = "is_activated", by: tuple[str, ...] = ("acquisition_channel", "device"),
                   draws: int = 4000) -> DataFrame:
    """Each cell's gap to the overall rate of ``flag`` among eligible users, with the range that chance would give it.

    The range holds 95% of the gaps that occur if all eligible users are drawn anew with
    replacement. Such a draw only matters through four counts: users with and without the
    flag, inside and outside the cell. These are multinomial, so they are drawn directly
    from the counts, and no account is touched again. Draws are seeded with the counts:
    the same accounts always give the same range.
    """

    @F.pandas_udf("low double, high double")
    def bounds(inside: pd.Series, reached: pd.Series, everyone: pd.Series, all_reached: pd.Series) -> pd.DataFrame:
        out = []
        for n, k, total, hits in zip(inside, reached, everyone, all_reached, strict=True):
            counts = np.array([k, n - k, hits - k, total - n - hits + k])
            a, b, c, d = np.random.default_rng(counts).multinomial(total, counts / total, draws).T
            drawn = a + b > 0
            gaps = 100 * (a[drawn] / (a + b)[drawn] - ((a + c) / (a + b + c + d))[drawn])
            out.append(np.quantile(gaps, (0.025, 0.975)))
        return pd.DataFrame(np.reshape(out, (-1, 2)), columns=["low", "high"])

    eligible = user_funnel.where("is_eligible")
    counts = (F.count("*"), F.count_if(F.col(flag)))
    cells = with_scalars(eligible.groupBy(*by).agg(counts[0].alias("eligible_users"), counts[1].alias("reached")),
                         eligible.agg(counts[0].alias("everyone"), counts[1].alias("all_reached")))
    rate = F.col("reached") / F.col("eligible_users")
    return (cells.withColumn("range", bounds("eligible_users", "reached", "everyone", "all_reached"))
            .select(*by, "eligible_users", rate.alias("activation_rate"), (100 * (rate - F.col("all_reached") / F.col("everyone"))).alias("gap_pp"),
                    F.col("range.low").alias("gap_low_pp"), F.col("range.high").alias("gap_high_pp"))
            .orderBy(*by))


def activation_change_drivers(user_funnel: DataFrame, by: tuple[str, ...] = ("acquisition_channel", "device")) -> DataFrame:
    """Split each month's change in activation into what cells did differently and which cells brought the signups.

    Every signup month with eligible users is compared with the one before it. Per cell,
    ``rate_effect_pp`` is the part of the change due to its own rate and ``mix_effect_pp``
    the part due to its share of signups; a month's effects add up to the whole change. A
    cell without users in one of the months keeps its rate of the other.
    """
    cells = user_funnel.where("is_eligible").groupBy("signup_month", *by).agg(F.count("*").alias("users"), F.count_if(F.col("is_activated")).alias("active"))
    in_order = Window.partitionBy(F.lit(0)).orderBy("signup_month")  # one row per month
    months = cells.groupBy("signup_month").agg(F.struct(F.sum("users").alias("users"), F.sum("active").alias("active")).alias("now"))
    months = months.select("signup_month", "now", F.lag("now").over(in_order).alias("before"), F.lead("signup_month").over(in_order).alias("next_month"))
    none, own = F.lit(None).cast("struct<users: bigint, active: bigint>"), F.struct("users", "active")
    both = (cells.join(months.select("signup_month", "next_month"), "signup_month")
            .select(*by, F.inline(F.array(F.struct("signup_month", own.alias("cell_now"), none.alias("cell_before")),
                                          F.struct(F.col("next_month").alias("signup_month"), none.alias("cell_now"), own.alias("cell_before")))))
            .groupBy("signup_month", *by).agg(F.max("cell_now").alias("cell_now"), F.max("cell_before").alias("cell_before")))
    users = lambda side: F.coalesce(F.col(f"cell_{side}.users"), F.lit(0))
    share = lambda side: users(side) / F.col(f"{side}.users")
    rate = lambda side: F.col(f"{side}.active") / F.col(f"{side}.users")
    now, before = F.coalesce(rate("cell_now"), rate("cell_before")), F.coalesce(rate("cell_before"), rate("cell_now"))
    return (both.join(months.where("before is not null"), "signup_month")
            .select("signup_month", *by, users("before").alias("eligible_before"), users("now").alias("eligible_now"),
                    (100 * (share("now") + share("before")) / 2 * (now - before)).alias("rate_effect_pp"),
                    (100 * (share("now") - share("before")) * ((now + before) / 2 - (rate("now") + rate("before")) / 2)).alias("mix_effect_pp"))
            .orderBy("signup_month", *by))
