"""Monthly signup cohorts and their weekly retention grid.

Week N of an account covers days 7N-6 to 7N after its signup; day 0 is in
no week. A (cohort, week) cell exists only once the cohort's latest actual
signup has been observed for the whole week, and an observed cell without
activity is 0, not missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcraft.functions.dates import month_label, month_start
from funnelcraft.functions.joins import with_scalars
from funnelcraft.functions.rounding import exact_rate
from funnelcraft.operators.model import FunnelModel


def cohort_sizes(acc: DataFrame) -> DataFrame:
    """Size and latest signup day of each monthly cohort present."""
    return (acc.groupBy(month_start(F.col("signup_date")).alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("cohort_users"), F.max("signup_date").alias("last_signup")))


def observable_cells(cohorts: DataFrame, end: DataFrame, weeks: int = 8) -> DataFrame:
    """(cohort_month, week_number) cells whose every member has been seen for the week.

    ``end`` is the one-row horizon, attached as a scalar; the cohort table has
    one row per month.
    """
    week = F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week_number")
    return (with_scalars(cohorts, end)
            .select("cohort_month", "last_signup", "data_end", week)
            .filter(F.date_add(F.col("last_signup"), F.col("week_number") * 7) <= F.col("data_end"))
            .select("cohort_month", F.col("week_number").cast("int")))


def weekly_active(model: FunnelModel, weeks: int = 8) -> DataFrame:
    """Distinct (account, cohort month, week) with activity in that week.

    Works on the (account, day) table, so a hot account adds at most one row
    per active day.
    """
    return (model.days
            .filter(F.col("active") & F.col("day").between(1, 7 * weeks))
            .select("user_id", month_start(F.col("signup_date")).alias("cohort_month"),
                    F.floor((F.col("day") + 6) / 7).cast("int").alias("week_number"))
            .distinct())


def cohort_retention(model: FunnelModel, weeks: int = 8, approximate: bool = False,
                     rsd: float = 0.02) -> DataFrame:
    """Retained accounts and rate per observable cell, over the whole cohort.

    With ``approximate`` the distinct accounts are counted with HyperLogLog++
    sketches (relative error ``rsd``), which needs no shuffle of account ids.
    """
    sizes = cohort_sizes(model.accounts)
    cells = observable_cells(sizes, model.data_end, weeks)
    if approximate:
        active = (model.days
                  .filter(F.col("active") & F.col("day").between(1, 7 * weeks))
                  .groupBy(month_start(F.col("signup_date")).alias("cohort_month"),
                           F.floor((F.col("day") + 6) / 7).cast("int").alias("week_number"))
                  .agg(F.approx_count_distinct("user_id", rsd).alias("retained_users")))
    else:
        active = (weekly_active(model, weeks)
                  .groupBy("cohort_month", "week_number")
                  .agg(F.count(F.lit(1)).alias("retained_users")))
    return (cells.join(sizes.select("cohort_month", "cohort_users"), "cohort_month")
            .join(active, ["cohort_month", "week_number"], "left")
            .select("cohort_month", month_label(F.col("cohort_month")).alias("cohort_label"),
                    "week_number", "cohort_users",
                    F.coalesce(F.col("retained_users"), F.lit(0)).cast("bigint").alias("retained_users"))
            .withColumn("retention_rate", exact_rate(F.col("retained_users"), F.col("cohort_users")))
            .orderBy("cohort_month", "week_number"))


def segment_retention_curve(model: FunnelModel, dim: str = "acquisition_channel", weeks: int = 8) -> DataFrame:
    """Weekly retention per value of one account attribute, weeks ``1..weeks``.

    An account counts for week ``w`` once the horizon has seen its whole week
    (``signup_date + 7 * w <= data_end``), so every rate is over complete
    weeks. Denominators come from accounts counted per (value, signup day)
    before the weeks are unrolled; numerators are distinct (account, week)
    pairs from the (account, day) table, whose partitioning by account they
    reuse, so a hot account adds at most ``weeks`` rows.
    """
    horizon = model.data_end
    observed = F.date_add(F.col("signup_date"), F.col("week_number") * 7) <= F.col("data_end")
    week = F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week_number")
    sizes = (with_scalars(model.accounts.groupBy(dim, "signup_date").agg(F.count(F.lit(1)).alias("n")), horizon)
             .select(dim, "signup_date", "n", "data_end", week)
             .filter(observed)
             .groupBy(dim, "week_number").agg(F.sum("n").alias("users")))
    active = (with_scalars(model.days.filter(F.col("active") & F.col("day").between(1, 7 * weeks)), horizon)
              .select("user_id", dim, "signup_date", "data_end",
                      F.floor((F.col("day") + 6) / 7).cast("int").alias("week_number"))
              .filter(observed)
              .select("user_id", dim, "week_number").distinct()
              .groupBy(dim, "week_number").agg(F.count(F.lit(1)).alias("retained_users")))
    s, a = sizes.alias("s"), active.alias("a")
    # null-safe on the attribute: accounts without a value form their own group
    on = F.col(f"s.{dim}").eqNullSafe(F.col(f"a.{dim}")) & (F.col("s.week_number") == F.col("a.week_number"))
    return (s.join(a, on, "left")
            .select(F.col(f"s.{dim}").alias(dim), F.col("s.week_number").cast("int").alias("week_number"),
                    F.col("users").cast("bigint"),
                    F.coalesce(F.col("retained_users"), F.lit(0)).cast("bigint").alias("retained_users"))
            .withColumn("retention_rate", exact_rate(F.col("retained_users"), F.col("users")))
            .orderBy(F.col(dim).asc_nulls_first(), "week_number"))
