"""How often accounts come back: active weeks, active days within them, and visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelcraft.functions.dates import month_start
from funnelcraft.functions.joins import dealt_by
from funnelcraft.functions.rounding import exact_rate
from funnelcraft.operators.model import FunnelModel, active_moments
from funnelcraft.operators.retention import cohort_sizes, observable_cells
from funnelcraft.spec import DEFAULT_SPEC, FunnelSpec


def weekly_active_stickiness(model: FunnelModel, weeks: int = 8) -> DataFrame:
    """Mean daily over weekly active accounts, per signup cohort and week since signup."""
    active = (model.days.where(F.col("active") & F.col("day").between(1, 7 * weeks))
              .groupBy("user_id", month_start(F.col("signup_date")).alias("cohort_month"), F.floor((F.col("day") + 6) / 7).cast("int").alias("week_number"))
              .agg(F.count("*").alias("days"))
              .groupBy("cohort_month", "week_number").agg(F.count("*").alias("weekly_active"), F.sum("days").alias("account_days")))
    return (observable_cells(cohort_sizes(model.accounts), model.data_end, weeks).join(active, ["cohort_month", "week_number"], "left")
            .na.fill(0, ["weekly_active", "account_days"])
            .withColumn("stickiness", exact_rate(F.col("account_days"), 7 * F.col("weekly_active")))
            .orderBy("cohort_month", "week_number"))


def weekly_growth_accounting(model: FunnelModel) -> DataFrame:
    """Each full week's active accounts as new, kept from the week before or returned, and those gone quiet.

    An account that doesn't come back the week after is counted there as quiet, so every
    number is a plain count over at most two rows per account and week.
    """
    week = F.date_trunc("week", "event_date").cast("date")
    weeks = model.daily.where("active").select("user_id", week.alias("week")).distinct()
    by_time = Window.partitionBy("user_id").orderBy("week")
    earlier, later = F.lag("week").over(by_time), F.lead("week").over(by_time)
    kind = F.when(earlier.isNull(), "new").when(earlier == F.date_sub("week", 7), "kept").otherwise("returned")
    kept = F.coalesce(later == F.date_add("week", 7), F.lit(False))
    marked = weeks.select("week", kind.alias("kind"), kept.alias("kept")).select(F.inline(F.array_compact(F.array(
        F.struct(F.col("week").alias("week_start"), "kind"),
        F.when(~F.col("kept"), F.struct(F.date_add("week", 7).alias("week_start"), F.lit("quiet").alias("kind")))))))
    counts = marked.groupBy("week_start").agg(
        F.count_if(F.col("kind") != "quiet").alias("active_accounts"),
        *[F.count_if(F.col("kind") == k).alias(f"{k}_accounts") for k in ("new", "kept", "returned", "quiet")])
    first = F.date_trunc("week", F.lit(model.spec.window_start)).cast("date")
    last = F.date_sub("data_end", 6)
    calendar = (model.data_end.where(last >= first)
                .select(F.explode(F.sequence(first, last, F.expr("interval 7 days"))).alias("week_start")))
    return calendar.join(counts, "week_start", "left").na.fill(0).orderBy("week_start")


def account_sessions(events: DataFrame, idle_minutes: int = 30, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Visits of each account: runs of events with no pause over ``idle_minutes``.

    Each day's events are first reduced to the visits within that day, of which there can be only
    so many however many events an account has. These are then joined across midnight and numbered.
    """
    idle = F.make_dt_interval(mins=F.lit(idle_minutes))
    moments = dealt_by(active_moments(events, spec).withColumn("event_date", F.to_date("event_timestamp")), "user_id", "event_date")
    in_day = Window.partitionBy("user_id", "event_date").orderBy("event_timestamp")
    begins = F.col("event_timestamp") > F.lag("event_timestamp").over(in_day) + idle
    parts = (moments.withColumn("begins", F.coalesce(begins, F.lit(False)).cast("long"))
             .withColumn("part", F.sum("begins").over(in_day)).groupBy("user_id", "event_date", "part")
             .agg(F.min("event_timestamp").alias("started_at"), F.max("event_timestamp").alias("ended_at"), F.count("*").alias("events")))
    by_time = Window.partitionBy("user_id").orderBy("started_at")
    opens = F.coalesce(F.col("started_at") > F.lag("ended_at").over(by_time) + idle, F.lit(True)).cast("long")
    return (dealt_by(parts.drop("event_date", "part"), "user_id").withColumn("opens", opens)
            .withColumn("session_number", F.sum("opens").over(by_time))
            .groupBy("user_id", "session_number")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events")))
