"""Days on which events were logged far more or less often than usual."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcraft.operators.merge import upsert_latest
from funnelcraft.operators.model import data_end, usable_events
from funnelcraft.spec import DEFAULT_SPEC, FunnelSpec


def _median(values: Column) -> Column:
    """Median of an array without NULLs; NULL if it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_days(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, level_days: int = 7, weeks: int = 8,
                 least_spread: float = 0.02, limit: float = 6.0) -> DataFrame:
    """Score every day of every known event name against its recent level and earlier same weekdays.

    A day's events are divided by the median of the ``level_days`` before. That ratio is
    compared with the median ratio of the ``weeks`` same weekdays before, in units of their
    median distance from it. Medians keep one odd day from hiding the next. The score is
    NULL where too few days come before, or where their level is 0.
    """
    usable = usable_events(upsert_latest(None, events, "event_id", "received_at"), spec)
    counts = usable.where(F.col("event_name").isin(*spec.event_names)).groupBy("event_name", "event_date").agg(F.count("*").alias("events"))
    days = (data_end(usable).where("data_end is not null")
            .select(F.explode(F.sequence(F.lit(spec.window_start), "data_end")).alias("event_date"))
            .select(F.explode(F.array(*map(F.lit, spec.event_names))).alias("event_name"), "event_date"))
    by_name = Window.partitionBy("event_name").orderBy("event_date").rowsBetween(-level_days, -1)
    by_weekday = Window.partitionBy("event_name", F.dayofweek("event_date")).orderBy("event_date").rowsBetween(-weeks, -1)
    ratios = (days.join(counts, ["event_name", "event_date"], "left").na.fill(0, ["events"])
              .withColumn("before", F.collect_list("events").over(by_name))
              .withColumn("level", F.when(F.size("before") == level_days, _median(F.col("before"))))
              .withColumn("ratio", F.when(F.col("level") > 0, F.col("events") / F.col("level"))))
    judged = (ratios.withColumn("past", F.collect_list("ratio").over(by_weekday))
              .withColumn("expected", F.when(F.size("past") == weeks, _median(F.col("past"))))
              .withColumn("spread", F.greatest(_median(F.transform("past", lambda r: F.abs(r - F.col("expected")))), F.lit(least_spread))))
    score = (F.col("ratio") - F.col("expected")) / F.col("spread")
    return (judged.select("event_name", "event_date", "events", score.alias("score"))
            .withColumn("unusual", F.coalesce(F.abs("score") > limit, F.lit(False)))
            .orderBy("event_name", "event_date"))
