"""Reports on the billing system's subscription changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcraft.functions.dates import timestamp_literal
from funnelcraft.functions.rounding import exact_rate
from funnelcraft.operators.merge import upsert_latest
from funnelcraft.operators.model import accounts, usable_events
from funnelcraft.spec import DEFAULT_SPEC, FunnelSpec

STARTED, CANCELLED = "subscription_started", "subscription_cancelled"


def changes(log: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per account and moment with a change: ``(user_id, event_timestamp, started)``.

    Of redelivered changes the copy received last counts. A start and a cancellation at
    the same moment are a change of tier, so the account stays subscribed.
    """
    named = usable_events(upsert_latest(None, log, "event_id", "received_at"), spec).where(F.col("event_name").isin(STARTED, CANCELLED))
    return named.groupBy("user_id", "event_timestamp").agg(F.max(F.col("event_name") == STARTED).alias("started"))


def resubscription_after_cancel(users: DataFrame, log: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per plan and channel, accounts that cancelled and how many of them started again later."""
    when = F.col("event_timestamp")
    per_account = (changes(log, spec).groupBy("user_id")
                   .agg(F.min(F.when(~F.col("started"), when)).alias("left"), F.max(F.when(F.col("started"), when)).alias("joined"))
                   .where("left is not null"))
    return (accounts(users).join(per_account, "user_id").groupBy("plan", "acquisition_channel")
            .agg(F.count("*").alias("cancelled_accounts"), F.count_if(F.col("joined") > F.col("left")).alias("resubscribed_accounts"))
            .withColumn("resubscription_rate", exact_rate(F.col("resubscribed_accounts"), F.col("cancelled_accounts"))))


def subscription_movements(log: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per month: subscribers when it begins, new, returned and lost ones, and subscribers when it ends.

    An account's state at each month's end is an aggregate over its changes, so one with
    very many changes is combined before the shuffle. The result has a row for every month.
    """
    moments = changes(log, spec)
    months = [spec.window_start.replace(day=1)]
    while months[-1] <= spec.window_end:
        months.append((months[-1] + dt.timedelta(days=32)).replace(day=1))
    when = F.col("event_timestamp")
    edges = [timestamp_literal(log, "event_timestamp", m) for m in months]
    states = moments.groupBy("user_id").agg(
        F.min(F.when(F.col("started"), when)).alias("first"),
        *[F.coalesce(F.max_by("started", F.when(when < edge, when)), F.lit(False)).alias(f"at{k}") for k, edge in enumerate(edges)])
    rows = []
    for k, month in enumerate(months[:-1]):
        before, after, old = F.col(f"at{k}"), F.col(f"at{k + 1}"), F.coalesce(F.col("first") < edges[k], F.lit(False))
        rows.append(F.struct(F.lit(month).alias("month"), F.count_if(before).alias("opening"), F.count_if(after & ~before & ~old).alias("new_accounts"),
                             F.count_if(after & ~before & old).alias("returned_accounts"), F.count_if(before & ~after).alias("lost_accounts"),
                             F.count_if(after).alias("closing")))
    return (states.agg(F.array(*rows).alias("months")).select(F.inline("months"))
            .withColumn("churn_rate", exact_rate(F.col("lost_accounts"), F.col("opening"))).orderBy("month"))
