"""Jobs for subscription changes, active weeks and visits."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcraft.operators import anomalies, engagement, journeys, reach, subscriptions, versions
from funnelcraft.plans.inputs import events, model, users
from funnelcraft.sources.files import Table, read_versioned, write_versioned
from funnelcraft.sources.tables import new_work_dir, read_table
from funnelcraft.sources.updates import UpdateLog


def resubscription_after_cancel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of accounts that start a subscription again after cancelling, to size win-back campaigns."""
    return subscriptions.resubscription_after_cancel(users(spark, data_dir), read_table(spark, data_dir, "subscription_log"))


def subscription_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly subscribers: at the beginning, new, returned, lost, and at the end."""
    return subscriptions.subscription_movements(read_table(spark, data_dir, "subscription_log"))


def weekly_active_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily over weekly active accounts per cohort and week, to see whether engagement deepens."""
    return engagement.weekly_active_stickiness(model(spark, data_dir))


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each week's active accounts come from, and how many went quiet."""
    return engagement.weekly_growth_accounting(model(spark, data_dir))


def account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each account, separated by more than 30 idle minutes."""
    return engagement.account_sessions(events(spark, data_dir))


def next_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What accounts do next after each action, and where they stop."""
    return journeys.next_actions(events(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an event was logged far more or less often than usual, such as broken tracking."""
    return anomalies.unusual_days(events(spark, data_dir))


def apply_exports(spark: SparkSession, exports: DataFrame, dest: str) -> DataFrame:
    """Add exports of accounts to those stored under ``dest``, then publish and return the history of all accounts.

    Only exports that aren't stored yet are written, so applying some again changes nothing.
    All of them are kept: one that arrives late can split a version that looked unbroken.
    """
    new = versions.distinct_exports(exports)
    log = UpdateLog(spark, os.path.join(dest, "exports"), new.schema, lambda rows: rows.dropDuplicates(["user_id", "exported_at"]))
    log.write(new.join(log.current(), ["user_id", "exported_at"], "left_anti").select(*new.columns), log.next_batch())
    write_versioned(spark, dest, Table("account_history", versions.account_versions(log.current()), sort_by=("user_id", "version")))
    return read_versioned(spark, dest, "account_history")


def account_history(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Every account's attributes over time, from its repeated exports."""
    return apply_exports(spark, users(spark, data_dir), dest or new_work_dir(spark, "account_history"))


def activity_by_plan_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events and active accounts per plan, each event under the plan its account had then."""
    return versions.activity_by_plan_of_day(users(spark, data_dir), events(spark, data_dir))


def active_accounts_any_range(spark: SparkSession, data_dir: str, ranges: DataFrame | None = None, dest: str | None = None) -> DataFrame:
    """Active accounts per channel in any ranges of days, answered from summaries stored under ``dest``.

    Without ``ranges`` (``first_day``, ``last_day``): the 1, 7 and 28 days up to each day of the data.
    """
    dest = dest or new_work_dir(spark, "active_sketches")
    found = model(spark, data_dir)
    write_versioned(spark, dest, Table("sketches", reach.active_sketches(found)), Table("data_end", found.data_end))
    if ranges is None:
        days = F.explode(F.sequence(F.lit(found.spec.window_start), "data_end")).alias("last_day")
        ranges = (read_versioned(spark, dest, "data_end").where("data_end is not null").select(days)
                  .select(F.explode(F.array(*[F.date_sub("last_day", n - 1) for n in (1, 7, 28)])).alias("first_day"), "last_day"))
    return reach.active_in_ranges(read_versioned(spark, dest, "sketches"), ranges)
