"""The per-account model: accounts, usable events, horizon and milestone flags.

Skew. One account may own a large share of all events. No step here shuffles
raw events by account: events are first reduced to one row per
(account, event day) with Spark's partial aggregation, which combines rows on
the map side, so a hot account sends at most one row per day and map task
into the shuffle. Only that reduced table is joined to the accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcraft.functions.dates import date_between, day_offset, month_start
from funnelcraft.functions.joins import dealt_by, with_scalars
from funnelcraft.operators.merge import upsert_latest
from funnelcraft.spec import DEFAULT_SPEC, FunnelSpec

ACCOUNT_COLUMNS = ("user_id", "signup_date", "country", "plan", "device",
                   "company_size", "acquisition_channel")

FLAG_COLUMNS = ("is_eligible", "started_onboarding", "completed_onboarding",
                "used_core_feature", "converted", "is_activated",
                "adopted_core_feature_early", "retained_week_4")

USER_FUNNEL_COLUMNS = ("user_id", "signup_date", "signup_month", "country", "plan",
                       "device", "company_size", "acquisition_channel") + FLAG_COLUMNS


def latest_rows(users: DataFrame, key: str = "user_id", order: str = "exported_at") -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``order`` (ties: any).

    ``max_by`` aggregates partially on the map side, so a key repeated in a
    large share of rows does not load one task.
    """
    cols = [c for c in users.columns if c != key]
    packed = F.struct(*[F.col(c) for c in cols])
    return (users.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max_by(packed, F.col(order)).alias("_row"))
            .select(key, *[F.col("_row")[c].alias(c) for c in cols]))


def accounts(users: DataFrame) -> DataFrame:
    """Accounts: rows with a signup day, one per user_id, the latest export."""
    return latest_rows(users.filter(F.col("signup_date").isNotNull())).select(*ACCOUNT_COLUMNS)


def _usable(events: DataFrame, spec: FunnelSpec) -> Column:
    return (F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull() & F.col("event_name").isNotNull()
            & date_between(events, "event_timestamp", spec.window_start, spec.window_end))


def usable_events(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Events with user, time and name present, dated inside the data window.

    Adds ``event_date``. Names are kept as stored; unknown names stay usable.
    """
    return events.filter(_usable(events, spec)).withColumn("event_date", F.to_date("event_timestamp"))


def active_moments(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Account and time of each event that is product usage; of the copies of an event, the one received last counts.

    What an event counts for is settled before its copies meet, so its name needn't be shuffled.
    """
    counts = _usable(events, spec) & ~F.col("event_name").isin(*spec.inactive_events)
    marked = events.select("event_id", "received_at", *[F.when(counts, F.col(c)).alias(c) for c in ("user_id", "event_timestamp")])
    return upsert_latest(None, marked, "event_id", "received_at").where("user_id is not null").select("user_id", "event_timestamp")


def data_end(usable: DataFrame) -> DataFrame:
    """One row: ``data_end``, the latest usable event date (NULL with no events)."""
    return usable.agg(F.max("event_date").alias("data_end"))


def _first(name: str) -> Column:
    return F.min(F.when(F.col("event_name") == name, F.col("event_timestamp")))


def daily_activity(usable: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (user_id, event_date) with what every per-account metric needs.

    First timestamp of each milestone that day, the last core-feature use that
    day, and whether any event other than the inactive ones happened.
    """
    core = dict(spec.milestones)["core_feature_used"]
    aggs = [_first(event).alias(f"first_{name}") for name, event in spec.milestones]
    aggs.append(F.max(F.when(F.col("event_name") == core, F.col("event_timestamp")))
                .alias("last_core_feature_used"))
    aggs.append(F.max(~F.col("event_name").isin(*spec.inactive_events)).alias("active"))
    return usable.groupBy("user_id", "event_date").agg(*aggs)


def account_days(acc: DataFrame, daily: DataFrame) -> DataFrame:
    """Accounts left-joined to their active days, with ``day`` since signup."""
    return (acc.join(daily, "user_id", "left")
            .withColumn("day", day_offset(F.col("event_date"), F.col("signup_date"))))


def _reached(first_ts: Column, days: int) -> Column:
    return F.coalesce(day_offset(F.to_date(first_ts), F.col("signup_date")) <= F.lit(days), F.lit(False))


def milestone_times(days: DataFrame, spec: FunnelSpec = DEFAULT_SPEC,
                    keys: tuple[str, ...] = ACCOUNT_COLUMNS) -> DataFrame:
    """Per account: first time of each milestone, window activity and last core use.

    Grouping by all account columns reuses the join's partitioning on user_id,
    so there is no second shuffle.
    """
    core_window = F.col("day") <= F.lit(spec.milestone_days)
    aggs = [F.min(f"first_{name}").alias(f"first_{name}") for name, _ in spec.milestones]
    aggs.append(F.max(F.when(core_window, F.col("last_core_feature_used"))).alias("last_core_use_in_window"))
    aggs.append(F.coalesce(F.max(F.col("active") & F.col("day").between(spec.retention_lo, spec.retention_hi)),
                           F.lit(False)).alias("window_active"))
    return days.groupBy(*keys).agg(*aggs)


def milestone_flags(times: DataFrame, end: DataFrame, spec: FunnelSpec = DEFAULT_SPEC,
                    keep_times: bool = False) -> DataFrame:
    """Turn first milestone times into the eight flags of the per-user table.

    With ``keep_times`` the milestone times stay beside the flags.
    """
    first = {name: F.col(f"first_{name}") for name, _ in spec.milestones}
    extra = ([f"first_{name}" for name, _ in spec.milestones] + ["last_core_use_in_window"]
             if keep_times else [])
    eligible = F.col("signup_date") <= F.date_sub(F.col("data_end"), spec.eligibility_days)
    return (with_scalars(times, end)
            .select(
                "user_id", "signup_date",
                month_start(F.col("signup_date")).alias("signup_month"),
                "country", "plan", "device", "company_size", "acquisition_channel",
                eligible.alias("is_eligible"),
                _reached(first["onboarding_started"], spec.milestone_days).alias("started_onboarding"),
                _reached(first["onboarding_completed"], spec.milestone_days).alias("completed_onboarding"),
                _reached(first["core_feature_used"], spec.milestone_days).alias("used_core_feature"),
                _reached(first["subscription_started"], spec.milestone_days).alias("converted"),
                _reached(first["onboarding_completed"], spec.activation_days).alias("is_activated"),
                _reached(first["core_feature_used"], spec.early_adoption_days).alias("adopted_core_feature_early"),
                F.col("window_active").alias("retained_week_4"),
                *extra,
            ))


class FunnelModel:
    """The shared intermediate tables of one (users, events) pair.

    Holding them together lets several metrics use one plan: Spark reuses
    identical exchanges inside a query, and callers may persist or write
    ``user_funnel`` when many jobs read it. ``daily`` may be a stored result of
    :func:`daily_activity`; then events aren't read again.
    """

    def __init__(self, users: DataFrame, events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, daily: DataFrame | None = None):
        self.spec = spec
        self.accounts = accounts(users)
        self.usable = usable_events(events, spec)
        self.daily = daily_activity(self.usable, spec) if daily is None else daily
        self.data_end = self.daily.agg(F.max("event_date").alias("data_end"))
        self.days = account_days(self.accounts, self.daily)
        self.times = milestone_times(self.days, spec)

    @property
    def user_funnel(self) -> DataFrame:
        return milestone_flags(self.times, self.data_end, self.spec)

    @property
    def enriched(self) -> DataFrame:
        """Per account: milestone times, last in-window core use and all eight flags."""
        return milestone_flags(self.times, self.data_end, self.spec, keep_times=True)


def user_funnel(users: DataFrame, events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The per-user table: attributes, signup month and eight milestone flags."""
    return FunnelModel(users, events, spec).user_funnel


def first_milestones(users: DataFrame, events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per account, the earliest usable event of each milestone, any day; NULL if none."""
    m = FunnelModel(users, events, spec)
    return m.times.select("user_id", *[f"first_{name}" for name, _ in spec.milestones])


def eligible_cohort(users: DataFrame, events: DataFrame, days: int = 28,
                    spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Accounts whose full ``days`` window the horizon has observed."""
    m = FunnelModel(users, events, spec)
    eligible = F.col("signup_date") <= F.date_sub(F.col("data_end"), days)
    return (with_scalars(m.accounts, m.data_end)
            .select("user_id", "signup_date", eligible.alias("is_eligible")))


def window_activity(users: DataFrame, events: DataFrame, lo: int = 22, hi: int = 28,
                    exclude: tuple[str, ...] = ("subscription_cancelled",),
                    spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per account, distinct qualifying events on signup-relative days ``lo..hi``.

    Events are first counted per (account, day) with distinct event ids, so a hot
    account is spread by its days and reduced before it meets the account join.
    """
    acc = accounts(users)
    usable = usable_events(events, spec).filter(~F.col("event_name").isin(*exclude))
    per_day = (dealt_by(usable.select("user_id", "event_date", "event_id"), "user_id", "event_date")
               .groupBy("user_id", "event_date").agg(F.count_distinct("event_id").alias("n")))
    joined = acc.select("user_id", "signup_date").join(dealt_by(per_day, "user_id"), "user_id", "left")
    in_window = day_offset(F.col("event_date"), F.col("signup_date")).between(lo, hi)
    return (joined.groupBy("user_id")
            .agg(F.coalesce(F.sum(F.when(in_window, F.col("n"))), F.lit(0)).cast("bigint").alias("window_events"))
            .withColumn("retained", F.col("window_events") > 0))
