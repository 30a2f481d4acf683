"""Data-quality checks and profiles over the raw accounts and events.

Each check returns ``(check_name, problems)``; zero is a pass. Checks that
relate events to accounts never join raw events: events are first reduced to
one row per (user_id, event date) with counts and first times. That reduction
aggregates partially on the map side, so an account owning a large share of
events contributes a handful of rows to the join.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelcraft.functions.dates import date_between, micros_between
from funnelcraft.functions.joins import with_scalars
from funnelcraft.functions.rounding import exact_ratio
from funnelcraft.spec import DEFAULT_SPEC, EVENT_NAMES, FunnelSpec

USER_REQUIRED = ("user_id", "signup_date", "country", "plan", "device", "company_size",
                 "acquisition_channel")
EVENT_REQUIRED = ("event_id", "user_id", "event_timestamp", "event_name")

CHECK_NAMES = (
    "duplicate user_id",
    "duplicate event_id",
    "null in required user column",
    "null in required event column",
    "event referencing missing user",
    "event dated before its user signed up",
    "timestamp outside the data window",
    "user without a signup event",
    "onboarding completed before started",
)


def _check(name: str, problems: Column) -> list[Column]:
    return [F.lit(name).alias("check_name"), problems.cast("bigint").alias("problems")]


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def event_user_days(events: DataFrame, required_name: str = "signup") -> DataFrame:
    """Events reduced to (user_id, event_date): rows, first start and completion, signup seen."""
    return (events
            .withColumn("event_date", F.to_date("event_timestamp"))
            .groupBy("user_id", "event_date")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min(F.when(F.col("event_name") == "onboarding_started", F.col("event_timestamp"))).alias("s"),
                 F.min(F.when(F.col("event_name") == "onboarding_completed", F.col("event_timestamp"))).alias("c"),
                 F.coalesce(F.max(F.col("event_name") == required_name), F.lit(False)).alias("has_required"),
                 F.coalesce(F.max(F.col("event_name") != "signup"), F.lit(False)).alias("has_other")))


def duplicate_users(users: DataFrame) -> DataFrame:
    """Account rows beyond one per non-null user_id; a NULL key counts as a problem."""
    return users.agg(*_check(CHECK_NAMES[0], F.count(F.lit(1)) - F.count_distinct("user_id")))


def duplicate_events(events: DataFrame) -> DataFrame:
    """Event rows beyond one per non-null event_id."""
    return events.agg(*_check(CHECK_NAMES[1], F.count(F.lit(1)) - F.count_distinct("event_id")))


def null_user_fields(users: DataFrame) -> DataFrame:
    """Account rows with a NULL in any required column."""
    return users.agg(*_check(CHECK_NAMES[2], F.count_if(_any_null(USER_REQUIRED))))


def null_event_fields(events: DataFrame) -> DataFrame:
    """Event rows with a NULL in any required field."""
    return events.agg(*_check(CHECK_NAMES[3], F.count_if(_any_null(EVENT_REQUIRED))))


def _user_ids(users: DataFrame) -> DataFrame:
    return users.filter(F.col("user_id").isNotNull()).select("user_id").distinct()


def orphan_events(users: DataFrame, events: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Events whose user_id is NULL or matches no account row."""
    days = days if days is not None else event_user_days(events)
    per_user = days.groupBy("user_id").agg(F.sum("n").alias("n"))
    orphans = per_user.join(_user_ids(users), "user_id", "left_anti")
    return orphans.agg(*_check(CHECK_NAMES[4], F.coalesce(F.sum("n"), F.lit(0))))


def events_before_signup(users: DataFrame, events: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """(event row, account row) pairs on one user_id with the event dated before signup."""
    days = days if days is not None else event_user_days(events)
    account_rows = (users.filter(F.col("user_id").isNotNull() & F.col("signup_date").isNotNull())
                    .groupBy("user_id", "signup_date").agg(F.count(F.lit(1)).alias("k")))
    pairs = (days.filter(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
             .join(account_rows, "user_id")
             .filter(F.col("event_date") < F.col("signup_date")))
    return pairs.agg(*_check(CHECK_NAMES[5], F.coalesce(F.sum(F.col("n") * F.col("k")), F.lit(0))))


def events_outside_window(events: DataFrame, start: dt.date = DEFAULT_SPEC.window_start,
                          end: dt.date = DEFAULT_SPEC.window_end) -> DataFrame:
    """Events with a timestamp whose date falls outside ``[start, end]``."""
    outside = F.col("event_timestamp").isNotNull() & ~date_between(events, "event_timestamp", start, end)
    return events.agg(*_check(CHECK_NAMES[6], F.count_if(outside)))


def users_missing_event(users: DataFrame, events: DataFrame, name: str = "signup",
                        days: DataFrame | None = None) -> DataFrame:
    """Account rows (repeats each count) with no event of exactly ``name``."""
    days = days if days is not None else event_user_days(events, name)
    having = days.filter(F.col("has_required") & F.col("user_id").isNotNull()).select("user_id").distinct()
    missing = users.join(having, "user_id", "left_anti")
    return missing.agg(*_check(CHECK_NAMES[7], F.count(F.lit(1))))


def completed_before_started(events: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Users whose first completion has no start or precedes the first start strictly."""
    days = days if days is not None else event_user_days(events)
    per_user = (days.filter(F.col("user_id").isNotNull())
                .groupBy("user_id").agg(F.min("s").alias("s"), F.min("c").alias("c")))
    bad = F.col("c").isNotNull() & (F.col("s").isNull() | (F.col("c") < F.col("s")))
    return per_user.agg(*_check(CHECK_NAMES[8], F.count_if(bad)))


def integrity_report(users: DataFrame, events: DataFrame, start: dt.date = DEFAULT_SPEC.window_start,
                     end: dt.date = DEFAULT_SPEC.window_end) -> DataFrame:
    """The nine integrity checks as one table, from two passes over the events.

    One pass counts single rows. The other reduces events to one row per user, which meets
    the user's account rows in one join, so all account-relating checks share it.
    """
    user_stats = users.agg(
        (F.count(F.lit(1)) - F.count_distinct("user_id")).alias("c0"),
        F.count_if(_any_null(USER_REQUIRED)).alias("c2"))
    outside = F.col("event_timestamp").isNotNull() & ~date_between(events, "event_timestamp", start, end)
    event_stats = events.agg(
        (F.count(F.lit(1)) - F.count_distinct("event_id")).alias("c1"),
        F.count_if(_any_null(EVENT_REQUIRED)).alias("c3"),
        F.count_if(outside).alias("c6"))
    stats = with_scalars(user_stats, event_stats, _account_checks(users, events))
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").cast("bigint").alias("problems"))
        for i, name in enumerate(CHECK_NAMES)])))


def _account_checks(users: DataFrame, events: DataFrame) -> DataFrame:
    """Problem counts of the four checks that relate events to accounts, as one row.

    The lists per user hold one entry per calendar day, however many events a user has.
    """
    per_user = (event_user_days(events).groupBy("user_id")
                .agg(F.sum("n").alias("n"), F.min("s").alias("s"), F.min("c").alias("c"),
                     F.max("has_required").alias("has_signup"),
                     F.collect_list(F.struct("event_date", "n")).alias("days")))
    per_account = (users.groupBy("user_id", "signup_date").agg(F.count(F.lit(1)).alias("k"))
                   .groupBy("user_id").agg(F.sum("k").alias("account_rows"),
                                           F.collect_list(F.struct("signup_date", "k")).alias("signups")))
    # NULL keys match nothing, so those events stay orphans and those accounts stay without events
    both = per_user.join(per_account, "user_id", "full_outer")
    none = F.lit(0).cast("bigint")

    def later_signups(day: Column) -> Column:
        later = F.filter("signups", lambda a: a["signup_date"] > day["event_date"])
        return F.aggregate(later, none, lambda total, a: total + a["k"])

    early = F.aggregate("days", none, lambda total, day: total + day["n"] * later_signups(day))
    unordered = F.col("user_id").isNotNull() & F.col("c").isNotNull() & (F.col("s").isNull() | (F.col("c") < F.col("s")))
    return both.agg(
        F.coalesce(F.sum(F.when(F.col("account_rows").isNull(), F.col("n"))), none).alias("c4"),
        F.coalesce(F.sum(early), none).alias("c5"),
        F.coalesce(F.sum(F.when(~F.coalesce("has_signup", F.lit(False)), F.col("account_rows"))), none).alias("c7"),
        F.count_if(unordered).alias("c8"))


def domain_violations(users: DataFrame, events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per checked column: rows with a non-null value outside its allowed set, and distinct such values."""
    def bad(col: str, allowed) -> Column:
        return F.col(col).isNotNull() & ~F.col(col).isin(*allowed)

    user_aggs, rows = [], []
    for col, allowed in spec.domains:
        user_aggs += [F.count_if(bad(col, allowed)).alias(f"p_{col}"),
                      F.count_distinct(F.when(bad(col, allowed), F.col(col))).alias(f"d_{col}")]
        rows.append(("app_users", col))
    ev = events.agg(F.count_if(bad("event_name", spec.event_names)).alias("p_event_name"),
                    F.count_distinct(F.when(bad("event_name", spec.event_names), F.col("event_name")))
                    .alias("d_event_name"))
    rows.append(("app_events", "event_name"))
    both = with_scalars(users.agg(*user_aggs), ev)
    return both.select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(f"p_{c}").cast("bigint").alias("problems"),
                 F.col(f"d_{c}").cast("bigint").alias("distinct_bad_values"))
        for t, c in rows])))


def volume_profile(users: DataFrame, events: DataFrame) -> DataFrame:
    """Totals, events per user, accounts with nothing but signup, and date ranges."""
    u = users.agg(F.count(F.lit(1)).alias("total_users"), F.min("signup_date").alias("first_signup"),
                  F.max("signup_date").alias("last_signup"))
    days = event_user_days(events)
    e = days.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_events"),
                 F.max("event_date").alias("last_event"))
    active = days.filter(F.col("has_other") & F.col("user_id").isNotNull()).select("user_id").distinct()
    only = users.join(active, "user_id", "left_anti").agg(F.count(F.lit(1)).alias("users_with_signup_only"))
    return (with_scalars(u, e, only)
            .select("total_users", "total_events",
                    exact_ratio(F.col("total_events"), F.col("total_users"), places=1, precision=12)
                    .alias("events_per_user"),
                    "users_with_signup_only", "first_signup", "last_signup", "last_event"))


def event_mix(events: DataFrame) -> DataFrame:
    """Count and share of events per stored name, largest first."""
    counts = events.groupBy("event_name").agg(F.count(F.lit(1)).alias("events"))
    return (with_scalars(counts, events.agg(F.count(F.lit(1)).alias("_all")))
            .select("event_name", "events",
                    exact_ratio(F.col("events"), F.col("_all"), places=1, scale=100, precision=5).alias("pct_of_events"))
            .orderBy(F.col("events").desc(), F.col("event_name").asc_nulls_first()))


def segment_distribution(users: DataFrame,
                         dims=("acquisition_channel", "device", "plan", "company_size")) -> DataFrame:
    """Count and share of account rows per value of each attribute, in one pass."""
    n = len(dims)
    agg = users.groupingSets([[d] for d in dims], *dims).agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("users"))
    seg, val = None, None
    for i, d in enumerate(dims):
        hit = F.col("_gid") == F.lit((2 ** n - 1) ^ (1 << (n - 1 - i)))
        seg = F.when(hit, F.lit(d)) if seg is None else seg.when(hit, F.lit(d))
        val = F.when(hit, F.col(d)) if val is None else val.when(hit, F.col(d))
    counts = agg.select(seg.alias("segment"), val.cast("string").alias("value"), "users")
    return (with_scalars(counts, users.agg(F.count(F.lit(1)).alias("_all")))
            .select("segment", "value", "users",
                    exact_ratio(F.col("users"), F.col("_all"), places=1, scale=100, precision=5).alias("pct"))
            .orderBy("segment", F.col("users").desc(), F.col("value").asc_nulls_first()))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


QUARANTINE_REASONS = ("null_field", "invalid_name", "orphan", "outside_window", "before_signup", "duplicate")


def tag_events(accounts: DataFrame, events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Every event row with ``reason``, the first rule it breaks by itself or NULL.

    Rules in order: a NULL required field, a name outside the eight, no
    account row, a date outside the window, and a date before the account's signup.

    ``accounts`` has one row per account and should be a stored table: then both sides of
    the join are plain exchanges, and adaptive execution can split an account with very many events.
    """
    acc = accounts.select("user_id", F.col("signup_date").alias("_signup"), F.lit(True).alias("_known"))
    joined = events.join(acc, "user_id", "left")
    event_date = F.to_date("event_timestamp")
    first_reason = (F.when(_any_null(EVENT_REQUIRED), F.lit("null_field"))
                    .when(~F.col("event_name").isin(*spec.event_names), F.lit("invalid_name"))
                    .when(F.col("_known").isNull(), F.lit("orphan"))
                    .when(~date_between(events, "event_timestamp", spec.window_start, spec.window_end),
                          F.lit("outside_window"))
                    .when(F.coalesce(event_date < F.col("_signup"), F.lit(False)), F.lit("before_signup")))
    return joined.withColumn("reason", first_reason).drop("_known", "_signup")


def tag_repeats(tagged: DataFrame) -> DataFrame:
    """The result of :func:`tag_events` with repeats of an ``event_id`` tagged too.

    Of the rows without a reason, the one received first survives per id. The other rows
    are kept apart and spread, since they may share an id or have none.
    """
    clean = F.col("reason").isNull()
    apart = F.when(~clean, F.xxhash64("user_id", "event_timestamp", "received_at"))
    place = F.row_number().over(Window.partitionBy("event_id", apart).orderBy("received_at"))
    return tagged.withColumn("reason", F.when(clean & (place > 1), F.lit("duplicate")).otherwise(F.col("reason")))


def quarantine_counts(classified: DataFrame) -> DataFrame:
    """Rows per reason, ``clean`` for rows that break no rule."""
    order = {r: i for i, r in enumerate(QUARANTINE_REASONS + ("clean",))}
    rank = F.create_map(*[x for r, i in order.items() for x in (F.lit(r), F.lit(i))])
    return (classified.groupBy(F.coalesce(F.col("reason"), F.lit("clean")).alias("reason"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(rank[F.col("reason")]))


def event_latency_profile(events: DataFrame, spec: FunnelSpec = DEFAULT_SPEC,
                          accuracy: int = 10000) -> DataFrame:
    """Delay from ``event_timestamp`` to first receipt, per event day and known event name.

    Only events dated inside the data window count, so broken clocks do not
    open groups of their own. Retries of one ``event_id`` count once, at their first ``received_at``; the
    de-duplication is a keyed aggregate on ``event_id``. The median and 95th
    percentile are approximate (``percentile_approx`` keeps a fixed-size
    summary per group and merges partial summaries), so a group holding a
    third of all rows still fits in memory; the rank error is at most
    ``1/accuracy`` of the group size. Delays are in seconds and negative when
    the event clock runs ahead of the collector.
    """
    first = (events.filter(F.col("event_id").isNotNull() & F.col("event_timestamp").isNotNull()
                           & F.col("event_name").isin(*spec.event_names)
                           & date_between(events, "event_timestamp", spec.window_start, spec.window_end))
             .groupBy("event_id", "event_timestamp", "event_name")
             .agg(F.min("received_at").alias("received_at")))
    delay = F.floor(micros_between(F.col("event_timestamp"), F.col("received_at")) / 1_000_000).alias("delay_s")
    timed = first.select(F.to_date("event_timestamp").alias("event_date"), "event_name", delay)
    return (timed.groupBy("event_date", "event_name")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.percentile_approx("delay_s", [0.5, 0.95], accuracy).alias("_q"),
                 F.max("delay_s").alias("max_delay_s"),
                 F.count_if(F.col("delay_s") > 3600).alias("later_than_1h"),
                 F.count_if(F.col("delay_s") < 0).alias("ahead_of_receipt"))
            .select("event_date", "event_name", "events",
                    F.col("_q")[0].alias("median_delay_s"), F.col("_q")[1].alias("p95_delay_s"),
                    "max_delay_s", "later_than_1h", "ahead_of_receipt")
            .orderBy("event_date", "event_name"))
