"""Account versions, next actions and activity by plan against plain loops over the same rows."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from funnelcraft.functions.timeline import carried_forward, with_neighbours
from funnelcraft.operators import journeys, versions
from funnelcraft.plans import engagement_jobs
from funnelcraft.sources.tables import APP_USERS_SCHEMA
from tests.conftest import data_root
from tests.test_engagement import latest, read

T = dt.datetime.fromisoformat


def exports(spark, rows):
    """Exports of (account, time, plan); the other attributes don't change."""
    return spark.createDataFrame([(user, dt.date(2025, 9, 1), "France", plan, None, "1-10", "Organic", T(at)) for user, at, plan in rows], APP_USERS_SCHEMA)


def versions_by_hand(users):
    by_user = defaultdict(dict)
    for r in users:
        by_user[r.user_id][r.exported_at] = (r.signup_date, r.country, r.plan, r.device, r.company_size, r.acquisition_channel)
    want = set()
    for user, seen in by_user.items():
        changes = []
        for at in sorted(seen):
            if not changes or changes[-1][1] != seen[at]:
                changes.append((at, seen[at]))
        want |= {(user, k + 1, *held, at, changes[k + 1][0] if k + 1 < len(changes) else None) for k, (at, held) in enumerate(changes)}
    return want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions(spark, folder):
    users = read(spark, folder, "app_users")
    found = list(map(tuple, versions.account_versions(users).collect()))
    assert len(found) == len(set(found)) and set(found) == versions_by_hand(users.collect())


def test_a_plan_that_changes_back_and_null(spark):
    rows = [(1, "2025-09-01 08:00:00", "Free"), (1, "2025-09-01 09:00:00", "Pro"), (1, "2025-09-03 08:00:00", "Pro"), (1, "2025-09-04 08:00:00", "Free"),
            (1, "2025-09-05 08:00:00", None), (1, "2025-09-06 08:00:00", None), (2, "2025-09-01 08:00:00", None)]
    out = versions.account_versions(exports(spark, rows + rows[:3])).orderBy("user_id", "version").collect()
    assert [(r.user_id, r.version, r.plan, r.valid_from.day, r.valid_to and r.valid_to.day) for r in out] == [
        (1, 1, "Free", 1, 1), (1, 2, "Pro", 1, 4), (1, 3, "Free", 4, 5), (1, 4, None, 5, None), (2, 1, None, 1, None)]


def test_exports_applied_again_and_late(spark, tmp_path):
    first = [(1, "2025-09-01 08:00:00", "Free"), (1, "2025-09-05 08:00:00", "Free"), (2, "2025-09-02 08:00:00", "Pro")]
    apply = lambda rows: sorted(map(tuple, engagement_jobs.apply_exports(spark, exports(spark, rows), str(tmp_path)).select("user_id", "version", "plan").collect()))
    once = apply(first)
    assert once == [(1, 1, "Free"), (2, 1, "Pro")] == apply(first) == apply(first[1:])
    late = [(1, "2025-09-03 08:00:00", "Pro")]  # lies within a version that looked unbroken
    assert apply(late) == [(1, 1, "Free"), (1, 2, "Pro"), (1, 3, "Free"), (2, 1, "Pro")] == apply(late + first)


def test_stored_history(spark):
    folder = os.path.join(data_root(), "odd")
    assert set(map(tuple, engagement_jobs.account_history(spark, folder).collect())) == versions_by_hand(read(spark, "odd", "app_users").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_next_actions(spark, folder):
    events = read(spark, folder, "app_events").where("event_id is not null")
    by_user = defaultdict(list)
    for r in latest(events.collect()):
        by_user[r.user_id].append((r.event_timestamp, r.event_id, r.event_name))
    times, accounts, total = Counter(), Counter(), Counter()
    for seen in by_user.values():
        names = [name for *_, name in sorted(seen)]
        pairs = list(zip(names, [*names[1:], None]))
        times.update(pairs)
        accounts.update(set(pairs))
        total.update(names)
    found = journeys.next_actions(events).collect()
    assert {(r.event_name, r.next_event): (r.times, r.accounts) for r in found} == {p: (times[p], accounts[p]) for p in times} and len(found) == len(times)
    assert all(abs(float(r.share) - r.times / total[r.event_name]) <= 0.0000501 for r in found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_activity_by_plan_of_day(spark, folder):
    users, events = read(spark, folder, "app_users"), read(spark, folder, "app_events").where("event_id is not null")
    history = defaultdict(list)
    for row in sorted(versions_by_hand(users.collect()), key=lambda r: r[:2]):
        history[row[0]].append((row[8], row[4]))
    seen, active = Counter(), defaultdict(set)
    for r in latest(events.collect()):
        if r.event_name != "subscription_cancelled" and r.user_id in history:
            plan = [p for at, p in history[r.user_id] if at <= r.event_timestamp][-1:] or [history[r.user_id][0][1]]
            seen[r.event_timestamp.date(), plan[0]] += 1
            active[r.event_timestamp.date(), plan[0]].add(r.user_id)
    found = versions.activity_by_plan_of_day(users, events).collect()
    assert {(r.event_date, r.plan): (r.events, r.active_accounts) for r in found} == {k: (n, len(active[k])) for k, n in seen.items()} and len(found) == len(seen)


def test_plan_changes_at_the_second_of_an_event(spark):
    users = exports(spark, [(1, "2025-10-02 00:00:00", "Free"), (1, "2025-10-03 10:00:00", "Pro")])
    times = ["2025-10-01 00:00:00", "2025-10-03 09:59:59", "2025-10-03 10:00:00", "2025-10-09 10:00:00"]
    events = spark.createDataFrame([(k, 1, T(t), "signup", T(t)) for k, t in enumerate(times)],
                                   "event_id bigint, user_id bigint, event_timestamp timestamp_ntz, event_name string, received_at timestamp_ntz")
    assert [(r.event_date.day, r.plan, r.events) for r in versions.activity_by_plan_of_day(users, events).collect()] == [(1, "Free", 1), (3, "Free", 1), (3, "Pro", 1), (9, "Pro", 1)]


def test_neighbours_and_values_carried_over_days(spark):
    rows = spark.createDataFrame([(1, T("2025-01-01 10:00:00"), "a"), (1, T("2025-01-01 11:00:00"), None), (1, T("2025-01-05 00:00:00"), None), (2, T("2025-01-05 00:00:00"), None)],
                                 "k int, at timestamp_ntz, v string")
    from pyspark.sql import functions as F
    near = with_neighbours(rows, "k", "at", before={"b": F.col("v")}, after={"a": F.dayofmonth("at")}, number="n").orderBy("k", "at")
    assert [(r.b, r.a, r.n) for r in near.collect()] == [(None, 1, 1), ("a", 5, 2), (None, None, 3), (None, None, 1)]
    assert [r.v for r in carried_forward(rows, "k", "at", "v").orderBy("k", "at").collect()] == ["a", "a", "a", None]
