"""Visits, active weeks and subscription changes against plain loops over the same rows."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from funnelcraft.operators import engagement, subscriptions
from funnelcraft.operators.model import FunnelModel, accounts
from tests.conftest import data_root

FIRST, AFTER = dt.datetime(2025, 9, 1), dt.datetime(2026, 3, 1)


def read(spark, folder, name):
    return spark.read.parquet(os.path.join(data_root(), folder, f"{name}.parquet"))


def latest(rows):
    kept = {}
    for r in rows:
        if r.event_id not in kept or r.received_at > kept[r.event_id].received_at:
            kept[r.event_id] = r
    return [r for r in kept.values() if None not in (r.user_id, r.event_timestamp, r.event_name) and FIRST <= r.event_timestamp < AFTER]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sessions(spark, folder):
    events = read(spark, folder, "app_events").where("event_id is not null")
    times = defaultdict(list)
    for r in latest(events.collect()):
        if r.event_name != "subscription_cancelled":
            times[r.user_id].append(r.event_timestamp)
    want = []
    for user, moments in times.items():
        visits = []
        for t in sorted(moments):
            if not visits or t - visits[-1][-1] > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append(t)
        want += [(user, k, v[0], v[-1], len(v)) for k, v in enumerate(visits, 1)]
    assert sorted(map(tuple, engagement.account_sessions(events).collect())) == sorted(want)


def test_session_over_midnight(spark):
    times = ["2025-10-01 23:50:00", "2025-10-02 00:20:00", "2025-10-02 00:50:01"]
    rows = [(k, 1, dt.datetime.fromisoformat(t), "signup", AFTER) for k, t in enumerate(times)]
    events = spark.createDataFrame(rows, "event_id bigint, user_id bigint, event_timestamp timestamp_ntz, event_name string, received_at timestamp_ntz")
    assert sorted((r.session_number, r.events) for r in engagement.account_sessions(events).collect()) == [(1, 2), (2, 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_weekly_reports(spark, folder):
    users, events = read(spark, folder, "app_users"), read(spark, folder, "app_events")
    usable = [r for r in events.collect() if None not in (r.user_id, r.event_timestamp, r.event_name) and FIRST <= r.event_timestamp < AFTER]
    days = defaultdict(set)
    for r in usable:
        if r.event_name != "subscription_cancelled":
            days[r.user_id].add(r.event_timestamp.date())
    model, end = FunnelModel(users, events), max(r.event_timestamp.date() for r in usable)
    weeks = {u: {d - dt.timedelta(days=d.weekday()) for d in ds} for u, ds in days.items()}
    want, monday = [], FIRST.date()
    while monday + dt.timedelta(days=6) <= end:
        before = monday - dt.timedelta(days=7)
        now = [w for w in weeks.values() if monday in w]
        new, kept = sum(min(w) == monday for w in now), sum(before in w for w in now)
        want.append((monday, len(now), new, kept, len(now) - new - kept, sum(before in w and monday not in w for w in weeks.values())))
        monday += dt.timedelta(days=7)
    assert [tuple(r) for r in engagement.weekly_growth_accounting(model).collect()] == want

    pairs, active = Counter(), defaultdict(set)
    for r in accounts(users).select("user_id", "signup_date").collect():
        for d in days[r.user_id]:
            if 1 <= (n := (d - r.signup_date).days) <= 56:
                cell = (r.signup_date.replace(day=1), (n + 6) // 7)
                pairs[cell] += 1
                active[cell].add(r.user_id)
    for r in engagement.weekly_active_stickiness(model).collect():
        cell = (r.cohort_month, r.week_number)
        assert (r.weekly_active, r.account_days) == (len(active[cell]), pairs[cell])
        assert r.stickiness is None if not active[cell] else abs(float(r.stickiness) - pairs[cell] / 7 / len(active[cell])) <= 0.00005


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_subscription_reports(spark, folder):
    users, log = read(spark, folder, "app_users"), read(spark, folder, "subscription_log").where("event_id is not null")
    moments = defaultdict(dict)
    for r in latest(log.collect()):
        if r.event_name in ("subscription_started", "subscription_cancelled"):
            moments[r.user_id][r.event_timestamp] = moments[r.user_id].get(r.event_timestamp, False) or r.event_name == "subscription_started"
    at = lambda changes, end: next((changes[t] for t in sorted(changes, reverse=True) if t < end), False)
    edges = [dt.datetime(2025, m, 1) for m in (9, 10, 11, 12)] + [dt.datetime(2026, m, 1) for m in (1, 2, 3)]
    want = []
    for a, b in zip(edges, edges[1:]):
        states = [(at(c, a), at(c, b), any(s and t < a for t, s in c.items())) for c in moments.values()]
        want.append((a.date(), sum(x for x, _, _ in states), sum(y and not x and not old for x, y, old in states),
                     sum(y and not x and old for x, y, old in states), sum(x and not y for x, y, _ in states), sum(y for _, y, _ in states)))
    assert [tuple(r)[:-1] for r in subscriptions.subscription_movements(log).collect()] == want

    cells = defaultdict(lambda: [0, 0])
    for r in accounts(users).collect():
        changes = moments.get(r.user_id, {})
        if left := [t for t, started in changes.items() if not started]:
            cells[(r.plan, r.acquisition_channel)][0] += 1
            cells[(r.plan, r.acquisition_channel)][1] += any(s and t > min(left) for t, s in changes.items())
    got = {(r.plan, r.acquisition_channel): [r.cancelled_accounts, r.resubscribed_accounts] for r in subscriptions.resubscription_after_cancel(users, log).collect()}
    assert got == dict(cells)
