"""Adjusted gaps, chance ranges, survival, reach and unusual days, worked out by hand or by plain loops."""

import datetime as dt
import os
import random
from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from funnelcraft.operators import anomalies, comparisons, reach, survival
from funnelcraft.operators.model import FunnelModel
from funnelcraft.plans import engagement_jobs
from funnelcraft.spec import DEFAULT_SPEC, EVENT_NAMES
from tests.conftest import data_root
from tests.test_engagement import latest, read

FLAGS = "is_eligible boolean, is_activated boolean, adopted_core_feature_early boolean, retained_week_4 boolean, converted boolean"


def funnel(spark, rows):
    return spark.createDataFrame(rows, f"plan string, device string, company_size string, acquisition_channel string, {FLAGS}")


def test_adjusted_gap_by_hand(spark):
    a, b, c = ("Free", "Mobile", None, "Email"), ("Pro", "Mobile", None, "Email"), ("Pro", None, None, "Email")
    yes, no = True, False
    rows = [(*a, yes, yes, yes, yes, no), (*a, yes, yes, yes, yes, yes), (*a, yes, yes, no, yes, no), (*a, yes, yes, no, no, no),
            (*b, yes, yes, yes, no, no), (*b, yes, yes, no, yes, yes),
            (*c, yes, yes, yes, yes, yes), (*a, no, yes, yes, no, no), (*a, yes, no, no, no, yes)]  # unmatched, not eligible, not activated
    retained, converted = comparisons.adjusted_adoption_gap(funnel(spark, rows)).collect()
    # Early: two in group a, one in b. Others retained: half of a, all of b; converted: none of a, all of b.
    assert (retained.early_users, retained.unmatched_early_users, converted.early_users, converted.unmatched_early_users) == (3, 1, 3, 1)
    assert (retained.early_rate, retained.expected_rate, retained.adjusted_gap_pp) == pytest.approx((2 / 3, (0.5 + 0.5 + 1) / 3, 0))
    assert (converted.early_rate, converted.expected_rate) == pytest.approx((1 / 3, 1 / 3))
    lone = comparisons.adjusted_adoption_gap(funnel(spark, rows[6:7])).collect()
    assert [tuple(r) for r in lone] == [("retained_week_4", 0, 1, None, None, None), ("converted", 0, 1, None, None, None)]
    assert [tuple(r)[1:] for r in comparisons.adjusted_adoption_gap(funnel(spark, [])).collect()] == [(0, 0, None, None, None)] * 2


def test_chance_range_matches_drawing_accounts_anew(spark):
    rng = random.Random(2)
    cells = [("Email", "Mobile", 150, 0.3), ("Email", None, 400, 0.5), ("Social", "Tablet", 3, 1.0)]
    people = [(c, d, rng.random() < rate) for c, d, n, rate in cells for _ in range(n)]
    rows = [("Free", d, "1-10", c, True, hit, False, False, False) for c, d, hit in people]
    found = {(r.acquisition_channel, r.device): r for r in comparisons.rate_intervals(funnel(spark, rows)).collect()}
    mixed = rows[:]
    rng.shuffle(mixed)
    assert {(r.acquisition_channel, r.device): r for r in comparisons.rate_intervals(funnel(spark, mixed).repartition(7)).collect()} == found
    hits, np_rng = np.array([hit for *_, hit in people]), np.random.default_rng(1)
    drawn = [np_rng.integers(0, len(people), len(people)) for _ in range(3000)]
    for c, d, n, _ in cells:
        inside, r = np.array([(x, y) == (c, d) for x, y, _ in people]), found[c, d]
        assert r.eligible_users == n and r.activation_rate == pytest.approx(hits[inside].mean()) and r.gap_pp == pytest.approx(100 * (hits[inside].mean() - hits.mean()))
        if n >= 100:
            low, high = np.quantile([100 * (hits[k][inside[k]].mean() - hits[k].mean()) for k in drawn], (0.025, 0.975))
            assert abs(r.gap_low_pp - low) < 0.1 * (high - low) and abs(r.gap_high_pp - high) < 0.1 * (high - low)
        assert r.gap_low_pp <= r.gap_high_pp


def test_drivers_add_up_to_the_change(spark):
    # Per month and cell: eligible users, active ones. November has none that are eligible.
    seen = {9: {("Email", None): (4, 2), ("Social", "Tablet"): (4, 4)}, 10: {("Email", None): (6, 3), ("Email", "Mobile"): (2, 0)}, 12: {("Email", "Mobile"): (1, 1)}}
    rows = [(dt.date(2025, m, 1), c, d, True, k < hits) for m, cells in seen.items() for (c, d), (n, hits) in cells.items() for k in range(n)]
    rows.append((dt.date(2025, 11, 1), "Email", None, False, True))
    table = spark.createDataFrame(rows, "signup_month date, acquisition_channel string, device string, is_eligible boolean, is_activated boolean")
    found = {(r.signup_month.month, r.acquisition_channel, r.device): tuple(r)[3:] for r in comparisons.activation_change_drivers(table).collect()}
    want = {}
    for m, p in ((10, 9), (12, 10)):
        now, before = seen[m], seen[p]
        total = lambda cells, k: sum(x[k] for x in cells.values())
        overall = total(now, 1) / total(now, 0), total(before, 1) / total(before, 0)
        for cell in now.keys() | before.keys():
            (n1, k1), (n0, k0) = now.get(cell, (0, 0)), before.get(cell, (0, 0))
            r1, r0 = k1 / n1 if n1 else k0 / n0, k0 / n0 if n0 else k1 / n1
            s1, s0 = n1 / total(now, 0), n0 / total(before, 0)
            want[m, *cell] = (n0, n1, pytest.approx(100 * (s1 + s0) / 2 * (r1 - r0)), pytest.approx(100 * (s1 - s0) * ((r1 + r0) / 2 - sum(overall) / 2)))
        assert sum(x[2] + x[3] for k, x in found.items() if k[0] == m) == pytest.approx(100 * (overall[0] - overall[1]))
    assert found == want


def test_survival_with_accounts_still_observed(spark):
    day = lambda d, h=8: dt.datetime(2026, 2, 1, h) + dt.timedelta(days=d)
    seen = dt.datetime(2026, 3, 1)
    users = [(k, dt.date(2026, 2, 1 + first), None, None, None, None, None, seen) for k, first in enumerate([0, 0, 0, 20, 20, 26])]
    # The data end on day 27. Accounts 0 and 3 convert after 2 days, 1 before it signs up; 5 is seen for one day only.
    events = [(0, day(2)), (3, day(22)), (1, day(-1))]
    rows = [(k, u, at, "subscription_started", at) for k, (u, at) in enumerate(events)] + [(9, 99, day(27), "signup", day(27))]
    model = FunnelModel(spark.createDataFrame(users, read(spark, "odd", "app_users").schema), spark.createDataFrame(rows, read(spark, "odd", "app_events").schema))
    out = {r.day: (r.at_risk, r.conversions, round(r.converted_share, 9)) for r in survival.conversion_survival(model).collect()}
    assert out[0] == (6, 1, round(1 / 6, 9)) and out[1] == (5, 0, round(1 / 6, 9))
    assert out[2] == (4, 2, round(1 - 5 / 6 / 2, 9)) and out[7] == (2, 0, out[2][2]) and out[8] == (1, 0, out[2][2])
    assert max(out) == 27


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_survival_by_plain_loop(spark, folder):
    model = FunnelModel(read(spark, folder, "app_users"), read(spark, folder, "app_events"))
    end, accounts = model.data_end.first()[0], defaultdict(list)
    for r in model.times.collect():
        if r.signup_date <= end:
            first = r.first_subscription_started
            accounts[r.signup_date.replace(day=1)].append(((end - r.signup_date).days, max(0, (first.date() - r.signup_date).days) if first else 999))
    want = {}
    for month, people in accounts.items():
        left = 1.0
        for d in range(29):
            risk = [c for seen, c in people if seen >= d and c >= d]
            if risk:
                left *= 1 - sum(c == d for c in risk) / len(risk)
                want[month, d] = (len(risk), sum(c == d for c in risk), pytest.approx(1 - left))
    found = {(r.signup_month, r.day): (r.at_risk, r.conversions, r.converted_share) for r in survival.conversion_survival(model).collect()}
    assert found == want


def test_reach_of_any_range(spark, tmp_path):
    folder = os.path.join(data_root(), "sf0.01")
    model = FunnelModel(read(spark, "sf0.01", "app_users"), read(spark, "sf0.01", "app_events"))
    days = defaultdict(set)
    for r in model.days.where("active").select("event_date", "acquisition_channel", "user_id").collect():
        days[r.event_date, r.acquisition_channel].add(r.user_id)
    ranges = [(dt.date(2025, 10, 1), dt.date(2025, 12, 31)), (dt.date(2025, 8, 1), dt.date(2025, 9, 1)), (dt.date(2027, 1, 1), dt.date(2027, 1, 2)), (dt.date(2025, 10, 2), dt.date(2025, 10, 1))]
    asked = spark.createDataFrame(ranges * 2, "first_day date, last_day date")
    for found, some in ((reach.active_in_ranges(reach.active_sketches(model), asked), ranges), (engagement_jobs.active_accounts_any_range(spark, folder, dest=str(tmp_path)), None)):
        found = {(r.first_day, r.last_day, r.acquisition_channel): r.active_accounts for r in found.collect()}
        if some is None:
            end = max(d for d, _ in days)
            some = [(last - dt.timedelta(days=n - 1), last) for k in range((end - DEFAULT_SPEC.window_start).days + 1) for last in [DEFAULT_SPEC.window_start + dt.timedelta(days=k)] for n in (1, 7, 28)]
        want = {}
        for first, last in some:
            for channel in {c for _, c in days}:
                active = set().union(*(days.get((first + dt.timedelta(days=k), channel), ()) for k in range((last - first).days + 1)))
                if active:
                    want[first, last, channel] = len(active)
        assert found.keys() == want.keys() and all(abs(found[k] - n) <= max(10, 0.05 * n) for k, n in want.items())


def judged_by_hand(counts, dates):
    level = [median(counts[k - 7 : k]) if k >= 7 else None for k in range(len(dates))]
    ratio = [n / b if b else None for n, b in zip(counts, level)]
    out = []
    for k in range(len(dates)):
        past = [ratio[k - 7 * w] if k >= 7 * w else None for w in range(1, 9)]
        if ratio[k] is None or None in past:
            out.append(None)
        else:
            expected = median(past)
            out.append((ratio[k] - expected) / max(0.02, median(abs(r - expected) for r in past)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unusual_days_by_plain_loop(spark, folder):
    events = read(spark, folder, "app_events").where("event_id is not null")
    rows = latest(events.collect())
    end = max(r.event_timestamp for r in rows).date()
    dates = [DEFAULT_SPEC.window_start + dt.timedelta(days=k) for k in range((end - DEFAULT_SPEC.window_start).days + 1)]
    found = {(r.event_name, r.event_date): r for r in anomalies.unusual_days(events).collect()}
    assert len(found) == len(dates) * len(EVENT_NAMES)
    for name in EVENT_NAMES:
        seen = defaultdict(int)
        for r in rows:
            seen[r.event_timestamp.date()] += r.event_name == name
        for d, score in zip(dates, judged_by_hand([seen[d] for d in dates], dates)):
            r = found[name, d]
            assert r.events == seen[d] and (r.score is None if score is None else r.score == pytest.approx(score)) and r.unusual == (score is not None and abs(score) > 6)


def test_planted_days_stand_out(spark):
    # Made up: 20 signups a day, 12 at weekends, but none on the same weekday of two weeks, and too many later.
    start, planted = dt.datetime(2025, 9, 1), {100: 0, 107: 0, 121: 90}
    amount = lambda k: planted.get(k, (12 if k % 7 > 4 else 20) + k % 2)
    rows = [(1000 * k + n, n, start + dt.timedelta(days=k), "signup", start) for k in range(140) for n in range(amount(k))]
    out = anomalies.unusual_days(spark.createDataFrame(rows, read(spark, "odd", "app_events").schema)).where("unusual").collect()
    assert [(r.event_date - start.date()).days for r in out] == sorted(planted)
