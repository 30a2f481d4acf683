"""Cohort funnel, collector lateness and grounding drift against brute-force restatements."""

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from funnelcraft.operators import grounding as g
from funnelcraft.operators import metrics, quality
from funnelcraft.operators.model import FunnelModel
from funnelcraft.spec import DEFAULT_SPEC
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def rate(num, den):
    if num is None or not den:
        return None
    return (Decimal(num) / Decimal(den)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def tables(spark, folder):
    d = os.path.join(data_root(), folder)
    return (spark.read.parquet(os.path.join(d, "app_users.parquet")),
            spark.read.parquet(os.path.join(d, "app_events.parquet")), d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_cohort_funnel_matches_per_user_counts(spark, folder):
    users, events, _ = tables(spark, folder)
    uf = FunnelModel(users, events).user_funnel
    flags = [flag for _, _, flag in metrics.FUNNEL_STAGES]
    per_month = defaultdict(lambda: [0] * len(flags))
    for r in uf.filter(F.col("is_eligible")).collect():
        counts = per_month[r.signup_month]
        for i, flag in enumerate(flags):
            counts[i] += bool(r[flag])
    want = []
    for month in sorted(per_month):
        c = per_month[month]
        for i, (order, name, _) in enumerate(metrics.FUNNEL_STAGES):
            prev = c[i - 1] if i else None
            want.append((month, order, name, c[i], rate(c[i], c[0]), rate(c[i], prev),
                         None if prev is None else prev - c[i]))
    got = [tuple(r) for r in metrics.cohort_funnel(uf).collect()]
    assert got == want


def nearest_rank_bounds(values, p):
    """Values whose rank is within one of the nearest-rank position for ``p``."""
    s = sorted(values)
    k = max(1, math.ceil(p * len(s)))
    return s[max(0, k - 2)], s[min(len(s) - 1, k)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_profile_matches_first_receipts(spark, folder):
    _, events, _ = tables(spark, folder)
    lo = dt.datetime.combine(DEFAULT_SPEC.window_start, dt.time())
    hi = dt.datetime.combine(DEFAULT_SPEC.window_end + dt.timedelta(days=1), dt.time())
    first = {}
    for r in events.collect():
        if (r.event_id is None or r.event_timestamp is None
                or r.event_name not in DEFAULT_SPEC.event_names or not lo <= r.event_timestamp < hi):
            continue
        key = (r.event_id, r.event_timestamp, r.event_name)
        if key not in first or r.received_at < first[key]:
            first[key] = r.received_at
    groups = defaultdict(list)
    for (_, ts, name), received in first.items():
        groups[(ts.date(), name)].append(int((received - ts).total_seconds()))
    got = {(r.event_date, r.event_name): r for r in quality.event_latency_profile(events).collect()}
    assert set(got) == set(groups)
    for key, delays in groups.items():
        r = got[key]
        assert r.events == len(delays)
        assert r.max_delay_s == max(delays)
        assert r.later_than_1h == sum(d > 3600 for d in delays)
        assert r.ahead_of_receipt == sum(d < 0 for d in delays)
        for p, value in ((0.5, r.median_delay_s), (0.95, r.p95_delay_s)):
            low, high = nearest_rank_bounds(delays, p)
            assert low <= value <= high, (key, p, value)


def test_latency_profile_odd_rows(spark):
    # made-up events for the test: a retry, an exact redelivery, a broken clock and a bad name
    rows = [
        (1, 7, dt.datetime(2025, 10, 1, 12), "signup", dt.datetime(2025, 10, 1, 12, 0, 5)),
        (1, 7, dt.datetime(2025, 10, 1, 12), "signup", dt.datetime(2025, 10, 1, 18)),
        (2, 7, dt.datetime(2025, 10, 1, 13), "signup", dt.datetime(2025, 10, 2, 13)),
        (2, 7, dt.datetime(2025, 10, 1, 13), "signup", dt.datetime(2025, 10, 2, 13)),
        (3, 7, dt.datetime(2025, 10, 1, 14), "signup", dt.datetime(2025, 10, 1, 13, 59)),
        (4, 7, dt.datetime(1970, 1, 1), "signup", dt.datetime(2025, 10, 1)),
        (5, 7, dt.datetime(2025, 10, 1, 9), "Sign Up", dt.datetime(2025, 10, 1, 9)),
        (6, None, None, "signup", dt.datetime(2025, 10, 1)),
    ]
    ev = spark.createDataFrame(rows, "event_id bigint, user_id bigint, event_timestamp timestamp_ntz, "
                                     "event_name string, received_at timestamp_ntz")
    out = [tuple(r) for r in quality.event_latency_profile(ev).collect()]
    assert out == [(dt.date(2025, 10, 1), "signup", 3, 5, 86400, 86400, 1, 1)]


def test_grounding_drift_of_five_briefs(spark):
    # made-up briefs for the test
    docs = spark.createDataFrame([(1, '{"users": 8234, "rates": [51.6]}')], "doc_id bigint, doc_json string")
    day = dt.datetime(2026, 1, 15)
    briefs = spark.createDataFrame([
        (1, 1, "Acme/one", "Of 8,234 users 51.6% stayed.", day),
        (2, 1, "acme/two", "Of 9,100 users 51.6% stayed.", day),
        (3, 1, "ACME/one", None, day),
        (4, 2, "acme/one", "All 8234 users stayed.", day),
        (5, 1, "solo", "Nothing to report.", dt.datetime(2026, 2, 1)),
    ], "brief_id bigint, doc_id bigint, model string, text string, created_at timestamp_ntz")
    got = {(r.provider, r.month): tuple(r)[2:] for r in g.grounding_drift(briefs, docs).collect()}
    assert got == {
        ("acme", dt.date(2026, 1, 1)): (4, 3, 1, 5, 2, Decimal("0.4000"), 1, Decimal("0.3333")),
        ("solo", dt.date(2026, 2, 1)): (1, 1, 0, 0, 0, None, 1, Decimal("1.0000")),
    }


@pytest.mark.parametrize("folder", FOLDERS)
def test_stage_time_by_cohort_matches_enriched_rows(spark, folder):
    from funnelcraft.operators import sequence
    users, events, _ = tables(spark, folder)
    enriched = FunnelModel(users, events).enriched
    groups = defaultdict(lambda: [[], 0])
    for r in enriched.filter(F.col("is_eligible")).collect():
        for order, a, b, fa, fb in sequence.FUNNEL_STEPS:
            if not (r[fa] and r[fb]):
                continue
            hours = (r[f"first_{b}"] - r[f"first_{a}"]).total_seconds() / 3600
            cell = groups[(r.signup_month, order)]
            if hours >= 0:
                cell[0].append(hours)
            else:
                cell[1] += 1
    got = {(r.signup_month, r.step_order): r for r in sequence.stage_time_by_cohort(enriched).collect()}
    assert set(got) == set(groups)
    for key, (hours, late) in groups.items():
        r = got[key]
        assert (r.accounts, r.out_of_order) == (len(hours), late)
        for p, value in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            if not hours:
                assert value is None
                continue
            low, high = nearest_rank_bounds(hours, p)
            assert low - 1e-9 <= value <= high + 1e-9, (key, p, value)
