"""Hand-built accounts at every window edge, and arithmetic vectors for the rounding rules."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from funnelcraft.functions.rounding import exact_gap_pp, exact_rate, report_percent, report_round
from funnelcraft.operators import metrics, quality, retention, sequence
from funnelcraft.operators.model import FLAG_COLUMNS, FunnelModel

D = dt.date


def _at(signup, day, hms="12:00:00"):
    h, m, s = (int(x) for x in hms.split(":"))
    return dt.datetime.combine(signup + dt.timedelta(days=day), dt.time(h, m, s))


# Seven accounts made up for the test, one per boundary case.
ACCOUNTS = {
    1: (D(2026, 1, 1), [("onboarding_started", 0, "12:00:00"), ("core_feature_used", 7, "12:00:00"),
                        ("onboarding_completed", 7, "23:59:59"), ("subscription_started", 28, "23:59:59")]),
    2: (D(2026, 1, 1), [("onboarding_started", 1, "12:00:00"), ("onboarding_completed", 8, "00:00:00"),
                        ("core_feature_used", 8, "12:00:00"), ("subscription_started", 29, "00:00:00")]),
    3: (D(2026, 1, 1), [("report_created", 21, "12:00:00"), ("subscription_cancelled", 22, "12:00:00"),
                        ("subscription_cancelled", 58, "12:00:00")]),
    4: (D(2026, 1, 31), [("core_feature_used", 2, "12:00:00"), ("onboarding_started", 3, "12:00:00"),
                         ("onboarding_completed", 5, "12:00:00"), ("core_feature_used", 22, "12:00:00")]),
    5: (D(2026, 2, 1), [("onboarding_started", 0, "12:00:00"), ("onboarding_completed", 0, "12:00:00")]),
    6: (D(2026, 1, 15), []),
    7: (D(2026, 1, 15), [("onboarding_completed", -1, "12:00:00")]),
}
EXPECTED_FLAGS = {1: "11111111", 2: "11110000", 3: "10000000", 4: "11110111", 5: "01100100",
                  6: "10000000", 7: "10100100"}


@pytest.fixture(scope="module")
def tables(spark):
    users, events = [], []
    eid = 1
    for uid, (signup, evs) in ACCOUNTS.items():
        users.append((uid, signup, "Spain", "Free", "Desktop", "1-10", "Organic",
                      dt.datetime.combine(signup, dt.time(1))))
        if uid != 6:
            evs = [("signup", 0, "00:00:00")] + evs
        for name, day, hms in evs:
            ts = _at(signup, day, hms)
            events.append((eid, uid, ts, name, ts))
            eid += 1
    u = spark.createDataFrame(users, "user_id bigint, signup_date date, country string, plan string, device string, "
                                     "company_size string, acquisition_channel string, exported_at timestamp_ntz")
    e = spark.createDataFrame(events, "event_id bigint, user_id bigint, event_timestamp timestamp_ntz, "
                                      "event_name string, received_at timestamp_ntz")
    return u, e


def test_flags(tables):
    u, e = tables
    uf = FunnelModel(u, e).user_funnel
    got = {r.user_id: "".join("1" if r[c] else "0" for c in FLAG_COLUMNS) for r in uf.collect()}
    assert got == EXPECTED_FLAGS


def test_metric_tables(tables):
    u, e = tables
    m = FunnelModel(u, e)
    uf = m.user_funnel
    kpi = [(r.metric_value, r.denominator) for r in metrics.kpi_summary(uf).collect()]
    assert kpi == [(Decimal("0.5000"), 6), (Decimal("0.1667"), 6), (Decimal("0.3333"), 6), (Decimal("0.6667"), 3)]
    fun = metrics.funnel(uf).collect()
    assert [r.users for r in fun] == [6, 3, 4, 3, 1]
    assert fun[2].pct_of_previous_stage == Decimal("1.3333") and fun[2].users_lost_at_step == -1
    grid = {(r.cohort_month.month, r.week_number): r.retained_users
            for r in retention.cohort_retention(m).collect()}
    assert grid == {(1, 1): 3, (1, 2): 1, (1, 3): 1, (1, 4): 2, (2, 1): 0, (2, 2): 0, (2, 3): 0}
    ordered = sequence.ordered_funnel(m.enriched).first()
    assert (ordered.reached_core, ordered.any_use_after_onboarding, ordered.first_use_after_onboarding) == (3, 2, 1)


def test_quality_checks(tables):
    u, e = tables
    assert quality.events_before_signup(u, e).first().problems == 1
    assert quality.users_missing_event(u, e).first().problems == 1
    assert quality.completed_before_started(e).first().problems == 1


def test_empty_inputs(spark, tables):
    u, e = tables
    uf = FunnelModel(u, e.limit(0)).user_funnel
    kpi = metrics.kpi_summary(uf).collect()
    assert len(kpi) == 4 and all(r.metric_value is None for r in kpi)
    assert all(r.is_eligible is None for r in uf.collect())


def test_rounding_vectors(spark):
    counts = [8234, 7080, 4825, 4355, 470]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip(counts[1:], counts[:-1]))],
                               "i int, n bigint, d bigint")
    assert [r.r for r in df.orderBy("i").select(exact_rate(F.col("n"), F.col("d")).alias("r")).collect()] == \
        [Decimal("0.8598"), Decimal("0.6815"), Decimal("0.9026"), Decimal("0.1079")]
    trend = spark.createDataFrame([(784, 1410), (819, 1519), (846, 1556), (871, 1796), (928, 1953), (0, 0)],
                                  "n bigint, d bigint")
    assert [r.r for r in trend.select(exact_rate(F.col("n"), F.col("d")).alias("r")).collect()] == \
        [Decimal("0.5560"), Decimal("0.5392"), Decimal("0.5437"), Decimal("0.4850"), Decimal("0.4752"), None]
    gaps = spark.createDataFrame([(473, 711), (218, 539)], "n bigint, d bigint")
    got = [r.g for r in gaps.select(exact_gap_pp(F.col("n"), F.col("d"), F.lit(4248), F.lit(8234)).alias("g"))
           .collect()]
    assert got == [Decimal("14.9"), Decimal("-11.1")]
    rates = spark.createDataFrame([("0.5205",), ("0.0985",), ("0.4905",), ("0.4045",)], "r string")
    got = [r.p for r in rates.select(report_percent(F.col("r").cast("decimal(10,4)")).alias("p")).collect()]
    assert got == [52.0, 9.8, 49.0, 40.5]
    diffs = spark.createDataFrame([(0.5638, 0.4379), (0.6034, 0.4560), (0.6653, 0.4045), (0.1802, 0.0681),
                                   (0.4792, 0.4331)], "a double, b double")
    got = [r.g for r in diffs.select(report_round((F.col("a") - F.col("b")) * 100.0).alias("g")).collect()]
    assert got == [12.6, 14.7, 26.1, 11.2, 4.6]
    z = spark.createDataFrame([(-0.04,)], "x double").select(report_round(F.col("x")).alias("z")).first().z
    assert z == 0.0 and str(z) == "0.0"


def test_exact_rate_large_counts(spark):
    # counts far beyond the sample sizes: the result must still be exact
    n, d = 1234567890123, 9876543210987
    got = spark.range(1).select(exact_rate(F.lit(n), F.lit(d)).alias("r")).first().r
    assert got == (Decimal(n) / Decimal(d)).quantize(Decimal("0.0001"), rounding="ROUND_HALF_UP")
