"""KPI history against recomputation on cut-off events; preparation and approximate jobs by their properties."""

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from funnelcraft.operators import history, metrics, prepare, sequence
from funnelcraft.operators.model import FunnelModel, first_milestones, latest_rows, usable_events
from funnelcraft.plans import insight_jobs, prep_jobs
from funnelcraft.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows, rows_of_spark


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return (spark.read.parquet(os.path.join(sf001, "app_users.parquet")),
            spark.read.parquet(os.path.join(sf001, "app_events.parquet")))


def test_kpi_history_equals_recomputed_cut_offs(spark, tables):
    users, events = tables
    days = [dt.date(2025, 9, 20), dt.date(2025, 10, 1), dt.date(2025, 12, 15), dt.date(2026, 1, 31),
            dt.date(2026, 2, 28)]
    got = history.kpi_history(*history.calendar_counts(FunnelModel(users, events)), days)
    for d in days:
        cut = prepare.censor_events(events, d)
        want = metrics.kpi_summary(FunnelModel(users, cut).user_funnel)
        assert_same_rows(rows_of_spark(got.filter(F.col("as_of") == d).drop("as_of")),
                         rows_of_spark(want.select("metric_name", "display_order", "metric_value", "denominator")))


def test_backfill_resumes(spark, sf0001, tmp_path):
    first = insight_jobs.kpi_daily_backfill(spark, sf0001, str(tmp_path / "h"), dt.date(2025, 10, 1),
                                            dt.date(2025, 10, 10), chunk_days=4)
    assert first.count() == 40
    again = insight_jobs.kpi_daily_backfill(spark, sf0001, str(tmp_path / "h"), dt.date(2025, 10, 1),
                                            dt.date(2025, 10, 20), chunk_days=4)
    assert again.count() == 80
    assert again.groupBy("as_of", "metric_name").count().filter("count > 1").count() == 0


def test_assign_weighted_is_stable_and_proportional(spark, tables):
    users, _ = tables
    weights = {"A": 55, "B": 35, "C": 10}
    a = prepare.assign_weighted(users, "user_id", weights)
    b = prepare.assign_weighted(users.repartition(7).orderBy(F.rand(3)), "user_id", weights)
    assert a.subtract(b).count() == 0
    ids = spark.range(0, 20000).select((F.col("id") * 7919 + 10 ** 10).alias("user_id"))
    shares = {r.category: r["count"] / 20000 for r in prepare.assign_weighted(ids, "user_id", weights)
              .groupBy("category").count().collect()}
    for k, w in weights.items():
        assert abs(shares[k] - w / 100) < 0.01
    other = prepare.assign_weighted(users, "user_id", weights, seed=7)
    assert a.join(other, "user_id").filter(a.category != other.category).count() > 0


def test_score_propensity_matches_plain_python(spark, sf001):
    got = {r.user_id: r.propensity for r in prep_jobs.score_propensity(spark, sf001).collect()}
    users = latest_rows(spark.read.parquet(os.path.join(sf001, "app_users.parquet"))).collect()
    factors = {(r.dimension, r.value): r.factor for r in
               spark.read.parquet(os.path.join(sf001, "segment_factors.parquet")).collect() if r.outcome == "conversion"}
    for u in users:
        m = 1.0
        for (dim, value), f in factors.items():
            if u[dim] is not None and str(u[dim]) == value:
                m *= f
        assert math.isclose(got[u.user_id], min(0.98, max(0.02, 0.2 * m)), rel_tol=1e-12)


def test_resequencing_is_a_dense_stable_order(spark, tables):
    _, events = tables
    seq = prepare.resequence_events(spark, events).orderBy("new_id").collect()
    assert [r.new_id for r in seq] == list(range(1, events.count() + 1))
    rows = events.collect()
    far = dt.datetime.max
    big = 2 ** 63
    rows.sort(key=lambda r: (r.event_timestamp or far, r.user_id if r.user_id is not None else big,
                             r.event_id, r.received_at))
    assert [(r.event_id, r.user_id) for r in rows] == [(r.old_event_id, r.user_id) for r in seq]


def test_quantiles_within_rank_tolerance(spark, tables):
    users, events = tables
    m = FunnelModel(users, events)
    got = {r.acquisition_channel: r for r in sequence.time_to_activation_quantiles(m.enriched).collect()}
    values = {}
    hours = sequence.hours_to_first(m.enriched)
    for r in m.enriched.filter(F.col("first_onboarding_completed").isNotNull()) \
            .select("acquisition_channel", hours.alias("h")).collect():
        values.setdefault(r.acquisition_channel, []).append(r.h)
    for ch, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[ch].accounts == n
        for q, est in ((0.5, got[ch].p50_hours), (0.9, got[ch].p90_hours)):
            target = math.ceil(q * n)
            lo_rank = sum(1 for v in vals if v < est) + 1
            hi_rank = sum(1 for v in vals if v <= est)
            assert lo_rank - 0.01 * n - 1 <= target <= hi_rank + 0.01 * n + 1


def test_approx_daily_active_users(spark, sf001):
    approx = {r.event_date: r.active_users for r in stream_jobs.approx_daily_active_users(spark, sf001).collect()}
    ev = usable_events(spark.read.parquet(os.path.join(sf001, "app_events.parquet")))
    exact = {r.event_date: r.n for r in ev.filter(F.col("event_name") != "subscription_cancelled")
             .groupBy("event_date").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= (0.05 * n if n >= 1000 else 50)


def test_conversion_model_quality(spark, sf001):
    from funnelcraft.operators import modeling
    from funnelcraft.plans.metric_jobs import user_funnel
    uf = user_funnel(spark, sf001)
    scored = modeling.conversion_propensity(uf)
    assert modeling.auc(scored, uf) >= 0.60
    cells = (scored.join(uf, "user_id")
             .groupBy("plan", "company_size", "acquisition_channel")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("p_convert").alias("p"),
                  F.avg(F.col("converted").cast("double")).alias("y"))
             .filter("n >= 100").collect())
    assert cells
    for c in cells:
        assert abs(c.p - c.y) <= 0.02


def test_first_milestones_ignore_unknown_users(spark, tables):
    users, events = tables
    fm = first_milestones(users, events)
    assert fm.count() == latest_rows(users.filter(F.col("signup_date").isNotNull())).count()


def test_segment_effects_recover_known_ratios(spark):
    # conversion is made up: half of Pro accounts and a quarter of Free ones, on either device
    rows = [(plan, device, True, k % share == 0) for plan, share in (("Pro", 2), ("Free", 4)) for device in ("Desktop", "Mobile")
            for k in range(400 if device == "Desktop" and plan == "Free" else 200)]
    uf = spark.createDataFrame(rows, "plan string, device string, is_eligible boolean, converted boolean")
    from funnelcraft.operators import modeling
    got = {(r.dimension, r.value): r for r in modeling.segment_effects(uf, ("converted",), ("plan", "device")).collect()}
    assert got["plan", "Free"].is_reference and got["device", "Desktop"].is_reference
    assert got["plan", "Pro"].effect == pytest.approx(2, rel=1e-3) and got["device", "Mobile"].effect == pytest.approx(1, rel=1e-3)
    assert got["plan", "Pro"].accounts == 400


def test_replayed_upserts_change_nothing(spark, odd, tmp_path):
    from funnelcraft.plans import io_jobs
    once = io_jobs.latest_user_rows(spark, odd, str(tmp_path), batch_days=40)
    before = rows_of_spark(once)
    assert_same_rows(rows_of_spark(io_jobs.latest_user_rows(spark, odd, str(tmp_path), batch_days=40)), before)
    assert len(before) == spark.read.parquet(os.path.join(odd, "app_users.parquet")).selectExpr("count(distinct user_id)").first()[0]
