"""Properties of the per-user table and checks on the physical plans of the metric jobs."""

import os
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelcraft.functions.rounding import fraction_sort_key
from funnelcraft.operators import metrics
from funnelcraft.operators.model import FunnelModel
from funnelcraft.plans import insight_jobs, metric_jobs, quality_jobs, text_jobs
from tests.conftest import data_root

AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")
PREFIX = " :+-"


def _tree(plan: str):
    """(depth, text) for each node line of a plan tree string."""
    out = []
    for line in plan.splitlines():
        stripped = line.lstrip(PREFIX)
        if not stripped or stripped.startswith("=="):
            continue
        out.append((len(line) - len(stripped), stripped))
    return out


def raw_rows_into_one_partition(plan: str) -> list[str]:
    """Single-partition exchanges that a table scan reaches without an aggregate in between."""
    nodes = _tree(plan)
    bad = []
    for i, (depth, text) in enumerate(nodes):
        if not text.startswith("Exchange SinglePartition"):
            continue
        # walk the subtree; a path is cut at the first aggregate
        cut_depth = None
        for d, t in nodes[i + 1:]:
            if d <= depth:
                break
            if cut_depth is not None and d > cut_depth:
                continue
            cut_depth = None
            name = t.split("(", 1)[-1] if t.startswith("*(") else t
            name = name.split(")", 1)[-1].strip() if t.startswith("*(") else name
            if name.startswith(AGGREGATES):
                cut_depth = d
            elif name.startswith(("Scan ", "FileScan", "BatchScan")):
                bad.append(text)
                break
    return bad


def test_plan_walker_flags_raw_rows(spark):
    path = os.path.join(data_root(), "sf0.001", "app_events.parquet")
    scanned = spark.read.parquet(path).withColumn("r", F.row_number().over(Window.orderBy("event_id")))
    assert raw_rows_into_one_partition(scanned._jdf.queryExecution().executedPlan().toString())
    summed = spark.read.parquet(path).agg(F.count(F.lit(1)))
    assert not raw_rows_into_one_partition(summed._jdf.queryExecution().executedPlan().toString())


PLAN_JOBS = {
    "kpi_summary": metric_jobs.kpi_summary,
    "funnel": metric_jobs.funnel,
    "cohort_retention": metric_jobs.cohort_retention,
    "segment_activation": metric_jobs.segment_activation,
    "segment_conversion": metric_jobs.segment_conversion,
    "feature_adoption": metric_jobs.feature_adoption,
    "monthly_trends": metric_jobs.monthly_trends,
    "top_segments": metric_jobs.top_segments,
    "funnel_by_segment": metric_jobs.funnel_by_segment,
    "signup_cohort_funnel": metric_jobs.signup_cohort_funnel,
    "channel_retention_curve": metric_jobs.channel_retention_curve,
    "stage_time_by_cohort": insight_jobs.stage_time_by_cohort,
    "integrity_report": quality_jobs.integrity_report,
    "volume_profile": quality_jobs.volume_profile,
    "event_mix": quality_jobs.event_mix,
    "event_latency_profile": quality_jobs.event_latency_profile,
    "brief_grounding": text_jobs.brief_grounding,
    "brief_drift_by_model": text_jobs.brief_drift_by_model,
}
# jobs whose per-row Python (a small Arrow-batched helper) is part of the design
PYTHON_ALLOWED = {"brief_grounding", "brief_drift_by_model"}


@pytest.mark.parametrize("name", sorted(PLAN_JOBS))
def test_plan_shape(spark, name):
    df = PLAN_JOBS[name](spark, os.path.join(data_root(), "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not raw_rows_into_one_partition(plan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def model(spark, request):
    d = os.path.join(data_root(), request.param)
    users = spark.read.parquet(os.path.join(d, "app_users.parquet"))
    events = spark.read.parquet(os.path.join(d, "app_events.parquet"))
    return users, events


def test_flag_implications(model):
    users, events = model
    uf = FunnelModel(users, events).user_funnel
    broken = uf.filter((F.col("is_activated") & ~F.col("completed_onboarding"))
                       | (F.col("adopted_core_feature_early") & ~F.col("used_core_feature"))
                       | (F.col("converted") & F.col("is_eligible").isNull()))
    assert broken.count() == 0


def test_segment_counts_add_up(model):
    users, events = model
    uf = FunnelModel(users, events).user_funnel
    eligible = uf.filter(F.col("is_eligible")).count()
    seg = metrics.segment_activation(uf)
    sums = {r.segment_type: r.n for r in seg.groupBy("segment_type").agg(F.sum("eligible_users").alias("n")).collect()}
    assert sums and all(n == eligible for n in sums.values())


def test_repartitioning_changes_nothing(model):
    users, events = model
    base = FunnelModel(users, events).user_funnel
    shuffled = FunnelModel(users.repartition(7).orderBy(F.rand(1)),
                           events.repartition(11).orderBy(F.rand(2))).user_funnel
    assert base.exceptAll(shuffled).count() == 0
    assert shuffled.exceptAll(base).count() == 0


def test_fractions_of_large_counts_keep_their_order(spark):
    n = 10**17
    pairs = [(n - 2, n - 1), (n - 1, n), (n - 1, n), (1, 3), (n, n), (0, 5)]
    keyed = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a long, b long").withColumn("key", fraction_sort_key(F.col("a"), F.col("b")))
    ranks = keyed.select("i", F.rank().over(Window.orderBy("key")).alias("r")).orderBy("i").collect()
    exact = [Fraction(*p) for p in pairs]
    assert [r.r for r in ranks] == [1 + sum(other < f for other in exact) for f in exact]
