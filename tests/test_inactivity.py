"""Which accounts go quiet: quality on later events, and nothing learned from them."""

import datetime as dt
import os

import numpy as np

from funnelcraft.operators import modeling
from funnelcraft.plans import prep_jobs
from tests.conftest import data_root

AS_OF = dt.date(2026, 1, 31)


def test_quality_against_what_happened(spark):
    folder = os.path.join(data_root(), "sf0.01")
    risk = {r.user_id: r.p_inactive for r in prep_jobs.inactivity_risk_model(spark, folder, AS_OF).collect()}
    events = spark.read.parquet(os.path.join(folder, "app_events.parquet")).where("event_name != 'subscription_cancelled' and user_id is not null")
    seen = lambda first, last: {r.user_id for r in events.where(f"date(event_timestamp) between '{first}' and '{last}'").select("user_id").distinct().collect()}
    assert risk.keys() == seen("2026-01-04", "2026-01-31")
    later = seen("2026-02-01", "2026-02-28")
    p, quiet = np.array(list(risk.values())), np.array([user not in later for user in risk])
    order = np.argsort(p, kind="stable")
    # Chance that a quiet account has a higher risk than an active one; ties count half.
    values, at, counts = np.unique(p, return_inverse=True, return_counts=True)
    rank = (np.cumsum(counts) - (counts - 1) / 2)[at]
    area = (rank[quiet].sum() - quiet.sum() * (quiet.sum() + 1) / 2) / (quiet.sum() * (~quiet).sum())
    gaps = [abs(p[k].mean() - quiet[k].mean()) for k in np.array_split(order, 5)]
    assert area >= 0.815 and max(gaps) < 0.07


def test_later_days_change_nothing(spark):
    rng = np.random.default_rng(3)
    days = [(u, AS_OF - dt.timedelta(days=int(d))) for u in range(400) for d in rng.integers(-28, 120 if u % 2 else 70, 1 + u % 9)]
    table = spark.createDataFrame(days, "user_id long, event_date date").distinct()
    risk = lambda t: {r.user_id: r.p_inactive for r in modeling.inactivity_risk(t, AS_OF).collect()}
    found = risk(table)
    assert found == risk(table.where(table.event_date <= AS_OF).repartition(5)) and all(0 <= p <= 1 for p in found.values())
    assert found.keys() == {u for u, d in days if 0 <= (AS_OF - d).days < 28}
    assert risk(table.where("event_date > date'2026-01-20'")).popitem()[1] == 0.5  # nothing known from before
    assert risk(table.limit(0)) == {}
