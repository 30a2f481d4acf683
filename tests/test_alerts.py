"""Alerts on stalled onboarding, in one go, in parts, after restarts and with late rows."""

import datetime as dt
import os
import shutil

import pytest

from funnelcraft.streaming import jobs
from funnelcraft.streaming.alerts import stalled_onboarding
from tests.conftest import data_root
from tests.test_engagement import AFTER, FIRST, read

WEEK = dt.timedelta(days=7)
SCHEMA = "event_id bigint, user_id bigint, event_timestamp timestamp_ntz, event_name string, received_at timestamp_ntz"


def alerts_by_hand(rows):
    rows = [r for r in rows if None not in (r.user_id, r.event_timestamp, r.event_name) and FIRST <= r.event_timestamp < AFTER]
    first = {}
    for r in rows:
        key = (r.user_id, r.event_name)
        first[key] = min(first.get(key, r.event_timestamp), r.event_timestamp)
    end = max(r.event_timestamp for r in rows)
    want = set()
    for (user, name), start in first.items():
        done = first.get((user, "onboarding_completed"))
        if name == "onboarding_started" and start + WEEK <= end and (done is None or done > start + WEEK):
            want.add((user, start, start + WEEK, done))
    return want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_at_once(spark, folder, tmp_path):
    data_dir = os.path.join(data_root(), folder)
    out = jobs.stalled_onboarding_alerts(spark, data_dir, str(tmp_path)).collect()
    assert len(out) == len(set(out)) and set(map(tuple, out)) == alerts_by_hand(read(spark, folder, "app_events").collect())


def test_parts_restarts_and_replays_change_nothing(spark, tmp_path):
    source, work = str(tmp_path / "events"), str(tmp_path / "work")
    events = read(spark, "sf0.001", "app_events")
    edges = events.selectExpr("percentile_approx(unix_seconds(cast(received_at as timestamp)), array(0.3, 0.6))").first()[0]
    part = "int(unix_seconds(cast(received_at as timestamp)) > {}) + int(unix_seconds(cast(received_at as timestamp)) > {})".format(*edges)
    parts = events.selectExpr("*", f"{part} as part").collect()
    for k in range(3):
        spark.createDataFrame([r[:5] for r in parts if r.part == k], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        found = {tuple(r) for r in stalled_onboarding(spark, source, work).collect()}
        assert found == alerts_by_hand([r for r in parts if r.part <= k])
    # As if the job had stopped before the last batch was marked as done: it runs again.
    done = os.path.join(work, "alert_checkpoint", "commits")
    last = max((n for n in os.listdir(done) if n.isdigit()), key=int)
    shutil.move(os.path.join(done, last), str(tmp_path / "commit"))
    if os.path.exists(os.path.join(done, f".{last}.crc")):
        shutil.move(os.path.join(done, f".{last}.crc"), str(tmp_path / "crc"))
    assert {tuple(r) for r in stalled_onboarding(spark, source, work).collect()} == found
    feed = spark.read.parquet(os.path.join(work, "alerts", "updates"))
    assert feed.groupBy("user_id", "started_at", "completed_at", "stalled").count().where("count > 1 and stalled").count() == 0


def test_late_rows_move_and_withdraw_alerts(spark, tmp_path):
    source, work = str(tmp_path / "events"), str(tmp_path / "work")
    at = lambda d: dt.datetime(2025, 10, d)

    def arrive(*rows):
        spark.createDataFrame([(k, user, at(d), name, at(d)) for k, (user, d, name) in enumerate(rows)], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        return [(r.user_id, r.started_at.day, r.completed_at and r.completed_at.day) for r in stalled_onboarding(spark, source, work).collect()]

    start, end = "onboarding_started", "onboarding_completed"
    assert arrive((1, 5, start), (2, 5, start), (3, 5, start), (9, 11, "signup")) == []
    assert arrive((9, 12, "signup")) == [(1, 5, None), (2, 5, None), (3, 5, None)]  # no row of theirs, but their time is up
    assert arrive((1, 3, start), (2, 6, end), (3, 13, end), (3, 14, start)) == [(1, 3, None), (3, 5, 13)]
    assert arrive((1, 10, end)) == [(3, 5, 13)]
    feed = spark.read.parquet(os.path.join(work, "alerts", "updates")).where("user_id = 1").orderBy("batch_id").collect()
    assert [(r.started_at.day, r.stalled) for r in feed] == [(5, True), (3, True), (3, False)]
