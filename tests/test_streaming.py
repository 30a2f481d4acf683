"""Streaming jobs give the same tables whatever the batch boundaries, stops and replays."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from funnelcraft.operators.model import first_milestones, user_funnel
from funnelcraft.sources.updates import UpdateLog
from funnelcraft.streaming import events as s
from tests.compare import assert_same_rows, rows_of_spark


def _rows(df):
    return rows_of_spark(df)


@pytest.fixture(scope="module")
def split_source(spark, sf0001):
    """The events of sf0.001 cut into two folders of parts, in receipt order."""
    ev = spark.read.parquet(os.path.join(sf0001, "app_events.parquet"))
    cut = ev.selectExpr("percentile_approx(received_at, 0.5)").first()[0]
    root = tempfile.mkdtemp(prefix="stream-src-")
    early = os.path.join(root, "early")
    late = os.path.join(root, "late")
    ev.filter(F.col("received_at") <= cut).repartitionByRange(3, "received_at").write.parquet(early)
    ev.filter(F.col("received_at") > cut).repartitionByRange(3, "received_at").write.parquet(late)
    return ev, early, late


def _feed(spark, early, late, run):
    """Run a job on a source folder that first holds the early parts, then also the late ones."""
    src = tempfile.mkdtemp(prefix="stream-feed-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    _FEEDS[work] = src
    for i, f in enumerate(sorted(p for p in os.listdir(early) if p.endswith(".parquet"))):
        os.link(os.path.join(early, f), os.path.join(src, f"a{i:03d}.parquet"))
    run(src, work)
    for i, f in enumerate(sorted(p for p in os.listdir(late) if p.endswith(".parquet"))):
        os.link(os.path.join(late, f), os.path.join(src, f"b{i:03d}.parquet"))
    return run(src, work), work


def test_ingest_survives_restart_and_replay(spark, split_source):
    ev, early, late = split_source

    def run(src, work):
        s.ingest_events(spark, src, work, max_files_per_trigger=1)
        return s.ingested_events(spark, work)

    result, work = _feed(spark, early, late, run)
    once = s.ingested_events(spark, work)
    once_count = once.count()
    assert once_count == ev.filter(F.col("event_id").isNotNull()).select("event_id").distinct().count()
    assert once.groupBy("event_id").count().filter("count > 1").count() == 0
    mix_before = _rows(s.running_event_mix(spark, work))
    # forget that the last batch was committed: the restart replays it
    commits = os.path.join(work, "ingest_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    s.ingest_events(spark, _feed_dir(work), work, max_files_per_trigger=1)
    after = s.ingested_events(spark, work)
    assert after.count() == once_count
    assert_same_rows(_rows(s.running_event_mix(spark, work)), mix_before)
    want = (ev.filter(F.col("event_id").isNotNull()).groupBy("event_name")
            .agg(F.count_distinct("event_id").alias("n")))
    assert sum(r.events for r in s.running_event_mix(spark, work).collect()) == sum(r.n for r in want.collect())


def _feed_dir(work):
    return _FEEDS[work]


_FEEDS = {}


def test_state_jobs_match_batch_definitions(spark, split_source, sf0001):
    ev, early, late = split_source
    users = spark.read.parquet(os.path.join(sf0001, "app_users.parquet"))

    def run_first(src, work):
        return s.milestones_for_accounts(users, s.stream_first_milestones(spark, src, work, max_files_per_trigger=1))

    got, _ = _feed(spark, early, late, run_first)
    assert_same_rows(_rows(got), _rows(first_milestones(users, ev)))

    def run_funnel(src, work):
        return s.stream_user_funnel(spark, src, users, work, max_files_per_trigger=2)

    got, _ = _feed(spark, early, late, run_funnel)
    assert_same_rows(_rows(got), _rows(user_funnel(users, ev)))
    assert spark.table("user_funnel").count() == got.count()

    def run_active(src, work):
        return s.daily_active_users(s.stream_active_pairs(spark, src, work, max_files_per_trigger=1))

    got, _ = _feed(spark, early, late, run_active)
    from funnelcraft.operators.model import usable_events
    want = (usable_events(ev).filter(F.col("event_name") != "subscription_cancelled")
            .groupBy("event_date").agg(F.count_distinct("user_id").alias("active_users")))
    assert_same_rows(_rows(got), _rows(want))


def test_update_log_reads_from_its_last_snapshot(spark):
    batches = [[(1, 9), (2, 5)], [(1, 7)], [(3, 4)], [(2, 3), (3, 6)], [(1, 8)]]
    schema = "key bigint, low bigint"
    empty = spark.createDataFrame([], schema)
    log = UpdateLog(spark, tempfile.mkdtemp(prefix="update-log-"), empty.schema,
                      lambda rows: rows.groupBy("key").agg(F.min("low").alias("low")), snapshot_every=2)
    assert log.current().count() == 0
    lowest = {}
    for i, rows in enumerate(batches):
        for _ in range(2):  # the second time is a replay after a failure
            log.write(spark.createDataFrame(rows, schema), i)
        for key, low in rows:
            lowest[key] = min(low, lowest.get(key, low))
        assert {r.key: r.low for r in log.current().collect()} == lowest
    read = {f.split("/")[-2] for f in log.current().inputFiles()}
    assert "3" in read and "1" not in read


def test_streams_over_an_empty_folder_give_empty_tables(spark, sf0001):
    source, work = tempfile.mkdtemp(prefix="stream-none-"), tempfile.mkdtemp(prefix="stream-work-")
    users = spark.read.parquet(os.path.join(sf0001, "app_users.parquet"))
    s.ingest_events(spark, source, work)
    assert s.ingested_events(spark, work).count() == 0
    assert s.running_event_mix(spark, work).count() == 0
    assert s.stream_first_milestones(spark, source, work).count() == 0
    s.stream_user_funnel(spark, source, users, work, view="funnel_of_nothing")
    assert spark.table("funnel_of_nothing").filter("converted").count() == 0


def test_first_batch_without_usable_rows(spark):
    source, work = tempfile.mkdtemp(prefix="stream-null-"), tempfile.mkdtemp(prefix="stream-work-")
    spark.createDataFrame([(None, 1, None, "signup", None)], s.APP_EVENTS_SCHEMA).write.mode("append").parquet(source)
    s.ingest_events(spark, source, work)
    assert s.ingested_events(spark, work).count() == 0
    assert s.running_event_mix(spark, work).count() == 0


def test_user_funnel_is_published_to_other_sessions(spark, sf0001):
    from funnelcraft.plans.metric_jobs import build_user_funnel
    stored = build_user_funnel(spark, sf0001)
    assert spark.newSession().table("user_funnel").count() == stored.count()
