"""Stored tables: publishing, order, CSV round trips, the quarantine's join and the KPI history."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from funnelcraft.operators import grounding, quality, sequence
from funnelcraft.plans import insight_jobs, io_jobs
from funnelcraft.sources import files

EVENTS = "event_id bigint, user_id bigint, event_timestamp timestamp_ntz, event_name string, received_at timestamp_ntz"
USERS = ("user_id bigint, signup_date date, country string, plan string, device string, company_size string, "
         "acquisition_channel string, exported_at timestamp_ntz")


@pytest.fixture
def clean(spark, tmp_path):
    """A folder with made-up accounts and events that break no constraint."""
    day = dt.datetime(2025, 10, 1)
    users = [(k, day.date(), "Kenya", "Free", "Mobile", "1-10", "Email", day) for k in range(40)]
    events = [(k, 39 - k % 40, day + dt.timedelta(hours=k % 72), "signup", day + dt.timedelta(days=9)) for k in range(400)]
    path = str(tmp_path / "clean")
    spark.createDataFrame(users, USERS).write.parquet(os.path.join(path, "app_users.parquet"))
    spark.createDataFrame(events, EVENTS).repartition(8).write.parquet(os.path.join(path, "app_events.parquet"))
    return path


def test_clean_tables_are_loaded_in_order(spark, clean, tmp_path):
    dest = str(tmp_path / "stored")
    assert all(r.loaded and r.problems == 0 for r in io_jobs.load_validated_tables(spark, clean, dest).collect())
    assert files.read_versioned(spark, dest, "app_users").count() == 40
    events = files.read_versioned(spark, dest, "app_events")
    assert events.count() == 400
    paths = [r[0].removeprefix("file://") for r in events.select(F.input_file_name()).distinct().collect()]
    assert len(paths) == 3  # one file for each day
    for path in paths:
        rows = pq.ParquetFile(path).read(["user_id", "event_name", "event_timestamp"]).to_pylist()
        keys = [tuple(r.values()) for r in rows]
        assert keys == sorted(keys)


def test_a_stopped_refresh_leaves_the_old_pair(spark, clean, tmp_path):
    dest = str(tmp_path / "stored")
    io_jobs.rebuild_tables(spark, clean, dest).collect()
    users = files.read_versioned(spark, dest, "app_users").where("user_id < 5")
    broken = users.select(F.raise_error(F.lit("stopped")).cast("string").alias("x"))
    with pytest.raises(PySparkException):
        files.write_versioned(spark, dest, files.Table("app_users", users), files.Table("app_events", broken))
    assert files.read_versioned(spark, dest, "app_users").count() == 40
    assert files.read_versioned(spark, dest, "app_events").count() == 400
    io_jobs.rebuild_tables(spark, clean, dest).collect()
    assert files.read_versioned(spark, dest, "app_events").count() == 400


def test_csv_keeps_every_text(spark, tmp_path):
    texts = ["plain", " outer ", "", None, "a,b", 'say "hi"', "back\\slash", 'end\\"', "two\nlines", "ünï", "NULL", '"']
    stamp = dt.datetime(2026, 3, 8, 2, 30, 5, 900000)  # a time that New York's clocks skip
    df = spark.createDataFrame([(k, None, stamp, t, stamp) for k, t in enumerate(texts)], EVENTS)
    path = str(tmp_path / "csv")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        files.write_raw_csv(df, path, files.RAW_EVENT_COLUMNS, ("event_timestamp",))
        back = files.load_csv(spark, path, df.select(*files.RAW_EVENT_COLUMNS).schema).orderBy("event_id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.event_name for r in back] == texts
    assert {r.event_timestamp for r in back} == {stamp.replace(microsecond=0)}


@pytest.mark.parametrize("line", ["x,1,2026-01-01 00:00:00,signup", "1,1,2026-01-01 00:00:00", "1,1,2026-01-01 00:00:00,signup,more"])
def test_malformed_csv_publishes_nothing(spark, clean, tmp_path, line):
    io_jobs.write_raw_csv(spark, clean, str(tmp_path / "csv")).collect()
    bad = tmp_path / "bad.csv"
    bad.write_text("event_id,user_id,event_timestamp,event_name\n" + line + "\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="(?i)malformed"):
        io_jobs.load_csv_tables(spark, str(tmp_path / "csv" / "app_users"), str(bad), str(tmp_path / "loaded"))
    assert files.current_version(spark, str(tmp_path / "loaded")) is None


def test_account_with_very_many_events_can_be_split(spark, clean):
    """With stored accounts, no aggregate stands between the join and its exchanges."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        accounts, events = (spark.read.parquet(os.path.join(clean, f"{t}.parquet")) for t in ("app_users", "app_events"))
        plan = quality.tag_events(accounts, events)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("SortMergeJoin") == 1 and plan.count("Exchange hashpartitioning") == 2 and "Aggregate" not in plan


def test_half_written_day_is_completed(spark, sf0001, tmp_path):
    start, end, path = dt.date(2025, 12, 1), dt.date(2025, 12, 3), str(tmp_path / "h")
    whole = sorted(map(tuple, insight_jobs.kpi_daily_backfill(spark, sf0001, str(tmp_path / "whole"), start, end).collect()))
    part = spark.read.parquet(str(tmp_path / "whole")).where("as_of = '2025-12-02' and display_order < 3")
    part.write.partitionBy("as_of").parquet(path)
    assert sorted(map(tuple, insight_jobs.kpi_daily_backfill(spark, sf0001, path, start, end).collect())) == whole
    assert len(whole) == 12


def test_hours_do_not_depend_on_the_time_zone(spark):
    df = spark.createDataFrame([(dt.date(2025, 11, 1), dt.datetime(2025, 11, 3))], "signup_date date, first_onboarding_completed timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert df.select(sequence.hours_to_first(df)).first()[0] == 48
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_prompts_keep_figures_as_written(spark):
    text = '{ "b" : 52.0,\n "a": [1e3, " x  \\" : y "],\t"c": null }'
    docs = spark.createDataFrame([(1, text), (2, '{"a": '), (3, None)], "doc_id bigint, doc_json string")
    got = {r.doc_id: (r.messages[1].content, r.valid_json) for r in grounding.build_prompts(docs).collect()}
    assert got == {1: ('{"b":52.0,"a":[1e3," x  \\" : y "],"c":null}', True), 2: ('{"a": ', False), 3: (None, False)}


def test_metrics_document_is_saved_with_one_unit(spark, sf0001, tmp_path):
    text = io_jobs.metrics_document(spark, sf0001, str(tmp_path / "doc")).first().doc_json
    doc = json.loads(text)
    assert spark.read.text(str(tmp_path / "doc")).first()[0] == text
    kpis = {r["metric_name"]: r["metric_value"] for r in doc["kpis"]}
    stored = {r.metric_name: float(r.metric_value) for r in insight_jobs.metrics.kpi_summary(insight_jobs.user_funnel(spark, sf0001)).collect()}
    assert all(abs(kpis[name] - 100 * value) <= 0.051 for name, value in stored.items())
    gap = doc["derived_comparisons"]["device_gap"]
    rates = {r["segment_value"]: r["activation_rate"] for r in doc["segment_activation"] if r["segment_type"] == "Device"}
    assert rates[gap["best_value"]] == max(rates.values()) and rates[gap["worst_value"]] == min(rates.values())
