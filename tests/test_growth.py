"""Memory, files and shuffles grow no faster than the tables."""

import datetime as dt
import json
import os
import tracemalloc

import pyarrow as pa
import pytest

from funnelcraft.functions.batches import SLICE
from funnelcraft.operators import engagement, grounding, model, quality, versions
from funnelcraft.plans import inputs
from funnelcraft.streaming import events as s


@pytest.fixture()
def tables(spark, sf0001):
    """Accounts and events, joined by shuffles as large tables are."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield inputs.users(spark, sf0001), inputs.events(spark, sf0001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_documents_are_walked_in_slices():
    doc = json.dumps({"text": "x" * (SLICE // 4), "n": [7, 7, 8]})  # made up for the test
    batch = pa.RecordBatch.from_arrays([pa.array(range(20)), pa.array([doc] * 19 + [None])], ["doc_id", "doc_json"])
    found = list(grounding._facts([batch]))
    assert len(found) > 4 and max(b.num_rows for b in found) <= 5 * 3
    assert sum(b.num_rows for b in found) == 19 * 3


def test_facts_take_little_memory_beside_their_documents():
    doc = json.dumps({"monthly_trends": [{"month_label": f"Month {i}", "activation_rate": i + 0.5} for i in range(50)]})  # made up for the test
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array([doc] * 2000)], ["doc_id", "doc_json"])
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in grounding._facts([batch])) == 2000 * 100
        assert tracemalloc.get_traced_memory()[1] < 6 * SLICE
    finally:
        tracemalloc.stop()


def test_documents_are_read_one_at_a_time():
    docs = pa.array(['{"text": "' + "x" * 10_000 + '"}'] * 2000 + ["{", None])  # made up for the test
    tracemalloc.start()
    try:
        assert grounding.is_readable.func(docs).to_pylist() == [True] * 2000 + [False] * 2
        assert tracemalloc.get_traced_memory()[1] < SLICE
    finally:
        tracemalloc.stop()


def test_stream_writes_one_file_per_small_day(spark, tmp_path):
    rows = [(i, i, dt.datetime(2025, 10, 1 + i % 5), "signup", dt.datetime(2025, 11, 1)) for i in range(500)]
    spark.createDataFrame(rows, s.APP_EVENTS_SCHEMA).write.parquet(str(tmp_path / "in"))
    s.ingest_events(spark, str(tmp_path / "in"), str(tmp_path / "work"))
    files = [f for _, _, names in os.walk(tmp_path / "work" / "events") for f in names if f.endswith(".parquet")]
    assert len(files) == 5


def test_partitions_of_narrow_rows_are_not_merged(tables):
    assert _plan(model.window_activity(*tables)).count("REPARTITION_BY_NUM") == 2


def test_versions_read_exports_once(tables):
    assert _plan(versions.account_versions(tables[0])).count("Exchange") == 3


def test_sessions_need_no_join(tables):
    plan = _plan(engagement.account_sessions(tables[1]))
    assert "Join" not in plan and plan.count("Exchange") == 3


def test_quarantine_shuffles_events_twice_before_it_stores_them(tables):
    plan = _plan(quality.tag_repeats(quality.tag_events(*tables)))
    assert plan.count("Exchange hashpartitioning") == 3  # one of them is of accounts
