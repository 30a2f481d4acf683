"""Every job that has a DuckDB statement returns the same rows as the statement."""

import tempfile

import pytest

from funnelcraft.crosscheck import crosscheck_names, crosscheck_sql
from funnelcraft.plans import insight_jobs, io_jobs, prep_jobs, quality_jobs, text_jobs
from funnelcraft.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

def _fresh(job):
    """A streaming job run with its own new checkpoint folder."""
    def run(spark, data_dir):
        return job(spark, data_dir, tempfile.mkdtemp(prefix="stream-test-"))
    return run


def _fresh_history(job):
    """The backfill run with its own new history folder."""
    def run(spark, data_dir):
        return job(spark, data_dir, tempfile.mkdtemp(prefix="history-test-"))
    return run


JOBS = {
    "duplicate_users": quality_jobs.duplicate_users,
    "duplicate_events": quality_jobs.duplicate_events,
    "null_user_fields": quality_jobs.null_user_fields,
    "null_event_fields": quality_jobs.null_event_fields,
    "orphan_events": quality_jobs.orphan_events,
    "events_outside_window": quality_jobs.events_outside_window,
    "domain_violations": quality_jobs.domain_violations,
    "event_mix": quality_jobs.event_mix,
    "table_counts": quality_jobs.table_counts,
    "quarantine_bad_events": quality_jobs.quarantine_bad_events,
    "metrics_as_of": insight_jobs.metrics_as_of,
    "extract_numbers": text_jobs.extract_numbers,
    "brief_token_budget": text_jobs.brief_token_budget,
    "incremental_event_merge": io_jobs.incremental_event_merge,
    "latest_user_rows": io_jobs.latest_user_rows,
    "rebuild_tables": io_jobs.rebuild_tables,
    "write_raw_csv": io_jobs.write_raw_csv,
    "load_validated_tables": io_jobs.load_validated_tables,
    "resequence_users": prep_jobs.resequence_users,
    "resequence_events": prep_jobs.resequence_events,
    "score_propensity": prep_jobs.score_propensity,
    "kpi_daily_backfill": _fresh_history(insight_jobs.kpi_daily_backfill),
    "stream_event_ingest": _fresh(stream_jobs.stream_event_ingest),
    "stream_event_mix": _fresh(stream_jobs.stream_event_mix),
    "stream_daily_active_users": _fresh(stream_jobs.stream_daily_active_users),
}


TIES_ANY = {
    "incremental_event_merge": ("app_events", ("event_id", "received_at")),
    "latest_user_rows": ("app_users", ("user_id", "exported_at")),
    "stream_event_ingest": ("app_events", ("event_id", "received_at")),
}


@pytest.mark.parametrize("name", crosscheck_names())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_statement(spark, name, folder):
    import os
    from tests.conftest import data_root
    data_dir = os.path.join(data_root(), folder)
    result = JOBS[name](spark, data_dir)
    if name in TIES_ANY:
        # "ties: any row" - compare keys and ordering values, and check that
        # every chosen row is one of the tied input rows.
        key_cols = TIES_ANY[name][1]
        got = rows_of_spark(result.select(*key_cols))
        want = rows_of_duck(duck(data_dir), f"SELECT {', '.join(key_cols)} FROM ({crosscheck_sql(name)}) q")
        assert_same_rows(got, want)
        source = spark.read.parquet(os.path.join(data_dir, TIES_ANY[name][0] + ".parquet"))
        shared = [c for c in result.columns if c in source.columns]
        assert result.select(*shared).subtract(source.select(*shared)).count() == 0
        return
    got = rows_of_spark(result)
    want = rows_of_duck(duck(data_dir), crosscheck_sql(name))
    assert_same_rows(got, want)
