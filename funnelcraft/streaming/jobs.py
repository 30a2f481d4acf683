"""Streaming jobs over a folder of tables: run to the end of the available input.

Each job keeps its checkpoint and output in a stable folder under the
shared folder, one per input folder, so running it again resumes from its
saved progress instead of starting over.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelcraft.sources.files import hadoop_fs, table_state
from funnelcraft.sources.tables import read_table, shared_dir
from funnelcraft.streaming import alerts
from funnelcraft.streaming import events as s

STATE_LAYOUT = "v3"


def work_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The stable checkpoint-and-output folder of ``job`` for ``data_dir``.

    Events that are a folder grow by files, which the saved progress tells apart. A single
    file can only be replaced as a whole; then the job starts anew.
    """
    fs, path = hadoop_fs(spark, data_dir)
    name = fs.makeQualified(path).toString()
    source = hadoop_fs(spark, _source(data_dir))[1]
    if fs.exists(source) and fs.getFileStatus(source).isFile():
        name += table_state(spark, _source(data_dir))
    key = hashlib.sha1(name.encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "funnelcraft", "streams", STATE_LAYOUT, job, key)


def _source(data_dir: str) -> str:
    return os.path.join(data_dir, "app_events.parquet")


def stream_event_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Deduplicated events table fed by the event stream."""
    work = work or work_dir(spark, "ingest", data_dir)
    s.ingest_events(spark, _source(data_dir), work)
    return s.ingested_events(spark, work)


def stream_event_mix(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running count of deduplicated events per name."""
    work = work or work_dir(spark, "ingest", data_dir)
    s.ingest_events(spark, _source(data_dir), work)
    return s.running_event_mix(spark, work)


def stream_daily_active_users(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Distinct active accounts per event day, maintained from the stream."""
    work = work or work_dir(spark, "active", data_dir)
    return s.daily_active_users(s.stream_active_pairs(spark, _source(data_dir), work))


def stream_first_milestones(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Each account's first milestone times, maintained from the stream."""
    work = work or work_dir(spark, "milestones", data_dir)
    state = s.stream_first_milestones(spark, _source(data_dir), work)
    return s.milestones_for_accounts(read_table(spark, data_dir, "app_users"), state)


def stream_user_funnel(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The per-user funnel table, kept current from the stream."""
    work = work or work_dir(spark, "funnel", data_dir)
    return s.stream_user_funnel(spark, _source(data_dir), read_table(spark, data_dir, "app_users"), work)


def stalled_onboarding_alerts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Accounts that started onboarding but didn't finish within a week, alerted from the stream."""
    return alerts.stalled_onboarding(spark, _source(data_dir), work or work_dir(spark, "stalled", data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active accounts per event day, as a batch over the stored events.

    HyperLogLog++ sketches per day merge on the map side, so no account ids
    are shuffled; ``rsd`` is the relative standard deviation of the estimate.
    """
    from funnelcraft.operators.model import usable_events
    from funnelcraft.spec import DEFAULT_SPEC
    ev = usable_events(read_table(spark, data_dir, "app_events"))
    return (ev.filter(~F.col("event_name").isin(*DEFAULT_SPEC.inactive_events))
            .groupBy("event_date").agg(F.approx_count_distinct("user_id", rsd).alias("active_users"))
            .orderBy("event_date"))
