"""Structured Streaming jobs over the event feed.

Every job keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off. ``foreachBatch`` writes each micro-batch's output under its
own ``batch_id`` partition with dynamic partition overwrite: when a batch is replayed
after a failure it rewrites the same partition instead of adding a second copy.

What a job knows of accounts (first milestones, daily activity, active days) lies in
files, one set per micro-batch, and is merged when it is read. No state has to fit into
executor memory, however many accounts there are. Each batch is reduced on the map side
first, so an account with very many events costs one row per task. Nothing here
drops late rows: there is no watermark, because the definitions count every
event whatever its delay.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelcraft.operators.model import (account_days, accounts, daily_activity, milestone_flags,
                                         milestone_times, usable_events)
from funnelcraft.sources.files import hadoop_fs
from funnelcraft.sources.tables import APP_EVENTS_SCHEMA
from funnelcraft.sources.updates import UpdateLog, stored_rows, write_batch
from funnelcraft.spec import DEFAULT_SPEC, FunnelSpec

EVENT_COLUMNS = ("event_id", "user_id", "event_timestamp", "event_name", "received_at")
STORED_EVENTS = T.StructType(APP_EVENTS_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
STORED_COUNTS = T.StructType([T.StructField("event_name", T.StringType()), T.StructField("events", T.LongType())])


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as a one-file glob."""
    fs, p = hadoop_fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return path[:-1] + "[" + path[-1] + "]"


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event feed as a stream: Parquet files arriving under ``source`` in receipt order."""
    reader = spark.readStream.schema(APP_EVENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, source))


def run_to_end(query) -> None:
    """Wait for a stream to end; raise what stopped it, if anything did."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def first_copies(events: DataFrame) -> DataFrame:
    """Of the copies of each event id the one received first.

    Copies received at the same instant are told apart by name, account and
    time, so every run keeps the same copy.
    """
    copy = F.struct("received_at", "event_name", "user_id", "event_timestamp")
    return (events.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(F.min(copy).alias("_r"))
            .select("event_id", *[F.col("_r")[c].alias(c) for c in EVENT_COLUMNS if c != "event_id"]))


# --------------------------------------------------------------------------- ingest

def ingest_events(spark: SparkSession, source: str, work: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the deduplicating ingest to the end of the available input; return the events table.

    Each micro-batch keeps, per event id, its earliest-received copy, drops
    ids already stored by earlier batches, and appends the rest under its
    batch id, laid out by event date. Per-batch event-name counts are
    written beside it for the running event mix.

    Stored ids are only looked up between the batch's lowest and highest id. Where
    ids are given out in order, file statistics then skip all but recent batches.
    """
    table = os.path.join(work, "events")
    mix = os.path.join(work, "event_mix_deltas")

    def process(batch: DataFrame, batch_id: int) -> None:
        earliest = first_copies(batch)
        if batch_id > 0:
            low, high = batch.agg(F.min("event_id"), F.max("event_id")).first()
            seen = (stored_rows(spark, table, STORED_EVENTS)
                    .filter((F.col("batch_id") < batch_id) & F.col("event_id").between(low, high)).select("event_id"))
            earliest = earliest.join(seen, "event_id", "left_anti")
        fresh = earliest.withColumn("event_date", F.to_date("event_timestamp"))
        write_batch(fresh, table, batch_id, ("event_date",))
        stored = stored_rows(spark, table, STORED_EVENTS).filter(F.col("batch_id") == batch_id)
        write_batch(stored.groupBy("event_name").agg(F.count(F.lit(1)).alias("events")), mix, batch_id)

    run_to_end(event_stream(spark, source, max_files_per_trigger).writeStream
         .foreachBatch(process).option("checkpointLocation", os.path.join(work, "ingest_checkpoint"))
         .trigger(availableNow=True).start())
    return stored_rows(spark, table, STORED_EVENTS)


def ingested_events(spark: SparkSession, work: str) -> DataFrame:
    """The deduplicated events table, one row per event id."""
    return stored_rows(spark, os.path.join(work, "events"), STORED_EVENTS).select(*EVENT_COLUMNS, "event_date")


def running_event_mix(spark: SparkSession, work: str) -> DataFrame:
    """Events per stored name over everything ingested so far."""
    return (stored_rows(spark, os.path.join(work, "event_mix_deltas"), STORED_COUNTS)
            .groupBy("event_name").agg(F.sum("events").cast("bigint").alias("events"))
            .orderBy(F.col("events").desc(), F.col("event_name").asc_nulls_first()))


# --------------------------------------------------------------- tables kept by account

def keep_reduced(spark: SparkSession, source: str, work: str, name: str, reduce: Callable[[DataFrame], DataFrame],
                 merge: Callable[[DataFrame], DataFrame], max_files_per_trigger: int | None = None,
                 on_change: Callable[[UpdateLog], object] = lambda log: None) -> UpdateLog:
    """Run to the end of the available input, adding what ``reduce`` makes of each micro-batch's events to a log.

    ``merge`` puts rows of several batches together. ``on_change`` is called at the start and after each batch.
    """
    log = UpdateLog(spark, os.path.join(work, name), reduce(spark.createDataFrame([], APP_EVENTS_SCHEMA)).schema, merge)

    def process(batch: DataFrame, batch_id: int) -> None:
        log.write(reduce(batch), batch_id)
        on_change(log)

    on_change(log)
    run_to_end(event_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(process)
               .option("checkpointLocation", os.path.join(work, f"{name}_checkpoint")).trigger(availableNow=True).start())
    return log


def stream_active_pairs(spark: SparkSession, source: str, work: str, spec: FunnelSpec = DEFAULT_SPEC,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the distinct (event day, account) pairs of active usable events.

    Late rows are new pairs or already counted ones, never lost.
    """
    def pairs(events: DataFrame) -> DataFrame:
        return usable_events(events, spec).where(~F.col("event_name").isin(*spec.inactive_events)).select("event_date", "user_id").distinct()

    return keep_reduced(spark, source, work, "active_pairs", pairs, DataFrame.distinct, max_files_per_trigger).current()


def daily_active_users(pairs: DataFrame) -> DataFrame:
    """Distinct active accounts per event day from the maintained pairs."""
    return (pairs.groupBy("event_date").agg(F.count(F.lit(1)).alias("active_users"))
            .orderBy("event_date"))


def stream_first_milestones(spark: SparkSession, source: str, work: str, spec: FunnelSpec = DEFAULT_SPEC,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain each account's first milestone times from the stream; return them, one row per account with events."""
    def first(events: DataFrame) -> DataFrame:
        return usable_events(events, spec).groupBy("user_id").agg(
            *[F.min(F.when(F.col("event_name") == event, F.col("event_timestamp"))).alias(f"first_{name}") for name, event in spec.milestones])

    def earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id").agg(*[F.min(f"first_{name}").alias(f"first_{name}") for name, _ in spec.milestones])

    return keep_reduced(spark, source, work, "milestones", first, earliest, max_files_per_trigger).current()


def milestones_for_accounts(users: DataFrame, state: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """First milestones of every account; accounts without events have NULLs, unknown users are dropped."""
    return (accounts(users).select("user_id").join(state, "user_id", "left")
            .select("user_id", *[f"first_{name}" for name, _ in spec.milestones]))


def stream_user_funnel(spark: SparkSession, source: str, users: DataFrame, work: str,
                       spec: FunnelSpec = DEFAULT_SPEC, max_files_per_trigger: int | None = None,
                       view: str = "user_funnel") -> DataFrame:
    """Keep the per-user funnel table current from the stream.

    The log holds activity per account and event day, and a batch writes only the days it
    touched. ``view`` is computed from it, far smaller than the events, when it is read; it is
    published at the start and again after each batch. The horizon and
    eligibility move with it.
    """
    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id", "event_date").agg(
            *[F.min(f"first_{name}").alias(f"first_{name}") for name, _ in spec.milestones],
            F.max("last_core_feature_used").alias("last_core_feature_used"), F.max("active").alias("active"))

    def funnel(log: UpdateLog) -> DataFrame:
        days = log.current()
        end = days.agg(F.max("event_date").alias("data_end"))
        return milestone_flags(milestone_times(account_days(accounts(users), days), spec), end, spec)

    return funnel(keep_reduced(spark, source, work, "daily_activity", lambda events: daily_activity(usable_events(events, spec), spec), merged,
                               max_files_per_trigger, lambda log: funnel(log).createOrReplaceTempView(view)))
