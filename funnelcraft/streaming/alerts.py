"""Alerts on accounts that started onboarding but didn't finish in time, raised while events stream in."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelcraft.operators.merge import upsert_latest
from funnelcraft.operators.model import usable_events
from funnelcraft.sources.updates import UpdateLog, stored_rows, write_batch
from funnelcraft.spec import DEFAULT_SPEC, FunnelSpec
from funnelcraft.streaming.events import event_stream, run_to_end

_TIME = T.TimestampNTZType()
PROGRESS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("started_at", _TIME), T.StructField("completed_at", _TIME)])
CLOCK = T.StructType([T.StructField("latest", _TIME)])
CHANGES = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("started_at", _TIME), T.StructField("alert_at", _TIME),
                        T.StructField("completed_at", _TIME), T.StructField("stalled", T.BooleanType()), T.StructField("change", T.LongType())])


def stalled_onboarding(spark: SparkSession, source: str, work: str, wait: dt.timedelta = dt.timedelta(days=7),
                       spec: FunnelSpec = DEFAULT_SPEC, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run to the end of the available input; return one row per account whose alert stands.

    An alert is due ``wait`` after the first start, once the stream has events that late, if
    no completion came up to then. All that counts of an account are its first start and
    its first completion, whatever their order of arrival. They are kept in files, one set
    per micro-batch, so no state has to fit into executor memory, and late rows correct
    alerts however late they are.

    ``alerts/updates`` under ``work`` is the feed to act on: every batch adds the alerts that
    it raised, changed or withdrew (``stalled`` false). A batch that runs again after a
    failure is compared with the batches before it and writes the same rows again.
    """
    first = lambda name: F.min(F.when(F.col("event_name") == name, F.col("event_timestamp")))
    progress = UpdateLog(spark, os.path.join(work, "progress"), PROGRESS, lambda rows: rows.groupBy("user_id").agg(
        F.min("started_at").alias("started_at"), F.min("completed_at").alias("completed_at")))
    alerts = UpdateLog(spark, os.path.join(work, "alerts"), CHANGES, lambda rows: upsert_latest(None, rows, "user_id", "change"))
    clock = os.path.join(work, "clock")

    def process(batch: DataFrame, batch_id: int) -> None:
        usable = usable_events(batch, spec)
        steps = usable.where(F.col("event_name").isin("onboarding_started", "onboarding_completed"))
        progress.write(steps.groupBy("user_id").agg(first("onboarding_started").alias("started_at"), first("onboarding_completed").alias("completed_at")), batch_id)
        write_batch(usable.agg(F.max("event_timestamp").alias("latest")), clock, batch_id)
        times = stored_rows(spark, clock, CLOCK)
        now, earlier = (times.where(F.col("batch_id") < end).agg(F.max("latest")).first()[0] for end in (batch_id + 1, batch_id))
        if now is None:
            return
        at = F.col("started_at") + F.lit(wait)
        due = (at <= F.lit(now)) & (F.lit(True) if earlier is None else at > F.lit(earlier))
        touched = stored_rows(spark, progress.updates, PROGRESS).where(F.col("batch_id") == batch_id).select("user_id", F.lit(True).alias("touched"))
        late = F.col("completed_at") > at
        judged = (progress.current().join(touched, "user_id", "left").where("started_at is not null").where(F.coalesce("touched", due))
                  .select("user_id", "started_at", at.alias("alert_at"), F.when(late, F.col("completed_at")).alias("completed_at"),
                          ((F.col("completed_at").isNull() | late) & (at <= F.lit(now))).alias("stalled"), F.lit(batch_id).cast("long").alias("change")))
        told = alerts.current(before=batch_id)
        shown = lambda c: F.when(F.col(f"{c}.stalled"), F.struct(f"{c}.started_at", f"{c}.completed_at"))
        changed = judged.alias("new").join(told.alias("old"), "user_id", "left").where(~shown("new").eqNullSafe(shown("old")))
        alerts.write(changed.select("user_id", *[f"new.{c}" for c in CHANGES.names[1:]]), batch_id)

    run_to_end(event_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(process)
               .option("checkpointLocation", os.path.join(work, "alert_checkpoint")).trigger(availableNow=True).start())
    return alerts.current().where("stalled").select("user_id", "started_at", "alert_at", "completed_at").orderBy("user_id")
