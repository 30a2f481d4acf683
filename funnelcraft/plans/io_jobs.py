"""Jobs that load, refresh, export and merge tables."""

from __future__ import annotations

import hashlib
import logging
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelcraft.functions.joins import with_scalars
from funnelcraft.operators import document, metrics, quality, retention
from funnelcraft.operators.merge import upsert_latest
from funnelcraft.operators.model import FunnelModel
from funnelcraft.plans.inputs import events, users
from funnelcraft.sources import files
from funnelcraft.sources.tables import APP_EVENTS_SCHEMA, APP_USERS_SCHEMA, new_work_dir, shared_dir
from funnelcraft.sources.updates import UpdateLog
from funnelcraft.spec import DEFAULT_SPEC

LOAD_CHECKS = ("duplicate_user_id", "duplicate_event_id", "null_user_field", "null_event_field", "orphan_event",
               "invalid_plan", "invalid_device", "invalid_company_size", "invalid_channel", "invalid_event_name")


def _stable_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "funnelcraft", job, key)


def _store_tables(spark: SparkSession, u: DataFrame, e: DataFrame, dest: str) -> DataFrame:
    """Replace both stored tables at once; returns their row counts, read back from the files.

    Events are laid out by event date, and by account, name and time within each date.
    """
    files.write_versioned(
        spark, dest, files.Table("app_users", u, sort_by=("user_id",)),
        files.Table("app_events", e.withColumn("event_date", F.to_date("event_timestamp")),
                    partition_by=("event_date",), sort_by=("user_id", "event_name", "event_timestamp")))
    counts = [files.read_versioned(spark, dest, t).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(t).alias("table_name"), "rows") for t in ("app_users", "app_events")]
    return counts[0].unionByName(counts[1])


def load_checks(u: DataFrame, e: DataFrame) -> DataFrame:
    """The load constraints as (check_name, problems), in one aggregate per table."""
    spec = DEFAULT_SPEC
    bad = {col: F.col(col).isNotNull() & ~F.col(col).isin(*allowed) for col, allowed in spec.domains}
    us = u.agg((F.count(F.lit(1)) - F.count_distinct("user_id")).alias("duplicate_user_id"),
               F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in quality.USER_REQUIRED]))
               .alias("null_user_field"),
               F.count_if(bad["plan"]).alias("invalid_plan"), F.count_if(bad["device"]).alias("invalid_device"),
               F.count_if(bad["company_size"]).alias("invalid_company_size"),
               F.count_if(bad["acquisition_channel"]).alias("invalid_channel"))
    bad_name = F.col("event_name").isNotNull() & ~F.col("event_name").isin(*spec.event_names)
    es = e.agg((F.count(F.lit(1)) - F.count_distinct("event_id")).alias("duplicate_event_id"),
               F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in quality.EVENT_REQUIRED]))
               .alias("null_event_field"),
               F.count_if(bad_name).alias("invalid_event_name"))
    orphans = quality.orphan_events(u, e).select(F.col("problems").alias("orphan_event"))
    row = with_scalars(us, es, orphans)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("bigint").alias("problems"))
        for name in LOAD_CHECKS])))


def load_validated_tables(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Load accounts and events with their declared schemas and write them only if every constraint holds.

    Returns one row per constraint with its problem count and ``loaded``.
    When clean, both tables are replaced atomically and their row counts are logged.
    """
    dest = dest or _stable_dir(spark, "validated", data_dir)
    u = spark.read.schema(APP_USERS_SCHEMA).parquet(os.path.join(data_dir, "app_users.parquet"))
    e = spark.read.schema(APP_EVENTS_SCHEMA).parquet(os.path.join(data_dir, "app_events.parquet"))
    checks = load_checks(u, e).collect()
    clean = all(r.problems == 0 for r in checks)
    if clean:
        for table in _store_tables(spark, u, e, dest).collect():
            logging.getLogger(__name__).info("%s: %d rows written", table.table_name, table.rows)
    rows = [(r.check_name, int(r.problems), clean) for r in checks]
    return spark.createDataFrame(rows, "check_name string, problems bigint, loaded boolean")


def rebuild_tables(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Replace the stored accounts and events with the raw files, unchanged and complete.

    Both go to one new version folder and are published together. Rows with NULL
    keys are kept. Returns the written row counts, read back from the published tables.
    """
    dest = dest or _stable_dir(spark, "tables", data_dir)
    return _store_tables(spark, users(spark, data_dir), events(spark, data_dir), dest)


def write_raw_csv(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Export accounts and events as folders of headed CSV parts in fixed column order."""
    dest = dest or new_work_dir(spark, "raw_csv")
    targets = {
        "app_users": (users(spark, data_dir), files.RAW_USER_COLUMNS, ()),
        "app_events": (events(spark, data_dir), files.RAW_EVENT_COLUMNS, ("event_timestamp",)),
    }
    out = []
    for name, (df, cols, ts_cols) in targets.items():
        path = os.path.join(dest, name)
        files.write_raw_csv(df, path, cols, ts_cols)
        out.append(files.read_csv_records(spark, path).agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("table_name"), "rows"))
    return out[0].unionByName(out[1])


def load_raw_csv(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Export accounts and events as CSV, then load both files into typed tables; returns the loaded events.

    See :func:`load_csv_tables` for the load alone.
    """
    dest = dest or new_work_dir(spark, "raw_csv")
    write_raw_csv(spark, data_dir, dest)
    load_csv_tables(spark, os.path.join(dest, "app_users"), os.path.join(dest, "app_events"), os.path.join(dest, "loaded"))
    return files.read_versioned(spark, os.path.join(dest, "loaded"), "app_events")


def load_csv_tables(spark: SparkSession, users_csv: str, events_csv: str, dest: str) -> None:
    """Load accounts and events from headed CSV files and publish both tables under ``dest``.

    A field that doesn't fit its column, or a row with too few or too many, stops the load
    before anything is published. Row counts are logged.
    """
    typed = lambda schema, columns: T.StructType([schema[c] for c in columns])
    files.write_versioned(
        spark, dest,
        files.Table("app_users", files.load_csv(spark, users_csv, typed(APP_USERS_SCHEMA, files.RAW_USER_COLUMNS))),
        files.Table("app_events", files.load_csv(spark, events_csv, typed(APP_EVENTS_SCHEMA, files.RAW_EVENT_COLUMNS))))
    for name in ("app_users", "app_events"):
        logging.getLogger(__name__).info("%s: %d rows loaded", name, files.read_versioned(spark, dest, name).count())


def _stored_user_funnel(spark: SparkSession, data_dir: str, work: str) -> tuple[DataFrame, FunnelModel]:
    """The per-user table and its model, both over stored tables: raw events are read once."""
    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(work, name)
        rows.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    raw = users(spark, data_dir), events(spark, data_dir)
    mod = FunnelModel(*raw, daily=stored(FunnelModel(*raw).daily, "daily_activity"))
    return stored(mod.user_funnel, "user_funnel"), mod


METRIC_TABLES = ("kpi_summary", "funnel", "cohort_retention", "segment_activation", "segment_conversion",
                 "feature_adoption", "monthly_trends", "top_segments")


def metric_tables(uf: DataFrame, mod: FunnelModel) -> dict[str, DataFrame]:
    """The eight dashboard tables over one per-user table."""
    return {
        "kpi_summary": metrics.kpi_summary(uf),
        "funnel": metrics.funnel(uf),
        "cohort_retention": retention.cohort_retention(mod),
        "segment_activation": metrics.segment_activation(uf),
        "segment_conversion": metrics.segment_conversion(uf),
        "feature_adoption": metrics.feature_adoption(uf),
        "monthly_trends": metrics.monthly_trends(uf),
        "top_segments": metrics.top_segments(uf),
    }


def export_metric_tables(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Write the eight metric tables as single, ordered, headed CSV files.

    The per-user table is computed once and stored; all eight read it. The
    first failing table stops the export. Returns each table's row count,
    read back from its file.
    """
    dest = dest or new_work_dir(spark, "metric_export")
    uf, mod = _stored_user_funnel(spark, data_dir, dest)
    rows = []
    for position, (name, df) in enumerate(metric_tables(uf, mod).items(), start=1):
        path = os.path.join(dest, f"{position:02d}_{name}")
        files.write_single_csv(df, path)
        rows.append(files.read_csv_records(spark, path).agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit(position).alias("position"), F.lit(name).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, rows).orderBy("position")


def read_metrics_csv(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Export the metric tables, then read the monthly trends back with type inference."""
    dest = dest or new_work_dir(spark, "metric_export")
    export_metric_tables(spark, data_dir, dest).collect()
    return files.read_metrics_csv(spark, os.path.join(dest, "07_monthly_trends"))


def metrics_document(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """The nested metrics document: dataset facts, units, definitions, tables and comparisons.

    The per-user table is stored first, so all sections read it instead of raw events. The
    document is saved as JSON with NULL fields kept; the saved text is returned.
    """
    dest = dest or new_work_dir(spark, "metrics_json")
    uf, mod = _stored_user_funnel(spark, data_dir, new_work_dir(spark, "metrics_json_input"))
    t = metric_tables(uf, mod)
    doc = document.metrics_document(uf, t["kpi_summary"], t["funnel"], t["monthly_trends"],
                                    t["cohort_retention"], t["segment_activation"], t["segment_conversion"],
                                    t["feature_adoption"], t["top_segments"], mod.data_end)
    files.write_json_keep_nulls(doc.select(F.col("doc.*")).coalesce(1), dest)
    return spark.read.text(dest).select(F.col("value").alias("doc_json"))


def write_metrics_json(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Save the metrics document as JSON; returns the saved text as ``json``."""
    return metrics_document(spark, data_dir, dest).withColumnRenamed("doc_json", "json")


def _upsert_by_day(spark: SparkSession, rows: DataFrame, key: str, order: str, dest: str, batch_days: int) -> DataFrame:
    """Apply ``rows`` in batches of days of ``order``, keeping the latest row per ``key``; returns the table.

    A batch writes its own latest rows only, under its number, so a replay changes nothing.
    """
    dated = rows.withColumn("_day", F.to_date(order))
    days = sorted(r._day for r in dated.select("_day").distinct().collect() if r._day is not None)
    log = UpdateLog(spark, dest, rows.schema, lambda updates: upsert_latest(None, updates, key, order))
    for number, i in enumerate(range(0, len(days), batch_days)):
        batch = dated.filter(F.col("_day").between(days[i], days[min(i + batch_days, len(days)) - 1])).drop("_day")
        log.write(upsert_latest(None, batch, key, order), number)
    return log.current().select(*rows.columns)


def incremental_event_merge(spark: SparkSession, data_dir: str, dest: str | None = None,
                            batch_days: int = 31) -> DataFrame:
    """Upsert event batches, grouped by receipt date and applied in date order, keyed by event_id.

    The copy with the latest ``received_at`` wins. Receipt days are grouped ``batch_days``
    at a time; the keep-latest rule gives the same table for any grouping.
    """
    return _upsert_by_day(spark, events(spark, data_dir).select(*APP_EVENTS_SCHEMA.names), "event_id", "received_at",
                          dest or new_work_dir(spark, "event_merge"), batch_days)


def latest_user_rows(spark: SparkSession, data_dir: str, dest: str | None = None,
                     batch_days: int = 31) -> DataFrame:
    """Upsert account exports, applied in export order, keeping each account's latest row."""
    return _upsert_by_day(spark, users(spark, data_dir).select(*APP_USERS_SCHEMA.names), "user_id", "exported_at",
                          dest or new_work_dir(spark, "account_merge"), batch_days)
