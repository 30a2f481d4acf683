"""Access to the stored tables and to the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared column types of the raw exports.
APP_USERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("plan", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("company_size", T.StringType()),
    T.StructField("acquisition_channel", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])

APP_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_timestamp", T.TimestampNTZType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored Parquet table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    Executors must all see it, so a machine-local folder is only used when
    the session runs in local mode and names none. ``setCheckpointDir`` adds a
    folder of a new name in each session; the one above it is used, so that
    later sessions find what earlier ones stored.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = spark.sparkContext.getCheckpointDir()
        path = os.path.dirname(jdir) if jdir else None
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="funnelcraft-")
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "funnelcraft", job, uuid.uuid4().hex)
