"""CSV and JSON readers and writers, validated loads and atomic table refreshes.

Tables that belong together are written to one fresh version folder and published
by creating one empty marker file, so a reader sees either the previous complete
version or the new one, never a mixture, and a refresh stopped part-way leaves
the previous version in place.
"""

from __future__ import annotations

import os
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_USER_COLUMNS = ("user_id", "signup_date", "country", "plan", "device", "company_size",
                    "acquisition_channel")
RAW_EVENT_COLUMNS = ("event_id", "user_id", "event_timestamp", "event_name")

#: Spark trims text when it writes CSV unless told not to; stored values must stay as they are.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

#: What the CSV reader takes an empty field without quotes for. No text consists of this
#: noncharacter, so NULL and empty text stay apart.
UNQUOTED_EMPTY = "\uffff"


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV read by position into ``schema``; any unparsable row fails the read.

    Spark checks a field only when it is read, so callers that must reject bad files
    should write the whole result somewhere before they use it. Empty fields are NULL,
    quoted empty fields are empty text.
    """
    return (spark.read.option("header", True).option("mode", "FAILFAST").option("nullValue", UNQUOTED_EMPTY)
            .option("multiLine", True).option("escape", '"')
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("dateFormat", "yyyy-MM-dd")
            .schema(schema).csv(path))


def write_raw_csv(df: DataFrame, dest: str, columns, timestamp_columns=()) -> None:
    """Write ``df`` as a folder of headed CSV parts in a fixed column order.

    Timestamps become ``yyyy-MM-dd HH:mm:ss`` text (fractions dropped) and
    dates ``yyyy-MM-dd``; NULL is an empty field and an empty string is
    written quoted, so the two stay apart. Values holding commas, quotes or
    line breaks are quoted.
    """
    out = df.select(*[F.substring(F.col(c).cast("string"), 1, 19).alias(c) if c in timestamp_columns
                      else F.col(c) for c in columns])
    (out.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd").options(**KEEP_SPACES)
     .option("escape", '"').option("quoteAll", False).csv(dest))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Written CSV parts read back as text records, one row per record."""
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)


def write_single_csv(df: DataFrame, dest: str) -> None:
    """Write a small, already ordered result as one headed CSV file.

    Only for aggregated results: one task writes it. Decimals keep their
    scale and NULL is an empty field.
    """
    (df.coalesce(1).write.mode("overwrite").option("header", True).option("escape", '"').options(**KEEP_SPACES)
     .option("dateFormat", "yyyy-MM-dd").csv(dest))


def read_metrics_csv(spark: SparkSession, path: str) -> DataFrame:
    """An exported metric CSV read back with per-column type inference.

    Empty fields are NULL; a missing path fails the read.
    """
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("escape", '"').option("multiLine", True).csv(path))


def write_json_keep_nulls(df: DataFrame, dest: str) -> None:
    """Write rows as JSON lines, keeping NULL fields instead of dropping them."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(dest)


# ---------------------------------------------------------------- versioned tables

_PUBLISHED = "_published"


class Table(NamedTuple):
    """Rows to store, the columns that name their folders, and their order within files."""

    name: str
    rows: DataFrame
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()


def hadoop_fs(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as its own type."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_state(spark: SparkSession, path: str) -> str:
    """Text that changes when a stored table is rewritten: its full path, size, number of files and time of change."""
    fs, p = hadoop_fs(spark, path)
    status, content = fs.getFileStatus(p), fs.getContentSummary(p)
    return f"{status.getPath()} {content.getLength()} {content.getFileCount()} {status.getModificationTime()}\n"


def _published(spark: SparkSession, root: str) -> list[str]:
    fs, p = hadoop_fs(spark, os.path.join(root, _PUBLISHED))
    return sorted(f.getPath().getName() for f in fs.listStatus(p)) if fs.exists(p) else []


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the version published last, or None before the first."""
    versions = _published(spark, root)
    return os.path.join(root, versions[-1]) if versions else None


def write_versioned(spark: SparkSession, root: str, *tables: Table) -> str:
    """Write ``tables`` to a new version folder under ``root``, then publish them all at once.

    Versions are numbered and published by an empty file of their name, which either exists
    or doesn't; nothing is replaced or removed. The rows of a partition folder are brought
    together before writing, and a large one is split, so the number of files follows the
    amount of data. Order within files lets readers skip row groups.
    """
    done = _published(spark, root)
    version = f"v{int(done[-1][1:13]) + 1 if done else 1:012d}-{uuid.uuid4().hex}"
    for table in tables:
        rows = table.rows
        if table.partition_by:
            rows = rows.hint("rebalance", *map(F.col, table.partition_by))
        if table.sort_by:
            rows = rows.sortWithinPartitions(*table.partition_by, *table.sort_by)
        rows.write.partitionBy(*table.partition_by).parquet(os.path.join(root, version, table.name))
    fs, marker = hadoop_fs(spark, os.path.join(root, _PUBLISHED, version))
    fs.create(marker, False).close()
    return os.path.join(root, version)


def read_versioned(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the version published last."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(os.path.join(path, name))
