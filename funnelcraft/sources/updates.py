"""Tables that grow by batches, each written once however often it is replayed."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelcraft.sources.files import hadoop_fs


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by=()) -> None:
    """Write one batch's rows under ``batch_id``, replacing that batch's earlier attempt.

    Rows of a folder are brought together first, so the number of files follows the amount of
    data. Otherwise every task would write a file to every folder.
    """
    if partition_by:
        df = df.hint("rebalance", *map(F.col, partition_by))
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *partition_by).parquet(path))


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return fs.exists(p)


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written by :func:`write_batch`; none before the first batch."""
    schema = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


class UpdateLog:
    """Rows of a keyed table as each batch changed them, and the table they add up to.

    A batch writes only the rows that it changed. ``merge`` reduces all rows of a key to its
    current one. Every ``snapshot_every`` batches the merged table is written too, so a reader
    needs the last snapshot and the updates after it, however many batches there were.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame],
                 snapshot_every: int = 20):
        self.spark, self.schema, self.merge, self.snapshot_every = spark, schema, merge, snapshot_every
        self.updates, self.snapshots = os.path.join(path, "updates"), os.path.join(path, "snapshots")

    def _snapshot(self, batch_id: int) -> str:
        return os.path.join(self.snapshots, str(batch_id))

    def _complete(self, batch_id: int) -> bool:
        return _exists(self.spark, os.path.join(self._snapshot(batch_id), "_SUCCESS"))

    def next_batch(self) -> int:
        """The number after that of the last batch."""
        last = stored_rows(self.spark, self.updates, self.schema).agg(F.max("batch_id")).first()[0]
        return 0 if last is None else last + 1

    def current(self, before: int | None = None) -> DataFrame:
        """The table after all batches written so far, or after those ``before`` one of them."""
        updates = stored_rows(self.spark, self.updates, self.schema)
        if before is not None:
            updates = updates.filter(F.col("batch_id") < before)
        if _exists(self.spark, self.snapshots):
            fs, p = hadoop_fs(self.spark, self.snapshots)
            done = [n for n in (int(f.getPath().getName()) for f in fs.listStatus(p)) if self._complete(n) and (before is None or n < before)]
            if done:
                snapshot = self.spark.read.schema(self.schema).parquet(self._snapshot(max(done)))
                return self.merge(updates.filter(F.col("batch_id") > max(done)).drop("batch_id").unionByName(snapshot))
        return self.merge(updates.drop("batch_id"))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store one batch's changed rows; a replayed batch replaces its earlier attempt."""
        write_batch(batch, self.updates, batch_id)
        if (batch_id + 1) % self.snapshot_every == 0 and not self._complete(batch_id):
            self.current().write.mode("overwrite").parquet(self._snapshot(batch_id))
