"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the
    frame is returned unmarked and Spark plans an ordinary shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_scalars(df: DataFrame, *one_row: DataFrame) -> DataFrame:
    """Attach the columns of one-row frames (global aggregates) to every row of ``df``.

    Each frame becomes one scalar subquery returning a struct, so no join is
    planned and Spark fails the query if a frame ever yields more than one
    row. An empty frame gives NULL columns.
    """
    for i, one in enumerate(one_row):
        tmp = f"_scalar_{i}"
        names = one.columns
        value = one.select(F.struct(*names).alias(tmp)).scalar()
        df = df.withColumn(tmp, value).select(
            *[c for c in df.columns if c != tmp], *[F.col(f"{tmp}.{n}").alias(n) for n in names])
    return df


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows of equal ``keys`` brought together in as many partitions as the session shuffles to.

    Adaptive execution merges partitions by their compressed bytes. Rows of a few numbers
    compress so well that many millions would meet in one task's memory; a given number of
    partitions is left as it is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
