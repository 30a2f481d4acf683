"""Keyed upserts: keep, per key, the row with the latest ordering value.

The merge is an aggregate, ``max_by`` per key over the old table and the
incoming batch, so replaying a batch changes nothing and a key repeated in
a large share of rows is combined on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_latest(table: DataFrame | None, batch: DataFrame, key: str, order: str) -> DataFrame:
    """The table after merging ``batch`` on ``key``: the row with the greatest ``order`` wins.

    Rows with a NULL key are not merged. On equal ``order`` the merge keeps
    one of the tied rows; ties between the table and a replayed copy of the
    same row leave the table unchanged.
    """
    cols = [c for c in batch.columns if c != key]
    incoming = batch.filter(F.col(key).isNotNull()).select(key, *cols)
    both = incoming if table is None else table.select(key, *cols).unionByName(incoming)
    packed = F.struct(*cols)
    return (both.groupBy(key).agg(F.max_by(packed, F.col(order)).alias("_row"))
            .select(key, *[F.col("_row")[c].alias(c) for c in cols]))
