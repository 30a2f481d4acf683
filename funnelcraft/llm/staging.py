"""Cut lineage with written tables, and identify rows of a table that has no unique key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcraft.sources.tables import new_work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to the shared folder and read it back.

    Later jobs start from the files, so an executor lost afterwards costs no
    recomputation, and values such as generated ids stay as they were written.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def drawn(rows: DataFrame, by: str, most: int, among: int | None = None) -> DataFrame:
    """Rows whose hash of ``by`` lies under a limit that lets about ``most`` pass; all if there are no more.

    What passes doesn't depend on the number of tasks, and no task passes on more than its
    share, so the result may be collected if ``most`` rows may. ``among`` is the number of
    values of ``by``, if it is known or differs from the number of rows.
    """
    share = most / max(rows.count() if among is None else among, 1)
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(F.lit(most), by), F.lit(1 << 32)) < int(share * (1 << 32)))


def row_key(id_column: str, text_column: str) -> Column:
    """A hash of a row's id and text; never null. Rows equal in both are copies and share it."""
    return F.xxhash64(F.col(id_column), F.col(text_column))
