"""What lies before and after a row in the time order of its key.

One key may hold a large share of all rows, so no window here orders all rows of a key.
Rows are ordered within each day of a key; from every day one row per key goes on to a
second window, which connects the days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_day(rows: DataFrame, key: str, at: str) -> DataFrame:
    """Rows with their ``_day``. Both sides of the later join begin with this filter; without it
    Spark adds it to one of them only, and then computes again all that lies before.
    """
    return rows.withColumn("_day", F.to_date(at)).where(F.col(key).isNotNull() & F.col("_day").isNotNull())


def _joined_by_day(rows: DataFrame, days: DataFrame, key: str) -> DataFrame:
    return rows.join(days, [key, "_day"])


def with_neighbours(rows: DataFrame, key: str, at: str, ties: tuple[str, ...] = (), before: dict[str, Column] | None = None,
                    after: dict[str, Column] | None = None, number: str | None = None) -> DataFrame:
    """Add values of the row directly ``before`` or ``after`` each row, and its ``number`` from 1.

    ``before`` and ``after`` map new column names to expressions over the neighbour; they are
    NULL where there is none. Rows of a ``key`` follow each other by ``at``, then ``ties``,
    which must tell all of them apart. Rows need a key and a time.
    """
    before, after = before or {}, after or {}
    place = F.struct(at, *ties)
    held = {name: F.struct(value.alias("v")) for name, value in (before | after).items()}
    rows = _with_day(rows, key, at)
    in_day, by_day = Window.partitionBy(key, "_day").orderBy(at, *ties), Window.partitionBy(key).orderBy("_day")
    days = (rows.groupBy(key, "_day")
            .agg(F.count("*").alias("_rows"), *[F.max_by(held[n], place).alias(f"_{n}") for n in before], *[F.min_by(held[n], place).alias(f"_{n}") for n in after])
            .select(key, "_day", (F.sum("_rows").over(by_day) - F.col("_rows")).alias("_earlier"),
                    *[F.lag(f"_{n}").over(by_day).alias(f"_{n}") for n in before], *[F.lead(f"_{n}").over(by_day).alias(f"_{n}") for n in after]))
    found = {n: F.coalesce(F.lag(held[n]).over(in_day), F.col(f"_{n}"))["v"] for n in before}
    found |= {n: F.coalesce(F.lead(held[n]).over(in_day), F.col(f"_{n}"))["v"] for n in after}
    if number:
        found[number] = F.col("_earlier") + F.row_number().over(in_day)
    return _joined_by_day(rows, days, key).select(*[c for c in rows.columns if c != "_day"], *[value.alias(n) for n, value in found.items()])


def carried_forward(rows: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Fill ``value`` where it is NULL with the last one up to that time, of the same key.

    A row with a value also counts for rows at the same instant. NULL stays where no value
    comes first. A value that can be NULL itself should come in a struct.
    """
    rows = _with_day(rows, key, at)
    so_far = Window.partitionBy(key, "_day").orderBy(at)  # includes rows of the same instant
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy(key, "_day").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(at))).alias("_last"))
            .select(key, "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_carried")))
    filled = F.coalesce(value, F.last(value, ignorenulls=True).over(so_far), "_carried")
    return _joined_by_day(rows, days, key).withColumn(value, filled).drop("_day", "_carried")
