"""Date helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    """First day of the month of a date, as a date."""
    return F.trunc(d, "month")


def month_label(d: Column) -> Column:
    """'Mon YYYY' with an English three-letter month, e.g. 'Sep 2025'."""
    return F.date_format(d, "MMM yyyy")


def day_offset(event_date: Column, signup_date: Column) -> Column:
    """Whole calendar days from signup to an event; negative before signup."""
    return F.datediff(event_date, signup_date)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from one zone-less timestamp to another, whatever the session's time zone.

    A day always has 24 hours here; going through zoned timestamps would add or lose one
    where clocks change.
    """
    apart = end - start
    part = lambda unit: F.extract(F.lit(unit), apart)
    minutes = (part("DAY").cast("long") * 24 + part("HOUR")) * 60 + part("MINUTE")
    return minutes * 60_000_000 + (part("SECOND") * 1_000_000).cast("long")


def timestamp_literal(df: DataFrame, column: str, day: dt.date) -> Column:
    """Midnight of ``day`` as a literal of the same timestamp type as ``df[column]``.

    Comparing the raw timestamp column with such a literal keeps the
    predicate pushable to the Parquet scan.
    """
    return F.lit(day.isoformat() + " 00:00:00").cast(df.schema[column].dataType)


def date_between(df: DataFrame, column: str, start: dt.date, end: dt.date) -> Column:
    """Timestamp column's date lies in ``[start, end]``, NULL excluded.

    Written as a half-open timestamp range so Parquet row groups can be skipped.
    """
    lo = timestamp_literal(df, column, start)
    hi = timestamp_literal(df, column, end + dt.timedelta(days=1))
    return (F.col(column) >= lo) & (F.col(column) < hi)
