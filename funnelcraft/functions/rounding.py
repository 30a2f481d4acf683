"""Rounding rules used by the metric tables and the report figures.

Metric tables round ratios of counts exactly, halves away from zero, the way
a SQL ``numeric`` does. The arithmetic is done on integers held as
decimal(38,0), so the result stays exact however large the counts grow: a
plain decimal division first rounds to six places and could then round a
second time.

Report figures round a binary double to one place as a correctly rounded
decimal of that double (half to even on exact ties), which is what
``format_number`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_INT = DecimalType(38, 0)


def _int(c: Column) -> Column:
    return c.cast(_INT)


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor of ``a / b`` for non-negative integral decimals, ``b > 0``.

    ``a - pmod(a, b)`` is a multiple of ``b``, so the division has no
    fractional part to round.
    """
    return _int((a - F.pmod(a, b)) / b)


def exact_ratio(num: Column, den: Column, places: int = 4, scale: int = 1,
                precision: int = 10) -> Column:
    """``scale * num / den`` rounded exactly to ``places``, halves away from zero.

    NULL when ``den`` is 0 or NULL; ``num`` may be negative, ``den`` must not.
    """
    out_type = DecimalType(precision, places)
    n = _int(num)
    d = _int(den)
    two_d = _int(d * F.lit(2))
    a = _int(F.abs(n) * F.lit(2 * scale * 10**places) + d)
    q = _floor_div(a, two_d)
    signed = F.when(n < 0, -q).otherwise(q)
    value = (signed / F.lit(10**places).cast(_INT)).cast(out_type)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast(out_type)).otherwise(value)


def exact_rate(num: Column, den: Column) -> Column:
    """A fraction of two counts at 4 places, as decimal(10,4)."""
    return exact_ratio(num, den, places=4)


def exact_gap_pp(a_num: Column, a_den: Column, b_num: Column, b_den: Column,
                 places: int = 1) -> Column:
    """``(a_num/a_den - b_num/b_den) * 100`` rounded exactly, halves away from zero.

    Works on the unrounded ratios: the difference is one fraction
    ``(a_num*b_den - b_num*a_den) / (a_den*b_den)``.
    """
    num = _int(_int(a_num) * _int(b_den) - _int(b_num) * _int(a_den))
    den = _int(_int(a_den) * _int(b_den))
    return exact_ratio(num, den, places=places, scale=100, precision=6)


def round_decimal_half_up(c: Column, places: int, precision: int) -> Column:
    """Round an exact decimal, halves away from zero (Spark's ``round``)."""
    return F.round(c, places).cast(DecimalType(precision, places))


def report_round(x: Column, places: int = 1) -> Column:
    """Round a double to ``places`` as the correctly rounded decimal of it.

    Exact ties go to the even digit. Adding 0.0 turns a negative zero into 0.0.
    """
    text = F.regexp_replace(F.format_number(x.cast("double"), places), ",", "")
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(text.cast("double") + F.lit(0.0))


def report_percent(rate: Column) -> Column:
    """A 4-place rate as a percentage at one place: the double times 100, rounded."""
    return report_round(rate.cast("double") * F.lit(100.0), 1)


def fraction_sort_key(num: Column, den: Column) -> Column:
    """A key that orders ``num / den`` exactly for counts up to 10**18.

    It holds the first 19 decimal places and then the next 19. Two different fractions of
    such counts differ by at least 10**-36, so their keys differ and keep their order.
    """
    d, shift = _int(den), F.lit(str(10**19)).cast(_INT)
    first = _int(_int(num) * shift)
    rest = _int(F.pmod(first, d) * shift)
    return F.when(d > 0, F.struct(_floor_div(first, d).alias("places"), _floor_div(rest, d).alias("more_places")))
