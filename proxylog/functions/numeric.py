"""Exact decimal arithmetic for ratios, percentages and unit conversions.

Reports divide as a SQL database does with decimals: four places, rounded half
up (away from zero), NULL for a zero or missing divisor.  Spark's decimal
division rounds its quotient once to a fixed scale and then ``round`` rounds
again, which can be off by one in the last place for large byte totals.  These
helpers divide exactly with integer remainders instead, so the result is right
for any 38-digit operands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATIO_TYPE = "decimal(38,4)"
_WHOLE = "decimal(38,0)"


def rounded_quotient(numerator: Column, denominator: Column, multiplier: int = 1) -> Column:
    """``round(multiplier * numerator / denominator, 4)``, exact, as decimal(38,4).

    Rounds half away from zero.  NULL when either operand is NULL or the
    denominator is 0; never raises under ANSI mode.
    """
    num = numerator.cast(_WHOLE) * F.lit(multiplier * 10000).cast(_WHOLE)
    den = F.when(denominator != 0, denominator.cast(_WHOLE))
    a = F.abs(num)
    b = F.abs(den)
    remainder = a % b
    whole = ((a - remainder) / b).cast(_WHOLE)
    bumped = whole + F.when(remainder * 2 >= b, 1).otherwise(0)
    signed = F.when((num < 0) != (den < 0), -bumped).otherwise(bumped)
    return (signed / F.lit(10000)).cast(RATIO_TYPE)


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` to four places, NULL when undefined."""
    return rounded_quotient(part, whole, 100)


def percent_or_zero(part: Column, whole: Column) -> Column:
    """Like :func:`percent`, with 0 where the percentage is undefined."""
    return F.coalesce(percent(part, whole), F.lit(0).cast(RATIO_TYPE))


def kilobytes(n_bytes: Column) -> Column:
    """Bytes / 1024 to four places."""
    return rounded_quotient(n_bytes, F.lit(1024))


def megabytes(n_bytes: Column) -> Column:
    """Bytes / 1048576 to four places."""
    return rounded_quotient(n_bytes, F.lit(1048576))
