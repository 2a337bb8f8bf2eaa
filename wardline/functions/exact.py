"""Exact rounding of means and ratios into fixed-point decimals.

Report figures are rounded half away from zero from the exact value. A mean
of cents or a percentage of counts is a ratio of two integers, so it is
rounded with integer arithmetic on ``decimal(38,0)`` instead of floating
point, which would misplace values that sit exactly on a half.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIG = "decimal(38,0)"


def _int(c: Column) -> Column:
    return c.cast(_BIG)


def rounded_ratio(numerator: Column, denominator: Column, scale: int, precision: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` places.

    Both inputs are integer-valued; the result is ``decimal(precision, scale)``
    and null when the denominator is 0 or either input is null.
    """
    num = _int(numerator) * F.lit(10**scale).cast(_BIG)
    den = _int(denominator)
    sign = F.when((num < 0) != (den < 0), F.lit(-1)).otherwise(F.lit(1)).cast(_BIG)
    a, b = F.abs(num), F.abs(den)
    top, bottom = a * 2 + b, F.when(b != 0, b * 2)
    # Floor division kept exact: subtract the remainder, then divide evenly.
    q = ((top - F.pmod(top, bottom)) / bottom).cast(_BIG)
    q = F.when(den != 0, q * sign)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale else F.lit(1).cast(_BIG)
    return (q * unit).cast(f"decimal({precision},{scale})")


def cents(amount: Column) -> Column:
    """Integer cents of an amount already held to two decimals (a ``decimal(p,2)``)."""
    return (amount * 100).cast("decimal(38,0)")


def percent(part: Column, whole: Column, scale: int = 1, precision: int = 5) -> Column:
    """``100 * part / whole`` of two counts, rounded half away from zero."""
    return rounded_ratio(_int(part) * 100, whole, scale, precision)


def round_half_even(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals, ties to even on the scaled binary value."""
    f = float(10**places)
    return F.rint(x * f) / f + F.lit(0.0)
