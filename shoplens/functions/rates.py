"""Exact percentages.

A percentage ``part * 100 / whole`` is rounded half away from zero to one decimal with
integer arithmetic, so no double or six-digit decimal rounding step can move a value
across a rounding boundary:

    round(100 p / w, 1) = sign(p w) * floor((2000 |p| + |w|) / (2 |w|)) / 10

The result is a double, NULL when ``whole`` is 0 or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_WIDE = "decimal(24,0)"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def percent(part: Column | str, whole: Column | str, scale: int = 1) -> Column:
    """``part * 100 / whole`` rounded half away from zero to ``scale`` decimals, as double."""
    p = _col(part).cast(_WIDE)
    w = _col(whole).cast(_WIDE)
    numerator = (F.abs(p) * F.lit(2 * 100 * 10 ** scale) + F.abs(w)).cast(_WIDE)
    denominator = (F.abs(w) * F.lit(2)).cast(_WIDE)
    # floor(n / d) without a rounded decimal quotient: n - (n mod d) divides exactly by d.
    exact = (numerator - F.pmod(numerator, denominator)).cast(_WIDE)
    units = F.try_divide(exact, denominator).cast("long")
    signed = units * F.signum(p).cast("long") * F.signum(w).cast("long")
    return F.when(w != 0, signed.cast("double") / F.lit(float(10 ** scale)))
