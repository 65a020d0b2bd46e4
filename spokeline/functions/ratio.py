"""Exact rounding of ratios and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * n / d rounded half-up to 2 places from the exact fraction; NULL when d is 0.

    floor((20000 n + d) / 2d) hundredths, computed with exact integer arithmetic on
    decimals (x - pmod(x, y) is a multiple of y), so the rounding holds for any count.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    x = n * F.lit(20000) + d
    y = d * F.lit(2)
    hundredths = ((x - F.pmod(x, y)) / y).cast("decimal(38,0)")
    return F.when(d > 0, hundredths.cast("double") / F.lit(100.0))


def money(col: Column) -> Column:
    """A double amount as an exact decimal, for sums and means without float drift.

    An amount of 10^20 or more is no amount of money and counts as missing, so that one such
    value neither fails a report nor drowns its sum.
    """
    return F.when(F.abs(col) < 1e20, col).cast("decimal(38,6)")


def round2(col: Column) -> Column:
    """Round half-up to 2 places and return a double."""
    return F.round(col, 2).cast("double")
