"""Numeric parsing, rates and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round the scaled double half to even, as NumPy's ``round`` does.

    ``rint(x * 10^d) / 10^d`` gives 0.125 -> 0.12, 1.015 -> 1.01 and 0.545 -> 0.55;
    neither ``round`` nor ``bround`` (which go through the decimal text) match all three.
    """
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def rate(num: Column, den: Column, per: float = 100.0, digits: int = 2) -> Column:
    """``num / den * per`` rounded half to even; null when either side is null or den is 0."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    return round_half_even(ratio * F.lit(float(per)), digits)


def parse_decimal(col: Column) -> Column:
    """Text read as a decimal number; anything else (``n.d.``, ``12,5``, ``1d``) is null."""
    return F.when(col.rlike(DECIMAL_PATTERN), F.trim(col).cast("double"))


def truncate_to_long(col: Column) -> Column:
    """Double truncated toward zero as bigint; NaN, infinities and nulls give null."""
    ok = col.isNotNull() & ~F.isnan(col) & (F.abs(col) < F.lit(9.2e18))
    return F.when(ok, col.cast("long"))
