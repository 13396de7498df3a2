"""Exact aggregate arithmetic.

Spark's ``avg`` over a narrow decimal keeps only a few extra digits, so a mean
such as 3.704995 is rounded to 3.705 internally and then to 3.71.  These
helpers widen the input first so that the mean is rounded exactly once, half
away from zero, as the reports require.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Input widths for exact means.  With scale 12 the average carries 16 decimal
# places, which separates any mean of up to 10**13 values from the nearest
# rounding half-point, so rounding the average is the same as rounding the
# exact fraction.
_NARROW_VALUES = "decimal(20,12)"  # ratings and 0/1 shares
_WIDE_VALUES = "decimal(24,12)"  # votes and costs (integers up to 2**31)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_avg(c: Column | str, wide: bool = False) -> Column:
    """High-precision decimal mean of the non-null values (null if none)."""
    return F.avg(_col(c).cast(_WIDE_VALUES if wide else _NARROW_VALUES))


def rounded_avg(c: Column | str, places: int, wide: bool = False) -> Column:
    """Exact mean rounded half away from zero to ``places``, as a double."""
    return F.round(exact_avg(c, wide), places).cast("double")


def share_true(c: Column | str) -> Column:
    """Fraction of rows whose flag is true; false and null count as 0."""
    return F.avg(F.when(_col(c), 1).otherwise(0).cast(_NARROW_VALUES))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round a decimal or double half away from zero, returned as a double."""
    return F.round(_col(c), places).cast("double")


def round_half_even(c: Column | str, places: int) -> Column:
    """Round half to even, returned as a double."""
    return F.bround(_col(c), places).cast("double")
