"""Numeric expressions with the null rules of the marts.

Spark's ``round`` rounds the decimal form of a double half away from zero,
which is the rounding the marts and serving queries specify. Division goes
through ``try_divide`` so that a zero divisor gives null instead of an error
under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, places: int) -> Column:
    """Round to ``places`` decimals, half away from zero."""
    return F.round(col, places)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the denominator is 0 or null."""
    return F.try_divide(numerator, denominator)


def is_positive(col: Column) -> Column:
    """True for a number above zero, false for NaN, zero or less, null for null.

    Spark orders NaN above every number, so ``NaN > 0`` alone would be true.
    As a filter, null fails too; the comparison is left bare so that Spark
    pushes it into the scan.
    """
    return (col > 0) & ~F.isnan(col)


def round_computed(col: Column, places: int) -> Column:
    """Round a value computed from sums to ``places`` decimals, half away from zero.

    The last bits of a sum of doubles depend on the order of its terms. The
    value is taken at 15 significant digits first, which a double holds exactly,
    so a result that is a rounding tie rounds the same way on any partitioning.
    """
    digits = F.when(col.isNotNull(), F.format_string("%.14e", col)).cast("double")
    return F.round(digits, places)
