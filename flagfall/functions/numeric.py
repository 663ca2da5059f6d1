"""Percentages and comparisons that behave the same with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, try_divide

# Relative tolerance for sums and means of the same values, which can vary with summation order.
SUMMATION_TOLERANCE = 1e-12


def as_column(column: Column | str) -> Column:
    """Coerce a column or column name to a Column."""
    return col(column) if isinstance(column, str) else column


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def rounded_percent(numerator: str, denominator: str) -> Column:
    """Return a percentage from two count columns, rounded half to even to two decimals: 1 of 800 gives 0.12.

    Scaling is applied before the division so that exact ties are preserved for rounding.
    """
    return expr(f"rint(try_divide(`{numerator}` * 10000D, `{denominator}`)) / 100")


def has_variation(min_value: Column, max_value: Column) -> Column:
    """Check whether the minimum and maximum differ by more than floating-point summation error."""
    return (
        max_value - min_value
        > greatest(F.abs(min_value), F.abs(max_value)) * SUMMATION_TOLERANCE
    )
