"""Helpers that stop Spark from re-evaluating an expensive expression at every reference."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct, transform


def pushdown_barrier(*aliased_cols: Column) -> Column:
    """Project aliased columns so that downstream filters reuse their values instead of recomputing them.

    Spark pushes a filter below a projection by inlining the projected expression at every reference.
    It doesn't do this for generator output, so the columns are wrapped in a single-row generator.
    Filters on all other columns are still pushed down.
    """
    return inline(array(struct(*aliased_cols)))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once. Intended for use inside array functions."""
    return transform(array(value), func)[0]
