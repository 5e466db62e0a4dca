"""Numeric expressions and aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-9


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities. Spark sorts NaN above infinity, so two bounds suffice."""
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), value)


def snap_to_zero(value: Column) -> Column:
    """Round values within ``ZERO_TOLERANCE`` of zero to zero, removing floating-point error."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def exact_mean(value: Column | str) -> Column:
    """Return the mean of decimals as a double. ``avg`` would round to the input scale plus four."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))
