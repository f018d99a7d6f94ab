"""Aggregates that round exactly once and return null instead of failing on degenerate groups."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_float(value: Column | str) -> Column:
    """Convert a measure to a double, accurate to within one or two ULPs.

    The JVM converts high-precision decimals via strings, which would dominate scan time. Splitting
    the value at 11 decimal places leaves both parts short enough to avoid that slow path.
    """
    value = F.col(value) if isinstance(value, str) else value
    rounded = F.round(value, 11)
    return rounded.cast("double") + (value - rounded).cast("double")


def mean(value: Column | str) -> Column:
    """Return the unrounded mean of decimals as a double, independent of row order."""
    return F.avg(value).cast("double")


def ratio(total: Column, count: Column) -> Column:
    """Return decimal ``total`` divided by ``count`` as a double, or null if ``count`` is 0."""
    return F.try_divide(total, count).cast("double")


def rounded_ratio(total: Column, count: Column, scale: int = 2) -> Column:
    """Return ``total / count`` rounded half away from zero, or null if ``count`` is 0.

    Integer division in half-units avoids the double rounding of decimal division and ``round``.
    """
    half_unit = F.lit(Decimal(5).scaleb(-scale - 1))
    half_unit_count = F.call_function(
        "div", F.abs(total), F.when(count > 0, count) * half_unit
    )
    unit_count = F.shiftright(half_unit_count + 1, 1)
    return unit_count * F.when(total < 0, -1).otherwise(1) / 10**scale


def rounded_mean(value: Column | str, scale: int = 2) -> Column:
    """Return the exact mean of the non-null decimals, rounded once, half away from zero."""
    return rounded_ratio(F.sum(value), F.count(value), scale)


def is_non_constant(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values.

    Variance is unreliable for this because merging partial aggregates introduces rounding error.
    """
    return F.min(value) < F.max(value)
