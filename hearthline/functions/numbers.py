"""Validate, parse and format measures as numeric strings.

These expressions are applied to a dozen columns at a time, so they take column names and are
written in SQL, which needs only one JVM call per expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.schema import MEASURE_TYPE

# Nearly all measures are plain decimals with too few digits to overflow. The general pattern
# also allows surrounding spaces, a plus sign, a leading decimal point and an exponent.
_PLAIN_NUMBER_PATTERN = r"-?\d{1,11}+(?:\.\d*+)?"
_GENERAL_NUMBER_PATTERN = r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"

# Enough decimal places for the smallest double.
_POSITIONAL_FORMAT = "0.0" + "#" * 339


def _to_measure_sql(col_name: str) -> str:
    # A large negative exponent would make the decimal cast compute a huge power of ten. Keep this
    # expression short: twelve copies must fit within the JVM's method size limit for compilation.
    is_negligible = f"abs(try_cast({col_name} AS double)) < 1e-19"
    return f"try_cast(if({is_negligible}, '0', {col_name}) AS {MEASURE_TYPE})"


def _is_number_sql(col_name: str) -> str:
    return rf"""
        ({col_name} RLIKE r'^{_PLAIN_NUMBER_PATTERN}\z'
         OR {col_name} RLIKE r'^{_GENERAL_NUMBER_PATTERN}\z'
            AND abs(try_cast({col_name} AS double)) <= 1e12
            AND {_to_measure_sql(col_name)} IS NOT NULL)"""


def is_number(col_name: str) -> Column:
    """Check whether a string is a finite decimal below 1e12 in magnitude; null for null input."""
    return F.expr(_is_number_sql(col_name))


def is_number_per_column(col_names: Sequence[str]) -> Column:
    """Return an array with the :func:`is_number` result for each column.

    As a fast path, one regex match on the concatenated values handles rows of plain numbers.
    """
    column_list = ", ".join(col_names)
    all_plain_pattern = ";".join([_PLAIN_NUMBER_PATTERN] * len(col_names))
    concat_args = ", ';', ".join(col_names)
    return F.expr(rf"""
        CASE WHEN concat({concat_args}) RLIKE r'^{all_plain_pattern}\z' THEN array_repeat(true, {len(col_names)})
             ELSE transform(array({column_list}), cell -> {_is_number_sql("cell")})
        END""")


def to_measure(col_name: str) -> Column:
    """Cast a string validated by :func:`is_number` to its exact decimal value."""
    return F.expr(_to_measure_sql(col_name))


def format_shortest_number(col_name: str) -> Column:
    """Format as the shortest round-trip string for a double, without an exponent: ``640.0``."""
    value = f"cast({col_name} AS double)"
    return F.expr(f"""
        CASE WHEN {value} = 0 OR abs({value}) BETWEEN 1e-3 AND 9999999 THEN cast({value} AS string)
             ELSE format_number({value}, '{_POSITIONAL_FORMAT}')
        END""")
