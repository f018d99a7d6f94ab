"""Exact ranks, quantiles and top-N rows without sorting a whole group in one task.

Rows are first counted per distinct value, which removes any skew from ties. The values are then
chunked into log-scale buckets, so a group has a bounded number of chunks regardless of its
range. A group with too many values in one bucket is split evenly instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.operators.chunks import Series, detect_skewed_series
from hearthline.operators.sequences import with_running_aggregates
from hearthline.sources.scratch import materialize

# Chunks per factor of e in magnitude. Fine slices suit a few huge groups, such as the whole
# fleet; coarse ones suit many groups, where each chunk should still summarise several values.
FINE_SLICES = 512
COARSE_SLICES = 16


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return the row count (``rows``) and any extra aggregates per group and distinct value.

    Nulls get a count of zero, so they do not affect ranks. The result is checkpointed because
    ranking reads it several times.
    """
    counts = df.groupBy(*keys, value_col).agg(
        F.count(value_col).alias("rows"), *aggregates
    )
    return materialize(counts)


def with_ranks(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    slices: int = FINE_SLICES,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Add each value's rank within its group to the output of :func:`value_counts`.

    ``rows_before`` is the number of rows with a smaller value, and ``rows_total`` the size of
    the group. Columns named in ``sums`` are accumulated in the same way.
    """
    # Rounding speeds up the cast and preserves ordering, which is all that chunking requires.
    rounded = F.round(value_col, 11).cast("double")
    chunk = F.coalesce(
        F.floor(F.signum(rounded) * F.log1p(F.abs(rounded)) * slices), F.lit(0)
    )
    series = Series(keys, [value_col], chunk, detect_skewed_series(counts, keys, chunk))
    return with_running_aggregates(counts, series, sums=["rows", *sums])


def percent_rank() -> Column:
    """Return the SQL percent rank for :func:`with_ranks` output: 0 for the minimum or only row."""
    return F.col("rows_before") / F.greatest(F.col("rows_total") - 1, F.lit(1))


def _value_at_position(value_col: str, position: Column) -> Column:
    return F.max(F.when(F.col("rows_before") < position, F.col(value_col)))


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate :func:`with_ranks` output to the value at position ``ceil(probability * n)``."""
    numerator, denominator = Fraction(str(probability)).as_integer_ratio()
    return _value_at_position(
        value_col,
        F.expr(f"(rows_total * {numerator} + {denominator - 1}) div {denominator}"),
    )


def median(value_col: str) -> Column:
    """Aggregate :func:`with_ranks` output to the middle value, or the mean of the middle two."""
    lower = _value_at_position(value_col, F.expr("(rows_total + 1) div 2"))
    upper = _value_at_position(value_col, F.expr("rows_total div 2 + 1"))
    return (lower + upper) * F.expr("0.5")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit in every task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("bigint"))
