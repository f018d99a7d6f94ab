"""Running aggregates and lag/lead lookups without processing a whole series in one task.

Windows are evaluated within chunks. A second, small window over only a few rows per chunk
propagates results across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.operators.chunks import CHUNK_COLUMN, Series


def with_running_aggregates(
    df: DataFrame,
    series: Series,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and maxima of the named columns.

    ``<name>_before`` aggregates the preceding rows of the series; on the first row, sums are 0
    and maxima are null. ``<name>_total`` aggregates the whole series. ``df`` is read twice.
    """
    agg_funcs = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    df = series.chunked(df)
    chunk_keys = [*series.keys, CHUNK_COLUMN]

    # This window has one row per chunk, so it stays small even if there is a single series.
    all_chunks = Window.partitionBy(*series.keys)
    preceding_chunks = all_chunks.orderBy(CHUNK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_aggs = df.groupBy(*chunk_keys).agg(
        *(agg(c).alias(c) for c, agg in agg_funcs.items())
    )
    cross_chunk_aggs = chunk_aggs.select(
        *chunk_keys,
        *(
            agg(c).over(preceding_chunks).alias(f"{c}_before")
            for c, agg in agg_funcs.items()
        ),
        *(agg(c).over(all_chunks).alias(f"{c}_total") for c, agg in agg_funcs.items()),
    )

    preceding_rows = series.within_chunk().rowsBetween(Window.unboundedPreceding, -1)
    running_cols = {}
    for name, agg in agg_funcs.items():
        carry = F.col(f"{name}_before")
        within_chunk = agg(name).over(preceding_rows)
        running_cols[f"{name}_before"] = (
            F.coalesce(carry, F.lit(0)) + F.coalesce(within_chunk, F.lit(0))
            if name in sums
            else F.greatest(carry, within_chunk)
        )
    # The window already requires a shuffle by chunk, so the join shares that shuffle.
    return (
        df.join(cross_chunk_aggs, chunk_keys)
        .withColumns(running_cols)
        .drop(CHUNK_COLUMN)
    )


def with_row_number(df: DataFrame, series: Series, output_col: str) -> DataFrame:
    """Add a consecutive, 1-based row number within each series."""
    counted = with_running_aggregates(
        df.withColumn("_row", F.lit(1)), series, sums=["_row"]
    )
    row_number = F.col("_row_before") + 1
    return counted.withColumn(output_col, row_number).drop(
        "_row", "_row_before", "_row_total"
    )


def filter_by_neighbours(
    df: DataFrame,
    series: Series,
    value_col: str,
    offsets: Mapping[str, int],
    condition: Column,
) -> DataFrame:
    """Filter rows by a condition on lag/lead values within their series.

    ``offsets`` maps column names to row offsets: ``{"previous": -1}`` adds the column
    ``previous`` with the preceding row's ``value_col``, or null at the start of the series.
    ``value_col`` must never be null.

    Interior rows are evaluated within their chunk. Only rows near a chunk boundary are shuffled
    together to look up their neighbours in other chunks.
    """
    max_offset = max(abs(offset) for offset in offsets.values())
    chunk_window = series.within_chunk()
    is_near_boundary = (
        F.lead(value_col, -max_offset).over(chunk_window).isNull()
        | F.lead(value_col, max_offset).over(chunk_window).isNull()
    )
    candidates = (
        series.chunked(df)
        .withColumns(
            {
                name: F.lead(value_col, offset).over(chunk_window)
                for name, offset in offsets.items()
            }
            | {"_inside": F.when(~is_near_boundary, F.col(CHUNK_COLUMN))}
        )
        .where(F.col("_inside").isNull() | condition)
    )
    boundary_window = Window.partitionBy(*series.keys, "_inside").orderBy(*series.order)
    neighbour_cols = {
        name: F.coalesce(name, F.lead(value_col, offset).over(boundary_window))
        for name, offset in offsets.items()
    }
    return (
        candidates.withColumns(neighbour_cols)
        .where(condition)
        .drop(CHUNK_COLUMN, "_inside")
    )
