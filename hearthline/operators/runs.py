"""Run detection (gaps and islands): maximal sequences of consecutive rows with the same label."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearthline.functions import clock
from hearthline.operators.chunks import CHUNK_COLUMN, Series


def find_runs(
    df: DataFrame,
    series: Series,
    label_col: str,
    run_filter: Column | None = None,
    max_gap: timedelta | None = None,
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Return one row per run of equal, non-null labels in a series ordered by a single column.

    If ``max_gap`` is set, a longer time gap between adjacent rows starts a new run. The result
    has the series keys, ``label_col``, ``run_start`` and ``run_end`` (values of the order
    column), ``run_length`` in rows, and the maximum of each column in ``maxima``. ``run_filter``
    is a predicate on these columns.

    Runs are first detected within chunks. Only the first and last run of a chunk can cross its
    boundary, so only those are shuffled together and merged; a run may span any number of chunks.
    """
    (order_col,) = series.order
    run_filter = F.lit(True) if run_filter is None else run_filter

    def is_run_start(window: WindowSpec, start_col: str, end_col: str) -> Column:
        continues_run = F.col(label_col) == F.lag(label_col).over(window)
        if max_gap is not None:
            continues_run &= F.col(start_col) - F.lag(end_col).over(
                window
            ) <= clock.interval(max_gap)
        return ~F.coalesce(continues_run, F.lit(False))

    def assign_run_id(window: WindowSpec) -> Column:
        return F.count_if("_breaks").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    max_aggs = [F.max(name).alias(name) for name in maxima]
    chunk_window = series.within_chunk()
    partial_runs = (
        series.chunked(df)
        .withColumns(
            {
                "_breaks": is_run_start(chunk_window, order_col, order_col),
                "_is_last": F.lead(order_col).over(chunk_window).isNull(),
            }
        )
        .withColumn("_piece", assign_run_id(chunk_window))
        .groupBy(*series.keys, CHUNK_COLUMN, "_piece", label_col)
        .agg(
            F.min(order_col).alias("run_start"),
            F.max(order_col).alias("run_end"),
            F.count("*").alias("run_length"),
            F.max("_is_last").alias("_is_last"),
            *max_aggs,
        )
        .withColumn(
            "_inside",
            F.when((F.col("_piece") > 1) & ~F.col("_is_last"), F.col(CHUNK_COLUMN)),
        )
        .where(F.col("_inside").isNull() | run_filter)
    )

    boundary_window = Window.partitionBy(*series.keys, "_inside").orderBy("run_start")
    return (
        partial_runs.withColumn(
            "_breaks",
            (F.col("_piece") > 1)
            | is_run_start(boundary_window, "run_start", "run_end"),
        )
        .withColumn("_run", assign_run_id(boundary_window))
        .groupBy(*series.keys, "_inside", "_run", label_col)
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("run_length").alias("run_length"),
            *max_aggs,
        )
        .where(run_filter)
        .drop("_inside", "_run")
    )


def has_min_duration(min_duration: timedelta) -> Column:
    """Build a ``run_filter`` for runs spanning at least ``min_duration`` from first to last row."""
    return F.col("run_end") - F.col("run_start") >= clock.interval(min_duration)
