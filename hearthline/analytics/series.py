"""Time series preparation for the analytics: resampling, gap filling and smoothing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions import climate, clock, stats
from hearthline.operators.chunks import (
    CHUNK_COLUMN,
    IS_OWN_COLUMN,
    detect_skewed_homes,
    chunk_with_overlap,
)
from hearthline.operators.reshape import with_columns_evaluated_once
from hearthline.schema import MEASURES, READING_KEY
from hearthline.sources import tables

SMOOTHING_HALF_WINDOW = timedelta(minutes=30)

# One digit below the maximum decimal precision, so subtracting two sums preserves the scale.
_SUM_TYPE = "decimal(37,18)"


def _interpolate_measure(
    slot: Column, neighbors: Column, measure_index: Column, max_fill: int
) -> Column:
    """Linearly interpolate a measure at ``slot`` between its nearest non-null ``neighbors``."""
    valid_neighbors = F.filter(
        neighbors, lambda neighbor: neighbor["means"][measure_index].isNotNull()
    )
    start = F.try_element_at(
        F.filter(valid_neighbors, lambda neighbor: neighbor["slot"] < slot), F.lit(-1)
    )
    end = F.get(F.filter(valid_neighbors, lambda neighbor: neighbor["slot"] > slot), 0)
    start_value = start["means"][measure_index]
    end_value = end["means"][measure_index]
    span = end["slot"] - start["slot"]
    return F.when(
        span <= max_fill + 1,
        start_value + (end_value - start_value) * (slot - start["slot"]) / span,
    )


def resample_and_fill(
    readings: DataFrame,
    interval: timedelta = climate.SAMPLING_INTERVAL,
    max_fill: int = 4,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Resample each home's measures to means per clock-aligned ``interval`` and fill short gaps.

    Rows are inserted for gaps of up to ``max_fill`` empty slots between two populated slots. A
    measure missing for up to ``max_fill`` slots is interpolated linearly, never extrapolated.
    Columns in ``totals`` are summed per slot and, like the reading count, are 0 in inserted rows.
    The window processes one row per slot of a day, regardless of a home's sampling rate.
    """
    means = F.array(*(F.avg(F.col(name).cast("double")) for name in MEASURES))
    slots = readings.groupBy(
        "home_id", clock.period_index("ts", interval).alias("slot")
    ).agg(
        F.count("*").alias("readings"),
        means.alias("means"),
        *(F.sum(name).alias(name) for name in totals),
    )

    slot = F.col("slot")
    overlap = interval * (max_fill + 1)
    chunk_window = Window.partitionBy("home_id", CHUNK_COLUMN).orderBy(slot)
    neighbor_window = chunk_window.rangeBetween(-max_fill, max_fill + 1)
    gap_size = F.lead(slot).over(chunk_window) - slot - 1
    grid = (
        chunk_with_overlap(
            slots.withColumn("ts", clock.period_start(slot, interval)), overlap, overlap
        )
        .withColumns(
            {
                "to_fill": F.when(gap_size <= max_fill, gap_size).otherwise(0),
                "nearby": F.collect_list(F.struct(slot, "means")).over(neighbor_window),
            }
        )
        .where(IS_OWN_COLUMN)
        .withColumn("target", F.explode(F.sequence(slot, slot + F.col("to_fill"))))
    )

    def fill_measure(mean: Column, measure_index: Column) -> Column:
        interpolated = _interpolate_measure(
            F.col("target"), F.col("nearby"), measure_index, max_fill
        )
        return F.coalesce(F.when(F.col("target") == slot, mean), interpolated)

    return with_columns_evaluated_once(
        grid, values=F.transform("means", fill_measure)
    ).select(
        "home_id",
        clock.period_start("target", interval).alias("slot_start"),
        *(
            F.expr(f"if(target = slot, {name}, 0) AS {name}")
            for name in ("readings", *totals)
        ),
        *(F.get("values", index).alias(name) for index, name in enumerate(MEASURES)),
    )


def smooth_readings(
    readings: DataFrame, half_window: timedelta = SMOOTHING_HALF_WINDOW
) -> DataFrame:
    """Compute each measure's moving average over ``half_window`` either side of a reading, inclusive.

    Spark recomputes a sliding frame for every row, which is quadratic at high sampling rates.
    Subtracting two running sums takes linear time and is exact because the sums are decimals.
    """
    half_window_micros = half_window // clock.MICROSECOND
    chunk_window = Window.partitionBy("home_id", CHUNK_COLUMN).orderBy("at")
    through_frame_end = chunk_window.rangeBetween(
        Window.unboundedPreceding, half_window_micros
    )
    before_frame_start = chunk_window.rangeBetween(
        Window.unboundedPreceding, -half_window_micros - 1
    )

    def compute_moving_total(aggregate: Column, data_type: str = "bigint") -> Column:
        preceding_total = F.coalesce(
            aggregate.over(before_frame_start).cast(data_type), F.lit(0)
        )
        return aggregate.over(through_frame_end).cast(data_type) - preceding_total

    def compute_moving_average(name: str) -> Column:
        return stats.ratio(
            compute_moving_total(F.sum(name), _SUM_TYPE),
            compute_moving_total(F.count(name)),
        )

    return (
        chunk_with_overlap(
            readings, half_window, half_window, detect_skewed_homes(readings)
        )
        .withColumn("at", clock.period_index("ts", clock.MICROSECOND))
        .select(
            *READING_KEY,
            IS_OWN_COLUMN,
            compute_moving_total(F.count("*")).alias("window_readings"),
            *(compute_moving_average(name).alias(name) for name in MEASURES),
        )
        .where(IS_OWN_COLUMN)
        .drop(IS_OWN_COLUMN)
    )


def smooth_slots(
    slots: DataFrame, half_window: timedelta = SMOOTHING_HALF_WINDOW
) -> DataFrame:
    """Apply a centred moving average to :func:`resample_and_fill` output, where frames are small."""
    half_window_seconds = half_window // clock.SECOND
    chunk_window = Window.partitionBy("home_id", CHUNK_COLUMN).orderBy("at")
    moving_averages = {
        name: F.avg(name).over(
            chunk_window.rangeBetween(-half_window_seconds, half_window_seconds)
        )
        for name in MEASURES
    }
    time_cols = {
        "ts": F.col("slot_start"),
        "at": clock.period_index("slot_start", clock.SECOND),
    }
    smoothed = chunk_with_overlap(
        slots.withColumns(time_cols), half_window, half_window
    ).withColumns(moving_averages)
    return smoothed.where(IS_OWN_COLUMN).select(*slots.columns)


def query_resample_and_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each home's readings to 15-minute intervals, filling gaps of up to an hour."""
    return resample_and_fill(tables.READINGS.read(spark, data_dir))


def query_smooth_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centred one-hour moving average of every measure."""
    return smooth_readings(tables.READINGS.read(spark, data_dir))
