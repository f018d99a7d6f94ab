"""Days with the highest living-room CO2 levels, which suggest visits or parties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import clock, stats
from hearthline.operators.ranks import top_n_per_group
from hearthline.operators.reshape import decimals_as_doubles
from hearthline.sources import tables

PEAK_DAYS = 5


def group_by_day(
    readings: DataFrame, group_cols: Sequence[str] = ("home_id",)
) -> GroupedData:
    """Group readings by ``group_cols`` and ``reading_date``."""
    return readings.groupBy(*group_cols, clock.date_of("ts").alias("reading_date"))


def compute_daily_peaks(
    readings: DataFrame, group_cols: Sequence[str] = ("home_id",)
) -> DataFrame:
    """Compute the living room's daily CO2 ``peak`` and full-day ``avg_temperature``."""
    return group_by_day(readings, group_cols).agg(
        F.max("air_salon").alias("peak"),
        stats.rounded_mean("temperature_salon").alias("avg_temperature"),
    )


def get_top_peak_days(
    daily_peaks: DataFrame, group_cols: Sequence[str], top_n: int = PEAK_DAYS
) -> DataFrame:
    """Return each group's top days by ``peak`` with ``peak_rank``, breaking ties by earliest date."""
    sort_order = [F.desc("peak"), F.asc("reading_date")]
    top_days = top_n_per_group(
        daily_peaks.where("peak IS NOT NULL"),
        group_cols,
        sort_order,
        top_n,
        "peak_rank",
    )
    return top_days.select(
        *group_cols, "peak_rank", "reading_date", "peak", "avg_temperature"
    )


def peak_days(readings: DataFrame, top_n: int = PEAK_DAYS) -> DataFrame:
    """Return each home's ``top_n`` days by peak CO2, excluding days with no CO2 values."""
    return decimals_as_doubles(
        get_top_peak_days(compute_daily_peaks(readings), ["home_id"], top_n)
    )


def fleet_peak_days(readings: DataFrame, top_n: int = PEAK_DAYS) -> DataFrame:
    """Return the ``top_n`` dates by peak CO2 across all homes, each with its peak reading.

    Ties between readings are broken by earliest timestamp, then lowest ``home_id``.
    """
    top_days = get_top_peak_days(compute_daily_peaks(readings, ()), (), top_n)
    candidates = readings.select(
        clock.date_of("ts").alias("reading_date"),
        F.col("air_salon").alias("peak"),
        F.struct(F.col("ts").alias("peak_ts"), "home_id").alias("reading"),
    )
    # Safe to broadcast: at most ``top_n`` rows.
    peak_readings = candidates.join(F.broadcast(top_days), ["reading_date", "peak"])
    earliest_peaks = peak_readings.groupBy(*top_days.columns).agg(
        F.min("reading").alias("first")
    )
    return decimals_as_doubles(
        earliest_peaks.select(
            "peak_rank",
            "reading_date",
            "peak",
            "first.home_id",
            "first.peak_ts",
            "avg_temperature",
        )
    )


def query_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's five days with the highest living-room CO2."""
    return peak_days(tables.READINGS.read(spark, data_dir))


def query_fleet_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five dates with the highest living-room CO2 across all homes."""
    return fleet_peak_days(tables.READINGS.read(spark, data_dir))
