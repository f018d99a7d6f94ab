"""Monthly metrics for room climate, ventilation, insulation and office heat.

Unless a job states otherwise, the same month is aggregated across years, readings are weighted
equally regardless of cadence, and implausible values are included. ``group_cols`` lists the columns
to group by in addition to the month; pass an empty sequence to aggregate across all homes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions import climate, clock, stats
from hearthline.operators import moments
from hearthline.sources import tables

HOME_KEY = ("home_id",)

# Measures in the monthly summary, mapped to the number of decimal places for their means.
SUMMARY_DECIMALS = {
    "temperature_salon": 2,
    "temperature_bureau": 2,
    "humidity_salon": 2,
    "humidity_bureau": 2,
    "air_salon": 0,
}
VENTILATION_MEASURES = ("air_salon", "humidity_salon")
CORRELATION_DECIMALS = 3


def group_by_month(
    readings: DataFrame, group_cols: Sequence[str] = HOME_KEY
) -> GroupedData:
    """Group readings by ``group_cols`` and ``month_no``."""
    return readings.groupBy(*group_cols, clock.month_no("ts").alias("month_no"))


def _mean_aggs(decimals: Mapping[str, int]) -> list[Column]:
    return [
        stats.rounded_mean(name, decimals[name]).alias(f"avg_{name}")
        for name in decimals
    ]


def _moments_agg(measures: tuple[str, str] = VENTILATION_MEASURES) -> Column:
    return moments.pair_moments(*map(moments.observation, measures))


def _with_correlation(
    monthly_stats: DataFrame,
    readings: DataFrame,
    group_cols: Sequence[str],
    measures: tuple[str, str] = VENTILATION_MEASURES,
) -> DataFrame:
    """Replace the ``moments`` column of ``monthly_stats`` with the rounded ``correlation``."""
    keys = [*group_cols, "month_no"]
    pairs = readings.select(*group_cols, clock.month_no("ts"), "ts", *measures).toDF(
        *keys, "ts", "x", "y"
    )
    correlation = F.round(moments.correlation(), CORRELATION_DECIMALS)
    stabilized = moments.stabilize_moments(monthly_stats, pairs, keys)
    return stabilized.withColumn("moments", correlation).withColumnRenamed(
        "moments", "correlation"
    )


def _night_difference_agg() -> Column:
    night_difference = F.when(climate.is_night(), climate.warmth_kept())
    return stats.rounded_mean(night_difference).alias("avg_night_difference")


def _hours_above_agg() -> Column:
    return climate.samples_to_hours(F.count_if(climate.is_hot())).alias("hours_above")


def monthly_summary(
    readings: DataFrame,
    group_cols: Sequence[str] = HOME_KEY,
    decimals: Mapping[str, int] = SUMMARY_DECIMALS,
) -> DataFrame:
    """Compute the monthly mean of each measure in ``decimals`` to compare living room and office."""
    return group_by_month(readings, group_cols).agg(*_mean_aggs(decimals))


def compute_monthly_correlation(
    readings: DataFrame,
    group_cols: Sequence[str] = HOME_KEY,
    measures: tuple[str, str] = VENTILATION_MEASURES,
) -> DataFrame:
    """Compute the monthly correlation between two measures.

    The defaults, CO2 and humidity, rise together in an unventilated room. The correlation is null
    with fewer than two readings, or when a sensor is stuck at a constant value.
    """
    monthly_stats = group_by_month(readings, group_cols).agg(_moments_agg(measures))
    return _with_correlation(monthly_stats, readings, group_cols, measures)


def compute_night_differential(
    readings: DataFrame,
    group_cols: Sequence[str] = HOME_KEY,
    night_hours: tuple[int, int] = climate.NIGHT_HOURS,
) -> DataFrame:
    """Compute the monthly mean of living-room minus outdoor temperature at night.

    This is a proxy for insulation quality. Months without night readings are omitted.
    """
    grouped = group_by_month(readings.where(climate.is_night(night_hours)), group_cols)
    return grouped.agg(
        stats.rounded_mean(climate.warmth_kept()).alias("avg_difference")
    )


def compute_hours_above_threshold(
    readings: DataFrame,
    group_cols: Sequence[str] = HOME_KEY,
    threshold: float = climate.HOT_OFFICE_THRESHOLD,
    measure: str = "temperature_bureau",
    cadence: timedelta = climate.SAMPLING_INTERVAL,
) -> DataFrame:
    """Compute monthly hours at or above ``threshold``, counting ``cadence`` per matching reading.

    Months without matching readings are omitted.
    """
    hours = climate.samples_to_hours(F.count("*"), cadence)
    hot_readings = readings.where(climate.is_hot(threshold, measure))
    return group_by_month(hot_readings, group_cols).agg(hours.alias("hours_above"))


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Pre-aggregate readings by home and day in one scan, for the monthly metrics and peak days."""
    measures = {name: F.col(name) for name in SUMMARY_DECIMALS}
    measures["night_difference"] = F.when(climate.is_night(), climate.warmth_kept())
    return readings.groupBy("home_id", clock.date_of("ts").alias("reading_date")).agg(
        *(F.sum(column).alias(f"{name}_sum") for name, column in measures.items()),
        *(F.count(column).alias(f"{name}_count") for name, column in measures.items()),
        F.count_if(climate.is_night()).alias("night_readings"),
        F.max("air_salon").alias("peak"),
        _hours_above_agg(),
        _moments_agg(),
    )


def compute_monthly_metrics(daily_totals: DataFrame, readings: DataFrame) -> DataFrame:
    """Roll up :func:`compute_daily_totals` by home and month.

    Returns the four monthly analytics and ``night_readings``.
    """

    def build_mean_agg(name: str, decimals: int) -> Column:
        total = F.sum(f"{name}_sum")
        count = F.sum(f"{name}_count")
        return stats.rounded_ratio(total, count, decimals).alias(f"avg_{name}")

    mean_aggs = [
        build_mean_agg(*spec)
        for spec in (SUMMARY_DECIMALS | {"night_difference": 2}).items()
    ]
    sum_aggs = [F.sum(name).alias(name) for name in ("night_readings", "hours_above")]
    grouped = daily_totals.groupBy(
        "home_id", clock.month_no("reading_date").alias("month_no")
    )
    monthly_stats = grouped.agg(*mean_aggs, *sum_aggs, moments.merge_moments())
    return _with_correlation(monthly_stats, readings, HOME_KEY)


def fleet_monthly_overview(readings: DataFrame) -> DataFrame:
    """Compute the four monthly analytics across all homes, along with the distinct home count."""
    # Count separately, or the distinct count would shuffle every other partial sum once per home.
    home_counts = group_by_month(readings, ()).agg(
        F.count_distinct("home_id").alias("homes")
    )
    monthly_stats = group_by_month(readings, ()).agg(
        F.count("*").alias("readings"),
        *_mean_aggs(SUMMARY_DECIMALS),
        _moments_agg(),
        _night_difference_agg(),
        _hours_above_agg(),
    )
    return home_counts.join(_with_correlation(monthly_stats, readings, ()), "month_no")


def year_over_year(readings: DataFrame) -> DataFrame:
    """Compute metrics per home, year and month, along with their year-over-year changes."""
    monthly_stats = readings.groupBy(
        "home_id", clock.month_start("ts").alias("month_start")
    ).agg(
        *_mean_aggs({"temperature_salon": 2}),
        _night_difference_agg(),
        _hours_above_agg(),
    )
    month_window = Window.partitionBy("home_id", F.month("month_start"))
    prior_year_window = month_window.orderBy(F.year("month_start")).rangeBetween(-1, -1)
    change_to_metric = {
        "temperature_change": "avg_temperature_salon",
        "night_change": "avg_night_difference",
        "hours_change": "hours_above",
    }
    return monthly_stats.withColumns(
        {
            change_col: F.round(
                F.col(metric_col) - F.max(metric_col).over(prior_year_window), 2
            )
            for change_col, metric_col in change_to_metric.items()
        }
    )


def query_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's monthly mean temperature and humidity (living room and office) and CO2."""
    return monthly_summary(tables.READINGS.read(spark, data_dir))


def query_monthly_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's monthly correlation between living-room CO2 and humidity."""
    return compute_monthly_correlation(tables.READINGS.read(spark, data_dir))


def query_night_differential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's monthly mean of living-room minus outdoor temperature, 02:00 to 06:59."""
    return compute_night_differential(tables.READINGS.read(spark, data_dir))


def query_hours_above_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's monthly hours with the office at or above 27 degrees."""
    return compute_hours_above_threshold(tables.READINGS.read(spark, data_dir))


def query_fleet_monthly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four monthly analytics aggregated across all homes."""
    return fleet_monthly_overview(tables.READINGS.read(spark, data_dir))


def query_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's monthly metrics and their year-over-year changes."""
    return year_over_year(tables.READINGS.read(spark, data_dir))
