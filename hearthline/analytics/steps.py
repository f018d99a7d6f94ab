"""Standalone queries for each transformation step between the warehouse table and the report.

They reuse the same helpers as the analytics, and expose the source rows and intermediate
results used to compute each report value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.analytics import drying, monthly, peaks, report
from hearthline.functions import climate, clock, stats
from hearthline.operators import moments, ranks
from hearthline.operators.reshape import decimals_as_doubles
from hearthline.schema import MEASURES, READING_KEY
from hearthline.sources import tables


def _per_reading(readings: DataFrame, *columns: Column | str) -> DataFrame:
    return decimals_as_doubles(readings.select(*READING_KEY, *columns))


def _per_home(readings: DataFrame, *aggregates: Column) -> DataFrame:
    return decimals_as_doubles(readings.groupBy("home_id").agg(*aggregates))


def query_extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reporting month of each reading."""
    month_no = clock.month_no("ts").alias("month_no")
    return _per_reading(tables.READINGS.read(spark, data_dir), month_no)


def query_extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hour of day of each reading and flag night readings."""
    hour_no = F.hour("ts").cast("bigint").alias("hour_no")
    is_night = climate.is_night().alias("is_night")
    return _per_reading(tables.READINGS.read(spark, data_dir), hour_no, is_night)


def query_extract_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reporting date of each reading."""
    reading_date = clock.date_of("ts").alias("reading_date")
    return _per_reading(tables.READINGS.read(spark, data_dir), reading_date)


def query_hour_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the night readings used for the insulation metrics."""
    night_readings = tables.READINGS.read(spark, data_dir).where(climate.is_night())
    return _per_reading(night_readings, "temperature_salon", "temperature_exterieur")


def query_threshold_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings with an office temperature at or above the extreme heat threshold."""
    hot_readings = tables.READINGS.read(spark, data_dir).where(climate.is_hot())
    return _per_reading(hot_readings, "temperature_bureau")


def query_column_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three exact cross-room differences used by the analytics."""
    return _per_reading(
        tables.READINGS.read(spark, data_dir),
        climate.heat_excess().alias("heat_excess"),
        climate.humidity_gap().alias("humidity_gap"),
        climate.warmth_kept().alias("warmth_kept"),
    )


def query_case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ranked reading's humidity gap in its home's low and high tails; null outside them."""
    ranked_readings = drying.rank_by_heat_excess(
        tables.READINGS.read(spark, data_dir), ["home_id"]
    )
    percent_rank = F.col("percent_rank")
    humidity_gap = F.col("gap")
    return _per_reading(
        ranked_readings,
        F.when(percent_rank <= drying.LOW_TAIL, humidity_gap).alias("low_tail_gap"),
        F.when(percent_rank >= drying.HIGH_TAIL, humidity_gap).alias("high_tail_gap"),
    )


def query_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's percent rank by office heat excess across the whole table."""
    return drying.rank_by_heat_excess(
        tables.READINGS.read(spark, data_dir), []
    ).selectExpr(
        "home_id",
        "ts",
        "double(excess) AS temperature_difference",
        "double(gap) AS humidity_difference",
        "percent_rank AS fleet_percent_rank",
    )


def query_derived_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count and percent rank of each heat excess value, used to select the tails."""
    differences = drying.compute_office_differences(
        tables.READINGS.read(spark, data_dir)
    )
    ranked_values = ranks.with_ranks(
        ranks.value_counts(differences, [], "excess"), [], "excess"
    )
    reading_count = F.col("rows").alias("readings")
    percent_rank = ranks.percent_rank().alias("excess_rank")
    return decimals_as_doubles(
        ranked_values.select("excess", reading_count, percent_rank)
    )


def query_round_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each reading's summary measures to the precision used in the report."""
    rounded_cols = [
        F.round(name, places).alias(name)
        for name, places in monthly.SUMMARY_DECIMALS.items()
    ]
    return _per_reading(tables.READINGS.read(spark, data_dir), *rounded_cols)


def query_group_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and distinct years per home and calendar month."""
    return monthly.group_by_month(tables.READINGS.read(spark, data_dir)).agg(
        F.count("*").alias("readings"),
        F.count_distinct(F.year("ts")).alias("year_count"),
    )


def query_group_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak CO2 and mean temperature per home and day, the input to the peak-day ranking."""
    return decimals_as_doubles(
        peaks.compute_daily_peaks(tables.READINGS.read(spark, data_dir))
    )


def query_agg_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each home's readings and the non-null values of every measure."""
    counts = [
        F.count("*").alias("readings"),
        *(F.count(name).alias(name) for name in MEASURES),
    ]
    return _per_home(tables.READINGS.read(spark, data_dir), *counts)


def query_agg_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's all-time mean of every measure, rounded to two decimal places."""
    means = [stats.rounded_mean(name).alias(name) for name in MEASURES]
    return _per_home(tables.READINGS.read(spark, data_dir), *means)


def query_agg_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's all-time maximum of every measure."""
    maxima = [F.max(name).alias(name) for name in MEASURES]
    return _per_home(tables.READINGS.read(spark, data_dir), *maxima)


def query_agg_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's all-time correlation of living-room CO2 and humidity, unrounded."""
    readings = tables.READINGS.read(spark, data_dir)
    pairs = readings.selectExpr(
        "home_id", "ts", "air_salon AS x", "humidity_salon AS y"
    )
    home_moments = moments.compute_moments(pairs, ["home_id"])
    return home_moments.select("home_id", moments.correlation().alias("correlation"))


def query_conditional_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each home's humidity gap, split by whether the office is warmer than the living room."""
    is_warmer = climate.heat_excess() > 0
    humidity_gap = climate.humidity_gap()
    return _per_home(
        tables.READINGS.read(spark, data_dir),
        stats.rounded_mean(F.when(is_warmer, humidity_gap)).alias("warmer_avg"),
        stats.rounded_mean(F.when(~is_warmer, humidity_gap)).alias("other_avg"),
    )


def query_samples_to_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily reading counts to nominal hours; over 24 means faster sampling than assumed."""
    nominal_hours = climate.samples_to_hours(F.count("*")).alias("nominal_hours")
    return peaks.group_by_day(tables.READINGS.read(spark, data_dir)).agg(nominal_hours)


def query_sort_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly summary sorted by home and month, with report line numbers."""
    line_no = F.row_number().over(Window.partitionBy("home_id").orderBy("month_no"))
    summary = monthly.monthly_summary(tables.READINGS.read(spark, data_dir))
    return summary.withColumn("line_no", line_no.cast("bigint")).orderBy(
        "home_id", "month_no"
    )


def query_top_k(
    spark: SparkSession, data_dir: str, k: int = peaks.PEAK_DAYS
) -> DataFrame:
    """Return the fleet's top ``k`` (home, date) pairs by peak CO2; a date can appear more than once."""
    daily_peaks = peaks.compute_daily_peaks(
        tables.READINGS.read(spark, data_dir)
    ).where("peak IS NOT NULL")
    return decimals_as_doubles(
        daily_peaks.orderBy(F.desc("peak"), "reading_date", "home_id").limit(k)
    )


def query_result_limit(
    spark: SparkSession, data_dir: str, rows_per_section: int = 3
) -> DataFrame:
    """Return the first ``rows_per_section`` rows of every section in each home's report."""
    report_values = report.compute_report_values(tables.READINGS.read(spark, data_dir))
    return report_values.where(F.col("line_no") <= rows_per_section)


def query_format_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the monthly summary as report lines."""
    summary = monthly.monthly_summary(tables.READINGS.read(spark, data_dir))
    line = report.format_section_line(
        report.SECTIONS[0], "month_no", summary.columns[2:]
    )
    return summary.select("home_id", "month_no", line.alias("line"))


def query_run_timestamp(
    spark: SparkSession, data_dir: str, run_time: datetime | None = None
) -> DataFrame:
    """Return each home's latest reading timestamp alongside the report run timestamp."""
    run_timestamp = report.run_stamp(run_time).alias("run_stamp")
    return _per_home(
        tables.READINGS.read(spark, data_dir),
        F.max("ts").alias("last_ts"),
        run_timestamp,
    )
