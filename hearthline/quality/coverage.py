"""Completeness checks for the warehouse table: gaps, monthly coverage and measure profiling."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions import climate, clock, stats
from hearthline.operators import ranks
from hearthline.operators.chunks import build_time_series
from hearthline.operators.reshape import unpivot_measures, decimals_as_doubles
from hearthline.operators.sequences import filter_by_neighbours
from hearthline.schema import MEASURES, READING_KEY
from hearthline.sources import tables

_SLOTS_PER_DAY = clock.DAY // clock.QUARTER_HOUR


def cadence_gaps(
    readings: DataFrame, cadence: timedelta = climate.SAMPLING_INTERVAL
) -> DataFrame:
    """Find gaps longer than ``cadence`` between a home's readings, with no upper limit."""
    cadence_micros = cadence // clock.MICROSECOND
    gap_micros = clock.microseconds_between("gap_start", "ts")
    series = build_time_series(readings, "home_id")
    timestamps = readings.select(*READING_KEY)
    return filter_by_neighbours(
        timestamps, series, "ts", {"gap_start": -1}, gap_micros > cadence_micros
    ).select(
        "home_id",
        "gap_start",
        F.col("ts").alias("gap_end"),
        clock.elapsed("gap_start", "ts", clock.MINUTE).alias("gap_minutes"),
        F.call_function("div", gap_micros - 1, F.lit(cadence_micros)).alias(
            "missed_readings"
        ),
    )


def monthly_coverage(readings: DataFrame) -> DataFrame:
    """Compute the fraction of 15-minute slots with a complete reading per home and calendar month."""
    is_complete = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in MEASURES))
    # Pack 64 slots into each bitmap to count distinct slots without needing a row per slot.
    slot_bit = F.expr("shiftleft(1L, int(slot & 63))")
    slot_bitmaps = (
        readings.withColumn("slot", clock.period_index("ts", clock.QUARTER_HOUR))
        .groupBy(
            "home_id",
            clock.month_start("ts").alias("month_start"),
            F.expr("slot div 64"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_if(is_complete).alias("complete_readings"),
            F.count_if(
                F.col("ts") != clock.period_start("slot", clock.QUARTER_HOUR)
            ).alias("off"),
            F.bit_or(F.when(is_complete, slot_bit).otherwise(0)).alias("slots"),
        )
    )
    slots_expected = (
        F.dayofmonth(F.last_day("month_start")).cast("bigint") * _SLOTS_PER_DAY
    )
    return (
        slot_bitmaps.groupBy("home_id", "month_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("complete_readings").alias("complete_readings"),
            F.sum("off").alias("off_grid_readings"),
            slots_expected.alias("slots_expected"),
            F.sum(F.bit_count("slots")).alias("slots_covered"),
        )
        .withColumn("coverage", F.col("slots_covered") / F.col("slots_expected"))
    )


def profile_readings(readings: DataFrame) -> DataFrame:
    """Compute exact counts, range, mean, population standard deviation and quartiles per measure."""
    double_value = F.col("value").cast("double")
    counts = ranks.value_counts(unpivot_measures(readings, []), ["measure"], "value")
    weighted = counts.withColumn("mass", double_value * F.col("rows"))
    mean = F.col("mass_total") / F.col("rows_total")
    variance = F.sum(F.col("rows") * F.pow(double_value - mean, 2)) / F.sum("rows")
    profiles = (
        ranks.with_ranks(weighted, ["measure"], "value", sums=["mass"])
        .groupBy("measure")
        .agg(
            F.sum("rows").alias("value_count"),
            F.count("*").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max(mean).alias("mean_value"),
            F.when(stats.is_non_constant("value"), F.sqrt(variance))
            .otherwise(0.0)
            .alias("stddev_value"),
            *(
                ranks.quantile("value", pct / 100).alias(f"p{pct}")
                for pct in (25, 50, 75)
            ),
        )
    )
    measures = readings.agg(F.count("*").alias("readings")).withColumn(
        "measure", F.explode(F.lit(list(MEASURES)))
    )
    return decimals_as_doubles(
        measures.join(profiles, "measure", "left")
        .fillna(0, ["value_count", "distinct_values"])
        .withColumn("null_count", F.col("readings") - F.col("value_count"))
        .select("measure", "value_count", "null_count", *profiles.columns[2:])
    )


def query_cadence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gaps in each home's 15-minute reading cadence."""
    return cadence_gaps(tables.READINGS.read(spark, data_dir))


def query_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's monthly coverage, which indicates how reliable its metrics are."""
    return monthly_coverage(tables.READINGS.read(spark, data_dir))


def query_profile_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact summary statistics for the twelve measures over the whole table."""
    return profile_readings(tables.READINGS.read(spark, data_dir))
