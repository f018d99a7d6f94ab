"""Event detection on each home's time series: heat episodes, high occupancy and ventilation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions import climate, clock
from hearthline.operators import ranks
from hearthline.operators.chunks import (
    CHUNK_COLUMN,
    IS_OWN_COLUMN,
    detect_skewed_homes,
    build_time_series,
    chunk_with_overlap,
)
from hearthline.operators.joins import join_salted
from hearthline.operators.reshape import decimals_as_doubles, filter_not_null
from hearthline.operators.runs import find_runs, has_min_duration
from hearthline.schema import READING_KEY
from hearthline.sources import tables

EPISODE_GAP = timedelta(minutes=30)

_EPISODE_COLUMNS = (
    "home_id",
    "run_start AS episode_start",
    "run_end AS episode_end",
    "run_length AS readings",
)


def heat_episodes(
    readings: DataFrame,
    threshold: float = climate.HOT_OFFICE_THRESHOLD,
    max_gap: timedelta = EPISODE_GAP,
) -> DataFrame:
    """Find runs of office readings at or above ``threshold``, each with its earliest peak.

    A reading below the threshold or a gap longer than ``max_gap`` ends a run; nulls are skipped.
    """
    office_readings = filter_not_null(readings, "temperature_bureau").select(
        *READING_KEY,
        climate.is_hot(threshold).alias("is_hot"),
        F.struct(
            F.col("temperature_bureau").alias("degrees"),
            (-clock.period_index("ts", clock.MICROSECOND)).alias("earliness"),
        ).alias("peak"),
    )
    series = build_time_series(readings, "home_id")
    runs = find_runs(
        office_readings, series, "is_hot", F.col("is_hot"), max_gap, maxima=["peak"]
    )
    peak_ts = clock.period_start(-F.col("peak.earliness"), clock.MICROSECOND)
    return runs.withColumn("peak_ts", peak_ts).selectExpr(
        *_EPISODE_COLUMNS, "double(peak.degrees) AS peak", "peak_ts"
    )


def cooling_degree_hours(
    readings: DataFrame,
    threshold: float = climate.HOT_OFFICE_THRESHOLD,
    max_hold: timedelta = climate.SAMPLING_INTERVAL,
) -> DataFrame:
    """Compute each office's daily hours at or above ``threshold`` and its cooling degree hours.

    Each value is carried forward until the next reading, for at most ``max_hold``, so the metrics
    do not depend on the sampling interval. The full duration is attributed to the reading's date.
    """
    office_readings = filter_not_null(readings, "temperature_bureau").select(
        *READING_KEY, "temperature_bureau"
    )
    next_ts = F.lead("ts").over(
        Window.partitionBy("home_id", CHUNK_COLUMN).orderBy("ts")
    )
    duration_micros = F.least(
        clock.microseconds_between("ts", next_ts), F.lit(max_hold // clock.MICROSECOND)
    )
    excess = (F.col("temperature_bureau") - climate.decimal_literal(threshold)).cast(
        "double"
    )
    is_hot = climate.is_hot(threshold)
    metrics_micros = {
        "hours_covered": F.col("span"),
        "hours_above": F.when(is_hot, F.col("span")).otherwise(0),
        "degree_hours": F.when(is_hot, F.col("span") * excess).otherwise(0),
    }
    micros_per_hour = clock.HOUR // clock.MICROSECOND
    return (
        chunk_with_overlap(
            office_readings, after=max_hold, is_busy=detect_skewed_homes(readings)
        )
        .withColumn("span", duration_micros)
        .where(IS_OWN_COLUMN)
        .groupBy("home_id", clock.date_of("ts").alias("reading_date"))
        .agg(
            *(
                (F.sum(metric) / micros_per_hour).alias(name)
                for name, metric in metrics_micros.items()
            )
        )
    )


def compute_air_baseline(readings: DataFrame) -> DataFrame:
    """Compute each home's exact median living-room CO2 level as ``baseline``."""
    counts = ranks.value_counts(
        filter_not_null(readings, "air_salon"), ["home_id"], "air_salon"
    )
    ranked = ranks.with_ranks(counts, ["home_id"], "air_salon", ranks.COARSE_SLICES)
    return ranked.groupBy("home_id").agg(ranks.median("air_salon").alias("baseline"))


def occupancy_episodes(
    readings: DataFrame,
    factor: float = 1.5,
    min_duration: timedelta = clock.HOUR,
    max_gap: timedelta = EPISODE_GAP,
) -> DataFrame:
    """Detect likely gatherings: runs of living-room CO2 at least ``factor`` times the home's median."""
    air_readings = filter_not_null(readings, "air_salon").select(
        *READING_KEY, "air_salon"
    )
    flagged_readings = join_salted(
        air_readings, compute_air_baseline(readings), ["home_id"], "ts"
    ).withColumn(
        "is_crowded",
        F.col("air_salon") >= F.col("baseline") * climate.decimal_literal(factor),
    )
    is_episode = F.col("is_crowded") & has_min_duration(min_duration)
    series = build_time_series(readings, "home_id")
    runs = find_runs(
        flagged_readings,
        series,
        "is_crowded",
        is_episode,
        max_gap,
        ["baseline", "air_salon"],
    )
    episodes = runs.selectExpr(*_EPISODE_COLUMNS, "baseline", "air_salon AS peak")
    return decimals_as_doubles(episodes)


def ventilation_events(
    readings: DataFrame,
    max_air_ratio: float = 0.8,
    min_lookback: timedelta = timedelta(minutes=15),
    max_lookback: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Detect likely window openings from a drop in both living-room CO2 and temperature.

    Each reading is compared with the latest one between ``min_lookback`` and ``max_lookback``
    earlier. CO2 must fall to at most ``max_air_ratio`` times the earlier value.
    """
    reading_struct = F.struct("ts", "air_salon", "temperature_salon", "humidity_salon")
    living_room_readings = filter_not_null(readings, "air_salon", "temperature_salon")
    lookback_window = (
        Window.partitionBy("home_id", CHUNK_COLUMN)
        .orderBy(clock.period_index("ts", clock.MICROSECOND))
        .rangeBetween(Window.unboundedPreceding, -(min_lookback // clock.MICROSECOND))
    )
    events = (
        chunk_with_overlap(
            living_room_readings,
            before=max_lookback,
            is_busy=detect_skewed_homes(readings),
        )
        .withColumn("older", F.last(reading_struct).over(lookback_window))
        .where(IS_OWN_COLUMN)
        .where(F.col("temperature_salon") < F.col("older.temperature_salon"))
        .where(
            F.col("air_salon")
            <= F.col("older.air_salon") * climate.decimal_literal(max_air_ratio)
        )
        .where(F.col("ts") - F.col("older.ts") <= clock.interval(max_lookback))
    )
    return events.selectExpr(
        *READING_KEY,
        "older.ts AS earlier_ts",
        *(
            f"double(older.{metric}_salon - {metric}_salon) AS {metric}_drop"
            for metric in ("air", "temperature", "humidity")
        ),
    )


def query_heat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous episode of extreme office heat."""
    return heat_episodes(tables.READINGS.read(spark, data_dir))


def query_cooling_degree_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each office's daily cooling demand, based on elapsed time above 27 degrees."""
    return cooling_degree_hours(tables.READINGS.read(spark, data_dir))


def query_occupancy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of at least an hour with living-room CO2 well above the home's baseline."""
    return occupancy_episodes(tables.READINGS.read(spark, data_dir))


def query_ventilation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings where living-room CO2 drops sharply while the temperature falls."""
    return ventilation_events(tables.READINGS.read(spark, data_dir))
