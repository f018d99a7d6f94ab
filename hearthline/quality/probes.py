"""Detect sensor faults that pass validation: stuck values, spikes, bad placement, level shifts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions import clock, stats
from hearthline.operators import ranks
from hearthline.operators.chunks import build_time_series
from hearthline.operators.joins import (
    SALT_MASK,
    join_periods,
    join_salted,
    salt_mask_agg,
)
from hearthline.operators.reshape import (
    unpivot_measures,
    decimals_as_doubles,
    filter_not_null,
)
from hearthline.operators.runs import find_runs, has_min_duration
from hearthline.operators.sequences import filter_by_neighbours
from hearthline.schema import MEASURES, READING_KEY, ROOMS
from hearthline.sources import tables
from hearthline.sources.scratch import materialize_as_parquet, materialize

# Maximum allowed deviation from the rolling median, per metric.
SPIKE_LIMITS = {"temperature": 10, "humidity": 25, "air": 1000}

_PROBE_KEY = ("home_id", "measure")

# Short enough that changes due to weather and heating stay within the spike limits.
_SPIKE_BLOCK = timedelta(hours=8)

# Relative tolerance for treating split scores as tied, to absorb floating-point error.
_TIE_TOLERANCE = 1e-11


def _expr_for_measure(expressions: Mapping[str, str]) -> Column:
    """Build a CASE expression that selects the SQL expression for each row's ``measure``."""
    branches = " ".join(
        f"WHEN '{name}' THEN {expr}" for name, expr in expressions.items()
    )
    return F.expr(f"CASE measure {branches} END")


def _aggregate_by_block(
    readings: DataFrame, block_size: timedelta, aggregates: Mapping[str, str]
) -> DataFrame:
    """Compute each measure's SQL aggregate as ``value``, per home, ``measure`` and time block."""
    blocks = readings.groupBy(
        "home_id", clock.period_index("ts", block_size).alias("block")
    ).agg(*(F.expr(aggregate).alias(name) for name, aggregate in aggregates.items()))
    return unpivot_measures(blocks, ["home_id", "block"], list(aggregates))


def _get_suspect_values(
    readings: DataFrame,
    suspect_blocks: DataFrame,
    block_size: timedelta,
    is_busy: Column | None,
) -> DataFrame:
    """Return one row per non-null ``value`` for the suspect sensors and time blocks.

    Faults are rare, so pruning healthy blocks first avoids running the window functions over
    twelve rows per reading.
    """
    measures_by_block = suspect_blocks.groupBy("home_id", "block").agg(
        F.collect_set("measure").alias("measures")
    )
    with_block = readings.withColumn("block", clock.period_index("ts", block_size))
    value = _expr_for_measure({name: name for name in MEASURES})
    return (
        join_periods(
            with_block,
            materialize_as_parquet(measures_by_block, "suspects"),
            ["home_id", "block"],
            is_busy,
            "inner",
        )
        .withColumn("measure", F.explode("measures"))
        .select(*READING_KEY, "measure", value.alias("value"))
        .dropna(subset="value")
    )


def stuck_sensors(
    readings: DataFrame,
    min_duration: timedelta = timedelta(hours=6),
    max_gap: timedelta = clock.HOUR,
) -> DataFrame:
    """Find runs in which a sensor repeats the same value for at least ``min_duration``.

    Nulls are skipped. A gap longer than ``max_gap`` ends a run.
    """
    series = build_time_series(readings, *_PROBE_KEY)
    block_size = min_duration / 2
    if max_gap < block_size:
        # A qualifying run covers at least one full block, and its ends lie in the adjacent blocks.
        # Hashes are faster to compare than decimals, and a collision only adds a block to check.
        hashes = {name: f"if({name} IS NULL, NULL, hash({name}))" for name in MEASURES}
        is_constant = {
            name: f"min({hash_expr}) = max({hash_expr})"
            for name, hash_expr in hashes.items()
        }
        constant_blocks = _aggregate_by_block(readings, block_size, is_constant).where(
            "value"
        )
        suspect_blocks = constant_blocks.withColumn(
            "block", F.expr("explode(sequence(block - 1, block + 1))")
        )
        values = _get_suspect_values(
            readings, suspect_blocks, block_size, series.is_busy
        )
    else:
        values = unpivot_measures(readings, READING_KEY)

    return find_runs(
        values, series, "value", has_min_duration(min_duration), max_gap
    ).select(
        *_PROBE_KEY,
        "run_start",
        "run_end",
        F.col("run_length").alias("readings"),
        F.col("value").cast("double").alias("stuck_value"),
    )


def sensor_spikes(
    readings: DataFrame, limits: Mapping[str, float] = SPIKE_LIMITS
) -> DataFrame:
    """Find values that deviate from a five-point rolling median by more than their metric's limit.

    The window holds the value and two non-null values on each side, regardless of time gaps.
    """
    thresholds = {
        f"{metric}_{room}": limits[metric] for room in ROOMS for metric in limits
    }
    # A spike deviates from three of its four neighbours, so a block of four or more values whose
    # range is within the limit cannot contain one. Such blocks are needed only when adjacent to a
    # block that might. The window processes one row per block, regardless of the sampling rate.
    may_spike = {
        name: f"count({name}) BETWEEN 1 AND 3 OR max({name}) - min({name}) > {threshold}BD"
        for name, threshold in thresholds.items()
    }
    neighbour_window = (
        Window.partitionBy(*_PROBE_KEY).orderBy("block").rowsBetween(-1, 1)
    )
    suspect_blocks = (
        _aggregate_by_block(readings, _SPIKE_BLOCK, may_spike)
        .withColumn("is_needed", F.max("value").over(neighbour_window))
        .where("is_needed")
    )

    limit = _expr_for_measure(
        {name: f"{threshold}BD" for name, threshold in thresholds.items()}
    )
    offsets = {"before_2": -2, "before_1": -1, "after_1": 1, "after_2": 2}
    median = F.sort_array(F.array("value", *offsets))[2]
    has_full_window = F.col("before_2").isNotNull() & F.col("after_2").isNotNull()
    # Check the adjacent values first to skip the sort for almost every row.
    has_jump = F.expr("greatest(abs(value - before_1), abs(value - after_1))") > limit
    is_spike = has_full_window & has_jump & (F.abs(F.col("value") - median) > limit)
    series = build_time_series(readings, *_PROBE_KEY)
    values = _get_suspect_values(readings, suspect_blocks, _SPIKE_BLOCK, series.is_busy)
    spikes = filter_by_neighbours(values, series, "value", offsets, is_spike)
    value_columns = (F.col("value").alias("spike_value"), median.alias("local_median"))
    return decimals_as_doubles(spikes.select(*READING_KEY, "measure", *value_columns))


def outdoor_peer_deviation(readings: DataFrame, min_homes: int = 3) -> DataFrame:
    """Summarize how each home's hourly outdoor temperature deviates from the median of all homes.

    Only hours with values from at least ``min_homes`` homes are compared. This reveals sensors
    placed in the sun or against a warm wall.
    """
    hourly_means = materialize(
        filter_not_null(readings, "temperature_exterieur")
        .groupBy("home_id", clock.period_index("ts", clock.HOUR).alias("hour"))
        .agg(stats.mean("temperature_exterieur").alias("value"))
    )
    counts = ranks.value_counts(
        hourly_means, ["hour"], "value", salt_mask_agg("home_id")
    )
    peer_medians = (
        ranks.with_ranks(counts, ["hour"], "value", ranks.COARSE_SLICES)
        .where(F.col("rows_total") >= min_homes)
        .groupBy("hour")
        .agg(
            ranks.median("value").alias("peer_median"),
            F.bit_or(SALT_MASK).alias(SALT_MASK),
        )
    )
    deviation = F.col("value") - F.col("peer_median")
    return (
        join_salted(hourly_means, peer_medians, ["hour"], "home_id", "inner")
        .groupBy("home_id")
        .agg(
            F.count("*").alias("hours_compared"),
            F.avg(deviation).alias("mean_deviation"),
            F.avg(F.abs(deviation)).alias("mean_abs_deviation"),
            F.max(F.abs(deviation)).alias("max_abs_deviation"),
        )
    )


def level_shifts(readings: DataFrame, min_days: int = 2) -> DataFrame:
    """Find the most likely calibration shift date for each bedroom and office thermometer.

    The daily mean offsets from the living room are split at the change point that minimizes the
    squared error, with at least ``min_days`` on each side. Ties resolve to the earliest date.
    The windows process one row per day, regardless of the sampling rate.
    """
    rooms = ["chambre", "bureau"]
    daily_levels = (
        readings.groupBy("home_id", clock.date_of("ts").alias("shift_date"))
        .agg(
            *(
                F.expr(f"avg(temperature_{room} - temperature_salon) AS {room}")
                for room in rooms
            )
        )
        .unpivot(["home_id", "shift_date"], rooms, "room", "level")
        .dropna(subset="level")
    )
    date_window = Window.partitionBy("home_id", "room").orderBy("shift_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    # Subtract the first day's level so a stable sensor has exactly zero drift and all splits tie.
    drift = (F.col("level") - F.col("first_level")).cast("double")
    days_after = F.col("day_count") - F.col("days_before")
    drift_before = F.col("sum_before") / F.col("days_before")
    drift_after = (F.col("sum_all") - F.col("sum_before")) / days_after
    best_splits = (
        daily_levels.withColumn("first_level", F.first("level").over(full_window))
        .withColumns(
            {
                "day_count": F.count("*").over(full_window),
                "days_before": F.count("*").over(preceding_window),
                "sum_all": F.sum(drift).over(full_window),
                "sum_before": F.sum(drift).over(preceding_window),
            }
        )
        .where(F.least("days_before", days_after) >= min_days)
        .withColumn(
            "gain",
            F.col("days_before") * days_after * (drift_after - drift_before) ** 2,
        )
        .withColumn("best_gain", F.max("gain").over(full_window))
        .where(F.col("gain") >= F.col("best_gain") * (1 - _TIE_TOLERANCE))
    )
    first_level = F.col("first_level").cast("double")
    return ranks.top_n_per_group(
        best_splits, ["home_id", "room"], ["shift_date"], 1, "choice"
    ).select(
        "home_id",
        "room",
        "day_count",
        "shift_date",
        (first_level + drift_before).alias("mean_before"),
        (first_level + drift_after).alias("mean_after"),
    )


def query_stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that repeat the same value for six hours or more."""
    return stuck_sensors(tables.READINGS.read(spark, data_dir))


def query_sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find isolated outliers that could be mistaken for real peaks or high temperatures."""
    return sensor_spikes(tables.READINGS.read(spark, data_dir))


def query_outdoor_peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each home's outdoor temperature with the hourly median of all homes."""
    return outdoor_peer_deviation(tables.READINGS.read(spark, data_dir))


def query_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely calibration shift for each bedroom and office thermometer."""
    return level_shifts(tables.READINGS.read(spark, data_dir))
