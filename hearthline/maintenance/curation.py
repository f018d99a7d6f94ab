"""Build the curated series for analytics: remove faulty values, resample and smooth."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.analytics.series import resample_and_fill, smooth_slots
from hearthline.maintenance.merging import DAY_KEY, join_on_day_key
from hearthline.quality.probes import sensor_spikes, stuck_sensors
from hearthline.schema import MEASURES, READING_KEY
from hearthline.sources import files, tables
from hearthline.sources.scratch import materialize_as_parquet, new_workspace

# Each removal reason is also the name of a bitmask column with one bit per measure.
REMOVAL_REASONS = ("spike", "stuck")


class CurationResult(NamedTuple):
    """The stored output tables: the curated ``series`` and the values ``removed`` from it."""

    series: DataFrame
    removed: DataFrame


def _with_fault_flags(readings: DataFrame) -> DataFrame:
    measure_index = (
        F.array_position(F.lit(list(MEASURES)), F.col("measure")).cast("int") - 1
    )
    measure_bit = F.call_function("shiftleft", F.lit(1), measure_index)
    spikes = (
        sensor_spikes(readings)
        .groupBy(*READING_KEY)
        .agg(F.bit_or(measure_bit).alias("spike"))
    )
    # Stuck runs last hours, so each day's list holds only a few per sensor.
    stuck_runs = (
        stuck_sensors(readings)
        .withColumn(
            "reading_date", F.expr("explode(sequence(date(run_start), date(run_end)))")
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.collect_list(
                F.struct("run_start", "run_end", measure_bit.alias("bit"))
            ).alias("runs")
        )
    )
    in_run = "ts >= run.run_start AND ts <= run.run_end"
    stuck_mask = f"aggregate(runs, 0, (bits, run) -> bits | if({in_run}, run.bit, 0))"
    # A run can span nulls, which must not be flagged as stuck.
    not_null_mask = " | ".join(
        f"if({name} IS NULL, 0, {1 << i})" for i, name in enumerate(MEASURES)
    )
    return (
        join_on_day_key(
            readings, materialize_as_parquet(stuck_runs, "stuck-runs"), "left"
        )
        .withColumn("stuck", F.expr(f"{stuck_mask} & ({not_null_mask})"))
        .join(materialize_as_parquet(spikes, "spikes"), list(READING_KEY), "left")
        .select(*READING_KEY, *MEASURES, *REMOVAL_REASONS)
        .fillna(0, list(REMOVAL_REASONS))
    )


def _get_removed_values(flagged: DataFrame) -> DataFrame:
    values = flagged.where("spike | stuck != 0").select(
        *READING_KEY,
        *REMOVAL_REASONS,
        F.posexplode(F.array(*MEASURES)).alias("place", "value"),
    )
    reason = F.concat_ws(
        ",", *(F.when(F.bit_get(name, "place") == 1, name) for name in REMOVAL_REASONS)
    )
    measure = F.lit(list(MEASURES))[F.col("place")]
    with_reasons = values.select(
        *READING_KEY, measure.alias("measure"), "value", reason.alias("reason")
    )
    return with_reasons.where("reason != ''")


def curate_readings(readings: DataFrame, location: str) -> CurationResult:
    """Overwrite the ``series`` and ``removed`` tables under ``location``, leaving the input intact.

    Spikes and stuck-sensor runs are both detected on the original values and set to null. The
    result is resampled to 15-minute slots, with short gaps filled, and smoothed over one hour.
    Each slot also reports its number of original ``readings`` and of removed values.
    """
    flagged = _with_fault_flags(readings)
    fault_mask = F.col("spike").bitwiseOR(F.col("stuck"))

    def null_if_faulty(index: int, name: str) -> Column:
        return F.when(F.bit_get(fault_mask, F.lit(index)) == 0, F.col(name)).alias(name)

    cleaned = flagged.select(
        *READING_KEY,
        F.bit_count(fault_mask).alias("removed_values"),
        *(null_if_faulty(index, name) for index, name in enumerate(MEASURES)),
    )
    series = smooth_slots(resample_and_fill(cleaned, totals=["removed_values"]))
    removed = files.overwrite_table(_get_removed_values(flagged), f"{location}/removed")
    return CurationResult(files.overwrite_table(series, f"{location}/series"), removed)


def query_curate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each home's filled, smoothed series without spikes or stuck values."""
    readings = tables.READINGS.read(spark, data_dir)
    return curate_readings(readings, new_workspace(spark, "curated")).series
