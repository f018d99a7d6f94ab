"""Metrics and thresholds shared by the climate analytics."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.functions.clock import HOUR, QUARTER_HOUR
from hearthline.functions.stats import to_float

# Analytics defaults: the sampling interval, the inclusive range of night hours, and the
# office temperature threshold for extreme heat.
SAMPLING_INTERVAL = QUARTER_HOUR
NIGHT_HOURS = (2, 6)
HOT_OFFICE_THRESHOLD = 27

# Ranges for a working sensor. Error codes such as -40, 85, 0 and 5000 fall outside them.
_PLAUSIBLE_RANGES = {"temperature": (-35, 60), "humidity": (1, 100), "air": (250, 4500)}
_PLAUSIBLE_INDOOR_RANGES = {**_PLAUSIBLE_RANGES, "temperature": (3, 50)}


def decimal_literal(number: float | Decimal) -> Column:
    """Return a decimal literal, allowing exact comparison and Parquet predicate pushdown."""
    return F.lit(Decimal(str(number)))


def plausible_range(measure: str) -> tuple[int, int]:
    """Return the minimum and maximum values a working sensor can report for this measure."""
    metric, room = measure.split("_")
    return (_PLAUSIBLE_RANGES if room == "exterieur" else _PLAUSIBLE_INDOOR_RANGES)[
        metric
    ]


def null_if_implausible(measure: str) -> Column:
    """Return the measure as a double, or null if it is outside its plausible range."""
    value = to_float(measure)
    return F.when(value.between(*plausible_range(measure)), value)


def is_night(hours: tuple[int, int] = NIGHT_HOURS) -> Column:
    """Check whether a reading's hour is in the inclusive range, which may cross midnight."""
    start_hour, end_hour = hours
    hour = F.hour("ts")
    return (
        hour.between(start_hour, end_hour)
        if start_hour <= end_hour
        else (hour >= start_hour) | (hour <= end_hour)
    )


def is_hot(
    threshold: float | Decimal = HOT_OFFICE_THRESHOLD,
    measure: str = "temperature_bureau",
) -> Column:
    """Check whether the measure is at or above the threshold."""
    return F.col(measure) >= decimal_literal(threshold)


def heat_excess() -> Column:
    """Return the office temperature minus the living room temperature."""
    return F.col("temperature_bureau") - F.col("temperature_salon")


def humidity_gap() -> Column:
    """Return the office humidity minus the living room humidity."""
    return F.col("humidity_bureau") - F.col("humidity_salon")


def warmth_kept() -> Column:
    """Return the living room temperature minus the outdoor temperature."""
    return F.col("temperature_salon") - F.col("temperature_exterieur")


def samples_to_hours(
    sample_count: Column, sampling_interval: timedelta = SAMPLING_INTERVAL
) -> Column:
    """Convert a sample count to hours at the given sampling interval."""
    return sample_count / (HOUR / sampling_interval)
