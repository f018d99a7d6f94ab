"""Indoor comfort metrics: air change rate, mould risk and free cooling potential.

Readings are first resampled to clock-aligned 15-minute slots, so the metrics do not depend on the
sampling interval. Results are grouped by calendar year and month.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions import climate, clock
from hearthline.operators.chunks import CHUNK_COLUMN, IS_OWN_COLUMN, chunk_with_overlap
from hearthline.schema import INDOOR_ROOMS, READING_KEY
from hearthline.sources import tables

# Magnus formula coefficients for saturation vapour pressure over water.
_MAGNUS_COEFFICIENT = 17.62
_MAGNUS_OFFSET_CELSIUS = 243.12

_SLOTS_PER_HOUR = clock.HOUR // clock.QUARTER_HOUR


def _group_by_slot(readings: DataFrame) -> GroupedData:
    return readings.groupBy(
        "home_id", clock.floor_to("ts", clock.QUARTER_HOUR).alias("ts")
    )


def _group_by_month(slots: DataFrame, *keys: str) -> GroupedData:
    return slots.groupBy("home_id", *keys, clock.month_start("ts").alias("month_start"))


def _slots_to_hours(slot_count: Column) -> Column:
    return climate.samples_to_hours(slot_count, clock.QUARTER_HOUR)


def compute_air_change_rate(readings: DataFrame, min_excess: float = 100) -> DataFrame:
    """Estimate air changes per hour for each indoor room from its CO2 decay.

    Once a room is unoccupied, its CO2 excess over outdoor air decays exponentially at that rate.
    A decay is a one-hour window in which the excess decreases every 15 minutes and stays at or
    above ``min_excess``, which excludes sensor noise. Each slot uses its minimum excess to be
    robust to spikes.
    """
    excess_aggs = [
        F.expr(f"min(air_{room} - air_exterieur) AS {room}") for room in INDOOR_ROOMS
    ]
    slots = (
        _group_by_slot(readings)
        .agg(*excess_aggs)
        .unpivot(list(READING_KEY), list(INDOOR_ROOMS), "room", "excess")
        .where(F.col("excess") >= climate.decimal_literal(min_excess))
        .withColumn("excess", F.col("excess").cast("double"))
    )
    room_window = Window.partitionBy("home_id", "room", CHUNK_COLUMN).orderBy("ts")
    excess_series = [
        F.lead("excess", offset).over(room_window)
        for offset in range(_SLOTS_PER_HOUR + 1)
    ]
    expected_end_ts = F.col("ts") + clock.interval(clock.HOUR)
    is_decay = F.lead("ts", _SLOTS_PER_HOUR).over(room_window) == expected_end_ts
    for previous, current in pairwise(excess_series):
        is_decay &= current < previous
    decays = (
        chunk_with_overlap(slots, after=clock.HOUR)
        .withColumn(
            "rate", F.when(is_decay, F.log(excess_series[0] / excess_series[-1]))
        )
        .where(F.col(IS_OWN_COLUMN) & F.col("rate").isNotNull())
    )
    return _group_by_month(decays, "room").agg(
        F.count("*").alias("decays"),
        F.avg("rate").alias("avg_air_changes"),
        F.max("rate").alias("max_air_changes"),
    )


def _relative_saturation_pressure(temperature: Column) -> Column:
    """Return the saturation vapour pressure at ``temperature``, relative to 0 degrees Celsius."""
    return F.exp(
        _MAGNUS_COEFFICIENT * temperature / (_MAGNUS_OFFSET_CELSIUS + temperature)
    )


def damp_hours(
    readings: DataFrame, wall_factor: float = 0.7, threshold: float = 80
) -> DataFrame:
    """Compute monthly hours of mould risk on each indoor room's coldest wall.

    The wall temperature is the outdoor temperature plus ``wall_factor`` times the indoor-outdoor
    difference. Relative humidity rises as air cools at the wall, and counts as damp at or above
    ``threshold`` per cent. Implausible sensor values are excluded.
    """
    sensor_cols = [
        f"{metric}_{room}"
        for room in INDOOR_ROOMS
        for metric in ("temperature", "humidity")
    ]
    slots = _group_by_slot(readings).agg(
        *(
            F.avg(climate.null_if_implausible(name)).alias(name)
            for name in (*sensor_cols, "temperature_exterieur")
        )
    )

    def estimate_wall_humidity(room: str) -> Column:
        indoor_temp = F.col(f"temperature_{room}")
        outdoor_temp = F.col("temperature_exterieur")
        wall_temp = outdoor_temp + wall_factor * (indoor_temp - outdoor_temp)
        return F.col(f"humidity_{room}") * (
            _relative_saturation_pressure(indoor_temp)
            / _relative_saturation_pressure(wall_temp)
        )

    wall_humidity = (
        slots.withColumns({room: estimate_wall_humidity(room) for room in INDOOR_ROOMS})
        .unpivot(list(READING_KEY), list(INDOOR_ROOMS), "room", "humidity")
        .dropna(subset="humidity")
    )
    return _group_by_month(wall_humidity, "room").agg(
        _slots_to_hours(F.count("*")).alias("hours_observed"),
        _slots_to_hours(F.count_if(F.col("humidity") >= threshold)).alias("damp_hours"),
        F.avg("humidity").alias("avg_wall_humidity"),
    )


def free_cooling_hours(
    readings: DataFrame,
    threshold: float = climate.HOT_OFFICE_THRESHOLD,
    margin: float = 3,
) -> DataFrame:
    """Compute monthly office hours at or above ``threshold``, and how many allow free cooling.

    Free cooling (opening a window) requires outdoor air at least ``margin`` degrees cooler. The
    remaining hours need air conditioning.
    """
    temp_difference = F.col("temperature_bureau") - F.col("temperature_exterieur")
    slots = _group_by_slot(readings.where(climate.is_hot(threshold))).agg(
        F.bool_or(temp_difference >= climate.decimal_literal(margin)).alias("is_free")
    )
    return _group_by_month(slots).agg(
        _slots_to_hours(F.count("*")).alias("hot_hours"),
        _slots_to_hours(F.count_if("is_free")).alias("free_cooling_hours"),
    )


def query_air_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indoor room's monthly ventilation rate in air changes per hour."""
    return compute_air_change_rate(tables.READINGS.read(spark, data_dir))


def query_damp_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly hours of mould risk on each indoor room's coldest wall."""
    return damp_hours(tables.READINGS.read(spark, data_dir))


def query_free_cooling_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each office's hours of extreme heat in which an open window could have cooled it."""
    return free_cooling_hours(tables.READINGS.read(spark, data_dir))
