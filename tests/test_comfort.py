"""Tests for ventilation, damp and cooling metrics against known physical values."""

from __future__ import annotations

import math

import pytest

from hearthline.analytics import comfort
from tests.support import make_df, reading, collect_sorted


def test_air_change_rate_matches_exponential_decay_across_midnight(spark):
    rows = [
        reading(
            23 * 60 + minute,
            air_exterieur=400,
            air_salon=400 + 1600 * math.exp(-minute / 120),
        )
        for minute in range(0, 135, 15)
    ]
    ((room, decay_count, rate),) = collect_sorted(
        comfort.compute_air_change_rate(make_df(spark, "sensor_readings", rows)),
        *("room", "decays", "avg_air_changes"),
    )
    assert (room, decay_count) == ("salon", 5) and rate == pytest.approx(0.5)


def test_damp_hours_depend_on_wall_temperature(spark):
    room_measures = {"default": None, "temperature_chambre": 20, "humidity_chambre": 60}
    rows = [
        reading("2025-01-01", temperature_exterieur=0, **room_measures),
        reading("2025-07-01", temperature_exterieur=20, **room_measures),
        reading("2025-08-01", temperature_exterieur=-40, **room_measures),
    ]
    winter, summer = collect_sorted(
        comfort.damp_hours(make_df(spark, "sensor_readings", rows))
    )
    # Saturation vapour pressure is 2339 Pa at 20 degrees (room) and 1599 Pa at 14 degrees (wall).
    assert winter[3:] == pytest.approx((0.25, 0.25, 60 * 2339 / 1599), abs=0.1)
    assert summer[3:] == (0.25, 0, 60)


def test_free_cooling_counts_each_hot_interval_once_and_requires_cooler_outdoor_air(
    spark,
):
    outdoor_temperatures = {0: 24, 5: 24, 15: "24.01", 30: None}
    rows = [
        reading(minute, temperature_bureau=27, temperature_exterieur=temperature)
        for minute, temperature in outdoor_temperatures.items()
    ]
    hours_df = comfort.free_cooling_hours(
        make_df(spark, "sensor_readings", [*rows, reading(45)])
    )
    assert collect_sorted(hours_df, "hot_hours", "free_cooling_hours") == [(0.75, 0.25)]
