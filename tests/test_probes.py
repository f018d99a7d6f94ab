"""Test that block pruning in the sensor quality checks causes no false negatives or positives."""

from __future__ import annotations

import statistics
from datetime import timedelta
from itertools import accumulate, product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hearthline.quality.probes import sensor_spikes, stuck_sensors
from tests.support import at, make_df, reading, collect_sorted

# Each step is (minutes since the previous reading, temperature).
STEPS = st.lists(
    st.tuples(
        st.sampled_from([15, 15, 15, 60, 60, 200, 5000]),
        st.sampled_from([20] * 12 + [30, 31, 9, None]),
    ),
    min_size=200,
)


def salon(spark, minutes, temps):
    rows = [
        reading(m, default=None, temperature_salon=t) for m, t in zip(minutes, temps)
    ]
    return make_df(spark, "sensor_readings", rows)


@given(STEPS)
def test_spikes_match_five_point_rolling_median_reference(spark, steps):
    minutes = list(accumulate(gap for gap, _ in steps))
    temps = [value for _, value in steps]
    times, values = zip(*((at(m), t) for m, t in zip(minutes, temps) if t is not None))
    expected = [
        (times[n], values[n], median)
        for n in range(2, len(values) - 2)
        if abs(values[n] - (median := statistics.median(values[n - 2 : n + 3]))) > 10
    ]
    result = sensor_spikes(salon(spark, minutes, temps))
    assert collect_sorted(result, "ts", "spike_value", "local_median") == expected


@pytest.mark.parametrize("max_gap", [timedelta(hours=1), timedelta(hours=4)])
def test_stuck_sensor_threshold_is_exactly_six_hours_at_any_start_offset(
    spark, max_gap
):
    minutes, temps, expected = [], [], []
    for trial, (offset, duration) in enumerate(
        product((0, 1, 90, 179, 1300), (359, 360))
    ):
        run_start = trial * 3 * 1440 + offset
        run_end = run_start + duration
        minutes += [run_start - 1, *range(run_start, run_end, 60), run_end, run_end + 1]
        temps += [19, *[20] * 7, 21]
        expected += [(at(run_start), at(run_end), 7)] * (duration == 360)
    result = stuck_sensors(salon(spark, minutes, temps), max_gap=max_gap)
    assert collect_sorted(result, "run_start", "run_end", "readings") == expected
