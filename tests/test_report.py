"""Test the six analytics and their report on boundary cases with hand-computed expected values."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from hearthline.analytics import drying, monthly, peaks, steps
from hearthline.analytics.report import write_report
from tests.support import make_df, reading, collect_sorted, write_table

COLUMNS = (
    "temperature_salon",
    "humidity_salon",
    "air_salon",
    "temperature_bureau",
    "humidity_bureau",
    "temperature_exterieur",
)
BOUNDARIES = {
    "2023-08-18 01:45": (26.0, 55, 2000, 27.0, 52, 18.0),
    "2023-08-18 02:00": (26.01, 56, 2100, 26.99, 53, 18.0),
    "2023-08-18 06:45": (25.0, 57, 2400, 28.0, 50, 18.0),
    "2023-08-19 07:00": (24.0, 54, 2400, 28.0, 46, 20.0),
    "2023-09-01 03:00": (20.0, 50, 1800, 20.2, 49, 21.0),
    "2023-09-01 03:15": (19.9, 52, 1800, 20.1, 50, 20.91),
    "2023-10-05 12:00": (20.2, 60, 2300, 20.4, 57, 10.0),
    "2023-11-01 04:00": (19.0, 54, 2200, 18.0, 55, 8.0),
    "2023-11-02 04:00": (18.0, 56, 1900, 17.5, 56, 8.0),
    "2023-11-02 23:45": (18.5, 55, 1950, 19.0, 52, 7.0),
    "2024-08-18 12:00": (27.0, 53, 1700, 30.0, 47, 31.0),
}
ROWS = [reading(ts, **dict(zip(COLUMNS, values))) for ts, values in BOUNDARIES.items()]
RUN_TIME = datetime(2026, 1, 2, 3, 4, 5)


@pytest.fixture(scope="module")
def readings(spark):
    return make_df(spark, "sensor_readings", ROWS)


def collect_without_home_id(df):
    return collect_sorted(df.drop("home_id"))


def test_summary_aggregates_same_month_across_years(readings):
    assert collect_without_home_id(monthly.monthly_summary(readings)) == [
        (8, 25.60, 28.00, 55.00, 49.60, 2120),
        (9, 19.95, 20.15, 51.00, 49.50, 1800),
        (10, 20.20, 20.40, 60.00, 57.00, 2300),
        (11, 18.50, 18.17, 55.00, 54.33, 2017),
    ]


def test_correlation_is_null_for_stuck_sensor_or_single_reading(readings):
    expected = [(8, 0.590), (9, None), (10, None), (11, -0.933)]
    assert (
        collect_without_home_id(monthly.compute_monthly_correlation(readings))
        == expected
    )
    shifted_df = readings.withColumn("air_salon", readings.air_salon + 10**11)
    assert (
        collect_without_home_id(monthly.compute_monthly_correlation(shifted_df))
        == expected
    )


def test_night_differential_covers_2am_to_7am_and_rounds_half_away_from_zero(readings):
    assert collect_without_home_id(monthly.compute_night_differential(readings)) == [
        (8, 7.51),
        (9, -1.01),
        (11, 10.5),
    ]


def test_hot_hours_threshold_is_inclusive(readings):
    assert collect_without_home_id(monthly.compute_hours_above_threshold(readings)) == [
        (8, 1.0)
    ]
    all_homes_df = monthly.compute_hours_above_threshold(
        readings, (), 26.99, cadence=timedelta(minutes=6)
    )
    assert collect_sorted(all_homes_df) == [(8, 0.5)]


def test_equal_differences_tie_despite_floating_point_error(readings):
    assert collect_without_home_id(drying.tail_contrast(readings)) == [(-1.0, -8.0)]


def test_single_reading_falls_in_lower_tail(spark):
    single_row_df = make_df(spark, "sensor_readings", ROWS[:1])
    assert collect_sorted(drying.compute_fleet_tail_contrast(single_row_df)) == [
        (1, 0, -3.0, None)
    ]


def test_peak_days_breaks_ties_by_earliest_date(readings):
    ranked = [
        (str(day), *metrics)
        for _, day, *metrics in collect_without_home_id(peaks.peak_days(readings))
    ]
    assert ranked == [
        ("2023-08-18", 2400, 25.67),
        ("2023-08-19", 2400, 24.00),
        ("2023-10-05", 2300, 20.20),
        ("2023-11-01", 2200, 19.00),
        ("2023-11-02", 1950, 18.25),
    ]


def test_report_is_overwritten_and_sorted_by_home_section_and_line(
    spark, readings, tmp_path
):
    write_report(readings, str(tmp_path))
    two_homes_df = make_df(
        spark, "sensor_readings", [reading(0, home_id=2, default=None), *ROWS]
    )
    lines = write_report(two_homes_df, str(tmp_path), RUN_TIME)

    text = "".join(
        part.read_text("utf-8") for part in sorted(tmp_path.glob("*.txt"))
    ).splitlines()
    assert text == [
        row[-1]
        for row in collect_sorted(lines, "home_id", "section_no", "line_no", "line")
    ]
    assert text[0] == "Climate report for home 1, generated 2026-01-02 03:04"
    assert {
        "   Month 8: living room 25.60 °C, office 28.00 °C; humidity 55.00 % and 49.60 %; CO2 2120",
        "   Month 8: correlation 0.590",
        "   Month 9: correlation n/a",
        "   Month 9: difference -1.01 °C",
        "   Month 8: 1.00 hours",
        "   -1.00 points while the office is coolest, -8.00 points while it is hottest",
        "   Day 2023-08-19: CO2 peaked at 2400.0 with a mean temperature of 24.00 °C",
    } <= set(text)
    empty_home = collect_sorted(lines.where("home_id = 2"), "section_no", "line_no")
    assert empty_home == sorted(
        [*((section, 0) for section in range(7)), (1, 1), (2, 1), (5, 1)]
    )


def test_report_timestamp_and_formatting_steps(spark, tmp_path):
    write_table(tmp_path, "sensor_readings", ROWS[:1])
    timestamped_df = steps.query_run_timestamp(spark, str(tmp_path), RUN_TIME)
    assert collect_sorted(timestamped_df) == [(1, ROWS[0]["ts"], "2026-01-02 03:04")]
    ((_, _, line),) = collect_sorted(steps.query_format_rows(spark, str(tmp_path)))
    assert line.startswith("   Month 8: living room 26.00 °C, office 27.00 °C")
