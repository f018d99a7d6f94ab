"""Test that results do not depend on the magnitude, scale or text format of numeric inputs."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest

from hearthline.analytics import insulation, monthly, report, rooms
from hearthline.catalog import discover_queries
from hearthline.models import anomalies, office_load
from tests.support import (
    HEADER,
    csv_line,
    make_df,
    message,
    payload,
    reading,
    collect_sorted,
    write_table,
)

_RANDOM = random.Random(0)
X = np.array([_RANDOM.randrange(40) for _ in range(200)])
Y = np.array([_RANDOM.randrange(30) - 2 * x for x in X[:-1]] + [900])
CORRELATION = np.corrcoef(X, Y)[0, 1]

shifted_and_scaled = pytest.mark.parametrize(
    ("shift", "scale"), [("50", "1e-13"), ("1e9", "1e-5"), ("0", "1e-17")]
)


def make_readings_df(
    spark, x_col: str, y_col: str, shift: str, scale: str, minutes: float = 1
):
    rows = [
        reading(
            120 + n * minutes,
            1,
            0,
            **{x_col: Decimal(shift) + x * Decimal(scale), y_col: y},
        )
        for n, (x, y) in enumerate(zip(X.tolist(), Y.tolist()))
    ]
    return make_df(spark, "sensor_readings", rows).repartition(3)


@shifted_and_scaled
def test_correlations(spark, shift, scale):
    readings = make_readings_df(
        spark, "air_salon", "humidity_salon", shift, scale, minutes=60
    )
    rounded = [(round(CORRELATION, 3),)]
    assert (
        collect_sorted(monthly.compute_monthly_correlation(readings), "correlation")
        == rounded
    )
    assert (
        collect_sorted(monthly.fleet_monthly_overview(readings), "correlation")
        == rounded
    )
    assert (
        collect_sorted(
            report.compute_report_values(readings).where("section_no = 2"), "value_1"
        )
        == rounded
    )
    actual = collect_sorted(rooms.correlation_matrix(readings).dropna(), "correlation")
    assert actual == [(pytest.approx(CORRELATION, abs=1e-12),)]


@shifted_and_scaled
def test_heat_loss_and_thermal_lag(spark, shift, scale):
    columns = ("temperature_exterieur", "temperature_salon")
    ((_, _, *fit),) = collect_sorted(
        insulation.fit_heat_loss(make_readings_df(spark, *columns, shift, scale))
    )
    slope, intercept = np.polyfit(X, Y, 1) / [float(scale), 1]
    assert fit == pytest.approx(
        [intercept - slope * float(shift), slope, CORRELATION**2]
    )
    lags = insulation.thermal_lag(
        make_readings_df(spark, *columns, shift, scale, minutes=60)
    )
    assert lags.where("lag_hours = 0").first().correlation == pytest.approx(CORRELATION)


@shifted_and_scaled
def test_anomaly_scores(spark, shift, scale):
    z = np.array([(values[-1] - values.mean()) / values.std() for values in (X, Y)])
    score = z @ np.linalg.inv(np.corrcoef(X, Y) + 0.01 * np.eye(2)) @ z
    anomalies_df = anomalies.detect_anomalous_readings(
        make_readings_df(spark, "air_salon", "air_bureau", shift, scale)
    )
    assert collect_sorted(anomalies_df, "score") == [(pytest.approx(score),)]


@shifted_and_scaled
def test_huber_slope(spark, shift, scale):
    baseline_fit, transformed_fit = (
        office_load.fit_robust_drying_slope(
            make_readings_df(spark, "temperature_bureau", "humidity_bureau", *transform)
        ).first()
        for transform in (("0", "1"), (shift, scale))
    )
    assert baseline_fit.slope == pytest.approx(-2, abs=0.2)
    assert transformed_fit.slope * float(scale) == pytest.approx(baseline_fit.slope)


def test_quoted_and_unquoted_json_numbers_are_equal(spark, tmp_path):
    digits = "47.176666666666667"
    quoted = payload(air_salon=digits)
    unquoted = quoted.replace(f'"{digits}"', digits)
    write_table(tmp_path, "sensor_messages", [message(0, quoted), message(1, unquoted)])
    write_table(tmp_path, "sensor_readings", [reading(0, air_salon=digits)])
    write_table(tmp_path, "raw_lines", [(1, "p/a.txt", 1, unquoted)])
    upload = [HEADER, csv_line("2025-01-01", air_salon=digits)]
    write_table(tmp_path, "source_lines", [(1, 1, *line) for line in enumerate(upload)])

    def run_query(name: str, *columns: str) -> list[tuple]:
        return collect_sorted(discover_queries()[name](spark, str(tmp_path)), *columns)

    assert run_query("reading_revisions") == []
    assert run_query("reconcile_source_with_raw", "matching", "differing") == [(1, 0)]
    assert run_query("upsert_readings", "outcome") == [("unchanged",)]
