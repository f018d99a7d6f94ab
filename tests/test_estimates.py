"""Tests that sketches and samples stay within their error bounds relative to exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthline.analytics import estimates
from hearthline.schema import MEASURES
from hearthline.sources import tables
from hearthline.sql_fragments import MEASURE_VALUES, VALID_MESSAGES, rounded_mean
from tests.support import connect_duckdb, make_df, reading, collect_sorted


def is_within_rank_error(
    sorted_values: list[float], value: float, quantile: float
) -> bool:
    lo = bisect_left(sorted_values, value - 1e-9) + 1
    hi = bisect_right(sorted_values, value + 1e-9)
    tolerance = 0.001 * len(sorted_values) + 1
    return (
        lo <= hi and lo - tolerance <= quantile * len(sorted_values) <= hi + tolerance
    )


def test_quantiles_are_input_values_within_rank_error(spark, data_dir):
    sql = f"SELECT month(ts), measure, list(val::DOUBLE ORDER BY val) FROM {MEASURE_VALUES}"
    groups = connect_duckdb(data_dir).sql(f"{sql} GROUP BY 1, 2").fetchall()
    exact = {(month_no, measure): values for month_no, measure, values in groups}
    rows = collect_sorted(estimates.query_approx_monthly_quantiles(spark, data_dir))
    keys = [
        (*key, percentile)
        for key in sorted(exact)
        for percentile in estimates.PERCENTILES
    ]
    assert [row[:3] for row in rows] == keys
    for month_no, measure, percentile_no, value_count, estimate in rows:
        assert value_count == len(exact[month_no, measure])
        assert is_within_rank_error(
            exact[month_no, measure], estimate, percentile_no / 100
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT coalesce(period, 'all'), count(*),
               count(DISTINCT (home_id, ts)), count(DISTINCT home_id)
        FROM (SELECT *, strftime(sent_at, '%Y-%m') AS period FROM {VALID_MESSAGES})
        GROUP BY ROLLUP (period) ORDER BY 1""")
    rows = collect_sorted(estimates.query_approx_unique_readings(spark, data_dir))
    for row, expected in zip(rows, exact.fetchall(), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_empty_topic_returns_grand_total_row(spark):
    empty_df = make_df(spark, "sensor_messages", [])
    assert collect_sorted(estimates.approx_unique_readings(empty_df)) == [
        ("all", 0, 0, 0)
    ]


def test_tail_aggregates_are_exact_for_estimated_cutoffs(spark, data_dir):
    differences = connect_duckdb(data_dir).sql("""
        SELECT (temperature_bureau - temperature_salon)::VARCHAR::DOUBLE AS excess,
               humidity_bureau - humidity_salon AS gap
        FROM sensor_readings WHERE excess IS NOT NULL""")
    sorted_values = sorted(row[0] for row in differences.fetchall())
    high, low = collect_sorted(estimates.query_approx_tail_contrast(spark, data_dir))
    for (_, cutoff, *aggregates), quantile, comparison in (
        (low, 0.2, "<="),
        (high, 0.9, ">="),
    ):
        assert is_within_rank_error(sorted_values, cutoff, quantile)
        tail = differences.filter(f"excess {comparison} '{cutoff}'::DOUBLE")
        assert [tuple(aggregates)] == tail.aggregate(
            f"count(*), {rounded_mean('gap')}"
        ).fetchall()


def test_frequent_value_counts_are_within_error_bound(spark, data_dir):
    sql = f"SELECT measure, val::VARCHAR::DOUBLE AS v, count(*) AS n FROM {MEASURE_VALUES}"
    counts_pdf = connect_duckdb(data_dir).sql(f"{sql} GROUP BY 1, 2").df()
    exact = counts_pdf.set_index(["measure", "v"]).n
    frequent_pdf = estimates.query_approx_frequent_values(spark, data_dir).toPandas()
    for measure in MEASURES:
        counts = exact[measure]
        tolerance = 0.0002 * exact[measure].sum()
        rows = frequent_pdf[frequent_pdf.measure == measure].sort_values(
            "frequency_rank"
        )
        assert rows.frequency_rank.tolist() == list(range(1, min(10, len(counts)) + 1))
        assert (
            rows.value_count == counts.sum()
        ).all() and rows.frequent_value.is_unique
        for true_counts in (counts[rows.frequent_value], counts.nlargest(10)):
            assert np.allclose(
                rows.estimated_count, true_counts, rtol=0, atol=tolerance
            )


def test_frequent_values_returns_top_ten_when_all_values_are_distinct(spark):
    readings_df = make_df(
        spark, "sensor_readings", [reading(n, air_salon=n) for n in range(50)]
    )
    frequent_df = estimates.approx_frequent_values(readings_df.coalesce(1))
    assert frequent_df.where("measure = 'air_salon'").count() == 10


def test_quantile_error_bound_holds_after_two_level_merge(spark, monkeypatch):
    monkeypatch.setattr(estimates, "TASKS_PER_MERGE", 3)
    exprs = (
        f"{'id' if name == 'air_salon' else 'NULL'}::decimal(30,18) {name}"
        for name in MEASURES
    )
    readings_df = spark.range(10**6, numPartitions=12).selectExpr(
        "localtimestamp() AS ts", *exprs
    )
    rows = collect_sorted(
        estimates.approx_monthly_quantiles(readings_df), "percentile_no", "estimate"
    )
    assert dict(rows) == pytest.approx(
        {n: n * 10**4 for n in estimates.PERCENTILES}, abs=1000
    )


def test_sample_is_stratified_uniform_and_deterministic(spark, data_dir):
    readings_df = tables.READINGS.read(spark, data_dir)
    sample_df = estimates.query_sample_readings(spark, data_dir)
    all_readings = connect_duckdb(data_dir).sql(
        """
        SELECT home_id, ts, air_salon::DOUBLE AS air, count(*) OVER stratum AS population,
               percent_rank() OVER (stratum ORDER BY ts) AS place
        FROM sensor_readings WINDOW stratum AS (PARTITION BY home_id, date_trunc('month', ts))"""
    )
    sample_pdf = (
        sample_df.toPandas().merge(all_readings.df(), validate="1:1").sort_values("ts")
    )

    assert sample_pdf.weight.sum() == pytest.approx(readings_df.count())
    assert np.allclose(sample_pdf.air_salon, sample_pdf.air, equal_nan=True)
    for _, stratum in sample_pdf.groupby(["home_id", "month_start"]):
        assert stratum.sample_no.tolist() == list(
            range(1, min(96, stratum.population.max()) + 1)
        )
    percent_ranks = sample_pdf.place[sample_pdf.population > 96]
    assert abs(percent_ranks.mean() - 0.5) <= 2 / math.sqrt(len(percent_ranks))

    keys = collect_sorted(sample_df, "home_id", "ts")
    repartitioned_df = readings_df.repartition(5, F.hash("ts"))
    assert (
        collect_sorted(estimates.sample_readings(repartitioned_df), "home_id", "ts")
        == keys
    )
    assert (
        collect_sorted(estimates.sample_readings(readings_df, seed=1), "home_id", "ts")
        != keys
    )
