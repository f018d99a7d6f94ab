"""Tests for column expressions against exact results computed in Python."""

from __future__ import annotations

import csv
import math
import random
from decimal import Decimal
from fractions import Fraction

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthline.functions import climate, clock, numbers, stats
from hearthline.functions.csv_text import split_fields
from hearthline.operators import moments
from tests.support import at, make_df, reading, collect_sorted


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    epsilon = Decimal("1e-18")
    cases = [
        (sign * (Decimal(midpoint) * count + delta), count)
        for midpoint in ("0.005", "1.005", "7.505")
        for count in (1, 3, 10**9)
        for delta in (-epsilon, 0, epsilon)
        for sign in (1, -1)
    ]
    df = spark.createDataFrame(cases, "total decimal(38,18), n bigint")
    ratios_df = df.select("*", stats.rounded_ratio(df.total, df.n))
    for total, count, rounded in ratios_df.collect():
        hundredths = math.floor(abs(Fraction(total)) / count * 100 + Fraction(1, 2))
        assert rounded == math.copysign(hundredths, total) / 100
        assert str(rounded) != "-0.0"


def test_correlation_is_null_for_constant_column_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "id AS ts", "0.1 AS x", "id * 0.3 AS y"
    )
    assert (
        moments.compute_moments(df, []).select(moments.correlation()).first()[0] is None
    )


def test_numbers_format_as_shortest_decimal_without_exponent(spark):
    rng = random.Random(1)
    inputs = [
        "640",
        "640.",
        " 21.50 ",
        "2.150e+01",
        "0",
        "-0",
        "1e7",
        "1e-4",
        "999999999999.5",
    ]
    inputs += [
        repr(rng.uniform(-1, 1) * 10 ** rng.randrange(-25, 12)) for _ in range(2000)
    ]
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    for text, formatted in df.select(
        "text", numbers.format_shortest_number("text")
    ).collect():
        digits = format(Decimal(repr(float(text))), "f")
        assert formatted == (digits if "." in digits else f"{digits}.0")


@given(
    st.lists(st.text('a,"\\ é😀', min_size=1, max_size=12), min_size=100, max_size=100)
)
def test_split_fields_matches_csv_reader(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    for line, fields in df.select("line", split_fields(df.line)).collect():
        assert fields == next(csv.reader([line]))


def test_split_fields_preserves_long_quoted_field(spark):
    note = 'a "b", c' * 50_000
    df = spark.createDataFrame(
        [('1,"' + note.replace('"', '""') + '",2',)], "line string"
    )
    assert df.select(split_fields(df.line)).first()[0] == ["1", note, "2"]


def test_timestamp_arithmetic_ignores_dst(spark):
    timestamps = [(at("2025-03-30 01:59:30"), at("2025-03-30 02:44:59.5"))]
    df = spark.createDataFrame(timestamps, "a timestamp_ntz, b timestamp_ntz")
    result_df = df.select(
        clock.floor_to("b", clock.QUARTER_HOUR), clock.elapsed("a", "b", clock.SECOND)
    )
    assert tuple(result_df.first()) == (at("2025-03-30 02:30"), 2729.5)


def test_night_hours_may_cross_midnight(spark):
    readings_df = make_df(
        spark, "sensor_readings", [reading(60 * hour) for hour in range(24)]
    )
    night_hours_df = readings_df.where(climate.is_night((23, 1))).select(F.hour("ts"))
    assert collect_sorted(night_hours_df) == [(0,), (1,), (23,)]
