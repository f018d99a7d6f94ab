"""Test scans and shuffles in query plans, and chunking when data is skewed towards one home."""

from __future__ import annotations

import re
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from hearthline.analytics import monthly, peaks, report
from hearthline.errors import MissingSharedDirectoryError
from hearthline.ingest.cleaning import clean_messages
from hearthline.operators.chunks import (
    CHUNK_COLUMN,
    CHUNK_ROWS_SETTING,
    IS_OWN_COLUMN,
    detect_skewed_homes,
    build_time_series,
    chunk_with_overlap,
)
from hearthline.sources import tables
from hearthline.sources.scratch import get_scratch_dir
from tests.support import get_physical_plan, collect_sorted, session_settings

SKEWED_HOME_ROWS = 90_000


@pytest.fixture(scope="module")
def sample_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture
def small_chunks(spark):
    overrides = {
        CHUNK_ROWS_SETTING: "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, overrides):
        yield


def make_skewed_data(spark, seconds_apart: float):
    """Build a DataFrame where home 0 has nearly all rows and ten other homes have 100 each."""
    return spark.range(SKEWED_HOME_ROWS + 1000).selectExpr(
        "id",
        f"if(id < {SKEWED_HOME_ROWS}, 0, 1 + id % 10) AS home_id",
        f"TIMESTAMP_NTZ '2025-01-01 00:00:00' + INTERVAL '{seconds_apart}' SECOND * id AS ts",
    )


def test_threshold_query_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(monthly.query_hours_above_threshold(spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(temperature_bureau,27", plan
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == ["home_id", "ts", "temperature_bureau"]


def test_cleaning_parses_once_and_partially_deduplicates_before_single_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(clean_messages(tables.MESSAGES.read(spark, sample_dir)))
    assert plan.count("from_json(") == 1
    assert plan.count("hashpartitioning(") == 1
    assert "partial_max(" in plan


def test_peak_days_applies_partial_top_five_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 5, Partial" in get_physical_plan(
        peaks.query_peak_days(spark, sample_dir)
    )


def test_report_scans_readings_twice(spark, sample_dir):
    readings = tables.READINGS.read(spark, sample_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    report.compute_report_values(
        readings.mapInArrow(count_rows, readings.schema)
    ).collect()
    assert rows_read.value == 2 * readings.count()


@pytest.mark.usefixtures("small_chunks")
@pytest.mark.parametrize("seconds_apart", [0.5, 0])
def test_skewed_home_has_balanced_chunks_even_with_identical_timestamps(
    spark, seconds_apart
):
    df = make_skewed_data(spark, seconds_apart)
    series = build_time_series(df, "home_id", order=("ts", "id"))
    assert collect_sorted(df.where(series.is_busy).select("home_id").distinct()) == [
        (0,)
    ]
    sizes = [
        size
        for *_, size in series.chunked(df)
        .groupBy("home_id", CHUNK_COLUMN)
        .count()
        .collect()
    ]
    assert sum(sizes) == df.count() and max(sizes) < SKEWED_HOME_ROWS / 5


@pytest.mark.usefixtures("small_chunks")
def test_skewed_home_uses_window_sized_chunks(spark):
    df = make_skewed_data(spark, 0.5)
    overlap = timedelta(minutes=5)
    chunked_df = chunk_with_overlap(df, overlap, overlap, detect_skewed_homes(df))
    assert chunked_df.where(IS_OWN_COLUMN).count() == df.count()
    assert (
        chunked_df.groupBy("home_id", CHUNK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        == 2400
    )


def test_no_skew_is_detected_in_sample_or_low_frequency_data(spark, sample_dir):
    assert detect_skewed_homes(tables.READINGS.read(spark, sample_dir)) is None
    assert detect_skewed_homes(make_skewed_data(spark, 900)) is None


def test_scratch_dir_uses_session_checkpoint_dir(spark):
    assert get_scratch_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_scratch_dir_raises_on_cluster_without_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingSharedDirectoryError):
        get_scratch_dir(SimpleNamespace(conf={}, sparkContext=context))
