"""Run every query on sample, edge-case and empty tables, comparing to its reference SQL if any."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame

from hearthline.catalog import discover_queries
from hearthline.errors import EmptyRawZoneError
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import (
    assert_same_table,
    connect_duckdb,
    get_physical_plan,
    get_reference_sql,
)

QUERIES = discover_queries()
QUERIES_NEEDING_RAW_ZONE = {
    "clean_and_load",
    "csv_to_report",
    "ingest_csv_to_raw",
    "landing_check",
    "rebuild_table_from_raw",
}
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")


@pytest.fixture(scope="module")
def folders(tmp_path_factory, sample_data) -> dict[str, str]:
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    write_empty_tables(empty_dir)
    return {
        "sample": str(sample_data / "sf0.01"),
        "odd": str(edge_case_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since query planning dominates their runtime."""

    def run_query(name: str, tables: str) -> tuple[DataFrame, pa.Table]:
        df = QUERIES[name](spark, folders[tables])
        return df, df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(results, folders, name, tables):
    if tables == "empty" and name in QUERIES_NEEDING_RAW_ZONE:
        with pytest.raises(EmptyRawZoneError):
            results[name, tables].result()
        return

    df, result = results[name, tables].result()
    assert not UNSCALABLE_OPERATORS.search(get_physical_plan(df))
    assert result.num_rows or tables != "sample"
    for column in result.columns:
        assert (
            column.type != pa.float64()
            or pc.all(pc.is_finite(column), min_count=0).as_py()
        )
    if reference_sql := get_reference_sql(QUERIES[name]):
        assert_same_table(
            result, connect_duckdb(folders[tables]).sql(reference_sql).to_arrow_table()
        )


@pytest.mark.usefixtures("short_chunks")
@pytest.mark.parametrize(
    "name",
    [
        "arrival_delay",
        "cadence_gaps",
        "cooling_degree_hours",
        "curate_readings",
        "heat_episodes",
        "maintain_daily_summary",
        "occupancy_episodes",
        "replace_days_from_raw",
        "resample_and_fill",
        "sensor_spikes",
        "smooth_readings",
        "sort_by_time",
        "stream_purifier_switches",
        "stuck_sensors",
        "tail_contrast",
        "thermal_percent_rank",
        "ventilation_events",
    ],
)
def test_chunk_length_does_not_change_results(spark, folders, name):
    expected = (
        connect_duckdb(folders["odd"])
        .sql(get_reference_sql(QUERIES[name]))
        .to_arrow_table()
    )
    assert_same_table(QUERIES[name](spark, folders["odd"]).toArrow(), expected)
