"""Tests for stored tables and the warehouse: partition overwrites, validation and recovery."""

from __future__ import annotations

import re
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from hearthline.errors import (
    TableSwapInProgressError,
    PrimaryKeyError,
    TableNameConflictError,
)
from hearthline.ingest.loading import full_refresh, rebuild_from_raw
from hearthline.maintenance.compaction import compact_raw_zone
from hearthline.maintenance.daily_summary import DailySummary
from hearthline.maintenance.merging import replace_days, upsert_readings
from hearthline.operators import joins
from hearthline.schema import MEASURE_TYPE, MEASURES, READING_KEY
from hearthline.sources import files
from hearthline.sources.jdbc import build_time_predicates
from hearthline.sources.stored_table import (
    HOME_BUCKETS_SETTING,
    PERIOD_DAYS_SETTING,
    Layout,
    StoredTable,
)
from hearthline.sources.warehouse import Warehouse
from tests.support import (
    at,
    csv_line,
    make_df,
    payload,
    get_physical_plan,
    reading,
    collect_sorted,
    session_settings,
)

MINUTES_PER_DAY = 24 * 60
DAILY_LAYOUT = Layout(days=1, buckets=2)
SEED_READINGS = [
    reading(minute, home)
    for home in (1, 2)
    for minute in (0, 15, MINUTES_PER_DAY, MINUTES_PER_DAY + 15)
]


@pytest.fixture
def warehouse(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), layout=DAILY_LAYOUT)
    table.load(make_df(spark, "sensor_readings", SEED_READINGS))
    return table


def air(warehouse):
    return collect_sorted(warehouse.table(), "home_id", "ts", "air_salon")


def expected_air(rows):
    return sorted((row["home_id"], row["ts"], row["air_salon"]) for row in rows)


def data_files(table):
    return set(Path(table.data_location).rglob("*.parquet"))


def shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_layout_comes_from_session_config_and_can_be_changed(spark, tmp_path):
    with session_settings(
        spark, {PERIOD_DAYS_SETTING: "7", HOME_BUCKETS_SETTING: "500"}
    ):
        Warehouse(spark, str(tmp_path)).load(
            make_df(spark, "sensor_readings", SEED_READINGS)
        )
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.layout == Layout(days=7, buckets=500)
    warehouse.reorganize(DAILY_LAYOUT)
    assert warehouse.layout == DAILY_LAYOUT and air(warehouse) == expected_air(
        SEED_READINGS
    )
    assert warehouse.read(warehouse.partitions_of(warehouse.read())).count() == len(
        SEED_READINGS
    )


def test_catalog_table_prunes_partitions_by_day_and_home(warehouse):
    day = at(MINUTES_PER_DAY).date()
    pruned_df = warehouse.table((day, day), homes=[2])
    assert collect_sorted(pruned_df, "home_id", "ts", "air_salon") == expected_air(
        SEED_READINGS[6:]
    )
    assert re.search(
        r"PartitionFilters: .*period_start.* >= 2025-01-02.*home_bucket",
        get_physical_plan(pruned_df),
    )


def test_refreshes_do_not_scan_unaffected_buckets(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/table", layout=Layout(days=1, buckets=64))
    warehouse.load(make_df(spark, "sensor_readings", SEED_READINGS))
    summary = DailySummary(spark, f"{tmp_path}/summary")
    summary.build(warehouse.read())
    # Corrupt the other home's files so that any attempt to read them fails.
    for partition in warehouse.partitions_of(warehouse.read().where("home_id = 2")):
        for file in Path(warehouse.data_location, partition.path).glob("*.parquet"):
            file.write_bytes(b"corrupt")

    summary.refresh(warehouse, make_df(spark, "sensor_readings", [reading(30)]))
    full_refresh(
        warehouse, make_df(spark, "load_lines", [(1, 1, csv_line("2025-01-01"))])
    )
    assert collect_sorted(summary.table.read().where("refreshed"), "readings") == [(3,)]
    assert collect_sorted(warehouse.table(homes=[1]), "ts") == [(at(0),)]


def test_reopened_warehouse_preserves_rows_and_layout_and_supports_sql(
    spark, warehouse, tmp_path
):
    reopened = Warehouse(spark, str(tmp_path), name="reopened_readings")
    assert reopened.layout == DAILY_LAYOUT
    assert spark.sql("SELECT count(*) FROM reopened_readings").first()[0] == len(
        SEED_READINGS
    )
    assert [dtype for _, dtype in reopened.table().dtypes[1:3]] == [
        "timestamp_ntz",
        "decimal(30,18)",
    ]


def test_table_name_cannot_be_reused_for_another_location(spark, tmp_path):
    for path_variant in ("first one", "./first one"):
        Warehouse(spark, f"{tmp_path}/{path_variant}", name="contested_readings")
    with pytest.raises(TableNameConflictError):
        Warehouse(spark, f"{tmp_path}/second", name="contested_readings")


@pytest.mark.parametrize("bad_row", [reading(0), {**reading(0), "ts": None}])
def test_primary_key_violation_leaves_table_unchanged(spark, warehouse, bad_row):
    with pytest.raises(PrimaryKeyError):
        warehouse.load(
            make_df(spark, "sensor_readings", [reading(0, air_salon=5), bad_row])
        )
    assert air(warehouse) == expected_air(SEED_READINGS)


def test_upsert_rewrites_only_changed_partitions_and_is_idempotent(spark, warehouse):
    changes = [reading(0, air_salon=2), reading(30), reading(MINUTES_PER_DAY)]
    files_before = data_files(warehouse)
    outcomes_df = upsert_readings(warehouse, make_df(spark, "sensor_readings", changes))
    assert [row[-1] for row in collect_sorted(outcomes_df)] == [
        "updated",
        "inserted",
        "unchanged",
    ]
    assert air(warehouse) == expected_air([*changes[:2], *SEED_READINGS[1:]])
    assert len(files_before - data_files(warehouse)) == 1

    files_before = data_files(warehouse)
    outcomes_df = upsert_readings(warehouse, make_df(spark, "sensor_readings", changes))
    assert collect_sorted(outcomes_df.select("outcome").distinct()) == [("unchanged",)]
    assert data_files(warehouse) == files_before


def test_upsert_shuffles_less_than_full_repartition(spark, tmp_path):
    readings_df = spark.range(20_000).selectExpr(
        "id div 2000 AS home_id",
        "timestampadd(MINUTE, id % 2000 * 15, TIMESTAMP_NTZ '2025-01-01') AS ts",
        *(
            f"cast(hash(id, '{m}') % 5000 / 100 AS {MEASURE_TYPE}) AS {m}"
            for m in MEASURES
        ),
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(readings_df)
    baseline_bytes = shuffle_write_bytes(spark)
    readings_df.repartition(*READING_KEY).write.save(format="noop", mode="append")
    bytes_after_repartition = shuffle_write_bytes(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        upsert_readings(
            warehouse, make_df(spark, "sensor_readings", [reading(0), reading(7)])
        )
    assert (
        0
        < shuffle_write_bytes(spark) - bytes_after_repartition
        < bytes_after_repartition - baseline_bytes
    )
    assert warehouse.table().count() == 20_001


def test_high_precision_large_and_null_measures_round_trip(spark, warehouse):
    values = [
        None,
        "-0.001",
        "0.0005",
        "1e-18",
        "999999.999",
        "999999.9995",
        "-1000000",
    ]
    values.append("9" * 12 + "." + "9" * 18)
    rows = [
        reading(n, air_salon=value, air_bureau=None) for n, value in enumerate(values)
    ]
    warehouse.load(make_df(spark, "sensor_readings", rows))
    assert collect_sorted(warehouse.table()) == [tuple(row.values()) for row in rows]


def test_upsert_replaces_all_duplicates_of_matched_key(spark, warehouse):
    warehouse.replace(
        make_df(spark, "sensor_readings", [SEED_READINGS[0], *SEED_READINGS])
    )
    change = reading(0, air_salon=2)
    upsert_readings(warehouse, make_df(spark, "sensor_readings", [change]))
    assert air(warehouse) == expected_air([change, *SEED_READINGS[1:]])


@pytest.mark.parametrize("words", [1, 2**19])
def test_prefiltered_join_matches_regular_join(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", words)
    edge_case_rows = [reading(0), {**reading(0), "ts": None}, reading(0, home_id=None)]
    left_rows = [*(reading(500 * n) for n in range(200)), *edge_case_rows]
    left_df = make_df(spark, "sensor_readings", left_rows).select(
        *READING_KEY, "air_salon"
    )
    right_df = make_df(
        spark, "sensor_readings", [*left_rows[::7], *edge_case_rows, reading(1)]
    )
    right_df = right_df.select(F.col("home_id").cast("int"), "ts", "air_bureau")
    for how in ("left", "anti"):
        expected = collect_sorted(left_df.join(right_df, list(READING_KEY), how))
        assert (
            collect_sorted(joins.join_prefiltered(left_df, right_df, READING_KEY, how))
            == expected
        )


def test_overwrite_archives_replaced_files(spark, warehouse, tmp_path):
    original_contents = {file.read_bytes() for file in data_files(warehouse)}
    warehouse.load(make_df(spark, "sensor_readings", SEED_READINGS[:1]))
    assert air(warehouse) == expected_air(SEED_READINGS[:1])
    assert spark.sql(f"SHOW PARTITIONS {warehouse.name}").count() == 1
    assert {
        file.read_bytes() for file in tmp_path.glob("replaced/**/*.parquet")
    } == original_contents


def test_failed_spark_job_leaves_table_unchanged(warehouse):
    failing_df = warehouse.read().where(F.assert_true(F.col("home_id") == 1).isNull())
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.replace(failing_df)
    assert air(warehouse) == expected_air(SEED_READINGS)


@pytest.mark.parametrize("moves", [0, 1, 3])
def test_interrupted_swap_fails_reads_and_recovers_on_next_write(
    spark, warehouse, tmp_path, monkeypatch, moves
):
    original_move = files.move
    allowed_moves = iter(range(moves))

    def failing_move(*args):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    changes = [reading(0, air_salon=2), reading(MINUTES_PER_DAY, air_salon=3)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", failing_move)
        upsert_readings(warehouse, make_df(spark, "sensor_readings", changes))

    mtimes_before = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    reopened = Warehouse(spark, str(tmp_path))
    for read in (reopened.read, reopened.table):
        with pytest.raises(TableSwapInProgressError):
            read()
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")
    } == mtimes_before
    upsert_readings(reopened, make_df(spark, "sensor_readings", []))
    assert air(reopened) == expected_air(
        [*changes, SEED_READINGS[1], *SEED_READINGS[3:]]
    )


def test_reading_unwritten_table_creates_no_files(spark, tmp_path):
    assert StoredTable(spark, f"{tmp_path}/table", "home_id bigint").read().isEmpty()
    assert Warehouse(spark, f"{tmp_path}/warehouse").table().isEmpty()
    assert not any(tmp_path.iterdir())


def test_backfill_overwrites_only_matching_home_and_day(spark, warehouse):
    backfill_row = reading(MINUTES_PER_DAY + 7, air_salon=3)
    for _ in range(2):
        replace_days(warehouse, make_df(spark, "sensor_readings", [backfill_row]))
        assert air(warehouse) == expected_air(
            [*SEED_READINGS[:2], backfill_row, *SEED_READINGS[4:]]
        )


def test_full_refresh_loads_valid_files_and_reports_rejected_files(spark, warehouse):
    valid_line = csv_line("2030-01-01 00:00", air_salon="7.5")
    lines = [
        (1, 1, valid_line),
        (2, 1, valid_line),
        (2, 5, valid_line.replace(" ", "T")),
        (3, 4, "1,2"),
    ]
    for _ in range(2):
        loaded_count, rejected_df = full_refresh(
            warehouse, make_df(spark, "load_lines", lines)
        )
        assert loaded_count == 1
        assert collect_sorted(rejected_df) == [
            (2, 2, 1, "repeated_key"),
            (3, 1, 4, "cell_count"),
        ]
        assert air(warehouse) == [
            (1, at("2030-01-01"), Decimal("7.5")),
            *expected_air(SEED_READINGS[4:]),
        ]

    full_refresh(warehouse, make_df(spark, "load_lines", lines[:2]))
    assert air(warehouse) == [
        (home, at("2030-01-01"), Decimal("7.5")) for home in (1, 2)
    ]


def test_rebuild_keeps_last_valid_record_and_skips_temp_files(spark, warehouse):
    lines = [
        (1, "partition=10/a.txt", 9, payload(air_salon="1")),
        (1, "partition=2/a.txt", 1, payload(air_salon="2")),
        (
            1,
            "partition=2/a.txt",
            2,
            payload(air_salon="3", timestamp="2025-01-01T00:00Z"),
        ),
        (1, "partition=2/a.txt", 3, payload(air_salon="4", air_bureau="")),
        (1, "partition=2/b.tmp", 1, payload(air_salon="5")),
    ]
    rebuild_from_raw(warehouse, make_df(spark, "raw_lines", lines))
    assert air(warehouse) == [(1, at(0), 3)]


def test_incremental_summary_refresh_matches_full_rebuild(spark, warehouse, tmp_path):
    summary = DailySummary(spark, f"{tmp_path}/kept", DAILY_LAYOUT)
    rebuilt = DailySummary(spark, f"{tmp_path}/fresh", DAILY_LAYOUT)
    summary.build(warehouse.read())
    files_before = data_files(summary.table)
    for level in (900, 0, 0):
        changes_df = make_df(
            spark, "sensor_readings", [reading(0, air_salon=level), reading(45)]
        )
        summary.refresh(warehouse.read(), changes_df)
        upsert_readings(warehouse, changes_df)
        rebuilt.build(warehouse.read())
        columns = summary.table.columns[:-1]
        assert collect_sorted(summary.table.read(), *columns) == collect_sorted(
            rebuilt.table.read(), *columns
        )
    assert summary.table.read().where("refreshed").count() == 1
    assert len(files_before - data_files(summary.table)) == 1


def test_compaction_meets_target_file_size_without_duplicates(spark, tmp_path):
    lines = [
        (1, f"p={n}/a.txt", line_no, "x" * 99)
        for n in range(30)
        for line_no in range(10)
    ]
    for target_bytes, file_count in ((10_000, 3), (10**6, 1)):
        compacted_df = compact_raw_zone(
            make_df(spark, "raw_lines", lines), str(tmp_path), target_bytes
        )
        assert len(compacted_df.inputFiles()) == file_count
        assert collect_sorted(compacted_df) == [
            (1, n, *line[1:]) for n, line in enumerate(sorted(lines), start=1)
        ]


@pytest.mark.parametrize("count", [1, 4])
def test_each_timestamp_matches_exactly_one_jdbc_predicate(count):
    predicates = build_time_predicates(at(0), at(MINUTES_PER_DAY), count)
    match_count_sql = " + ".join(f"({predicate})::INT" for predicate in predicates)
    hours_sql = "range(TIMESTAMP '2024-12-30', TIMESTAMP '2025-01-04', INTERVAL 1 HOUR) AS hours(ts)"
    assert duckdb.sql(
        f"SELECT DISTINCT {match_count_sql} FROM {hours_sql}"
    ).fetchall() == [(1,)]
    assert len(predicates) == count
