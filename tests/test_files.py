"""Tests for pipelines and CLI commands that read files from disk. Malformed lines are synthetic."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from hearthline.cli import main
from hearthline.errors import EmptyRawZoneError
from hearthline.plans import end_to_end
from hearthline.sources.clean_csv import read_clean_csv
from hearthline.sources.text_files import read_lines, read_uploads
from hearthline.sources.warehouse import Warehouse
from hearthline.streaming.landing import Landing
from hearthline.streaming.live_readings import LatestReadings
from tests.support import (
    HEADER,
    at,
    csv_line,
    make_df,
    message,
    payload,
    reading,
    collect_sorted,
    write_table,
)


def write_files(
    root: Path, contents: dict[str, list[str]], line_end: str = "\n"
) -> str:
    for name, lines in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes("".join(line + line_end for line in lines).encode())
    return str(root)


def read_output_lines(path: Path) -> list[str]:
    return "".join(
        part.read_text("utf-8") for part in sorted(path.glob("part-*"))
    ).splitlines()


@pytest.fixture
def tiny_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.usefixtures("tiny_blocks")
def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f" é{n}\t" if n % 7 else "" for n in range(400)]
    paths = ["partition=0/a+0+1 %41é.txt", "top.txt"]
    contents = {f"home_id=-5/{path}": lines for path in paths}
    root = write_files(tmp_path / "with space", contents)
    expected = [
        (-5, path, n, line) for path in paths for n, line in enumerate(lines, start=1)
    ]
    assert collect_sorted(read_lines(spark, root)) == expected


def test_multi_line_option_keeps_quoted_newlines_in_one_record(spark, tmp_path):
    records = ["a,b", '1,"x\n\n""y""\nz"', "2,w"]
    write_files(tmp_path, {"upload.csv": records})
    uploads_df = read_uploads(
        spark, str(tmp_path / "upload.csv"), home_id=3, multi_line=True
    )
    assert collect_sorted(uploads_df) == [
        (3, 1, *record) for record in zip((1, 2, 6), records)
    ]


UPLOADS = {
    "home_id=1/2025-01.csv": [
        HEADER,
        csv_line("2025-01-02 03:00:00", air_salon=900),
        csv_line("2025-01-01 03:00:00", air_salon=500),
        "",
        csv_line("2025-01-02 03:00:00", air_salon="ERR"),
    ],
    "home_id=1/2025-02.csv": [
        f"note,{HEADER}",
        '"a, ""b""",' + csv_line("2025-01-01T03:00", air_salon="6.4e2"),
    ],
    "home_id=2/only-header.csv": [HEADER],
}


def run_pipeline(spark, root: Path, **options):
    paths = (str(root / name) for name in ("source", "working", "output"))
    return end_to_end.csv_to_report(
        spark, *paths, run_time=datetime(2026, 1, 1), **options
    )


def test_rerun_after_interruption_produces_same_table_and_report(
    spark, tmp_path, monkeypatch
):
    write_files(tmp_path / "source", UPLOADS, line_end="\r\n")
    first_run = run_pipeline(spark, tmp_path, csv_per_home=True)
    assert (first_run.messages_sent, first_run.readings_kept) == (4, 2)
    assert read_output_lines(tmp_path / "output" / "clean" / "home_id=1") == [
        "2025-01-01T03:00,1.0,1.0,640.0" + ",1.0" * 9,
        "2025-01-02 03:00:00,1.0,1.0,900.0" + ",1.0" * 9,
    ]
    rows = collect_sorted(first_run.warehouse.table())
    report = read_output_lines(tmp_path / "output" / "report")
    assert len(rows) == 2 and "   Month 1: difference 0.00 °C" in report

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Landing, "drain", raise_interrupted)
        run_pipeline(spark, tmp_path)
    third_run = run_pipeline(spark, tmp_path)
    assert Landing(spark, str(tmp_path / "working" / "landing")).read().count() == 12
    assert collect_sorted(third_run.warehouse.table()) == rows
    assert read_output_lines(tmp_path / "output" / "report") == report


def test_pipeline_fails_when_no_messages_are_ingested(spark, tmp_path):
    write_files(tmp_path / "source", {"only-header.csv": [HEADER]})
    with pytest.raises(EmptyRawZoneError):
        run_pipeline(spark, tmp_path, home_id=1)


@pytest.mark.parametrize(
    ("line", "error"),
    [
        (csv_line("2025-01-01", air_salon="n/a"), "MALFORMED_RECORD_IN_PARSING"),
        (csv_line("2025-02-30"), "Not a real timestamp: 2025-02-30"),
    ],
)
def test_read_clean_csv_fails_on_malformed_field(spark, tmp_path, line, error):
    root = write_files(tmp_path, {"home_id=1/a.csv": [csv_line("2025-01-02"), line]})
    with pytest.raises(Exception, match=error):
        read_clean_csv(spark, root).collect()


def test_run_command_accepts_single_home_file(spark, tmp_path, capsys):
    write_files(
        tmp_path, {"home.csv": [HEADER, csv_line("18/08/2023 10:00"), csv_line("2023")]}
    )
    paths = [str(tmp_path / name) for name in ("home.csv", "working", "output")]
    assert (
        main(["run", *paths, "--home-id=4", "--timestamp-pattern=dd/MM/yyyy HH:mm"])
        == 0
    )
    assert "2 messages sent, 1 unique readings kept" in capsys.readouterr().out
    assert "Day 2023-08-18" in read_output_lines(tmp_path / "output" / "report")[-1]


@pytest.mark.parametrize("options", [[], ["--csv-per-home"]])
def test_commands_build_warehouse_and_report_from_text_raw_zone(
    spark, tmp_path, capsys, options
):
    contents = {
        "home_id=1/partition=0/a.txt": [
            payload(15),
            payload(0, air_salon="5"),
            "link down",
        ],
        "home_id=1/partition=0/b.txt": [payload(0, air_salon="6")],
        "home_id=1/partition=0/c.tmp": [payload(30)],
    }
    raw = write_files(tmp_path / "raw", contents)
    loaded = tmp_path / "a"
    rebuilt = tmp_path / "b"
    for command in (
        ["clean", raw, loaded, *options],
        ["load", loaded / "clean", loaded],
        ["report", loaded],
        ["rebuild", raw, rebuilt],
        ["compact", raw, rebuilt],
        ["rebuild", rebuilt / "compacted", tmp_path],
    ):
        assert main(list(map(str, command))) == 0
    assert "2 rows loaded, 0 files refused" in capsys.readouterr().out
    for output_dir in (loaded, rebuilt, tmp_path):
        readings_df = Warehouse(spark, f"{output_dir}/warehouse").table()
        assert collect_sorted(readings_df, "ts", "air_salon") == [
            (at(0), 6),
            (at(15), 1),
        ]
    assert read_output_lines(loaded / "report")[0].startswith(
        "Climate report for home 1"
    )
    assert spark.read.parquet(f"{rebuilt}/compacted").count() == 4


@pytest.mark.parametrize(
    ("command", "path"),
    [
        ("clean", "notes/readme.txt"),
        ("clean", "home_id=1/partition=0/_b.txt"),
        ("clean", "home_id=1/.partition/b.txt"),
        ("load", "part-0.csv"),
        ("load", "home_id=1/_b.csv"),
    ],
)
def test_commands_fail_on_hidden_or_misplaced_files(
    spark, tmp_path, capsys, command, path
):
    contents = {
        "home_id=1/partition=0/a.txt": [payload()],
        path: [csv_line("2025-01-01")],
    }
    assert (
        main([command, write_files(tmp_path / "source", contents), str(tmp_path)]) == 1
    )
    assert path in capsys.readouterr().err


@pytest.mark.parametrize("zone", ["missing", "empty"])
def test_missing_or_empty_raw_zone_reports_error(spark, tmp_path, capsys, zone):
    (tmp_path / "empty" / "home_id=1" / "partition=0").mkdir(parents=True)
    assert main(["clean", str(tmp_path / zone), str(tmp_path / "output")]) == 1
    assert "raw zone" in capsys.readouterr().err


def test_output_does_not_overwrite_unrelated_files(spark, tmp_path, capsys):
    write_files(
        tmp_path, {"raw/home_id=1/p/a.txt": [payload()], "clean/notes.txt": ["keep me"]}
    )
    assert main(["clean", str(tmp_path / "raw"), str(tmp_path)]) == 1
    assert "left as it is" in capsys.readouterr().err
    assert (tmp_path / "clean" / "notes.txt").exists()


def test_queries_can_be_listed_and_saved(spark, sample_data, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "monthly_summary" in capsys.readouterr().out
    out_dir = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "fleet_peak_days",
                str(sample_data / "sf0.001"),
                "--save",
                out_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(out_dir).count() == 5


def test_streaming_commands_resume_from_checkpoint(spark, tmp_path):
    landing_dir = str(tmp_path / "landed")
    latest_dir = str(tmp_path / "latest")
    for part in range(2):
        write_table(
            tmp_path, "sensor_messages", [message(part, payload(15 * part))], part
        )
        assert main(["land", landing_dir, "--data-dir", str(tmp_path)]) == 0
        assert (
            main(["watch", "latest-reading", latest_dir, "--data-dir", str(tmp_path)])
            == 0
        )
    assert collect_sorted(Landing(spark, landing_dir).read(), "msg_offset") == [
        (0,),
        (1,),
    ]
    assert collect_sorted(
        LatestReadings(spark, latest_dir).result(), "ts", "valid_messages"
    ) == [(at(15), 2)]


def test_rebuild_merge_and_backfill_from_landing_zone(spark, tmp_path, capsys):
    # The correction has the higher offset but an earlier sent_at due to producer clock skew.
    revisions = [
        message(0, payload(0), sent=9),
        message(1, payload(0, air_salon="2"), sent=1),
    ]
    steps = {
        "rebuild": (revisions, [(at(0), 2)]),
        "merge": ([message(0, payload(15))], [(at(0), 2), (at(15), 1)]),
        "backfill": ([message(0, payload(30))], [(at(30), 1)]),
    }
    for command, (messages, expected) in steps.items():
        landing_dir = tmp_path / command
        write_table(landing_dir, "sensor_messages", messages)
        assert main(["land", str(landing_dir), "--data-dir", str(landing_dir)]) == 0
        assert main([command, str(landing_dir), str(tmp_path), "--landed"]) == 0
        readings_df = Warehouse(spark, f"{tmp_path}/warehouse").table()
        assert collect_sorted(readings_df, "ts", "air_salon") == expected
    assert "1 readings inserted" in capsys.readouterr().out


def test_export_requires_warehouse_and_truncates_jdbc_table(
    spark, tmp_path, monkeypatch
):
    # The JDBC URL and password are dummy values; the database is mocked with Parquet files.
    command = ["export", str(tmp_path), "jdbc:made-up://host/climate", "readings"]
    calls = []

    def fake_write_jdbc(writer, url, table, mode, properties):
        writer.parquet(str(tmp_path / table))
        calls.append((url, mode, properties["truncate"], properties["password"]))

    def fake_read_jdbc(reader, url, table, properties, predicates=None):
        if predicates:
            return reader.parquet(str(tmp_path / table))
        calls.append(properties["sessionInitStatement"])
        return spark.range(1)

    monkeypatch.setattr(DataFrameWriter, "jdbc", fake_write_jdbc)
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_read_jdbc)
    monkeypatch.setenv("HEARTHLINE_JDBC_PASSWORD", "made-up")
    assert main(command) == 1 and not calls

    readings_df = make_df(
        spark, "sensor_readings", [reading(0), reading(15, air_salon=None)]
    )
    Warehouse(spark, f"{tmp_path}/warehouse").load(readings_df)
    assert main(command) == 0
    ddl, write_call = calls
    assert ddl.startswith(
        "CREATE TABLE IF NOT EXISTS readings (home_id BIGINT NOT NULL"
    )
    assert ddl.endswith("air_exterieur DECIMAL(30,18), PRIMARY KEY (home_id, ts))")
    assert write_call == (command[2], "overwrite", "true", "made-up")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "readings"))
    ) == collect_sorted(readings_df)
