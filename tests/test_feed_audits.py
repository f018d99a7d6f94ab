"""Tests for topic audits whose results depend on long message sequences."""

from __future__ import annotations

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from hearthline.quality.delivery import find_replays
from hearthline.quality.file_rolls import query_roll_raw_files, roll_raw_files
from hearthline.quality.payloads import profile_payload_fields
from hearthline.quality.revisions import reading_revisions, find_restated_months
from tests.support import at, make_df, message, payload, collect_sorted


def reference_file_rolls(messages: list[dict], max_records: int) -> list[tuple]:
    files = []
    for row in sorted(
        messages, key=lambda row: (row["partition_no"], row["msg_offset"])
    ):
        if (
            not files
            or files[-1][0]["partition_no"] != row["partition_no"]
            or len(files[-1]) == max_records
            or row["sent_at"] - files[-1][0]["sent_at"] >= timedelta(seconds=60)
        ):
            files.append([])
        files[-1].append(row)
    return [
        (
            *(
                rows[0]["partition_no"],
                rows[0]["msg_offset"],
                rows[-1]["msg_offset"],
                len(rows),
            ),
            rows[0]["sent_at"],
            sum(len((row["payload"] or "").encode()) for row in rows),
        )
        for rows in files
    ]


@pytest.mark.parametrize(
    ("max_records", "offsets_per_chunk"), [(100, 64), (7, 16), (1, 50), (100, 10**6)]
)
def test_file_rolls_match_sequential_reference(spark, max_records, offsets_per_chunk):
    rng, rows = random.Random(2), []
    for partition, steps in enumerate(
        [(0,), (0, 0, 1, -1, 2), (0, 30, 59, 60, -200), (3600,)]
    ):
        offset, seconds = -20, 0
        for _ in range(450):
            offset = offset + rng.choice((1, 1, 1, 9))
            seconds = seconds + rng.choice(steps)
            text = rng.choice((None, "", "é😀"))
            rows.append(message(offset, text, seconds / 60, partition=partition))
    messages_df = make_df(spark, "sensor_messages", rows)
    files_df = roll_raw_files(
        messages_df, max_records, offsets_per_chunk=offsets_per_chunk
    )
    assert collect_sorted(files_df) == reference_file_rolls(rows, max_records)


def test_file_rolls_match_reference_on_sample_data(spark, sample_data):
    rows = pq.read_table(sample_data / "sf0.01" / "sensor_messages.parquet").to_pylist()
    files_df = query_roll_raw_files(spark, str(sample_data / "sf0.01"))
    assert collect_sorted(files_df) == reference_file_rolls(rows, 100)


def test_duplicated_reading_has_one_version_per_value_change(spark):
    levels = ["1"] * 120 + ["1.0"] * 30 + ["2"] * 100 + ["n/a"] * 5 + ["1"] * 45
    rows = [
        message(n, payload(air_salon=air), partition=n // 200)
        for n, air in enumerate(levels)
    ]
    rows += [
        message(1000 + n, payload(15, air_salon=text))
        for n, text in enumerate(("5", "5e0"))
    ]
    versions_df = reading_revisions(
        make_df(spark, "sensor_messages", rows), offsets_per_chunk=16
    )
    columns = ("version_no", "msg_offset", "messages", "changed_measures", "is_current")
    assert collect_sorted(versions_df, *columns) == [
        (1, 0, 150, None, False),
        (2, 150, 100, "air_salon", False),
        (3, 255, 45, "air_salon", True),
    ]


def test_replay_detection_ignores_retries_and_invalid_payloads(spark):
    minutes = [0, 15, 15, 30, 45, 0, 15, None, 30, 45, 60]
    rows = [message(n, "" if m is None else payload(m)) for n, m in enumerate(minutes)]
    replays_df = find_replays(
        make_df(spark, "sensor_messages", rows), offsets_per_chunk=2
    )
    assert collect_sorted(replays_df) == [(1, 0, 5, 9, 4, at(45))]


def test_month_is_restated_only_when_correction_changes_reported_value(spark):
    payloads = [
        payload(0),
        payload(15),
        payload(0, air_salon="1.9", humidity_salon="1.01"),
    ]
    rows = [message(offset, text) for offset, text in enumerate(payloads)]
    restated_df = find_restated_months(make_df(spark, "sensor_messages", rows))
    assert collect_sorted(restated_df) == [(1, 1, "humidity_salon", 2, 1, 1.0, 1.01)]


def test_payload_profile_preserves_field_names_that_look_like_values(spark):
    # Synthetic payloads with JSON syntax characters in their keys and string values.
    payloads = [
        r'{"a\": ": "12", ": ": 3, "4": "5\": \"6"}',
        '{"a": ": "12"}',
        '{"a": "1": "2"}',
    ]
    rows = [message(offset, text) for offset, text in enumerate(payloads)]
    profile_df = profile_payload_fields(make_df(spark, "sensor_messages", rows))
    expected = [("4", "string"), (": ", "number"), ('a": ', "string")]
    assert collect_sorted(profile_df, "field_name", "json_type") == expected
