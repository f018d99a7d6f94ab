"""Tests for payload validation, using synthetic and deliberately corrupted payloads."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from hearthline.ingest.validation import (
    decode,
    cast_measures,
    get_valid_records,
    validate,
)
from hearthline.quality.payloads import profile_payload_fields
from tests.support import at, make_df, message, payload, collect_sorted

VALID_PAYLOAD = payload()

CASES = {
    None: [
        VALID_PAYLOAD,
        f" \t{VALID_PAYLOAD}\r\n",
        f" {VALID_PAYLOAD}　",
        payload(note="} ] {", radio={"timestamp": None, "list": [{}]}),
        payload(note="x" * 100_000),
        payload(_syntax_error="a member like any other"),
        '{"air_salon": "", ' + VALID_PAYLOAD[1:],
        VALID_PAYLOAD.replace("air_salon", "air\\u005fsalon"),
        *(
            payload(air_salon=value)
            for value in ("0", "-5", " 1.5 ", "1e3", "+.5", "5.", 1.5, 0)
        ),
        *(
            payload(air_salon=value)
            for value in ("999999999999.99", "0e999", "1e-999999999")
        ),
        *(
            payload(timestamp=f"2024-02-29{suffix}")
            for suffix in ("", "T23:59", " 00:00:00.1234567Z")
        ),
    ],
    "blank": [None, "", "\t\t", " \n"],
    "malformed": [
        VALID_PAYLOAD[:20],
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace('"', "'"),
        *(
            VALID_PAYLOAD + suffix
            for suffix in (
                " ack",
                VALID_PAYLOAD,
                f",{VALID_PAYLOAD}",
                "}",
                "]",
                "]}",
                ",0]}",
                ",",
            )
        ),
        VALID_PAYLOAD[:-1] + ",}",
        VALID_PAYLOAD[:-1] + ', "x": NaN}',
        VALID_PAYLOAD[:-1] + ', "x": 01}',
        VALID_PAYLOAD[:-1] + ', "x": "\\q"}',
        VALID_PAYLOAD[:-1] + ', "x": "\t"}',
        VALID_PAYLOAD.replace('"1"', '"\\q', 1),
        *(f"[{VALID_PAYLOAD}]", "3", "null", '"ping"', "link down", "{" * 5000),
    ],
    "missing_key": [
        "{}",
        payload(without=["timestamp"], Timestamp="2025-01-01"),
        *(payload(timestamp=value, air_salon="n/a") for value in (None, "")),
    ],
    "missing_value": [
        payload(without=["air_exterieur"]),
        VALID_PAYLOAD[:-1] + ', "air_salon": null}',
        *(payload(air_chambre=value, air_salon="n/a") for value in (None, "")),
    ],
    "not_numeric": [
        payload(air_salon=value, timestamp="never")
        for value in (
            *(
                "n/a",
                "1,5",
                " ",
                "1d",
                "0x10",
                "nan",
                "-inf",
                "1_000",
                "١٢",
                "1\n",
                ".",
                "1;1",
            ),
            *("1e12", "-1000000000000", "1e999999999999", 1e12, True, [1], {"a": 1}),
        )
    ],
    "bad_timestamp": [
        payload(timestamp=value)
        for value in (
            *(
                "2023",
                "2023-02-30 00:00:00",
                "2023-01-01 24:00",
                "2023-01-01 10",
                "2023-1-1",
            ),
            *("18/08/2023", " 2023-01-01", "2023-01-01\n", "2023-01-01Z", "0000-01-01"),
            *("2023-01-01 10:00:60", "2023-01-01 10:00 UTC", 1700000000, 0, False),
        )
    ],
}


def create_messages_df(spark, payloads):
    return make_df(
        spark, "sensor_messages", [message(*entry) for entry in enumerate(payloads)]
    )


@pytest.mark.parametrize("reason", CASES)
def test_reports_first_applicable_rejection_reason(spark, reason):
    validated_rows = (
        validate(create_messages_df(spark, CASES[reason]))
        .select("payload", "reason")
        .collect()
    )
    assert len(validated_rows) == len(CASES[reason])
    assert [row for row in validated_rows if row.reason != reason] == []


def test_numeric_strings_cast_to_exact_decimals(spark):
    expected_by_input = {
        " 21.5 ": "21.5",
        "2.150e+01": "21.5",
        "19.956666666666667": "19.956666666666667",
        "-999999999999.000000000000000001": "-999999999999.000000000000000001",
        "0e999": "0",
        "1e-400": "0",
    }
    readings_df = cast_measures(
        get_valid_records(
            create_messages_df(spark, [payload(air_salon=v) for v in expected_by_input])
        )
    )
    assert [
        row[1] for row in collect_sorted(readings_df, "msg_offset", "air_salon")
    ] == [Decimal(value) for value in expected_by_input.values()]


def test_unquoted_numbers_keep_precision_without_corrupting_strings(spark):
    numbers = ["47.176666666666667", "999999999999.99999", "-1.000000000000000001e1"]
    extra_fields = {"note": ': 1.5, "a": 2.5}'}
    payloads = [
        payload(air_salon=n, **extra_fields).replace(f'"{n}"', f" {n} ")
        for n in numbers
    ]
    readings_df = cast_measures(get_valid_records(create_messages_df(spark, payloads)))
    assert collect_sorted(readings_df, "msg_offset", "air_salon") == list(
        enumerate(map(Decimal, numbers))
    )


def test_ignores_time_zones_and_preserves_timestamps_in_dst_gap(spark):
    timestamps = [
        "2025-03-30 02:30",
        "2025-03-30T02:30:00Z",
        "2025-03-30 02:30:00.000-05:00",
    ]
    valid_df = get_valid_records(
        create_messages_df(spark, [payload(timestamp=text) for text in timestamps])
    )
    assert collect_sorted(valid_df, "ts") == [(at("2025-03-30 02:30"),)] * 3


def test_custom_timestamp_pattern_accepts_additional_format(spark):
    timestamps = [
        "30/03/2025 02:30",
        "2025-03-30 02:30",
        "31/02/2025 10:00",
        "1/3/25 2:30 x",
    ]
    messages_df = create_messages_df(
        spark, [payload(timestamp=text) for text in timestamps]
    )
    valid_df = get_valid_records(messages_df, timestamp_pattern="dd/MM/yyyy HH:mm")
    assert collect_sorted(valid_df, "msg_offset", "ts") == [
        (n, at("2025-03-30 02:30")) for n in (0, 1)
    ]


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text.strip()), dict)
    except ValueError:
        return False


JSON_TOKENS = st.sampled_from(
    [*'{}[],:" 0\\', '"a"', '"timestamp":', "{}", '{"a":[1]}', "null", "1.5"]
)
JSON_LIKE_STRINGS = st.builds(
    lambda prefix, tokens: prefix + "".join(tokens) + "}",
    st.sampled_from(["{", "{}", '{"timestamp":', '{"a":"']),
    st.lists(JSON_TOKENS, max_size=5),
)


@given(st.lists(JSON_LIKE_STRINGS, min_size=200, max_size=200))
def test_json_object_detection_matches_strict_parser(spark, payloads):
    decoded_df = decode(create_messages_df(spark, payloads))
    for text, is_object in decoded_df.select("payload", "is_object").collect():
        assert is_object == is_json_object(text), text


def test_field_profile_distinguishes_types_and_uses_last_duplicate_key(spark):
    text = (
        r'{"a": 1, "a": "1", "é\"": [], "": null, "t": "true", "o": {"x": 1, "x": 2}}'
    )
    profile_df = profile_payload_fields(create_messages_df(spark, [text, text + "x"]))
    assert collect_sorted(profile_df, "field_name", "json_type", "messages") == [
        ("", "null", 1),
        ("a", "string", 1),
        ("o", "object", 1),
        ("t", "string", 1),
        ('é"', "array", 1),
    ]
