"""Small synthetic input tables with edge cases and intentionally malformed rows."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

from hearthline.schema import MEASURES
from tests.support import (
    HEADER,
    SCHEMAS,
    at,
    csv_line,
    message,
    payload,
    reading,
    write_table,
)

# Cover both Paris DST transitions, a year boundary, a leap day and a pre-epoch date.
_PERIOD_STARTS = (
    "2025-03-29 20:00",
    "2024-10-26 21:00",
    "2024-12-31 18:00",
    "2024-02-28 22:00",
)
_PRE_EPOCH_START = "1969-12-31 21:00"
_METRIC_VALUES = {
    "temperature": (
        "19.9",
        "20.0",
        "20.1",
        "20.2",
        "26.99",
        "27",
        "27.005",
        "-40",
        "85",
    ),
    "humidity": ("49", "50", "50.005", "52", "47.176666666666667", "0"),
    "air": ("640", "800", "800", "1000", "1500", "5000"),
}
_TIMESTAMP_FORMATS = (
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M",
    "%Y-%m-%d %H:%M:%S.000+02:00",
)
_INVALID_TIMESTAMPS = (
    "",
    "2025",
    "2025-02-30 00:00:00",
    "2025-01-01 24:00:00",
    "01/02/2025 10:00",
)
_EDGE_CASE_NUMBERS = (
    " 21.5 ",
    "+21.5",
    "2.150e+01",
    "640.",
    ".5",
    "0",
    "",
    " ",
    "n/a",
    "nan",
    "1e12",
)


def _readings(rng: random.Random) -> list[dict]:
    rows = []
    home_steps = {
        1: (100, 900),
        2: (900,),
        -3: (900, 900, 1800, 3600, 4500, 5400),
        4: (899.5, 1801),
    }
    for home_id, step_seconds in home_steps.items():
        for start in (*_PERIOD_STARTS, "2025-10-26 21:00", _PRE_EPOCH_START):
            ts, values = at(start), {}
            for _ in range(130 if home_id == 2 else 60):
                for name in MEASURES:
                    if name not in values or rng.random() < (
                        0.02 if "chambre" in name else 0.3
                    ):
                        values[name] = rng.choice(
                            (*_METRIC_VALUES[name.split("_")[0]], None)
                        )
                rows.append(reading(ts, home_id, **values))
                ts += timedelta(seconds=rng.choice(step_seconds))
    constant_rows = [
        reading(60 * hour, home_id=5, default="0.1") for hour in range(130)
    ]
    return [
        *rows,
        *constant_rows,
        reading(180, home_id=6),
        reading(180, home_id=7, default=None),
    ]


def _cells(rng: random.Random) -> dict[str, str]:
    ts = at(rng.choice(_PERIOD_STARTS)) + timedelta(minutes=30 * rng.randrange(16))
    fields = {"timestamp": ts.strftime(rng.choice(_TIMESTAMP_FORMATS))}
    fields["air_salon"] = rng.choice(("800", "800.0", "900", "1000", "1e3"))
    fields["temperature_bureau"] = rng.choice(("27", "27", "26.99"))
    if rng.random() < 0.2:
        fields[rng.choice(MEASURES)] = rng.choice(_EDGE_CASE_NUMBERS)
    if rng.random() < 0.08:
        fields["timestamp"] = rng.choice(_INVALID_TIMESTAMPS)
    return fields


def _payload(rng: random.Random) -> str:
    fields = _cells(rng)
    base_payload = payload(**fields)
    variants = (
        f" \t{base_payload} ",
        base_payload[:40],
        base_payload + base_payload,
        f"{base_payload} ack",
        f"[{base_payload}]",
        base_payload.replace('"', "'"),
        base_payload[:-1] + ', "air_salon": "777"}',
        payload(**fields, radio={"timestamp": "}", "rssi": [1]}, état="温度"),
        payload(**{**fields, "air_bureau": rng.choice((21.5, 3, True, None, [1]))}),
        payload(**fields, without=[rng.choice(("timestamp", "air_chambre"))]),
        *("", "\t", "{}", "null", "3"),
    )
    return base_payload if rng.random() < 0.7 else rng.choice(variants)


def _messages(rng: random.Random) -> list[dict]:
    rows = []
    for partition, offset in ((0, 0), (2, 2**16 - 60), (10, 2**40)):
        for _ in range(150):
            offset += rng.choice((1, 1, 1, 1, 1, 2, 70_000 if partition == 10 else 1))
            sent_at = at(rng.choice(_PERIOD_STARTS)) + timedelta(
                minutes=20 * rng.randrange(40)
            )
            text = None if rng.random() < 0.02 else _payload(rng)
            rows.append(
                message(offset, text, sent_at, rng.choice((1, 1, 2, 9)), partition)
            )
    return [*rows, message(5, None, home_id=11, partition=3)]


def _raw_lines(rng: random.Random) -> list[tuple]:
    paths = (
        "partition=2/a.txt",
        "partition=10/a.txt",
        "é/b.txt",
        "Z/b.txt",
        "partition=2/a.tmp",
    )
    paths += ("partition=2/c.TXT", "root.txt", "partition=2/old/a.txt")
    rows = [
        (home_id, path, line_no, _payload(rng))
        for home_id in (1, 9)
        for path in paths
        for line_no in rng.sample(range(-5, 400_000), 20)
    ]
    return [*rows, (12, "root.txt", 1, payload())]


def _source_lines(rng: random.Random) -> list[tuple]:
    columns = HEADER.split(",")
    headers = (
        columns,
        columns[::-1],
        [*columns, "note"],
        columns[:-1],
        [*columns, "air_salon"],
    )
    rows = [(13, 1, 7, HEADER)]
    for home_id in (1, 2):
        for upload_id, header in enumerate(headers):
            lines = [",".join(header)]
            for _ in range(25):
                fields = {"note": 'a "b", c:\\d 温度', **_cells(rng)}
                values = [fields.get(name, "1") for name in header]
                quoted_line = ",".join(
                    '"' + value.replace('"', '""') + '"' for value in values
                )
                base_line = quoted_line if "note" in header else ",".join(values)
                variants = (
                    quoted_line,
                    "",
                    lines[0],
                    ",".join(values[:4]),
                    f"{base_line},surplus",
                )
                lines.append(base_line if rng.random() < 0.7 else rng.choice(variants))
            rows += [
                (home_id, upload_id, 100 * n + 3, line) for n, line in enumerate(lines)
            ]
    return rows


def _load_lines() -> list[tuple]:
    valid = [
        csv_line("2025-03-30 02:30:00", air_salon=""),
        csv_line("2031-01-01", air_salon="1e3"),
    ]
    invalid_by_home = {
        2: [
            csv_line("2025-03-30T02:30"),
            csv_line("2025-03-30 02:30", air_salon="nan"),
        ],
        4: ["", HEADER, csv_line(""), csv_line("2025-02-30"), valid[0] + ",1", '"a,b"'],
    }
    return [
        (home_id, 2 * line_no, line)
        for home_id in (1, 2, 4, 5, 14)
        for line_no, line in enumerate(valid + invalid_by_home.get(home_id, []))
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> None:
    """Write every input table to ``data_dir`` as two files, with rows in random order."""
    rng = random.Random(seed)
    day = at(0).date()
    tables = {
        "sensor_readings": _readings(rng),
        "sensor_messages": _messages(rng),
        "raw_lines": _raw_lines(rng),
        "source_lines": _source_lines(rng),
        "load_lines": _load_lines(),
        "visit_diary": [
            (5, day, True),
            (5, day, False),
            (6, day, None),
            (99, day, True),
        ],
    }
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(2):
            write_table(data_dir, table_name, rows[part::2], part)


def write_empty_tables(data_dir: Path) -> None:
    """Write every input table to ``data_dir`` with its schema and no rows."""
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, [])
