"""Helpers for building small inputs and for comparing results."""

from __future__ import annotations

import importlib
import importlib.util
import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hearthline.schema import MEASURES

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_MEASURE = pa.decimal128(30, 18)
SCHEMAS = {
    "sensor_readings": {
        "home_id": _ID,
        "ts": _TIME,
        **dict.fromkeys(MEASURES, _MEASURE),
    },
    "sensor_messages": {
        "partition_no": _ID,
        "msg_offset": _ID,
        "home_id": _ID,
        "sent_at": _TIME,
        "payload": _TEXT,
    },
    "source_lines": {"home_id": _ID, "upload_id": _ID, "line_no": _ID, "line": _TEXT},
    "raw_lines": {"home_id": _ID, "file_path": _TEXT, "line_no": _ID, "line": _TEXT},
    "load_lines": {"home_id": _ID, "line_no": _ID, "line": _TEXT},
    "visit_diary": {
        "home_id": _ID,
        "diary_date": pa.date32(),
        "had_visitors": pa.bool_(),
    },
}

START = datetime(2025, 1, 1)
HEADER = ",".join(["timestamp", *MEASURES])


def at(moment: datetime | str | float) -> datetime:
    """Convert a datetime, an ISO string or an offset in minutes from ``START`` to a datetime."""
    if isinstance(moment, datetime):
        return moment
    if isinstance(moment, str):
        return datetime.fromisoformat(moment)
    return START + timedelta(minutes=moment)


def reading(moment, home_id: int = 1, default=1, **measures) -> dict:
    """Build a ``sensor_readings`` row, using ``default`` for unspecified measures."""
    values = {name: measures.get(name, default) for name in MEASURES}
    decimals = {
        name: None if val is None else Decimal(str(val)) for name, val in values.items()
    }
    return {"home_id": home_id, "ts": at(moment), **decimals}


def payload(moment=0, without: Iterable[str] = (), **members) -> str:
    """Build a JSON payload from valid defaults, overriding, adding or omitting the given fields."""
    fields = {"timestamp": str(at(moment)), **dict.fromkeys(MEASURES, "1"), **members}
    return json.dumps(
        {name: value for name, value in fields.items() if name not in without}
    )


def message(
    offset: int, text: str | None, sent=0, home_id: int = 1, partition: int = 0
) -> dict:
    """Build a ``sensor_messages`` row."""
    return dict(
        zip(SCHEMAS["sensor_messages"], (partition, offset, home_id, at(sent), text))
    )


def csv_line(timestamp: str, **measures) -> str:
    """Build a 13-field CSV line in table column order. Unspecified measures default to 1."""
    return ",".join([timestamp, *(str(measures.get(name, 1)) for name in MEASURES)])


def arrow_table(table_name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table with an input table's schema from mappings or column-ordered tuples."""
    fields = SCHEMAS[table_name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given input table's schema."""
    return spark.createDataFrame(arrow_table(table_name, rows), _ddl(table_name))


def write_table(
    data_dir: Path, name: str, rows: Iterable[Mapping | tuple], part: int = 0
) -> None:
    """Write ``rows`` as a Parquet part file of an input table in ``data_dir``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), table_dir / f"part-{part}.parquet")


def _ddl(table_name: str) -> str:
    spark_types = {
        _ID: "bigint",
        _TEXT: "string",
        _TIME: "timestamp_ntz",
        pa.date32(): "date",
        pa.bool_(): "boolean",
        _MEASURE: "decimal(30,18)",
    }
    return ", ".join(
        f"{col} {spark_types[dtype]}" for col, dtype in SCHEMAS[table_name].items()
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(table_name)
    return connection


def get_reference_sql(query: Callable) -> str | None:
    """Return a query's DuckDB SQL from its sibling ``sql`` module, or None if undefined."""
    package = query.__module__.rpartition(".")[0]
    module = f"{package}.sql"
    if not package or not importlib.util.find_spec(module):
        return None
    name = query.__name__.removeprefix("query_").upper()
    return getattr(importlib.import_module(module), f"{name}_SQL", None)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Set Spark session configs and unset them on exit. Previous values are not restored."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is None, str(type(value)), value) for value in floats_last]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, ignoring row order and comparing floats with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(left, float) and isinstance(right, float)
            is_close = both_floats and math.isclose(
                left, right, rel_tol=1e-9, abs_tol=1e-9
            )
            assert (
                is_close or left == right
            ), f"{left!r} != {right!r}\n{actual_row}\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have matching columns, types and rows, ignoring row order."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.schema}\n{expected.schema}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    fields = sorted(actual.schema, key=lambda field: field.type == pa.float64())
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col, expected_col = (
            table[field.name].to_pandas() for table in (actual, expected)
        )
        equal = (actual_col == expected_col) | (actual_col.isna() & expected_col.isna())
        if field.type == pa.float64():
            equal |= np.isclose(actual_col, expected_col, rtol=1e-9, atol=1e-9)
        rows = [
            table.take(np.flatnonzero(~equal)[:1]).to_pylist()
            for table in (actual, expected)
        ]
        assert equal.all(), (field.name, *rows)
        assert (
            actual[field.name].null_count == expected[field.name].null_count
        ), field.name
