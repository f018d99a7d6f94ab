"""Column names and schemas shared by all pipeline stages, from upload to warehouse."""

from __future__ import annotations

from collections.abc import Iterable

# The twelve measures are named <metric>_<room>. The rooms are the living room, the
# bedroom, the office and outdoors; the metrics are in degrees Celsius, percent and CO2 level.
ROOMS = ("salon", "chambre", "bureau", "exterieur")
METRICS = ("temperature", "humidity", "air")
MEASURES = tuple(f"{metric}_{room}" for room in ROOMS for metric in METRICS)
INDOOR_ROOMS = ROOMS[:3]

# Message fields: the reading's timestamp, followed by the measures.
TIMESTAMP_FIELD = "timestamp"
MESSAGE_FIELDS = (TIMESTAMP_FIELD, *MEASURES)

# Measures are exact decimals, so that 20.2 - 20.0 equals 20.1 - 19.9.
MEASURE_TYPE = "decimal(30,18)"
MEASURE_SUM_TYPE = "decimal(38,18)"

READING_KEY = ("home_id", "ts")
TOPIC_POSITION = ("partition_no", "msg_offset")
SENDING_ORDER = ("sent_at", *TOPIC_POSITION)


def columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string for columns of the same data type."""
    return ", ".join(f"`{name}` {data_type}" for name in names)


READINGS = f"home_id bigint, ts timestamp_ntz, {columns_ddl(MEASURES, MEASURE_TYPE)}"
MESSAGES = "partition_no bigint, msg_offset bigint, home_id bigint, sent_at timestamp_ntz, payload string"
PUBLISHED_MESSAGES = f"{MESSAGES}, upload_id bigint, line_no bigint"
SOURCE_LINES = "home_id bigint, upload_id bigint, line_no bigint, line string"
RAW_LINES = "home_id bigint, file_path string, line_no bigint, line string"
LOAD_LINES = "home_id bigint, line_no bigint, line string"
VISIT_DIARY = "home_id bigint, diary_date date, had_visitors boolean"
