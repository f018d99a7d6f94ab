"""DuckDB SQL equivalents of the ingest queries."""

from __future__ import annotations

from hearthline.schema import MEASURES
from hearthline.sql_fragments import (
    CLEAN_MESSAGES,
    CLEAN_RAW,
    CSV_RECORDS,
    IS_READABLE,
    MEASURE_DOUBLES,
    READABLE_LINES,
    SOURCE_MESSAGES,
    VALID_MESSAGES,
    VALIDATED_MESSAGES,
    each_measure,
    parse_timestamp,
    number,
    validation_subquery,
)

_MESSAGE_COLUMNS = "partition_no, msg_offset, home_id"
_MEASURE_TEXTS = each_measure("{m}_text AS {m}")
_SHORTEST_NUMBER_TEMPLATE = "trim({m}_text)::DOUBLE::VARCHAR"
_CSV_LINE = f"concat_ws(',', ts_text, {each_measure(_SHORTEST_NUMBER_TEMPLATE)})"

_PARSED_LOAD_LINES = f"""(
    WITH cut AS (SELECT *, string_split(line, ',') AS cells FROM load_lines),
    named AS (
        SELECT *, cells[1] AS ts_text,
               {", ".join(f"cells[{index}] AS {m}_text" for index, m in enumerate(MEASURES, start=2))}
        FROM cut
    ), parsed AS (
        SELECT *, {parse_timestamp("ts_text")} AS ts, {each_measure(number("{m}_text") + " AS {m}")}
        FROM named
    )
    SELECT *, CASE
        WHEN len(cells) != 13 THEN 'cell_count'
        WHEN ts_text = '' THEN 'null_key'
        WHEN ts IS NULL THEN 'bad_timestamp'
        WHEN {each_measure("{m}_text != '' AND {m} IS NULL", " OR ")} THEN 'not_numeric'
    END AS line_fault
    FROM parsed
)"""

PUBLISH_MESSAGES_SQL = f"""
SELECT home_id, upload_id, line_no, payload, cardinality(record)::BIGINT AS field_count,
       record['timestamp'] AS ts_text, {each_measure("record['{m}'] AS {m}")}
FROM {SOURCE_MESSAGES}"""

LANDING_CHECK_SQL = f"""
SELECT home_id, count(DISTINCT string_split(file_path, '/')[1]) AS root_entries,
       count(DISTINCT file_path) FILTER ({IS_READABLE}) AS readable_files,
       count(DISTINCT file_path) FILTER (NOT ({IS_READABLE})) AS skipped_files,
       count(*) FILTER ({IS_READABLE}) AS readable_lines, root_entries > 0 AS passed
FROM (SELECT home_id FROM source_lines UNION SELECT home_id FROM raw_lines)
LEFT JOIN raw_lines USING (home_id) GROUP BY 1"""

QUARANTINE_MESSAGES_SQL = f"""
SELECT {_MESSAGE_COLUMNS}, reason, payload FROM {VALIDATED_MESSAGES} WHERE reason IS NOT NULL"""

CLEAN_READINGS_SQL = f"""
SELECT home_id, ts, row_number() OVER (PARTITION BY home_id ORDER BY ts) AS row_no,
       {_CSV_LINE} AS csv_line
FROM {CLEAN_RAW}"""

STAGE_COUNTS_SQL = f"""
WITH fates AS (
    SELECT home_id, ts, if({IS_READABLE}, coalesce(reason, 'valid'), 'skipped') AS fate
    FROM {validation_subquery("raw_lines", "line")}
)
SELECT home_id, count(*) AS total_lines,
       count(*) FILTER (fate = 'skipped') AS skipped,
       count(*) FILTER (fate = 'blank') AS blank,
       count(*) FILTER (fate = 'malformed') AS malformed,
       count(*) FILTER (fate = 'missing_key') AS missing_key,
       count(*) FILTER (fate = 'missing_value') AS missing_value,
       count(*) FILTER (fate = 'not_numeric') AS not_numeric,
       count(*) FILTER (fate = 'bad_timestamp') AS bad_timestamp,
       count(*) FILTER (fate = 'valid') - count(DISTINCT ts) FILTER (fate = 'valid') AS superseded,
       count(DISTINCT ts) FILTER (fate = 'valid') AS kept
FROM fates GROUP BY 1"""

CHECK_LOAD_FILES_SQL = f"""
SELECT home_id, line_no, coalesce(
           line_fault,
           if(count(*) OVER (PARTITION BY home_id, ts, line_fault) > 1, 'repeated_key', NULL)
       ) AS fault, line
FROM {_PARSED_LOAD_LINES} QUALIFY fault IS NOT NULL"""

FULL_REFRESH_SQL = f"""
WITH accepted AS (
    SELECT home_id FROM load_lines EXCEPT SELECT home_id FROM ({CHECK_LOAD_FILES_SQL})
)
SELECT home_id, ts, {MEASURE_DOUBLES} FROM sensor_readings ANTI JOIN accepted USING (home_id)
UNION ALL
SELECT home_id, ts, {MEASURE_DOUBLES} FROM {_PARSED_LOAD_LINES} SEMI JOIN accepted USING (home_id)"""

REBUILD_TABLE_FROM_RAW_SQL = f"SELECT home_id, ts, {MEASURE_DOUBLES} FROM {CLEAN_RAW}"

SALVAGE_PARTIAL_READINGS_SQL = f"""
WITH pieced AS (
    SELECT home_id, ts, count(*) AS messages,
           {each_measure("arg_max({m}, [partition_no, msg_offset]) AS {m}")}
    FROM {VALIDATED_MESSAGES} WHERE ts IS NOT NULL
    GROUP BY 1, 2 HAVING count(reason) = count(*)
)
SELECT home_id, ts, messages, list_count([{each_measure("{m}")}]) AS measures_recovered,
       {MEASURE_DOUBLES}
FROM pieced WHERE measures_recovered > 0"""

CLEAN_CSV_SINK_SQL = REBUILD_TABLE_FROM_RAW_SQL

CSV_SCAN_SQL = f"""
SELECT home_id, upload_id, line_no,
       unnest(map_keys(record)) AS field_name, unnest(map_values(record)) AS cell
FROM {CSV_RECORDS}"""

JSON_ENCODE_SQL = f"SELECT home_id, upload_id, line_no, payload FROM {SOURCE_MESSAGES}"

RAW_SCAN_SQL = "SELECT * FROM raw_lines WHERE len(string_split(file_path, '/')) = 2"

FILE_SUFFIX_FILTER_SQL = "SELECT * FROM raw_lines WHERE ends_with(file_path, '.txt')"

UNION_BATCHES_SQL = f"SELECT * FROM {READABLE_LINES}"

DROP_BLANK_LINES_SQL = f"""
SELECT {_MESSAGE_COLUMNS}, body AS stripped FROM {VALIDATED_MESSAGES} WHERE body != ''"""

DROP_MALFORMED_SQL = f"""
SELECT {_MESSAGE_COLUMNS}, body AS stripped FROM {VALIDATED_MESSAGES} WHERE doc IS NOT NULL"""

JSON_DECODE_SQL = f"""
SELECT {_MESSAGE_COLUMNS}, ts_text, {_MEASURE_TEXTS} FROM {VALIDATED_MESSAGES} WHERE doc IS NOT NULL"""

REQUIRE_KEY_SQL = (
    f"SELECT {_MESSAGE_COLUMNS}, ts_text FROM {VALIDATED_MESSAGES} WHERE ts_text != ''"
)

REQUIRE_COMPLETE_SQL = f"""
SELECT {_MESSAGE_COLUMNS}, ts_text FROM {VALIDATED_MESSAGES}
WHERE {each_measure("{m}_text != ''", " AND ")}"""

REQUIRE_NUMERIC_SQL = f"""
SELECT {_MESSAGE_COLUMNS}, ts_text FROM {VALIDATED_MESSAGES}
WHERE {each_measure("{m} IS NOT NULL", " AND ")}"""

PROJECT_SCHEMA_SQL = (
    f"SELECT {_MESSAGE_COLUMNS}, ts_text, {_MEASURE_TEXTS} FROM {VALID_MESSAGES}"
)

CAST_TO_SCHEMA_SQL = (
    f"SELECT {_MESSAGE_COLUMNS}, ts, {MEASURE_DOUBLES} FROM {VALID_MESSAGES}"
)

DEDUP_KEEP_LAST_SQL = f"""
SELECT home_id, ts, partition_no, msg_offset, {MEASURE_DOUBLES} FROM {CLEAN_MESSAGES}"""

NORMALIZE_NUMBER_SQL = f"""
SELECT {_MESSAGE_COLUMNS}, ts_text, {each_measure(_SHORTEST_NUMBER_TEMPLATE + " AS {m}")} FROM {VALID_MESSAGES}"""

CSV_ENCODE_SQL = (
    f"SELECT {_MESSAGE_COLUMNS}, {_CSV_LINE} AS csv_line FROM {VALID_MESSAGES}"
)

SORT_BY_TIME_SQL = """
SELECT home_id, ts, row_number() OVER (PARTITION BY home_id ORDER BY ts) AS row_no
FROM sensor_readings"""

TYPED_CSV_SCAN_SQL = f"SELECT home_id, ts, ts_text, {MEASURE_DOUBLES} FROM {CLEAN_RAW}"

PRIMARY_KEY_CHECK_SQL = f"""
SELECT home_id, ts, count(*) AS copies FROM {_PARSED_LOAD_LINES}
WHERE line_fault IS NULL OR line_fault = 'null_key'
GROUP BY 1, 2 HAVING copies > 1 OR ts IS NULL"""

CREATE_TABLE_SQL = """
SELECT home_id, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM sensor_readings GROUP BY 1"""

TABLE_SCAN_SQL = f"SELECT home_id, ts, {MEASURE_DOUBLES} FROM sensor_readings"
