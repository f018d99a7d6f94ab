"""DuckDB SQL equivalents of the pipeline queries."""

from __future__ import annotations

from hearthline.analytics.sql import REPORT_VALUES_SQL
from hearthline.sql_fragments import (
    CLEAN_RAW,
    CLEAN_SOURCE,
    MEASURE_LIST,
    each_measure,
    number,
)

INGEST_CSV_TO_RAW_SQL = """
WITH homes AS (
    SELECT home_id, count(DISTINCT upload_id) AS source_files,
           count(*) FILTER (line != '' AND line_no > header_no) AS messages_sent
    FROM (
        SELECT *, min(line_no) OVER (PARTITION BY home_id, upload_id) AS header_no FROM source_lines
    ) GROUP BY 1
)
SELECT home_id, run_no, source_files, messages_sent, run_no * messages_sent AS messages_landed
FROM (SELECT *, unnest(range(1, 3)) AS run_no FROM homes)"""

CSV_TO_REPORT_SQL = f"""
WITH sensor_readings AS MATERIALIZED (SELECT home_id, ts, {MEASURE_LIST} FROM {CLEAN_SOURCE})
{REPORT_VALUES_SQL}"""

CLEAN_AND_LOAD_SQL = f"""
WITH spelled AS (
    SELECT home_id, ts, {each_measure(number("trim({m}_text)::DOUBLE::VARCHAR") + " AS {m}")}
    FROM {CLEAN_RAW}
), loaded AS (
    FROM spelled
    QUALIFY bool_and({each_measure("{m} IS NOT NULL", " AND ")}) OVER (PARTITION BY home_id)
), replaced AS (
    FROM sensor_readings SEMI JOIN loaded USING (home_id)
)
SELECT home_id, ts,
       CASE WHEN replaced.ts IS NULL THEN 'added' WHEN loaded.ts IS NULL THEN 'removed'
            ELSE 'changed' END AS outcome,
       {each_measure("loaded.{m}::DOUBLE AS {m}")}
FROM replaced FULL JOIN loaded USING (home_id, ts)
WHERE loaded.ts IS NULL OR {each_measure("replaced.{m} IS DISTINCT FROM loaded.{m}", " OR ")}"""
