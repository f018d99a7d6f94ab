"""DuckDB SQL equivalents of the streaming jobs' results after all input has been processed."""

from __future__ import annotations

from hearthline.analytics.sql import MONTHLY_SUMMARY_SQL, PEAK_DAYS_SQL
from hearthline.ingest.sql import DEDUP_KEEP_LAST_SQL
from hearthline.sql_fragments import (
    CLEAN_MESSAGES,
    MEASURE_DOUBLES,
    QUARTER_HOUR,
    VALID_MESSAGES,
    VALIDATED_MESSAGES,
)

LAND_RAW_SQL = (
    "SELECT partition_no, msg_offset, home_id, sent_at, payload FROM sensor_messages"
)

STREAM_CLEAN_READINGS_SQL = DEDUP_KEEP_LAST_SQL

STREAM_ROUTE_MESSAGES_SQL = f"""
SELECT date_trunc('hour', sent_at) AS hour_start, coalesce(reason, 'valid') AS outcome,
       count(*) AS messages, count(DISTINCT home_id) AS homes
FROM {VALIDATED_MESSAGES} GROUP BY 1, 2"""

STREAM_MONTHLY_SUMMARY_SQL = f"""
WITH sensor_readings AS MATERIALIZED {CLEAN_MESSAGES}
SELECT *
FROM (
    SELECT home_id, month(ts) AS month_no, count(*) AS readings FROM sensor_readings GROUP BY 1, 2
) JOIN ({MONTHLY_SUMMARY_SQL}) USING (home_id, month_no)"""

STREAM_PEAK_DAYS_SQL = (
    f"WITH sensor_readings AS MATERIALIZED {CLEAN_MESSAGES} {PEAK_DAYS_SQL}"
)

STREAM_LATEST_READING_SQL = f"""
SELECT home_id, ts, sent_at, count(*) OVER home AS valid_messages, {MEASURE_DOUBLES}
FROM {VALID_MESSAGES}
WINDOW home AS (PARTITION BY home_id)
QUALIFY row_number() OVER (home ORDER BY ts DESC, partition_no DESC, msg_offset DESC) = 1"""

STREAM_SLIDING_AIR_SQL = f"""
SELECT home_id, {QUARTER_HOUR} - back * INTERVAL 15 MINUTE AS window_start, count(*) AS readings,
       avg(air_salon) AS avg_air, max(air_salon)::DOUBLE AS max_air
FROM (SELECT *, unnest(range(4)) AS back FROM sensor_readings WHERE air_salon IS NOT NULL)
GROUP BY 1, 2"""

STREAM_HEAT_ALERTS_SQL = f"""
SELECT home_id, ts::DATE AS reading_date, list_sort(list(DISTINCT {QUARTER_HOUR}))[8] AS alert_slot,
       count(DISTINCT {QUARTER_HOUR}) / 4 AS hot_hours, max(temperature_bureau)::DOUBLE AS peak
FROM sensor_readings WHERE temperature_bureau >= 27 GROUP BY 1, 2 HAVING hot_hours >= 2"""

STREAM_SILENT_HOMES_SQL = """
WITH pauses AS (
    SELECT home_id, sent_at AS last_heard, max(sent_at) OVER () AS final_clock,
           lead(sent_at) OVER (PARTITION BY home_id ORDER BY sent_at) AS heard_again
    FROM (SELECT DISTINCT home_id, sent_at FROM sensor_messages)
)
SELECT home_id, last_heard, heard_again,
       (epoch_us(coalesce(heard_again, final_clock)) - epoch_us(last_heard)) / 60e6
           AS silent_minutes
FROM pauses WHERE silent_minutes > 60"""

STREAM_PURIFIER_SWITCHES_SQL = f"""
WITH acting AS (
    SELECT home_id, ts, air_salon FROM {VALID_MESSAGES}
    QUALIFY coalesce(ts > max(ts) OVER (
        PARTITION BY home_id ORDER BY sent_at, partition_no, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
), switches AS (
    SELECT *, air_salon >= 1000 AS switched_on FROM acting WHERE switched_on OR air_salon <= 800
    QUALIFY switched_on != lag(switched_on, 1, false) OVER (PARTITION BY home_id ORDER BY ts)
)
SELECT home_id, row_number() OVER (PARTITION BY home_id ORDER BY ts) AS switch_no, ts, switched_on,
       air_salon::DOUBLE AS air_salon
FROM switches"""

TOPIC_SOURCE_SQL = """
SELECT partition_no, count(*) AS messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset
FROM sensor_messages GROUP BY 1"""

ROLL_BY_TIME_SQL = TOPIC_SOURCE_SQL

RESUME_LANDING_SQL = (
    f"SELECT *, unnest(range(1, 3)) AS run_no FROM ({TOPIC_SOURCE_SQL})"
)
