"""DuckDB reference queries for the output of the maintenance jobs."""

from __future__ import annotations

from hearthline.analytics.sql import RESAMPLE_AND_FILL_SQL
from hearthline.quality.sql import SENSOR_SPIKES_SQL, STUCK_SENSORS_SQL
from hearthline.schema import ROOMS
from hearthline.sql_fragments import (
    CLEAN_MESSAGES,
    CLEAN_RAW,
    MEASURE_DOUBLES,
    MEASURE_VALUES,
    QUARTER_HOUR,
    READABLE_LINES,
    each_measure,
)

_MERGED = f"""(
    SELECT home_id, ts, CASE
               WHEN sent.ts IS NULL THEN 'untouched'
               WHEN held.ts IS NULL THEN 'inserted'
               WHEN {each_measure("sent.{m} = held.{m}", " AND ")} THEN 'unchanged'
               ELSE 'updated'
           END AS outcome,
           {each_measure("coalesce(sent.{m}, held.{m}) AS {m}")}
    FROM sensor_readings held FULL JOIN {CLEAN_MESSAGES} sent USING (home_id, ts)
)"""

_OBSERVATIONS = " UNION ALL ".join(
    f"""SELECT home_id, ts, '{room}' AS room, temperature_{room} AS temperature,
               humidity_{room} AS humidity, air_{room} AS air
        FROM sensor_readings""" for room in ROOMS
)

UPSERT_READINGS_SQL = f"SELECT home_id, ts, outcome, {MEASURE_DOUBLES} FROM {_MERGED}"

REPLACE_DAYS_FROM_RAW_SQL = f"""
WITH winners AS (SELECT * FROM {CLEAN_RAW})
SELECT home_id, ts, true AS reloaded, {MEASURE_DOUBLES} FROM winners
UNION ALL
SELECT home_id, ts, false, {MEASURE_DOUBLES} FROM sensor_readings held
WHERE NOT EXISTS (
    SELECT 1 FROM winners WHERE winners.home_id = held.home_id AND winners.ts::DATE = held.ts::DATE
)"""

MAINTAIN_DAILY_SUMMARY_SQL = f"""
SELECT home_id, ts::DATE AS reading_date, count(*) AS readings,
       avg(temperature_salon) AS avg_temperature_salon, max(air_salon)::DOUBLE AS peak_air_salon,
       count(*) FILTER (temperature_bureau >= 27) / 4 AS hours_above,
       bool_or(outcome != 'untouched') AS refreshed
FROM {_MERGED} GROUP BY 1, 2"""

COMPACT_RAW_ZONE_SQL = f"""
SELECT home_id, row_number() OVER (PARTITION BY home_id ORDER BY file_path, line_no) AS scan_no,
       file_path, line_no, line
FROM {READABLE_LINES}"""

ROOM_ROLLUP_SQL = f"""
SELECT home_id, room, grain, date_trunc(grain, ts)::TIMESTAMP AS period_start,
       count(*) AS observations, min(temperature)::DOUBLE AS min_temperature,
       avg(temperature) AS avg_temperature, max(temperature)::DOUBLE AS max_temperature,
       avg(humidity) AS avg_humidity, avg(air) AS avg_air, max(air)::DOUBLE AS max_air
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM ({_OBSERVATIONS}))
WHERE coalesce(temperature, humidity, air) IS NOT NULL GROUP BY 1, 2, 3, 4"""

CURATE_READINGS_SQL = f"""
WITH removed AS MATERIALIZED (
    SELECT home_id, ts, list(measure) AS measures
    FROM (
        SELECT home_id, ts, measure FROM ({SENSOR_SPIKES_SQL})
        UNION
        SELECT home_id, ts, measure
        FROM {MEASURE_VALUES} JOIN ({STUCK_SENSORS_SQL}) USING (home_id, measure)
        WHERE ts BETWEEN run_start AND run_end
    ) GROUP BY 1, 2
), sound AS MATERIALIZED (
    SELECT home_id, ts, {each_measure("if(list_contains(measures, '{m}'), NULL, {m}) AS {m}")}
    FROM sensor_readings LEFT JOIN removed USING (home_id, ts)
), slots AS (
    WITH sensor_readings AS (FROM sound) FROM ({RESAMPLE_AND_FILL_SQL})
), losses AS (
    SELECT home_id, {QUARTER_HOUR} AS slot_start, sum(len(measures))::BIGINT AS lost
    FROM removed GROUP BY 1, 2
)
SELECT home_id, slot_start, readings, coalesce(lost, 0) AS removed_values,
       {each_measure("avg({m}) OVER around AS {m}")}
FROM slots LEFT JOIN losses USING (home_id, slot_start)
WINDOW around AS (PARTITION BY home_id ORDER BY slot_start
                  RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING)"""
