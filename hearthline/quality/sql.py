"""DuckDB SQL equivalents of the data quality audits."""

from __future__ import annotations

from hearthline.sql_fragments import (
    CLEAN_RAW,
    CLEAN_SOURCE,
    MEASURE_DOUBLES,
    MEASURE_LIST,
    MEASURE_VALUES,
    QUARTER_HOUR,
    VALID_MESSAGES,
    VALIDATED_MESSAGES,
    each_measure,
    rounded_mean,
    runs,
)

_MEASURE_NAMES = each_measure("'{m}'")

OFFSET_GAPS_SQL = """
SELECT partition_no, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER log - 1 AS missing,
       lag(sent_at) OVER log AS sent_before, sent_at AS sent_after
FROM sensor_messages
WINDOW log AS (PARTITION BY partition_no ORDER BY msg_offset) QUALIFY missing > 0"""

ARRIVAL_DELAY_SQL = f"""
WITH delays AS (
    SELECT home_id, (epoch_us(sent_at) - epoch_us(ts)) / 1e6 AS delay,
           ts < max(ts) OVER (PARTITION BY home_id ORDER BY sent_at, partition_no, msg_offset)
               AS is_behind
    FROM {VALID_MESSAGES}
)
SELECT home_id, count(*) AS messages,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay,
       max(delay) AS max_delay, count(*) FILTER (is_behind) AS out_of_order
FROM delays GROUP BY 1"""

RECONCILE_SOURCE_WITH_RAW_SQL = f"""
WITH uploaded AS (SELECT home_id, ts, [{MEASURE_LIST}] AS sent FROM {CLEAN_SOURCE}),
landed AS (SELECT home_id, ts, [{MEASURE_LIST}] AS held FROM {CLEAN_RAW})
SELECT home_id, ts::DATE AS reading_date, count(*) FILTER (sent = held) AS matching,
       count(*) FILTER (sent != held) AS differing,
       count(*) FILTER (held IS NULL) AS only_in_source,
       count(*) FILTER (sent IS NULL) AS only_in_raw
FROM uploaded FULL JOIN landed USING (home_id, ts) GROUP BY 1, 2"""

PAYLOAD_FIELD_CENSUS_SQL = f"""
WITH members AS (
    SELECT partition_no, msg_offset, home_id, sent_at, unnest(json_keys(doc)) AS field_name,
           unnest(json_type(doc, '$.*')) AS kind, generate_subscripts(json_keys(doc), 1) AS place
    FROM {VALIDATED_MESSAGES} WHERE doc IS NOT NULL
), counted AS (
    SELECT * FROM members
    QUALIFY place = max(place) OVER (PARTITION BY partition_no, msg_offset, field_name)
)
SELECT field_name, CASE WHEN kind = 'VARCHAR' THEN 'string'
                        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                        ELSE lower(kind) END AS json_type,
       count(*) AS messages, count(DISTINCT home_id) AS homes, min(sent_at) AS first_sent,
       max(sent_at) AS last_sent, field_name IN ('timestamp', {_MEASURE_NAMES}) AS expected
FROM counted GROUP BY 1, 2"""

MEASURE_DEFECTS_SQL = f"""
WITH probes AS (
    SELECT home_id, unnest([{_MEASURE_NAMES}]) AS measure, unnest([{MEASURE_LIST}]) AS val,
           unnest([{each_measure("coalesce({m}_text, '')")}]) AS written,
           ts IS NOT NULL AND list_count([{MEASURE_LIST}]) = 11 AS one_defect
    FROM {VALIDATED_MESSAGES} WHERE doc IS NOT NULL
)
SELECT home_id, measure, count(*) AS messages, count(*) FILTER (written = '') AS missing,
       count(*) FILTER (written != '' AND val IS NULL) AS not_numeric,
       count(*) FILTER (one_defect AND val IS NULL) AS sole_cause
FROM probes GROUP BY 1, 2"""

READING_REVISIONS_SQL = f"""
WITH compared AS (
    SELECT *, row_number() OVER history AS place,
           count(*) OVER (PARTITION BY home_id, ts) AS total,
           concat_ws(',', {each_measure("if({m} != lag({m}) OVER history, '{m}', NULL)")})
               AS changed
    FROM {VALID_MESSAGES}
    WINDOW history AS (PARTITION BY home_id, ts ORDER BY partition_no, msg_offset)
)
SELECT home_id, ts, row_number() OVER versions AS version_no, partition_no, msg_offset, sent_at,
       coalesce(lead(place) OVER versions, total + 1) - place AS messages,
       nullif(changed, '') AS changed_measures, lead(place) OVER versions IS NULL AS is_current,
       {MEASURE_DOUBLES}
FROM compared WHERE place = 1 OR changed != ''
WINDOW versions AS (PARTITION BY home_id, ts ORDER BY place)
QUALIFY count(*) OVER (PARTITION BY home_id, ts) > 1"""

CADENCE_GAPS_SQL = """
WITH steps AS (
    SELECT home_id, lag(ts) OVER (PARTITION BY home_id ORDER BY ts) AS gap_start, ts AS gap_end
    FROM sensor_readings
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) / 60e6 AS gap_minutes,
       ceil(gap_minutes / 15)::BIGINT - 1 AS missed_readings
FROM steps WHERE gap_minutes > 15"""

MONTHLY_COVERAGE_SQL = f"""
SELECT home_id, month_start, count(*) AS readings,
       count(*) FILTER (is_complete) AS complete_readings,
       count(*) FILTER (ts != slot) AS off_grid_readings,
       96 * day(last_day(month_start)) AS slots_expected,
       count(DISTINCT slot) FILTER (is_complete) AS slots_covered,
       slots_covered / slots_expected AS coverage
FROM (
    SELECT *, date_trunc('month', ts)::DATE AS month_start, {QUARTER_HOUR} AS slot,
           list_count([{MEASURE_LIST}]) = 12 AS is_complete
    FROM sensor_readings
) GROUP BY 1, 2"""

PROFILE_READINGS_SQL = each_measure(
    """
SELECT '{m}' AS measure, count({m}) AS value_count, count(*) - count({m}) AS null_count,
       count(DISTINCT {m}) AS distinct_values, min({m})::DOUBLE AS min_value,
       max({m})::DOUBLE AS max_value, avg({m}) AS mean_value, stddev_pop({m}) AS stddev_value,
       list_sort(list({m}))[(count({m}) + 3) // 4]::DOUBLE AS p25,
       list_sort(list({m}))[(count({m}) + 1) // 2]::DOUBLE AS p50,
       list_sort(list({m}))[(3 * count({m}) + 3) // 4]::DOUBLE AS p75
FROM sensor_readings""",
    "\nUNION ALL",
)

STUCK_SENSORS_SQL = f"""
SELECT home_id, measure, min(ts) AS run_start, max(ts) AS run_end, count(*) AS readings,
       min(val)::DOUBLE AS stuck_value
FROM {runs(MEASURE_VALUES, "home_id, measure", "val", "1 HOUR")}
GROUP BY home_id, measure, run_no HAVING max(ts) >= min(ts) + INTERVAL 6 HOUR"""

SENSOR_SPIKES_SQL = f"""
WITH framed AS (
    SELECT *, list_sort(list(val) OVER (
        PARTITION BY home_id, measure ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING
    )) AS five
    FROM {MEASURE_VALUES}
)
SELECT home_id, ts, measure, val::DOUBLE AS spike_value, five[3]::DOUBLE AS local_median
FROM framed
WHERE len(five) = 5 AND abs(val - five[3]) > CASE split_part(measure, '_', 1)
    WHEN 'temperature' THEN 10 WHEN 'humidity' THEN 25 ELSE 1000 END"""

OUTDOOR_PEER_DEVIATION_SQL = """
WITH hourly AS (
    SELECT home_id, date_trunc('hour', ts) AS hour_start, avg(temperature_exterieur) AS val
    FROM sensor_readings WHERE temperature_exterieur IS NOT NULL GROUP BY 1, 2
), compared AS (
    SELECT home_id, val - median(val) OVER peers AS deviation FROM hourly
    WINDOW peers AS (PARTITION BY hour_start) QUALIFY count(*) OVER peers >= 3
)
SELECT home_id, count(*) AS hours_compared, avg(deviation) AS mean_deviation,
       avg(abs(deviation)) AS mean_abs_deviation, max(abs(deviation)) AS max_abs_deviation
FROM compared GROUP BY 1"""

LEVEL_SHIFTS_SQL = """
WITH days AS (
    UNPIVOT (
        SELECT home_id, ts::DATE AS shift_date,
               avg(temperature_chambre - temperature_salon) AS chambre,
               avg(temperature_bureau - temperature_salon) AS bureau
        FROM sensor_readings GROUP BY 1, 2
    ) ON chambre, bureau INTO NAME room VALUE val
), splits AS (
    SELECT *, count(*) OVER earlier AS days_before, count(*) OVER later AS days_after,
           avg(val) OVER earlier AS mean_before, avg(val) OVER later AS mean_after,
           days_before * var_pop(val) OVER earlier + days_after * var_pop(val) OVER later AS squares
    FROM days
    WINDOW probe AS (PARTITION BY home_id, room ORDER BY shift_date),
           earlier AS (probe ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (probe ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT home_id, room, days_before + days_after AS day_count, shift_date, mean_before, mean_after
FROM splits WHERE least(days_before, days_after) >= 2
QUALIFY row_number() OVER (
    PARTITION BY home_id, room ORDER BY round(squares, 10), shift_date
) = 1"""

RESENT_STRETCHES_SQL = f"""
WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY home_id, partition_no ORDER BY msg_offset) AS place
    FROM {VALID_MESSAGES}
    QUALIFY row_number() OVER (PARTITION BY home_id, ts ORDER BY partition_no, msg_offset) > 1
), stretches AS (
    SELECT *, place - row_number() OVER (PARTITION BY home_id, partition_no ORDER BY place) AS run
    FROM marked
)
SELECT home_id, partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS messages, max(ts) AS newest_ts
FROM stretches GROUP BY home_id, partition_no, run HAVING messages >= 4"""

RESTATED_MONTHS_SQL = f"""
WITH versions AS (
    SELECT home_id, ts, measure,
           first(val ORDER BY partition_no, msg_offset) AS was,
           last(val ORDER BY partition_no, msg_offset) AS now
    FROM (
        UNPIVOT (SELECT home_id, ts, partition_no, msg_offset, {MEASURE_LIST} FROM {VALID_MESSAGES})
        ON temperature_salon, temperature_bureau, humidity_salon, humidity_bureau, air_salon
        INTO NAME measure VALUE val
    ) GROUP BY ALL
)
SELECT home_id, month(ts) AS month_no, measure, count(*) AS readings,
       count(*) FILTER (was != now) AS corrected,
       if(measure = 'air_salon', {rounded_mean("was", 0)}, {rounded_mean("was")}) AS first_avg,
       if(measure = 'air_salon', {rounded_mean("now", 0)}, {rounded_mean("now")}) AS final_avg
FROM versions GROUP BY 1, 2, 3 HAVING first_avg != final_avg"""
