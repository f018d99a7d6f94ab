"""DuckDB SQL equivalents of the analytics queries."""

from __future__ import annotations

from itertools import combinations

from hearthline.functions.climate import plausible_range
from hearthline.schema import INDOOR_ROOMS, MEASURES
from hearthline.sql_fragments import (
    IS_NIGHT,
    QUARTER_HOUR,
    correlation,
    each_measure,
    rounded_mean,
    runs,
)

_SUMMARY_MEANS = f"""
    {rounded_mean("temperature_salon")} AS avg_temperature_salon,
    {rounded_mean("temperature_bureau")} AS avg_temperature_bureau,
    {rounded_mean("humidity_salon")} AS avg_humidity_salon,
    {rounded_mean("humidity_bureau")} AS avg_humidity_bureau,
    {rounded_mean("air_salon", 0)} AS avg_air_salon"""
_AIR_CORRELATION = correlation("air_salon", "humidity_salon")
_NIGHT_MEAN = rounded_mean(
    f"if({IS_NIGHT}, temperature_salon - temperature_exterieur, NULL)"
)
_HOT_HOURS = "count(*) FILTER (temperature_bureau >= 27) / 4"
_DIFFERENCES = """(
    SELECT home_id, ts, month(ts) AS month_no,
           temperature_bureau - temperature_salon AS excess,
           humidity_bureau - humidity_salon AS gap,
           percent_rank() OVER (ORDER BY excess) AS fleet_rank,
           percent_rank() OVER (PARTITION BY home_id ORDER BY excess) AS home_rank
    FROM sensor_readings WHERE excess IS NOT NULL
)"""

MONTHLY_SUMMARY_SQL = f"""
SELECT home_id, month(ts) AS month_no, {_SUMMARY_MEANS} FROM sensor_readings GROUP BY 1, 2"""

MONTHLY_CORRELATION_SQL = f"""
SELECT home_id, month(ts) AS month_no, round({_AIR_CORRELATION}, 3) + 0 AS correlation
FROM sensor_readings GROUP BY 1, 2"""

NIGHT_DIFFERENTIAL_SQL = f"""
SELECT home_id, month(ts) AS month_no, {_NIGHT_MEAN} AS avg_difference
FROM sensor_readings WHERE {IS_NIGHT} GROUP BY 1, 2"""

HOURS_ABOVE_THRESHOLD_SQL = """
SELECT home_id, month(ts) AS month_no, count(*) / 4 AS hours_above
FROM sensor_readings WHERE temperature_bureau >= 27 GROUP BY 1, 2"""

FLEET_MONTHLY_OVERVIEW_SQL = f"""
SELECT month(ts) AS month_no, count(DISTINCT home_id) AS homes, count(*) AS readings,
       {_SUMMARY_MEANS}, round({_AIR_CORRELATION}, 3) + 0 AS correlation,
       {_NIGHT_MEAN} AS avg_night_difference, {_HOT_HOURS} AS hours_above
FROM sensor_readings GROUP BY 1"""

YEAR_OVER_YEAR_SQL = f"""
WITH months AS (
    SELECT home_id, date_trunc('month', ts)::DATE AS month_start,
           {rounded_mean("temperature_salon")} AS avg_temperature_salon,
           {_NIGHT_MEAN} AS avg_night_difference, {_HOT_HOURS} AS hours_above
    FROM sensor_readings GROUP BY 1, 2
)
SELECT now.*,
       round(now.avg_temperature_salon - ago.avg_temperature_salon, 2) AS temperature_change,
       round(now.avg_night_difference - ago.avg_night_difference, 2) AS night_change,
       now.hours_above - ago.hours_above AS hours_change
FROM months now LEFT JOIN months ago
  ON ago.home_id = now.home_id AND ago.month_start = now.month_start - INTERVAL 1 YEAR"""

TAIL_CONTRAST_SQL = f"""
SELECT home_id, {rounded_mean("if(home_rank <= 0.2, gap, NULL)")} AS low_tail_avg,
       {rounded_mean("if(home_rank >= 0.9, gap, NULL)")} AS high_tail_avg
FROM (SELECT DISTINCT home_id FROM sensor_readings) LEFT JOIN {_DIFFERENCES} USING (home_id)
GROUP BY 1"""

FLEET_TAIL_CONTRAST_SQL = f"""
SELECT count(*) FILTER (fleet_rank <= 0.2) AS low_tail_rows,
       count(*) FILTER (fleet_rank >= 0.9) AS high_tail_rows,
       {rounded_mean("if(fleet_rank <= 0.2, gap, NULL)")} AS low_tail_avg,
       {rounded_mean("if(fleet_rank >= 0.9, gap, NULL)")} AS high_tail_avg
FROM {_DIFFERENCES}"""

THERMAL_PERCENT_RANK_SQL = f"""
SELECT home_id, ts, excess::DOUBLE AS temperature_difference, gap::DOUBLE AS humidity_difference,
       fleet_rank AS fleet_percent_rank, home_rank AS home_percent_rank
FROM {_DIFFERENCES}"""

HUMIDITY_BY_HEAT_DECILE_SQL = f"""
WITH placed AS (
    SELECT *, rank() OVER (PARTITION BY month_no ORDER BY excess) - 1 AS below,
           count(*) OVER (PARTITION BY month_no) AS n
    FROM {_DIFFERENCES}
)
SELECT month_no, if(n = 1, 1, least(10, 1 + 10 * below // (n - 1))) AS decile,
       count(*) AS readings, min(excess)::DOUBLE AS min_excess, max(excess)::DOUBLE AS max_excess,
       {rounded_mean("gap")} AS avg_humidity_difference
FROM placed GROUP BY 1, 2"""

GROUP_BY_DAY_SQL = f"""
SELECT home_id, ts::DATE AS reading_date, max(air_salon)::DOUBLE AS peak,
       {rounded_mean("temperature_salon")} AS avg_temperature
FROM sensor_readings GROUP BY 1, 2"""

PEAK_DAYS_SQL = f"""
SELECT home_id,
       row_number() OVER (PARTITION BY home_id ORDER BY peak DESC, reading_date) AS peak_rank,
       reading_date, peak, avg_temperature
FROM ({GROUP_BY_DAY_SQL}) WHERE peak IS NOT NULL QUALIFY peak_rank <= 5"""

FLEET_PEAK_DAYS_SQL = f"""
WITH dates AS (
    SELECT ts::DATE AS reading_date, max(air_salon)::DOUBLE AS peak,
           first(home_id ORDER BY air_salon DESC NULLS LAST, ts, home_id) AS home_id,
           first(ts ORDER BY air_salon DESC NULLS LAST, ts) AS peak_ts,
           {rounded_mean("temperature_salon")} AS avg_temperature
    FROM sensor_readings GROUP BY 1
)
SELECT row_number() OVER (ORDER BY peak DESC, reading_date) AS peak_rank, *
FROM dates WHERE peak IS NOT NULL QUALIFY peak_rank <= 5"""

REPORT_VALUES_SQL = f"""
SELECT home_id, section_no::BIGINT AS section_no,
       row_number() OVER (PARTITION BY home_id, section_no ORDER BY place) AS line_no, period,
       {", ".join(f"figures[{n}] AS value_{n}" for n in range(1, 6))}
FROM (
    SELECT home_id, 1 AS section_no, month_no AS place, month_no::VARCHAR AS period,
           [avg_temperature_salon, avg_temperature_bureau, avg_humidity_salon,
            avg_humidity_bureau, avg_air_salon] AS figures
    FROM ({MONTHLY_SUMMARY_SQL})
    UNION ALL SELECT home_id, 2, month_no, month_no::VARCHAR, [correlation]
    FROM ({MONTHLY_CORRELATION_SQL})
    UNION ALL SELECT home_id, 3, month_no, month_no::VARCHAR, [avg_difference]
    FROM ({NIGHT_DIFFERENTIAL_SQL})
    UNION ALL SELECT home_id, 4, month_no, month_no::VARCHAR, [hours_above]
    FROM ({HOURS_ABOVE_THRESHOLD_SQL})
    UNION ALL SELECT home_id, 5, 1, NULL, [low_tail_avg, high_tail_avg]
    FROM ({TAIL_CONTRAST_SQL})
    UNION ALL SELECT home_id, 6, peak_rank, reading_date::VARCHAR, [peak, avg_temperature]
    FROM ({PEAK_DAYS_SQL})
)"""

RESAMPLE_AND_FILL_SQL = f"""
WITH held AS (
    SELECT home_id, epoch({QUARTER_HOUR})::BIGINT // 900 AS slot, count(*) AS readings,
           {each_measure("avg({m}) AS {m}")}
    FROM sensor_readings GROUP BY 1, 2
), reaches AS (
    SELECT home_id, slot, lead(slot) OVER (PARTITION BY home_id ORDER BY slot) AS next FROM held
), grid AS (
    SELECT home_id, unnest(range(slot, if(next - slot <= 5, next, slot + 1))) AS slot FROM reaches
), flanked AS (
    SELECT *, {each_measure('''
        max(if({m} IS NULL, NULL, [slot, {m}])) OVER (home ORDER BY slot) AS {m}_a,
        min(if({m} IS NULL, NULL, [slot, {m}])) OVER (home ORDER BY slot DESC) AS {m}_b''')}
    FROM grid LEFT JOIN held USING (home_id, slot)
    WINDOW home AS (PARTITION BY home_id)
)
SELECT home_id, make_timestamp(slot * 900 * 1000000) AS slot_start,
       coalesce(readings, 0) AS readings, {each_measure('''
       coalesce({m}, CASE WHEN {m}_b[1] - {m}_a[1] <= 5 THEN
           {m}_a[2] + ({m}_b[2] - {m}_a[2]) * (slot - {m}_a[1]) / ({m}_b[1] - {m}_a[1])
       END) AS {m}''')}
FROM flanked"""

SMOOTH_READINGS_SQL = f"""
SELECT home_id, ts, count(*) OVER around AS window_readings,
       {each_measure("avg({m}) OVER around AS {m}")}
FROM sensor_readings
WINDOW around AS (PARTITION BY home_id ORDER BY ts
                  RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND INTERVAL 30 MINUTE FOLLOWING)"""

HEAT_EPISODES_SQL = f"""
WITH office AS (
    SELECT *, temperature_bureau >= 27 AS is_hot FROM sensor_readings WHERE is_hot IS NOT NULL
)
SELECT home_id, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS readings,
       max(temperature_bureau)::DOUBLE AS peak,
       first(ts ORDER BY temperature_bureau DESC, ts) AS peak_ts
FROM {runs("office", "home_id", "is_hot", "30 MINUTE")} WHERE is_hot GROUP BY home_id, run_no"""

COOLING_DEGREE_HOURS_SQL = """
WITH spans AS (
    SELECT home_id, ts, (temperature_bureau - 27)::DOUBLE AS excess,
           least(900e6, epoch_us(lead(ts) OVER (PARTITION BY home_id ORDER BY ts)) - epoch_us(ts))
               AS span
    FROM sensor_readings WHERE temperature_bureau IS NOT NULL
)
SELECT home_id, ts::DATE AS reading_date, sum(span) / 3600e6 AS hours_covered,
       sum(if(excess >= 0, span, 0)) / 3600e6 AS hours_above,
       sum(if(excess >= 0, span * excess, 0)) / 3600e6 AS degree_hours
FROM spans GROUP BY 1, 2"""

OCCUPANCY_EPISODES_SQL = f"""
WITH baselines AS (
    SELECT home_id, quantile_disc(air_salon, 0.5) - quantile_disc(-air_salon, 0.5) AS doubled
    FROM sensor_readings GROUP BY 1
), air AS (
    SELECT *, 4 * air_salon >= 3 * doubled AS is_crowded
    FROM sensor_readings JOIN baselines USING (home_id) WHERE air_salon IS NOT NULL
)
SELECT home_id, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS readings,
       max(doubled)::DOUBLE / 2 AS baseline, max(air_salon)::DOUBLE AS peak
FROM {runs("air", "home_id", "is_crowded", "30 MINUTE")} WHERE is_crowded
GROUP BY home_id, run_no HAVING max(ts) >= min(ts) + INTERVAL 1 HOUR"""

VENTILATION_EVENTS_SQL = """
WITH salon AS (SELECT * FROM sensor_readings WHERE air_salon + temperature_salon IS NOT NULL)
SELECT now.home_id, now.ts, older.ts AS earlier_ts,
       (older.air_salon - now.air_salon)::DOUBLE AS air_drop,
       (older.temperature_salon - now.temperature_salon)::DOUBLE AS temperature_drop,
       (older.humidity_salon - now.humidity_salon)::DOUBLE AS humidity_drop
FROM salon now ASOF JOIN salon older
  ON now.home_id = older.home_id AND now.ts - INTERVAL 15 MINUTE >= older.ts
WHERE older.ts >= now.ts - INTERVAL 30 MINUTE
  AND 5 * now.air_salon <= 4 * older.air_salon
  AND now.temperature_salon < older.temperature_salon"""

WEEKLY_RHYTHM_SQL = """
SELECT home_id, isodow(ts) AS weekday_no, hour(ts) AS hour_no, count(*) AS readings,
       count(DISTINCT ts::DATE) AS day_count, avg(air_salon) AS avg_air_salon,
       avg(air_salon) / nullif(max(home_air), 0) AS air_index,
       avg(temperature_bureau - temperature_salon) AS avg_office_excess
FROM (SELECT *, avg(air_salon) OVER (PARTITION BY home_id) AS home_air FROM sensor_readings)
GROUP BY 1, 2, 3"""

WARMEST_ROOM_SQL = f"""
WITH rooms AS (
    SELECT home_id, month(ts) AS month_no, unnest(['salon', 'chambre', 'bureau']) AS room,
           unnest([temperature_salon, temperature_chambre, temperature_bureau]) AS degrees,
           greatest(temperature_salon, temperature_chambre, temperature_bureau) AS warmest
    FROM sensor_readings
    WHERE temperature_salon + temperature_chambre + temperature_bureau IS NOT NULL
)
SELECT home_id, month_no, room, {rounded_mean("degrees")} AS avg_temperature,
       rank() OVER (PARTITION BY home_id, month_no ORDER BY avg_temperature DESC) AS warmth_rank,
       count(*) FILTER (degrees = warmest) / count(*) AS warmest_share
FROM rooms GROUP BY 1, 2, 3"""

CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT home_id, '{a}' AS measure_a, '{b}' AS measure_b, count({a} + {b}) AS pairs,
               {correlation(a, b)} AS correlation
        FROM sensor_readings GROUP BY 1"""
    for a, b in combinations(sorted(MEASURES), 2)
)

INSULATION_RANKING_SQL = f"""
WITH figures AS (
    SELECT date_trunc('month', ts)::DATE AS month_start, home_id, {_NIGHT_MEAN} AS avg_difference
    FROM sensor_readings GROUP BY 1, 2 HAVING avg_difference IS NOT NULL
)
SELECT *, count(*) OVER peers AS homes,
       rank() OVER (peers ORDER BY avg_difference DESC) AS insulation_rank,
       median(avg_difference) OVER peers AS fleet_median
FROM figures WINDOW peers AS (PARTITION BY month_start)"""

THERMAL_LAG_SQL = f"""
WITH hourly AS (
    SELECT home_id, date_trunc('hour', ts) AS hour_start, avg(x) AS outdoor, avg(y) AS indoor
    FROM (
        SELECT *, temperature_exterieur - min(temperature_exterieur) OVER home AS x,
               temperature_salon - min(temperature_salon) OVER home AS y
        FROM sensor_readings WINDOW home AS (PARTITION BY home_id)
    ) GROUP BY 1, 2
), lags AS (
    SELECT a.home_id, date_diff('hour', a.hour_start, b.hour_start) AS lag_hours,
           count(a.outdoor + b.indoor) AS pairs,
           {correlation("a.outdoor", "b.indoor")} AS correlation
    FROM hourly a JOIN hourly b ON a.home_id = b.home_id
     AND b.hour_start BETWEEN a.hour_start AND a.hour_start + INTERVAL 12 HOUR
    GROUP BY 1, 2 HAVING pairs >= 24
)
SELECT *, correlation IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY home_id ORDER BY round(correlation, 13) DESC NULLS LAST, lag_hours
       ) AS is_best
FROM lags"""

FIT_HEAT_LOSS_SQL = f"""
SELECT home_id, count(*) AS readings,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       pow({correlation("x", "y")}, 2) AS r_squared
FROM (SELECT *, temperature_exterieur AS x, temperature_salon AS y FROM sensor_readings)
WHERE {IS_NIGHT} AND x + y IS NOT NULL GROUP BY 1"""

EXTRACT_MONTH_SQL = "SELECT home_id, ts, month(ts) AS month_no FROM sensor_readings"

EXTRACT_HOUR_SQL = f"""
SELECT home_id, ts, hour(ts) AS hour_no, {IS_NIGHT} AS is_night FROM sensor_readings"""

EXTRACT_DATE_SQL = "SELECT home_id, ts, ts::DATE AS reading_date FROM sensor_readings"

HOUR_RANGE_FILTER_SQL = f"""
SELECT home_id, ts, temperature_salon::DOUBLE AS temperature_salon,
       temperature_exterieur::DOUBLE AS temperature_exterieur
FROM sensor_readings WHERE {IS_NIGHT}"""

THRESHOLD_FILTER_SQL = """
SELECT home_id, ts, temperature_bureau::DOUBLE AS temperature_bureau
FROM sensor_readings WHERE temperature_bureau >= 27"""

COLUMN_DIFFERENCE_SQL = """
SELECT home_id, ts, (temperature_bureau - temperature_salon)::DOUBLE AS heat_excess,
       (humidity_bureau - humidity_salon)::DOUBLE AS humidity_gap,
       (temperature_salon - temperature_exterieur)::DOUBLE AS warmth_kept
FROM sensor_readings"""

CASE_WHEN_SQL = f"""
SELECT home_id, ts, if(home_rank <= 0.2, gap, NULL)::DOUBLE AS low_tail_gap,
       if(home_rank >= 0.9, gap, NULL)::DOUBLE AS high_tail_gap
FROM {_DIFFERENCES}"""

PERCENT_RANK_SQL = (
    f"SELECT * EXCLUDE (home_percent_rank) FROM ({THERMAL_PERCENT_RANK_SQL})"
)

DERIVED_TABLE_SQL = f"""
SELECT excess::DOUBLE AS excess, count(*) AS readings, max(fleet_rank) AS excess_rank
FROM {_DIFFERENCES} AS ranked GROUP BY ranked.excess"""

ROUND_NUMERIC_SQL = """
SELECT home_id, ts, round(temperature_salon, 2)::DOUBLE AS temperature_salon,
       round(temperature_bureau, 2)::DOUBLE AS temperature_bureau,
       round(humidity_salon, 2)::DOUBLE AS humidity_salon,
       round(humidity_bureau, 2)::DOUBLE AS humidity_bureau, round(air_salon)::DOUBLE AS air_salon
FROM sensor_readings"""

GROUP_BY_MONTH_SQL = """
SELECT home_id, month(ts) AS month_no, count(*) AS readings, count(DISTINCT year(ts)) AS year_count
FROM sensor_readings GROUP BY 1, 2"""

AGG_COUNT_SQL = f"""
SELECT home_id, count(*) AS readings, {each_measure("count({m}) AS {m}")}
FROM sensor_readings GROUP BY 1"""

AGG_AVG_SQL = f"""
SELECT home_id, {each_measure(rounded_mean("{m}") + " AS {m}")} FROM sensor_readings GROUP BY 1"""

AGG_MAX_SQL = f"""
SELECT home_id, {each_measure("max({m})::DOUBLE AS {m}")} FROM sensor_readings GROUP BY 1"""

AGG_CORR_SQL = (
    f"SELECT home_id, {_AIR_CORRELATION} AS correlation FROM sensor_readings GROUP BY 1"
)

CONDITIONAL_AVG_SQL = f"""
SELECT home_id, {rounded_mean("if(heat_excess > 0, gap, NULL)")} AS warmer_avg,
       {rounded_mean("if(heat_excess <= 0, gap, NULL)")} AS other_avg
FROM (
    SELECT home_id, temperature_bureau - temperature_salon AS heat_excess,
           humidity_bureau - humidity_salon AS gap
    FROM sensor_readings
) GROUP BY 1"""

SAMPLES_TO_HOURS_SQL = """
SELECT home_id, ts::DATE AS reading_date, count(*) / 4 AS nominal_hours
FROM sensor_readings GROUP BY 1, 2"""

SORT_BY_GROUP_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY home_id ORDER BY month_no) AS line_no
FROM ({MONTHLY_SUMMARY_SQL})"""

TOP_K_SQL = f"""
SELECT * FROM ({GROUP_BY_DAY_SQL}) WHERE peak IS NOT NULL
ORDER BY peak DESC, reading_date, home_id LIMIT 5"""

RESULT_LIMIT_SQL = f"SELECT * FROM ({REPORT_VALUES_SQL}) WHERE line_no <= 3"

AIR_CHANGE_RATE_SQL = f"""
WITH slots AS (
    SELECT home_id, room[5:] AS room, {QUARTER_HOUR} AS slot, min(air - air_exterieur) AS excess
    FROM (UNPIVOT sensor_readings ON air_salon, air_chambre, air_bureau INTO NAME room VALUE air)
    GROUP BY 1, 2, 3 HAVING excess >= 100
), hours AS (
    SELECT *, list(excess::DOUBLE) OVER (
        PARTITION BY home_id, room ORDER BY slot
        RANGE BETWEEN CURRENT ROW AND INTERVAL 1 HOUR FOLLOWING
    ) AS e
    FROM slots
)
SELECT home_id, room, date_trunc('month', slot)::DATE AS month_start, count(*) AS decays,
       avg(ln(e[1] / e[5])) AS avg_air_changes, max(ln(e[1] / e[5])) AS max_air_changes
FROM hours WHERE e[1] > e[2] AND e[2] > e[3] AND e[3] > e[4] AND e[4] > e[5] GROUP BY 1, 2, 3"""


def _plausible_mean(measure: str) -> str:
    low, high = plausible_range(measure)
    return f"avg({measure}) FILTER ({measure} BETWEEN {low} AND {high})"


_ROOM_SLOTS = " UNION ALL ".join(f"""
    SELECT home_id, '{room}' AS room, {QUARTER_HOUR} AS slot,
           {_plausible_mean(f"humidity_{room}")} AS humidity,
           {_plausible_mean(f"temperature_{room}")} AS indoors,
           {_plausible_mean("temperature_exterieur")} AS outdoors
    FROM sensor_readings GROUP BY 1, 2, 3""" for room in INDOOR_ROOMS)

DAMP_HOURS_SQL = f"""
WITH walls AS (
    SELECT *, outdoors + 0.7 * (indoors - outdoors) AS wall,
           humidity * exp(17.62 * (indoors / (243.12 + indoors) - wall / (243.12 + wall))) AS damp
    FROM ({_ROOM_SLOTS})
)
SELECT home_id, room, date_trunc('month', slot)::DATE AS month_start,
       count(*) / 4 AS hours_observed, count(*) FILTER (damp >= 80) / 4 AS damp_hours,
       avg(damp) AS avg_wall_humidity
FROM walls WHERE damp IS NOT NULL GROUP BY 1, 2, 3"""

FREE_COOLING_HOURS_SQL = f"""
SELECT home_id, date_trunc('month', ts)::DATE AS month_start,
       count(DISTINCT {QUARTER_HOUR}) / 4 AS hot_hours,
       count(DISTINCT {QUARTER_HOUR}) FILTER (temperature_bureau - temperature_exterieur >= 3) / 4
           AS free_cooling_hours
FROM sensor_readings WHERE temperature_bureau >= 27 GROUP BY 1, 2"""
