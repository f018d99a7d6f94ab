"""Edge-case tests with hand-calculated expected results. All invalid input is synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from hearthline.catalog import discover_queries
from hearthline.maintenance.curation import curate_readings
from tests.support import (
    HEADER,
    assert_same_rows,
    at,
    csv_line,
    make_df,
    message,
    payload,
    reading,
    collect_sorted,
    write_table,
)

HOUR, DAY = 60, 24 * 60
JANUARY_START = date(2025, 1, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that writes its input tables; positional rows go to sensor_readings."""

    def run_query(query_name: str, readings=(), **tables):
        for table, rows in {"sensor_readings": readings, **tables}.items():
            write_table(tmp_path, table, rows)
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_query


def series(measure: str, values: dict, home_id: int = 1) -> list[dict]:
    return [reading(ts, home_id, **{measure: value}) for ts, value in values.items()]


def assert_result_rows(result, columns: str, *expected_rows: tuple) -> None:
    assert_same_rows(collect_sorted(result, *columns.split()), expected_rows)


def test_degree_hours_cap_duration_at_15_minutes_and_group_by_reading_date(run):
    office_temps = {0: 29, 6: 27, 10: None, 60: 26.9, DAY - 3: 31, DAY + 9: 20}
    assert_result_rows(
        run("cooling_degree_hours", series("temperature_bureau", office_temps)),
        "hours_covered hours_above degree_hours",
        (0.1 + 0.25 + 0.25 + 0.2, 0.1 + 0.25 + 0.2, 0.1 * 2 + 0.2 * 4),
        (0.25, 0.0, 0.0),
    )


def test_correlation_matrix_excludes_nulls_pairwise(run):
    values = [(1, 1, 5), (2, 3, 5), (3, 2, None), (None, 9, 6)]
    measures = ("air_bureau", "air_chambre", "air_salon")
    result = run(
        "correlation_matrix",
        [reading(n, 1, None, **dict(zip(measures, v))) for n, v in enumerate(values)],
    )
    assert result.count() == 66
    assert_result_rows(
        result.where("pairs > 0"),
        "measure_a measure_b pairs correlation",
        ("air_bureau", "air_chambre", 3, 0.5),
        ("air_bureau", "air_salon", 2, None),
        ("air_chambre", "air_salon", 3, 7 / 52**0.5),
    )


def test_heat_loss_regression_handles_zero_variance(run):
    points_by_home = {
        1: [(0, 10), (10, 15), (20, 20)],
        2: [(0, 19), (5, 19)],
        3: [(4, 19), (4, 20)],
    }
    rows = [
        reading(minute, home_id, temperature_exterieur=x, temperature_salon=y)
        for home_id, points in points_by_home.items()
        for minute, (x, y) in zip((2 * HOUR, 7 * HOUR - 1, 3 * HOUR), points)
    ]
    rows += series("temperature_salon", {2 * HOUR - 1: 99, 7 * HOUR: 99})
    expected = [
        (1, 3, 10.0, 0.5, 1.0),
        (2, 2, 19.0, 0.0, None),
        (3, 2, None, None, None),
    ]
    assert_result_rows(run("fit_heat_loss", rows), "", *expected)


def test_fleet_overview_aggregates_across_homes_and_years(run):
    rows = [
        reading(
            "2025-01-01 02:00",
            1,
            temperature_salon=-1,
            temperature_bureau=27,
            air_salon=400,
        ),
        reading(
            "2026-01-31 07:00",
            2,
            temperature_salon=-1.01,
            air_salon=401,
            humidity_salon=0,
        ),
    ]
    expected = (1, 2, 2, -1.01, 401.0, -1.0, -2.0, 0.25)
    columns = "month_no homes readings avg_temperature_salon avg_air_salon correlation"
    assert_result_rows(
        run("fleet_monthly_overview", rows),
        f"{columns} avg_night_difference hours_above",
        expected,
    )


def test_fleet_peaks_break_ties_by_date_then_timestamp_then_home_id(run):
    rows = series("air_salon", {9: 900, DAY: 900, 2 * DAY: None}, 1)
    rows += series("air_salon", {5: 900}, 3) + [
        reading(5, 2, air_salon=900, temperature_salon=2)
    ]
    assert_result_rows(
        run("fleet_peak_days", rows),
        "peak_rank home_id peak_ts avg_temperature",
        (1, 2, at(5), 1.33),
        (2, 1, at(DAY), 1.0),
    )


def test_heat_episode_spans_midnight_nulls_and_gaps_up_to_30_minutes(run):
    office_temps = {-10: 27, 0: None, 20: 30, 50: 30, 81: 28, 90: 26.99, 95: 27}
    assert_result_rows(
        run("heat_episodes", series("temperature_bureau", office_temps)),
        "episode_start episode_end readings peak peak_ts",
        (at(-10), at(50), 3, 30.0, at(20)),
        (at(81), at(81), 1, 28.0, at(81)),
        (at(95), at(95), 1, 27.0, at(95)),
    )


def test_tied_temperature_excesses_share_a_decile(run):
    points = [(1, 2), (1, 3), (2, None), (4, 0), (5, 7)]
    rows = [
        reading(n, n, temperature_bureau=t, humidity_bureau=h)
        for n, (t, h) in enumerate(points)
    ]
    expected = [
        (1, 2, 0.0, 1.5),
        (6, 1, 1.0, None),
        (8, 1, 3.0, -1.0),
        (10, 1, 4.0, 6.0),
    ]
    columns = "decile readings max_excess avg_humidity_difference"
    assert_result_rows(run("humidity_by_heat_decile", rows), columns, *expected)


def test_insulation_ranking_ties_on_rounded_values(run):
    indoor_temps = {1: 11.004, 2: 10.995, 3: 8.01, 4: 2}
    rows = [
        reading(3 * HOUR, home_id, temperature_salon=value)
        for home_id, value in indoor_temps.items()
    ]
    expected_ranks = [(1, 1), (2, 1), (3, 3), (4, 4)]
    columns = "home_id insulation_rank homes fleet_median"
    assert_result_rows(
        run("insulation_ranking", [*rows, reading(0, 5)]),
        columns,
        *((*r, 4, 8.505) for r in expected_ranks),
    )


def test_occupancy_episode_requires_one_hour_at_150_percent_of_median(run):
    air_values = {0: 600, 30: 700, 60: 600, 75: 599.99, 90: 900, 120: 900, 149: 900}
    air_values |= {DAY + n: 400 for n in range(8)}
    columns = "episode_start episode_end readings baseline peak"
    assert_result_rows(
        run("occupancy_episodes", series("air_salon", air_values)),
        columns,
        (at(0), at(60), 3, 400, 700),
    )


def test_resampling_interpolates_gaps_of_at_most_four_slots(run):
    result = run(
        "resample_and_fill",
        series("air_salon", {0: 5, 14: 15, 75: 60, 165: 0, 180: None}),
    )
    expected = [
        (0, 2, 10.0),
        *((15 * n, 0, 10.0 + 10 * n) for n in range(1, 5)),
        (75, 1, 60.0),
    ]
    expected += [(165, 1, 0.0), (180, 1, None)]
    assert_result_rows(
        result,
        "slot_start readings air_salon",
        *((at(m), *rest) for m, *rest in expected),
    )


def test_smoothing_window_bounds_are_inclusive(run):
    result = run(
        "smooth_readings",
        series("air_salon", {0: 3, 30: None, 60: 6, 61: 9, 200: None}),
    )
    expected = [(0, 2, 3.0), (30, 3, 4.5), (60, 3, 7.5), (61, 2, 7.5), (200, 1, None)]
    assert_result_rows(
        result,
        "ts window_readings air_salon",
        *((at(m), *rest) for m, *rest in expected),
    )


def test_thermal_lag_breaks_ties_by_shortest_lag(run):
    wave = [0, 5, 0, -5]
    rows = [
        reading(
            n * HOUR,
            temperature_exterieur=wave[n % 4],
            temperature_salon=wave[(n - 1) % 4],
        )
        for n in range(29)
    ]
    result = run("thermal_lag", rows)
    assert_result_rows(
        result,
        "lag_hours pairs is_best",
        *((lag, 29 - lag, lag == 1) for lag in range(6)),
    )
    assert_result_rows(
        result.where("lag_hours % 2 = 1"),
        "lag_hours correlation",
        (1, 1.0),
        (3, -1.0),
        (5, 1.0),
    )


def test_equal_temperature_differences_share_a_percent_rank(run):
    points = [(1, 20.2, 20.0), (1, 20.1, 19.9), (1, 25, 20), (2, 21, 20), (2, None, 20)]
    rows = [
        reading(
            n, home_id, temperature_bureau=bureau_temp, temperature_salon=salon_temp
        )
        for n, (home_id, bureau_temp, salon_temp) in enumerate(points)
    ]
    expected = [(0.2, 0.0, 0.0), (0.2, 0.0, 0.0), (5.0, 1.0, 1.0), (1.0, 2 / 3, 0.0)]
    columns = "temperature_difference fleet_percent_rank home_percent_rank"
    assert_result_rows(run("thermal_percent_rank", rows), columns, *expected)


def test_ventilation_event_requires_20_percent_air_drop_and_lower_temperature(run):
    next_readings = {
        1: (15, 800, 19),
        2: (30, 500, 19),
        3: (14, 1, 1),
        4: (31, 1, 1),
        5: (15, 801, 1),
        6: (15, 1, 20),
    }
    rows = [
        reading(0, home_id, air_salon=1000, temperature_salon=20)
        for home_id in next_readings
    ]
    rows += [
        reading(m, home_id, 3, air_salon=air, temperature_salon=t)
        for home_id, (m, air, t) in next_readings.items()
    ]
    columns = "home_id air_drop temperature_drop humidity_drop"
    assert_result_rows(
        run("ventilation_events", rows), columns, (1, 200, 1, -2), (2, 500, 1, -2)
    )


def test_tied_rooms_all_rank_as_warmest(run):
    measures = ("temperature_salon", "temperature_chambre", "temperature_bureau")
    values = [(20, 20, 19), (20, 20.008, 19), (None, 0, 99)]
    assert_result_rows(
        run(
            "warmest_room",
            [reading(n, **dict(zip(measures, v))) for n, v in enumerate(values)],
        ),
        "room avg_temperature warmth_rank warmest_share",
        ("salon", 20.0, 1, 0.5),
        ("chambre", 20.0, 1, 1.0),
        ("bureau", 19.0, 3, 0.0),
    )


def test_weekdays_are_numbered_monday_to_sunday(run):
    air_values = {
        "2025-01-05 23:59": 100,
        "2025-01-06": 200,
        "2025-01-06 00:59": None,
        "2025-01-13": 300,
    }
    columns = "weekday_no hour_no readings day_count avg_air_salon air_index"
    assert_result_rows(
        run("weekly_rhythm", series("air_salon", air_values)),
        columns,
        (7, 23, 1, 1, 100.0, 0.5),
        (1, 0, 3, 2, 250.0, 1.25),
    )


def test_year_over_year_compares_only_same_month_of_previous_year(run):
    salon_temps = {
        "2022-03-01": 10,
        "2024-03-31 23:59": 20.004,
        "2025-03-01 02:00": 21.005,
    }
    assert_result_rows(
        run("year_over_year", series("temperature_salon", salon_temps)),
        "month_start temperature_change night_change hours_change",
        (date(2022, 3, 1), None, None, None),
        (date(2024, 3, 1), None, None, None),
        (date(2025, 3, 1), 1.01, None, 0.0),
    )


def test_arrival_delay_allows_negatives_and_treats_duplicate_timestamps_as_in_order(
    run,
):
    timestamps = [(10, 9), (10, 11), (5, 12), (20, 21.5)]
    messages = [
        message(9 - n, payload(ts), sent_at)
        for n, (ts, sent_at) in enumerate(timestamps)
    ]
    result = run("arrival_delay", sensor_messages=[*messages, message(20, "junk", 999)])
    assert_result_rows(
        result,
        "messages median_delay p95_delay max_delay out_of_order",
        (4, 60.0, 420.0, 420.0, 1),
    )


def test_cadence_gaps_exclude_intervals_of_exactly_15_minutes(run):
    result = run("cadence_gaps", map(reading, (0, 15, 30.5, 60.5, 60.5 + DAY)))
    assert_result_rows(
        result, "gap_minutes missed_readings", (15.5, 1), (30.0, 1), (1440.0, 95)
    )


def test_level_shift_requires_two_days_on_each_side(run):
    rows = series(
        "temperature_chambre", {n * DAY: t for n, t in enumerate([1, 1, 1, 1, 11])}
    )
    rows += [reading(n * DAY, 2) for n in range(3)]
    assert_result_rows(
        run("level_shifts", rows),
        "home_id room day_count shift_date mean_before mean_after",
        (1, "chambre", 5, date(2025, 1, 4), 0.0, 5.0),
        (1, "bureau", 5, date(2025, 1, 3), 0.0, 0.0),
    )


def test_measure_is_sole_cause_only_when_other_fields_are_valid(run):
    payloads = [payload(), payload(air_salon=""), payload(air_salon="1e12"), "[]"]
    payloads += [
        payload(air_salon=None, air_bureau="x"),
        payload(air_salon="x", timestamp="2025"),
    ]
    result = run(
        "measure_defects",
        sensor_messages=[message(*record) for record in enumerate(payloads)],
    )
    columns = "measure messages missing not_numeric sole_cause"
    assert_result_rows(
        result.where("missing + not_numeric > 0"),
        columns,
        ("air_salon", 5, 2, 2, 2),
        ("air_bureau", 5, 0, 1, 0),
    )


def test_leap_month_coverage_counts_only_slots_with_complete_readings(run):
    air_values = {
        "2024-02-29 00:00": 1,
        "2024-02-29 00:14:59": 1,
        "2024-02-29 00:15": None,
    }
    expected = (1, date(2024, 2, 1), 3, 2, 1, 29 * 96, 1, 1 / (29 * 96))
    assert_result_rows(
        run("monthly_coverage", series("air_salon", air_values)), "", expected
    )


def test_offset_gaps_are_detected_only_between_messages_in_same_partition(run):
    messages = [
        message(5, None),
        message(6, "", 9),
        message(8, "", 2),
        message(10**6, "", 3),
    ]
    result = run(
        "offset_gaps", sensor_messages=[*messages, message(7, "", partition=1)]
    )
    assert_result_rows(
        result, "", (0, 7, 7, 1, at(9), at(2)), (0, 9, 999_999, 999_991, at(2), at(3))
    )


def test_outdoor_peer_deviation_requires_at_least_three_homes_per_hour(run):
    temps_by_home = {
        1: {0: 0, 59: 2, 60: 0, 120: 50},
        2: {0: 2, 60: 5, 120: 0},
        3: {0: 4, 60: 3},
        4: {0: 9},
    }
    rows = [
        row
        for home_id, values in temps_by_home.items()
        for row in series("temperature_exterieur", values, home_id)
    ]
    expected = [(1, 2, -2.5, 2.5, 3.0), (2, 2, 0.5, 1.5, 2.0), (3, 2, 0.5, 0.5, 1.0)]
    assert_result_rows(
        run("outdoor_peer_deviation", rows), "", *expected, (4, 1, 6.0, 6.0, 6.0)
    )


def test_quartiles_use_nearest_rank_method(run):
    rows = [
        reading(n, 1, None, air_salon=v)
        for n, v in enumerate([1, "1.0", 4, 7, 7, None])
    ]
    result = run("profile_readings", rows).where(
        "measure IN ('air_salon', 'air_bureau')"
    )
    assert_result_rows(
        result, "value_count null_count distinct_values", (5, 1, 3), (0, 6, 0)
    )
    columns = "min_value max_value mean_value stddev_value p25 p50 p75"
    assert_result_rows(
        result, columns, (1.0, 7.0, 4.0, 7.2**0.5, 1.0, 4.0, 7.0), (None,) * 7
    )


def test_reconciliation_compares_latest_valid_values(run):
    csv_lines = [
        HEADER,
        csv_line("2025-01-01T00:00", air_salon="1e0"),
        *map(csv_line, map(str, (at(1), at(2)))),
    ]
    raw_payloads = [
        payload(0),
        payload(0, air_salon=""),
        payload(1),
        payload(1, air_salon="2"),
        payload(DAY),
    ]
    result = run(
        "reconcile_source_with_raw",
        source_lines=[(1, 1, *line) for line in enumerate(csv_lines)],
        raw_lines=[
            *((1, "p/a.txt", *line) for line in enumerate(raw_payloads)),
            (1, "b.txt", 0, payload(2)),
        ],
    )
    assert_result_rows(
        result, "", (1, JANUARY_START, 1, 1, 1, 0), (1, date(2025, 1, 2), 0, 0, 0, 1)
    )


def test_load_check_reports_first_validation_error_per_line(run):
    expected_faults = {
        "": "cell_count",
        csv_line("", air_salon="x"): "null_key",
        csv_line("2025-02-29", air_salon="x"): "bad_timestamp",
        csv_line("2025-01-02", air_salon="nan"): "not_numeric",
        csv_line("2025-01-02", air_salon=""): None,
        csv_line("2025-01-01"): "repeated_key",
        csv_line("2025-01-01T00:00Z"): "repeated_key",
    }
    result = run(
        "check_load_files",
        load_lines=[(1, *line) for line in enumerate(expected_faults)],
    )
    assert_result_rows(
        result, "line fault", *(item for item in expected_faults.items() if item[1])
    )


def test_each_ingestion_run_appends_all_records_again(run):
    lines = [(1, 1, *line) for line in enumerate([HEADER, "junk", "", "junk", HEADER])]
    result = run(
        "ingest_csv_to_raw", source_lines=[*lines, (1, 2, 7, "a,b"), (2, 1, 0, HEADER)]
    )
    assert_result_rows(
        result, "", (1, 1, 2, 3, 3), (1, 2, 2, 3, 6), (2, 1, 1, 0, 0), (2, 2, 1, 0, 0)
    )


def test_landing_check_counts_entries_files_and_lines(run):
    paths = ["p/a.txt", "p/a.txt", "p/b.TXT", "q/r/c.txt", "d.txt"]
    lines = [(1, path, n, "") for n, path in enumerate(paths)]
    result = run("landing_check", raw_lines=lines, source_lines=[(2, 1, 0, HEADER)])
    assert_result_rows(result, "", (1, 3, 1, 3, 2, True), (2, 0, 0, 0, 0, False))


def test_rollup_averages_are_weighted_by_observation_count(run):
    rows = [
        reading(m, 1, None, temperature_salon=t)
        for m, t in {0: 1, 59: 2, 60: 6}.items()
    ]
    result = run("room_rollup", [*rows, reading(DAY, 1, None, air_salon=5)])
    expected = [
        ("hour", 0, 2, 1.5),
        ("hour", 60, 1, 6.0),
        ("hour", DAY, 1, None),
        ("day", 0, 3, 3.0),
    ]
    expected += [("day", DAY, 1, None), ("month", 0, 4, 3.0)]
    columns = "room grain period_start observations avg_temperature"
    assert_result_rows(
        result,
        columns,
        *(("salon", grain, at(m), *rest) for grain, m, *rest in expected),
    )


def test_stage_counts_assign_each_raw_line_to_one_category(run):
    payloads = [
        " ",
        "{",
        "{}",
        payload(air_salon=""),
        payload(air_salon="x"),
        payload(timestamp="x"),
    ]
    payloads += [
        payload(),
        payload(timestamp="2025-01-01T00:00"),
        payload(),
        payload(1),
    ]
    lines = [
        *((1, "p/a.txt", *line) for line in enumerate(payloads)),
        (1, "p/a.tmp", 0, payload(2)),
    ]
    assert_result_rows(
        run("stage_counts", raw_lines=lines), "", (1, 11, *[1] * 7, 2, 2)
    )


def test_deduplication_prefers_highest_partition_over_highest_offset(run):
    messages = [
        message(1, payload(air_salon="2"), partition=1),
        message(9, payload(air_salon="3")),
    ]
    result = run(
        "stream_clean_readings",
        sensor_messages=[*messages, message(2, "{}", partition=1)],
    )
    assert_result_rows(result, "partition_no msg_offset air_salon", (1, 1, 2.0))


def test_streaming_summary_excludes_superseded_values(run):
    events = [(0, "9000"), (0, "400"), ("2026-01-31", "401"), ("2026-01-31", "401")]
    messages = [
        message(n, payload(ts, air_salon=air)) for n, (ts, air) in enumerate(events)
    ]
    result = run("stream_monthly_summary", sensor_messages=messages)
    assert_result_rows(result, "month_no readings avg_air_salon", (1, 2, 401.0))


def test_purifier_applies_hysteresis_and_ignores_late_or_duplicate_events(run):
    events = [
        (0, 999),
        (1, 1000),
        (1, 0),
        (0, 0),
        (2, 801),
        (3, 800),
        (4, 0),
        (5, 2000),
    ]
    messages = [
        message(-n, payload(ts, air_salon=air), n) for n, (ts, air) in enumerate(events)
    ]
    result = run("stream_purifier_switches", sensor_messages=messages)
    assert_result_rows(
        result,
        "switch_no ts switched_on",
        (1, at(1), True),
        (2, at(3), False),
        (3, at(5), True),
    )


def test_message_counts_are_grouped_by_send_hour(run):
    message_args = [
        (payload(DAY), 0, 1),
        (payload(DAY), 59, 1),
        (payload(), 1, 2),
        (None, 0, 1),
        ("{", 60, 1),
    ]
    result = run(
        "stream_route_messages",
        sensor_messages=[message(n, *args) for n, args in enumerate(message_args)],
    )
    assert_result_rows(
        result,
        "",
        (at(0), "valid", 3, 2),
        (at(0), "blank", 1, 1),
        (at(60), "malformed", 1, 1),
    )


def test_sliding_window_end_is_exclusive(run):
    result = run("stream_sliding_air", series("air_salon", {0: 100, 45: 300, 50: None}))
    expected = [
        *((m, 1, 100.0) for m in (-45, -30, -15)),
        (0, 2, 200.0),
        *((m, 1, 300.0) for m in (15, 30, 45)),
    ]
    assert_result_rows(
        result,
        "window_start readings avg_air",
        *((at(m), *rest) for m, *rest in expected),
    )


def test_load_inserts_updates_and_deletes_only_for_cleaned_homes(run):
    existing_rows = [
        reading(0),
        reading(1, air_salon=None),
        reading(2),
        reading(0, 2),
        reading(0, 3),
    ]
    lines = [(1, "_p/.a.txt", n, payload(n)) for n in (0, 1, 3)]
    # The clean CSV serializes this value as a double, which makes it too large to load.
    lines += [
        (2, "p/a.txt", 0, "junk"),
        (3, "p/a.txt", 0, payload(air_salon="999999999999.99999")),
    ]
    expected = [
        (1, at(1), "changed", 1.0),
        (1, at(2), "removed", None),
        (1, at(3), "added", 1.0),
    ]
    assert_result_rows(
        run("clean_and_load", existing_rows, raw_lines=lines),
        "home_id ts outcome air_salon",
        *expected,
    )


def test_salvage_merges_partial_messages_unless_a_valid_message_exists(run):
    payloads = [
        payload(0, air_salon="5", air_bureau="", air_chambre="x"),
        payload(1),
        payload(1, air_salon=""),
    ]
    payloads += [
        payload(0, air_salon="nan", air_bureau=0, air_chambre=None),
        '{"timestamp": "2025-02-01"}',
    ]
    result = run(
        "salvage_partial_readings",
        sensor_messages=[message(*record) for record in enumerate(payloads)],
    )
    columns = "ts messages measures_recovered air_salon air_bureau air_chambre"
    assert_result_rows(result, columns, (at(0), 2, 11, 5.0, 0.0, None))


def test_curation_removes_and_records_spikes_and_stuck_values(spark, tmp_path):
    rows = [
        reading(15 * n, 1, None, air_salon=400 + n, air_bureau=7) for n in range(25)
    ]
    rows[9]["air_salon"], rows[5]["air_bureau"] = Decimal(5000), None
    for _ in range(2):
        curated_df, removed_df = curate_readings(
            make_df(spark, "sensor_readings", rows), str(tmp_path)
        )
    rolling_means = [1, 1.5, *range(2, 23), 22.5, 23]
    removed_counts = {5: 0, 9: 2}
    expected_slots = [
        (at(15 * n), removed_counts.get(n, 1), 400.0 + mean, None)
        for n, mean in enumerate(rolling_means)
    ]
    assert_result_rows(
        curated_df, "slot_start removed_values air_salon air_bureau", *expected_slots
    )
    expected_stuck = [
        (at(15 * n), "air_bureau", Decimal(7), "stuck") for n in range(25) if n != 5
    ]
    expected_spike = (at(135), "air_salon", Decimal(5000), "spike")
    assert_result_rows(
        removed_df, "ts measure value reason", *expected_stuck, expected_spike
    )
