"""Streaming jobs over several batches, with restarts and with batches that are applied twice."""

from __future__ import annotations

import time
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hearthline.errors import EmptyRawZoneError
from hearthline.schema import SENDING_ORDER
from hearthline.sources import files, tables
from hearthline.sources.stored_table import Layout
from hearthline.sources.topic import FileTopic, from_kafka_records, to_kafka_records
from hearthline.streaming import sql
from hearthline.streaming.home_monitors import PurifierSwitches, SilentHomes
from hearthline.streaming.landing import Landing
from hearthline.streaming.live_readings import (
    LatestReadings,
    LiveMonthlySummary,
    LivePeakDays,
    LiveReadings,
)
from hearthline.streaming.logs import COMPACTION_BATCHES_SETTING
from hearthline.streaming.room_monitors import HeatAlerts, SlidingAir
from hearthline.streaming.routing import MessageRouter
from hearthline.streaming.steps import query_roll_by_count
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_same_table,
    at,
    connect_duckdb,
    make_df,
    message,
    payload,
    reading,
    collect_sorted,
    session_settings,
    write_table,
)

JOBS = {
    LiveReadings: (tables.MESSAGES, sql.STREAM_CLEAN_READINGS_SQL),
    LiveMonthlySummary: (tables.MESSAGES, sql.STREAM_MONTHLY_SUMMARY_SQL),
    LivePeakDays: (tables.MESSAGES, sql.STREAM_PEAK_DAYS_SQL),
    LatestReadings: (tables.MESSAGES, sql.STREAM_LATEST_READING_SQL),
    MessageRouter: (tables.MESSAGES, sql.STREAM_ROUTE_MESSAGES_SQL),
    SilentHomes: (tables.MESSAGES, sql.STREAM_SILENT_HOMES_SQL),
    PurifierSwitches: (tables.MESSAGES, sql.STREAM_PURIFIER_SWITCHES_SQL),
    SlidingAir: (tables.READINGS, sql.STREAM_SLIDING_AIR_SQL),
    HeatAlerts: (tables.READINGS, sql.STREAM_HEAT_ALERTS_SQL),
}


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder, seed=1)
    return folder


@pytest.mark.parametrize("job_class", JOBS, ids=lambda job_class: job_class.__name__)
def test_batches_restarts_and_retries_do_not_change_the_result(
    spark, odd_folder, tmp_path, job_class
):
    class StopsBeforeCommit(job_class):
        def apply_batch(self, batch, batch_id):
            super().apply_batch(batch, batch_id)
            raise InterruptedError

    def drain(kind):
        job = kind(spark, str(tmp_path / "job"), Layout(days=64, buckets=2))
        with session_settings(spark, {COMPACTION_BATCHES_SETTING: "2"}):
            return job.drain(table.stream(spark, str(tmp_path)))

    table, statement = JOBS[job_class]
    rows = pq.read_table(table.location(odd_folder)).to_pylist()
    if job_class in (SilentHomes, PurifierSwitches):
        rows.sort(key=lambda row: [row[name] for name in SENDING_ORDER])
    third = len(rows) // 3

    write_table(tmp_path, table.name, rows[:third], part=0)
    drain(job_class)
    write_table(tmp_path, table.name, rows[third:-third], part=1)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        drain(StopsBeforeCommit)
    write_table(tmp_path, table.name, rows[-third:], part=2)

    expected = connect_duckdb(odd_folder).sql(statement).to_arrow_table()
    assert expected.num_rows
    assert_same_table(drain(job_class).toArrow(), expected)


@pytest.mark.parametrize(
    "job_class", [LiveReadings, LiveMonthlySummary, LivePeakDays, SlidingAir]
)
def test_one_row_into_a_large_table_writes_only_a_few(spark, tmp_path, job_class):
    def batch(minutes: range):
        if job_class is SlidingAir:
            return make_df(spark, "sensor_readings", map(reading, minutes))
        return make_df(
            spark, "sensor_messages", [message(n, payload(n)) for n in minutes]
        )

    job = job_class(spark, str(tmp_path))
    with session_settings(spark, {COMPACTION_BATCHES_SETTING: "1"}):
        for batch_id in range(2):
            job.apply_batch(batch(range(batch_id, 30_000, 15)), batch_id)
    before = set(tmp_path.rglob("*.parquet"))
    job.apply_batch(batch(range(7, 8)), 2)
    after = set(tmp_path.rglob("*.parquet"))
    assert (
        before < after
        and sum(pq.read_metadata(file).num_rows for file in after - before) <= 7
    )


def test_a_fold_that_stops_before_its_note_counts_nothing_twice(
    spark, tmp_path, monkeypatch
):
    write_note = files.write_note

    def stop_at_the_fold(spark, location, content):
        if location.endswith("folded.json"):
            raise InterruptedError
        write_note(spark, location, content)

    job = SlidingAir(spark, str(tmp_path))
    first, second = (
        make_df(spark, "sensor_readings", [reading(minute)]) for minute in (0, 1)
    )
    with session_settings(spark, {COMPACTION_BATCHES_SETTING: "1"}):
        job.apply_batch(first, 0)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "write_note", stop_at_the_fold)
            job.apply_batch(second, 1)
        assert collect_sorted(job.result(), "readings") == [(1,)] * 4
        job.apply_batch(second, 1)
    assert collect_sorted(job.result(), "readings") == [(2,)] * 4


def test_a_silence_is_raised_by_other_homes_and_closed_by_its_own(spark, tmp_path):
    job = SilentHomes(spark, str(tmp_path))
    steps = [
        ([(1, 0), (2, 0), (2, 60)], []),
        ([(2, 61)], [(1, at(0), None, 61.0)]),
        ([], [(1, at(0), None, 61.0)]),
        ([(2, 90)], [(1, at(0), None, 90.0)]),
        ([(1, 100), (2, 120)], [(1, at(0), at(100), 100.0)]),
        ([(2, 30)], [(1, at(0), at(100), 100.0)]),
    ]
    for batch_id, (signs, alerts) in enumerate(steps):
        batch = [
            message(n, None, sent, home_id) for n, (home_id, sent) in enumerate(signs)
        ]
        job.apply_batch(make_df(spark, "sensor_messages", batch), batch_id)
        assert collect_sorted(job.result()) == alerts


def test_a_heat_alert_appears_with_the_eighth_slot_and_is_revised(spark, tmp_path):
    job = HeatAlerts(spark, str(tmp_path))
    steps = [
        (range(60, 165, 5), []),
        ([300], [(at(300), 2.0)]),
        ([0], [(at(150), 2.25)]),
    ]
    for batch_id, (minutes, alerts) in enumerate(steps):
        batch = [reading(minute, temperature_bureau=27) for minute in minutes]
        job.apply_batch(make_df(spark, "sensor_readings", batch), batch_id)
        assert collect_sorted(job.result(), "alert_slot", "hot_hours") == alerts


def test_a_withdrawn_peak_lets_the_sixth_day_move_up(spark, tmp_path):
    job = LivePeakDays(spark, str(tmp_path))
    days = [
        message(day, payload(day * 50_000, air_salon=2000 - day)) for day in range(6)
    ]
    for batch_id, batch in enumerate(
        [days, [message(9, payload(0, air_salon=400))], days[:1]]
    ):
        job.apply_batch(make_df(spark, "sensor_messages", batch), batch_id)
    assert collect_sorted(job.result(), "peak_rank", "peak") == [
        (n, 2000 - n) for n in range(1, 6)
    ]


def test_readers_of_the_raw_zone_see_only_committed_files(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    with pytest.raises(EmptyRawZoneError):
        landing.read()
    write_table(
        tmp_path,
        "sensor_messages",
        [message(0, " é "), message(1, None), message(2, "")],
    )
    landing.drain(tables.MESSAGES.stream(spark, str(tmp_path)))
    (tmp_path / "raw" / "partition_no=0" / "part-unfinished.parquet").write_bytes(
        b"PAR1"
    )
    assert collect_sorted(landing.read(), "msg_offset", "payload") == [
        (0, " é "),
        (1, None),
        (2, ""),
    ]


def test_raw_files_roll_at_the_record_limit(spark, tmp_path):
    rows = [message(n, "x", partition=n // 250) for n in range(300)]
    write_table(tmp_path, "sensor_messages", rows)
    rolled = query_roll_by_count(spark, str(tmp_path), limit=100)
    assert collect_sorted(rolled) == [(0, 250, 3, 100), (1, 50, 1, 50)]


def test_a_running_landing_commits_new_messages_when_its_timer_fires(spark, tmp_path):
    write_table(tmp_path, "sensor_messages", [message(0, "x")])
    landing = Landing(spark, f"{tmp_path}/landing")
    seconds = 4
    query = landing.start(
        tables.MESSAGES.stream(spark, str(tmp_path)), timedelta(seconds=seconds)
    )
    try:
        query.processAllAvailable()
        # The timer fires at multiples of its interval. The file arrives well between two.
        time.sleep(seconds - time.time() % seconds + 1)
        write_table(tmp_path, "sensor_messages", [message(1, "y")], part=1)
        due = (time.time() // seconds + 1) * seconds
        query.processAllAvailable()
        last = [batch for batch in query.recentProgress if batch.numInputRows][-1]
    finally:
        query.stop()
    assert datetime.fromisoformat(last.timestamp).timestamp() >= due
    assert collect_sorted(landing.read(), "payload") == [("x",), ("y",)]


def test_a_landing_can_stop_after_one_batch_and_resume(spark, tmp_path):
    for part in range(3):
        write_table(tmp_path, "sensor_messages", [message(part, "x")], part)
    landing = Landing(spark, f"{tmp_path}/landing")
    stream = tables.MESSAGES.stream(spark, str(tmp_path), max_files=1)
    landing.land_next_batch(stream)
    assert landing.read().count() == 1
    landing.drain(stream)
    landing.land_next_batch(stream)
    assert collect_sorted(landing.read(), "msg_offset") == [(0,), (1,), (2,)]


def test_a_file_topic_spreads_one_home_and_continues_its_offsets(
    spark, tmp_path, monkeypatch
):
    topic = FileTopic(spark, str(tmp_path), partitions=3)
    messages = spark.range(90).selectExpr(
        "1L home_id", "1L upload_id", "id line_no", "'x' payload"
    )
    with monkeypatch.context() as patch:
        patch.delattr(FileTopic, "read")
        assert [topic.publish(messages) for _ in range(2)] == [90, 90]
    files.write_note(spark, f"{tmp_path}/_offsets.json", {})
    assert topic.publish(messages) == 90
    for partition_no in range(3):
        offsets = collect_sorted(
            topic.read().where(f"partition_no = {partition_no}"), "msg_offset"
        )
        assert offsets and offsets == [(offset,) for offset in range(len(offsets))]


def test_kafka_records_carry_the_source_position(spark):
    columns = "home_id bigint, upload_id bigint, line_no bigint, payload string"
    messages = spark.createDataFrame([(2**40, 2, 3, "é"), (-1, 0, 0, None)], columns)
    # Without a broker, the columns that it would add are made up here.
    position = ("4 AS partition", "9L AS offset", "now() AS timestamp")
    records = to_kafka_records(messages).selectExpr("*", *position)
    assert collect_sorted(
        from_kafka_records(records), *messages.columns
    ) == collect_sorted(messages)
    foreign = records.selectExpr(
        "* EXCEPT (headers)", "slice(headers, 1, 0) AS headers"
    )
    assert (
        collect_sorted(from_kafka_records(foreign, 7), "home_id", "line_no")
        == [(7, None)] * 2
    )
