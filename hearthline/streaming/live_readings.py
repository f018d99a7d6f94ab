"""Streaming jobs that maintain clean readings and update summaries as corrections arrive.

Deduplication keeps the message with the highest topic position per home and timestamp, regardless
of batch order. Summaries are recomputed from the deduplicated readings, only for the keys a batch
affects, so superseded values are fully replaced and replaying a batch is idempotent.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from hearthline.analytics.monthly import SUMMARY_DECIMALS
from hearthline.analytics.peaks import (
    group_by_day,
    compute_daily_peaks,
    get_top_peak_days,
)
from hearthline.functions import clock, stats
from hearthline.ingest.cleaning import clean_messages
from hearthline.ingest.validation import cast_measures, get_valid_records
from hearthline.maintenance.merging import DAY_KEY, with_reading_date
from hearthline.operators.dedup import keep_last
from hearthline.operators.reshape import decimals_as_doubles
from hearthline.schema import (
    MEASURE_SUM_TYPE,
    MEASURE_TYPE,
    MEASURES,
    READING_KEY,
    TOPIC_POSITION,
    columns_ddl,
)
from hearthline.sources.stored_table import Layout
from hearthline.streaming.job import StreamJob
from hearthline.streaming.logs import MergeOnReadTable


def _deduplicate_by_offset(readings: DataFrame) -> DataFrame:
    return keep_last(readings, READING_KEY, TOPIC_POSITION)


class LiveReadings(StreamJob):
    """Maintains a table of clean readings, each with the topic position of its source message."""

    measures: Sequence[str] = MEASURES

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout | None = None
    ) -> None:
        super().__init__(spark, location, layout)
        schema = (
            "home_id bigint, ts timestamp_ntz, partition_no bigint, msg_offset bigint, "
        )
        schema += columns_ddl(self.measures, MEASURE_TYPE)
        self.readings = MergeOnReadTable(
            spark,
            f"{location}/readings",
            schema,
            READING_KEY,
            "ts",
            layout,
            _deduplicate_by_offset,
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        changes = self.readings.append(clean_messages(batch, self.measures), batch_id)
        self.follow_changes(changes, batch_id)

    def follow_changes(self, changes: DataFrame, batch_id: int) -> None:
        """Update downstream tables after ``changes`` has been written to the readings table."""

    def result(self) -> DataFrame:
        return decimals_as_doubles(self.readings.read())


class _LiveSummary(LiveReadings):
    """Maintains a per-home summary through a daily aggregate table partitioned like the readings.

    Each batch reaggregates only the affected days, then rolls up the daily rows of the affected
    homes. Readings are never deleted, so summary rows never need deleting either.
    """

    day_schema: str
    summary_schema: str
    summary_key: Sequence[str]

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout | None = None
    ) -> None:
        super().__init__(spark, location, layout)
        self.days = MergeOnReadTable(
            spark, f"{location}/days", self.day_schema, DAY_KEY, "reading_date", layout
        )
        self.summary = MergeOnReadTable(
            spark,
            f"{location}/summary",
            self.summary_schema,
            self.summary_key,
            None,
            layout,
        )

    @abstractmethod
    def summarize_days(self, readings: DataFrame) -> DataFrame:
        """Aggregate readings to one row per home and ``reading_date``."""

    @abstractmethod
    def summarize_homes(self, daily_stats: DataFrame) -> DataFrame:
        """Compute each home's summary rows from all of its daily aggregates."""

    def follow_changes(self, changes: DataFrame, batch_id: int) -> None:
        affected_days = with_reading_date(changes).select(*DAY_KEY).distinct()
        readings = self.readings.read_around(
            changes,
            lambda df: with_reading_date(df).join(affected_days, list(DAY_KEY), "semi"),
        )
        daily_updates = self.days.append(self.summarize_days(readings), batch_id)
        daily_stats = self.days.read_around(
            daily_updates,
            lambda df: df.join(daily_updates, "home_id", "semi"),
            whole_homes=True,
        )
        self.summary.append(self.summarize_homes(daily_stats), batch_id)

    def result(self) -> DataFrame:
        return decimals_as_doubles(self.summary.read())


class LiveMonthlySummary(_LiveSummary):
    """Maintains each home's monthly summary, deduplicating replays and applying corrections."""

    measures = tuple(SUMMARY_DECIMALS)
    summary_key = ("home_id", "month_no")
    day_schema = (
        "home_id bigint, reading_date date, readings bigint, "
        f"{columns_ddl(measures, MEASURE_SUM_TYPE)}"
    )
    summary_schema = (
        "home_id bigint, month_no bigint, readings bigint, "
        f"{columns_ddl((f'avg_{name}' for name in measures), 'double')}"
    )

    def summarize_days(self, readings: DataFrame) -> DataFrame:
        totals = [F.sum(name).alias(name) for name in self.measures]
        return group_by_day(readings).agg(F.count("*").alias("readings"), *totals)

    def summarize_homes(self, daily_stats: DataFrame) -> DataFrame:
        means = [
            stats.rounded_ratio(F.sum(name), F.sum("readings"), decimals).alias(
                f"avg_{name}"
            )
            for name, decimals in SUMMARY_DECIMALS.items()
        ]
        by_month = daily_stats.groupBy(
            "home_id", clock.month_no("reading_date").alias("month_no")
        )
        return by_month.agg(F.sum("readings").alias("readings"), *means)


class LivePeakDays(_LiveSummary):
    """Maintains each home's five worst air quality days, reranking when a peak is corrected."""

    measures = ("air_salon", "temperature_salon")
    summary_key = ("home_id", "peak_rank")
    day_schema = f"home_id bigint, reading_date date, peak {MEASURE_TYPE}, avg_temperature double"
    summary_schema = (
        f"home_id bigint, peak_rank bigint, reading_date date, peak {MEASURE_TYPE}, "
        "avg_temperature double"
    )

    def summarize_days(self, readings: DataFrame) -> DataFrame:
        return compute_daily_peaks(readings)

    def summarize_homes(self, daily_stats: DataFrame) -> DataFrame:
        return get_top_peak_days(daily_stats, ["home_id"])


class LatestReadings(StreamJob):
    """Maintains the latest valid reading and the valid message count for each home.

    The state is one row per home and never needs eviction, so it is kept in Spark's state store.
    """

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout | None = None
    ) -> None:
        super().__init__(spark, location, layout)
        schema = "home_id bigint, ts timestamp_ntz, sent_at timestamp_ntz, valid_messages bigint, "
        schema += columns_ddl(MEASURES, MEASURE_TYPE)
        self.current = MergeOnReadTable(
            spark, f"{location}/current", schema, ["home_id"], None, layout
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        latest_reading = F.max(F.struct("ts", *TOPIC_POSITION, "sent_at", *MEASURES))
        latest_by_home = (
            get_valid_records(stream)
            .groupBy("home_id")
            .agg(F.count("*").alias("valid_messages"), latest_reading.alias("newest"))
            .select("home_id", "valid_messages", "newest.*")
        )
        return (
            cast_measures(latest_by_home)
            .select(*self.current.columns)
            .writeStream.outputMode("update")
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.current.append(batch, batch_id)

    def result(self) -> DataFrame:
        return decimals_as_doubles(self.current.read())


def query_stream_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic and return the clean readings table."""
    return LiveReadings.drain_table(spark, data_dir)


def query_stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic and return each home's monthly summary."""
    return LiveMonthlySummary.drain_table(spark, data_dir)


def query_stream_peak_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic and return each home's ranking of worst air quality days."""
    return LivePeakDays.drain_table(spark, data_dir)


def query_stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic and return each home's latest reading and valid message count."""
    return LatestReadings.drain_table(spark, data_dir)
