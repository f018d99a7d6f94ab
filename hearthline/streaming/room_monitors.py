"""Per-room monitoring jobs for readings that may arrive out of order and arbitrarily late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.analytics.peaks import group_by_day
from hearthline.functions import climate, clock
from hearthline.maintenance.merging import DAY_KEY
from hearthline.operators.reshape import decimals_as_doubles, filter_not_null
from hearthline.schema import MEASURE_SUM_TYPE, MEASURE_TYPE
from hearthline.sources import tables
from hearthline.sources.stored_table import Layout
from hearthline.streaming.job import StreamJob
from hearthline.streaming.logs import MergeOnReadTable

_WINDOW_KEY = ["home_id", "window_start"]


class SlidingAir(StreamJob):
    """Aggregates each living room's air quality over one-hour windows sliding every 15 minutes."""

    table = tables.READINGS

    length = clock.HOUR
    slide = clock.QUARTER_HOUR

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout | None = None
    ) -> None:
        super().__init__(spark, location, layout)
        schema = (
            "home_id bigint, window_start timestamp_ntz, readings bigint, "
            f"air_sum {MEASURE_SUM_TYPE}, max_air {MEASURE_TYPE}"
        )
        self.windows = MergeOnReadTable(
            spark,
            f"{location}/windows",
            schema,
            _WINDOW_KEY,
            "window_start",
            layout,
            self._add_up,
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregate per slide interval so that only the aggregates are exploded into windows.
        slide_aggs = (
            filter_not_null(batch, "air_salon")
            .groupBy("home_id", clock.period_index("ts", self.slide).alias("slide"))
            .agg(
                F.count("*").alias("readings"),
                F.sum("air_salon").alias("air_sum"),
                F.max("air_salon").alias("max_air"),
            )
        )
        window_starts = F.expr(
            f"explode(sequence(slide - {self.length // self.slide - 1}, slide))"
        )
        partial_aggs = slide_aggs.withColumn("start", window_starts).withColumn(
            "window_start", clock.period_start("start", self.slide)
        )
        self.windows.append(partial_aggs, batch_id)

    @staticmethod
    def _add_up(partial_aggs: DataFrame) -> DataFrame:
        # Skip batches already compacted into the base row to avoid double counting.
        compacted_batch_id = F.max(F.when(F.col("is_folded"), F.col("as_of")))
        annotated = partial_aggs.withColumn(
            "included", compacted_batch_id.over(Window.partitionBy(*_WINDOW_KEY))
        )
        deduplicated = annotated.where(
            "is_folded OR included IS NULL OR as_of > included"
        )
        return deduplicated.groupBy(*_WINDOW_KEY).agg(
            *(F.sum(name).alias(name) for name in ("readings", "air_sum")),
            *(F.max(name).alias(name) for name in ("max_air", "as_of")),
        )

    def result(self) -> DataFrame:
        metrics = ("readings", "air_sum / readings AS avg_air", "max_air")
        return decimals_as_doubles(
            self.windows.read().selectExpr(*_WINDOW_KEY, *metrics)
        )


class HeatAlerts(StreamJob):
    """Raises one alert per home and day once the office has been hot in eight 15-minute slots.

    Each daily row stores the set of hot slots (at most 96), so out-of-order and duplicate readings
    do not affect the result. The row becomes an alert in the batch that sets its ``alert_slot``.
    """

    table = tables.READINGS

    slots_to_alert = 8

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout | None = None
    ) -> None:
        super().__init__(spark, location, layout)
        schema = (
            "home_id bigint, reading_date date, hot_slots array<timestamp_ntz>, "
            f"peak {MEASURE_TYPE}, alert_slot timestamp_ntz"
        )
        self.hot_days = MergeOnReadTable(
            spark,
            f"{location}/hot_days",
            schema,
            DAY_KEY,
            "reading_date",
            layout,
            self._unite,
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        daily_stats = group_by_day(batch.where(climate.is_hot())).agg(
            F.collect_set(clock.floor_to("ts", clock.QUARTER_HOUR)).alias("hot_slots"),
            F.max("temperature_bureau").alias("peak"),
        )
        self.hot_days.append(self._with_alert(daily_stats), batch_id)

    def _unite(self, partial_aggs: DataFrame) -> DataFrame:
        slots = F.array_distinct(F.flatten(F.collect_list("hot_slots"))).alias(
            "hot_slots"
        )
        max_exprs = [F.max(name).alias(name) for name in ("peak", "as_of")]
        return self._with_alert(partial_aggs.groupBy(*DAY_KEY).agg(slots, *max_exprs))

    def _with_alert(self, daily_stats: DataFrame) -> DataFrame:
        alert_slot = F.get(F.sort_array("hot_slots"), self.slots_to_alert - 1)
        return daily_stats.withColumn("alert_slot", alert_slot)

    def result(self) -> DataFrame:
        return filter_not_null(self.hot_days.read(), "alert_slot").select(
            "home_id",
            "reading_date",
            "alert_slot",
            climate.samples_to_hours(F.size("hot_slots"), clock.QUARTER_HOUR).alias(
                "hot_hours"
            ),
            F.col("peak").cast("double"),
        )


def query_stream_sliding_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return one-hour living room air quality windows every 15 minutes."""
    return SlidingAir.drain_table(spark, data_dir)


def query_stream_heat_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return the days with at least two hours of extreme office heat."""
    return HeatAlerts.drain_table(spark, data_dir)
