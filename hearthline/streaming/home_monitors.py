"""Per-home monitoring jobs for a message stream ordered by send time.

Rows within a batch may be in any order, but a batch must not contain a message that was sent
before any message in an earlier batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.functions import climate, clock
from hearthline.ingest.validation import cast_measures, get_valid_records
from hearthline.operators.chunks import Series, build_time_series
from hearthline.operators.reshape import decimals_as_doubles
from hearthline.operators.sequences import filter_by_neighbours, with_running_aggregates
from hearthline.schema import MEASURE_TYPE, READING_KEY, SENDING_ORDER
from hearthline.sources.scratch import cached, materialize
from hearthline.sources.stored_table import Layout
from hearthline.streaming.job import HomeStateStore, StreamJob
from hearthline.streaming.logs import BatchLog, MergeOnReadTable


def _max_event_time(states: DataFrame) -> Column:
    """Return the latest ``last_heard`` of any home as a literal, or null if there is none."""
    (max_micros,) = states.agg(
        clock.period_index(F.max("last_heard"), clock.MICROSECOND)
    ).first()
    return clock.period_start(F.lit(max_micros).cast("bigint"), clock.MICROSECOND)


class SilentHomes(StreamJob):
    """Opens an alert when a home is inactive for over an hour and closes it on its next message.

    Any message counts as a heartbeat. Event time advances with messages from all homes, so an
    alert opens without waiting for the inactive home. Late messages that predate an earlier batch
    are ignored.
    """

    needs_sending_order = True

    limit = clock.HOUR

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout | None = None
    ) -> None:
        super().__init__(spark, location, layout)
        state_schema = "home_id bigint, last_heard timestamp_ntz"
        self.states = HomeStateStore(spark, f"{location}/homes", state_schema)
        alert_schema = f"{state_schema}, heard_again timestamp_ntz"
        keys = ["home_id", "last_heard"]
        self.alerts = MergeOnReadTable(
            spark, f"{location}/alerts", alert_schema, keys, "last_heard", layout
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        previous_states = self.states.after(batch_id - 1)
        with cached(self._pauses(batch, previous_states)) as gaps:
            is_open = F.col("heard_again").isNull()
            exceeds_limit = self._is_overdue(
                F.coalesce("heard_again", _max_event_time(gaps))
            )
            already_alerted = self._is_overdue(
                _max_event_time(previous_states)
            ).eqNullSafe(True)
            alert_updates = gaps.where(exceeds_limit & ~(is_open & already_alerted))
            self.alerts.append(alert_updates, batch_id)
            self.states.save(gaps.where(is_open).drop("heard_again"), batch_id)

    def _pauses(self, batch: DataFrame, states: DataFrame) -> DataFrame:
        """Return candidate inactivity gaps since each home's saved state; its last gap is open."""
        heartbeats = states.withColumn("known", F.col("last_heard")).unionByName(
            batch.selectExpr("home_id", "sent_at AS last_heard"),
            allowMissingColumns=True,
        )
        # A gap over the limit cannot fit in a period of that length, so only each period's first
        # and last timestamps matter. The window then sees one row per hour at any message rate.
        periods = heartbeats.groupBy(
            "home_id", clock.period_index("last_heard", self.limit)
        ).agg(
            F.min("last_heard").alias("first_heard"),
            F.max("last_heard").alias("last_heard"),
            F.max("known").alias("known"),
        )
        home_window = Window.partitionBy("home_id")
        heard_again = F.lead("first_heard").over(home_window.orderBy("last_heard"))
        return (
            periods.withColumns(
                {"heard_again": heard_again, "known": F.max("known").over(home_window)}
            )
            .where("known IS NULL OR last_heard >= known")
            .select("home_id", "last_heard", "heard_again")
        )

    def _is_overdue(self, event_time: Column) -> Column:
        return event_time - F.col("last_heard") > clock.interval(self.limit)

    def result(self) -> DataFrame:
        """Return all alerts. Open ones have a null ``heard_again`` and run to the max event time."""
        end_time = F.coalesce("heard_again", _max_event_time(self.states.recent()))
        minutes = clock.elapsed("last_heard", end_time, clock.MINUTE)
        return self.alerts.read().withColumn("silent_minutes", minutes)


class PurifierSwitches(StreamJob):
    """Emits commands that turn each home's purifier on when the air is stale and off when fresh.

    The state is unchanged between the two thresholds (hysteresis), which prevents flapping. Only a
    reading newer than all previous ones from the home can trigger a command, so duplicates,
    corrections and late readings never do. Purifiers start off, so an odd switch count means on.
    """

    needs_sending_order = True

    on_level = 1000
    off_level = 800

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout | None = None
    ) -> None:
        super().__init__(spark, location, layout)
        state_schema = "home_id bigint, ts timestamp_ntz, switches bigint"
        command_schema = (
            "home_id bigint, switch_no bigint, ts timestamp_ntz, switched_on boolean, "
            f"air_salon {MEASURE_TYPE}"
        )
        self.states = HomeStateStore(spark, f"{location}/homes", state_schema)
        self.commands = BatchLog(spark, f"{location}/commands", command_schema)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        # A batch can contain an entire backlog, so materialize reused results to shared storage.
        events = materialize(self._events(batch, self.states.after(batch_id - 1)))
        series = build_time_series(events, "home_id", order=SENDING_ORDER)
        changes = materialize(self._changes(events, series))
        running_counts = with_running_aggregates(changes, series, sums=["switches"])
        commands = running_counts.where("NOT is_state").selectExpr(
            "home_id",
            "switches_before + 1 AS switch_no",
            "ts",
            "switched_on",
            "air_salon",
        )
        self.commands.append(commands, batch_id)
        self.states.save(self._final_states(events, changes), batch_id)

    def _events(self, batch: DataFrame, states: DataFrame) -> DataFrame:
        """Union valid messages with each home's state as a synthetic event that sorts first."""
        air = F.col("air_salon")
        target_state = F.when(air >= climate.decimal_literal(self.on_level), True).when(
            air <= climate.decimal_literal(self.off_level), False
        )
        readings = cast_measures(
            get_valid_records(batch).select(*READING_KEY, *SENDING_ORDER, "air_salon")
        )
        messages = readings.withColumns(
            {
                "switched_on": target_state,
                "switches": F.lit(1),
                "is_state": F.lit(False),
            }
        )
        state_events = states.withColumns(
            {
                "sent_at": clock.period_start(F.lit(0), clock.DAY),
                "switched_on": F.bit_get("switches", F.lit(0)) == 1,
                "is_state": F.lit(True),
            }
        )
        return messages.unionByName(state_events, allowMissingColumns=True)

    @staticmethod
    def _changes(events: DataFrame, series: Series) -> DataFrame:
        """Return the state rows and the messages that trigger an on/off transition."""
        candidates = with_running_aggregates(events, series, maxima=["ts"]).where(
            "(ts_before IS NULL OR ts > ts_before) AND switched_on IS NOT NULL"
        )
        is_state_or_transition = F.expr(
            "is_state OR switched_on != coalesce(was_on, false)"
        )
        return filter_by_neighbours(
            candidates, series, "switched_on", {"was_on": -1}, is_state_or_transition
        )

    @staticmethod
    def _final_states(events: DataFrame, changes: DataFrame) -> DataFrame:
        """Return each home's latest timestamp and switch count, including earlier batches."""
        history = events.select(*READING_KEY).unionByName(
            changes.select("home_id", "switches"), allowMissingColumns=True
        )
        return history.groupBy("home_id").agg(
            F.max("ts").alias("ts"),
            F.coalesce(F.sum("switches"), F.lit(0)).alias("switches"),
        )

    def result(self) -> DataFrame:
        return decimals_as_doubles(self.commands.read())


def query_stream_silent_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic and return every inactivity gap longer than an hour."""
    return SilentHomes.drain_table(spark, data_dir)


def query_stream_purifier_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic and return all air purifier commands."""
    return PurifierSwitches.drain_table(spark, data_dir)
