"""A partitioned Parquet table that is updated by overwriting whole partitions.

Rows are partitioned by time period and home bucket, so an update reads and rewrites only the
affected partitions. Concurrent writers are not supported.

Stored rows are never deleted. Overwritten partitions are archived under the table's
``replaced/<timestamp>`` directory, and retention is left to the table's owner.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthline.errors import TableSwapInProgressError
from hearthline.functions import clock
from hearthline.operators.dedup import upsert_rows
from hearthline.operators.reshape import with_packed_measures
from hearthline.sources import files

# Spark config keys that control the partition layout of new tables.
PERIOD_DAYS_SETTING = "spark.hearthline.periodDays"
HOME_BUCKETS_SETTING = "spark.hearthline.homeBuckets"

PARTITION_SCHEMA = "period_start date, home_bucket bigint"

# Minimum number of write tasks per table partition.
_WRITERS_PER_PARTITION = 4


class Partition(NamedTuple):
    """The partition column values that identify one table partition."""

    period_start: date
    home_bucket: int

    @property
    def path(self) -> str:
        """The partition path, relative to the table's data directory."""
        return f"period_start={self.period_start}/home_bucket={self.home_bucket}"


@dataclass(frozen=True)
class Layout:
    """The period length in days and number of home buckets. Aim for partitions of about 1 GB."""

    days: int = 182
    buckets: int = 1

    @classmethod
    def of(cls, spark: SparkSession) -> Layout:
        """Build a layout from the session config."""
        days = spark.conf.get(PERIOD_DAYS_SETTING, str(cls.days))
        return cls(
            int(days), int(spark.conf.get(HOME_BUCKETS_SETTING, str(cls.buckets)))
        )

    def period_start(self, timestamp: Column) -> Column:
        """Truncate a date or timestamp to its period's first day. Periods align to 0001-01-01."""
        day = clock.date_of(timestamp)
        return F.date_sub(day, F.datediff(day, F.expr("DATE '0001-01-01'")) % self.days)

    def home_bucket(self, home_id: Column) -> Column:
        """Return the hash bucket for ``home_id``."""
        return F.pmod(F.xxhash64(home_id.cast("bigint")), F.lit(self.buckets))


class StoredTable:
    """A Parquet table at ``location``, empty until first written. Every row has a ``home_id``.

    ``time_column`` assigns rows to periods; without it there is a single period. A new table uses
    ``layout``, defaulting to the session config. An existing table keeps its stored layout until
    it is reorganized. Opening or reading a table never writes to storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        time_column: str | None = None,
        layout: Layout | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.data_location = f"{location}/data"
        self._location = location
        self._staging_location = f"{location}/staged"
        self._time_column = time_column
        self._first_layout = layout or Layout.of(spark)

    @property
    def layout(self) -> Layout:
        """The table's current partition layout."""
        metadata = self._read_note("layout")
        return Layout(**metadata) if metadata else self._first_layout

    def read(self, partitions: Sequence[Partition] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table. Call again after the table changes."""
        self.require_whole()
        paths = (
            [self.data_location] if files.exists(self.spark, self.data_location) else []
        )
        if partitions is not None:
            paths = [
                f"{self.data_location}/{part.path}"
                for part in self._present(partitions)
            ]
        return self._scan(*paths).select(*self.columns)

    def read_buckets(self, partitions: Collection[Partition]) -> DataFrame:
        """Read all periods for the home buckets of the given partitions."""
        self.require_whole()
        if not files.exists(self.spark, self.data_location):
            return self.read()
        buckets = sorted({partition.home_bucket for partition in partitions})
        df = self._scan(self.data_location).where(F.col("home_bucket").isin(buckets))
        return df.select(*self.columns)

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partitions that ``df`` maps to (at most periods times buckets)."""
        partitions_df = (
            self._placed(df, self.layout).select(*Partition._fields).distinct()
        )
        return sorted(Partition(*row) for row in partitions_df.collect())

    def require_whole(self) -> None:
        """Raise :class:`TableSwapInProgressError` if a partition swap is still pending."""
        if self._read_note("pending"):
            raise TableSwapInProgressError(
                f"The table at {self._location} is being replaced. Wait for its writer, or run "
                "that job again if it has stopped."
            )

    def replace(
        self,
        df: DataFrame,
        partitions: Sequence[Partition] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``df``.

        ``df`` may be derived from the table itself. It is written once to a staging directory and
        validated by ``check``. A failure up to that point leaves the table unchanged. The staged
        files are then moved into place; if that is interrupted, the next writer completes it.
        """
        self.recover()
        if partitions is None or partitions:
            self._replace(df, partitions, self.layout, check)

    def reorganize(self, layout: Layout) -> None:
        """Rewrite the table with a new partition layout when it has outgrown the current one."""
        self.recover()
        self._replace(self.read(), None, layout)

    def merge(
        self, updates: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions affected by ``updates`` with ``merge_fn(existing, updates)``.

        ``updates`` is evaluated more than once, so materialize it first if it is expensive.
        """
        self.recover()
        partitions = self.partitions_of(updates)
        self.replace(merge_fn(self.read(partitions), updates), partitions)

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates`` via :meth:`merge`, replacing existing rows that match on ``keys``."""
        self.merge(
            updates, lambda existing, incoming: upsert_rows(existing, incoming, keys)
        )

    def recover(self) -> bool:
        """Complete any pending swap and return whether there was one. For writers only."""
        pending = self._read_note("pending")
        if not pending:
            return False
        if not self._read_note("cleared"):
            archive_dir = f"{self._location}/replaced/{pending['time']}"
            for path in pending["outdated"]:
                if files.exists(
                    self.spark, partition_dir := f"{self.data_location}/{path}"
                ):
                    files.move(self.spark, partition_dir, f"{archive_dir}/{path}")
            self._write_note("cleared", {"done": True})
        for name in files.list_folder(self.spark, self._staging_location):
            if name.startswith("period_start="):
                files.move_into(
                    self.spark, f"{self._staging_location}/{name}", self.data_location
                )
        self._write_note("layout", pending["layout"])
        self._write_note("pending", {})
        return True

    def _replace(
        self,
        df: DataFrame,
        partitions: Sequence[Partition] | None,
        layout: Layout,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        writer = self._arranged(df.select(*self.columns), layout).write
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(
            *Partition._fields
        )
        writer.options(**files.COMPACT_PARQUET_OPTIONS).parquet(
            self._staging_location, mode="overwrite"
        )
        if check:
            check(self._scan(self._staging_location))
        outdated = [partition.path for partition in self._present(partitions)]
        timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"
        self._write_note("cleared", {})
        self._write_note(
            "pending",
            {"outdated": outdated, "layout": asdict(layout), "time": timestamp},
        )
        files.make_folder(self.spark, self.data_location)
        self.recover()

    def _present(self, partitions: Sequence[Partition] | None) -> list[Partition]:
        """List existing partitions, limited to ``partitions`` if given. Lists each period once."""

        def list_values(path: str) -> list[str]:
            names = files.list_folder(self.spark, f"{self.data_location}/{path}")
            return [name.partition("=")[2] for name in names if "=" in name]

        if partitions is None:
            periods = set(map(date.fromisoformat, list_values("")))
        else:
            periods = {partition.period_start for partition in partitions}
        existing = {
            Partition(p, int(b))
            for p in periods
            for b in list_values(f"period_start={p}")
        }
        return sorted(
            existing if partitions is None else existing.intersection(partitions)
        )

    def _placed(self, df: DataFrame, layout: Layout) -> DataFrame:
        timestamp = (
            F.col(self._time_column)
            if self._time_column
            else F.expr("DATE '2000-01-01'")
        )
        partition_cols = layout.period_start(timestamp), layout.home_bucket(
            F.col("home_id")
        )
        return df.withColumns(dict(zip(Partition._fields, partition_cols)))

    def _arranged(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Rebalance ``df`` to write a few files per partition, each sorted by home and time.

        The rebalance hint splits large partitions further.
        """
        sort_cols = ["home_id", self._time_column] if self._time_column else ["home_id"]
        # Consecutive rows compress best together, so route each (home, day) to a single writer.
        home_day_hash = F.hash("home_id", *map(clock.date_of, sort_cols[1:]))

        def rebalance_and_sort(packed: DataFrame) -> DataFrame:
            return (
                packed.withColumn(
                    "_writer", F.pmod(home_day_hash, F.lit(_WRITERS_PER_PARTITION))
                )
                .hint("rebalance", *Partition._fields, "_writer")
                .drop("_writer")
                .sortWithinPartitions(*Partition._fields, *sort_cols)
            )

        return with_packed_measures(self._placed(df, layout), rebalance_and_sort)

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, {PARTITION_SCHEMA}").parquet(
            *paths
        )

    def _read_note(self, name: str) -> dict:
        return files.read_json_metadata(self.spark, f"{self._location}/{name}.json")

    def _write_note(self, name: str, metadata: dict) -> None:
        files.write_note(self.spark, f"{self._location}/{name}.json", metadata)
