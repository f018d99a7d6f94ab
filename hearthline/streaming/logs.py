"""Log-based streaming sinks whose append cost is proportional to the batch size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.operators.dedup import keep_last
from hearthline.sources import files
from hearthline.sources.stored_table import Layout, StoredTable

# Session config key for the number of batches between compactions of a table's change log.
COMPACTION_BATCHES_SETTING = "spark.hearthline.foldBatches"
DEFAULT_COMPACTION_BATCHES = 96


class BatchLog:
    """An append-only sink with one directory per batch, so a retry overwrites its own output."""

    def __init__(self, spark: SparkSession, location: str, schema: str) -> None:
        self._spark = spark
        self._location = location
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch and return its rows, read back from storage."""
        batch_path = f"{self._location}/batch_id={batch_id}"
        df.write.parquet(batch_path, mode="overwrite")
        return self._spark.read.schema(self._schema).parquet(batch_path)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        paths = [self._location] if files.exists(self._spark, self._location) else []
        reader = self._spark.read.schema(f"{self._schema}, batch_id bigint")
        return reader.parquet(*paths).drop("batch_id")


class MergeOnReadTable:
    """A table that is unique on ``keys``, stored as a base table plus a log of recent changes.

    Batches only append to the log, and readers merge it with the base table. The log is
    periodically compacted into the base table, after which its directories are reused.

    ``resolve`` merges each key's base row and log rows into one row. ``as_of`` holds each row's
    batch ID, and ``is_folded`` marks the base row, which may already include log rows up to its
    own batch. By default, the latest row is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        time_column: str | None = None,
        layout: Layout | None = None,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._keys = list(keys)
        self._resolve = resolve or (lambda df: keep_last(df, keys, ["as_of"]))
        self._folded = StoredTable(
            spark, location, f"{schema}, as_of bigint", time_column, layout
        )
        self._log = BatchLog(spark, f"{location}/log", self._folded.schema)
        self._note = f"{location}/folded.json"
        self.columns = self._folded.columns[:-1]

    def append(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch of changes and read them back. A retry overwrites them."""
        compaction_interval = int(
            self._spark.conf.get(
                COMPACTION_BATCHES_SETTING, str(DEFAULT_COMPACTION_BATCHES)
            )
        )
        if batch_id - self._first_unfolded() >= compaction_interval:
            self._folded.merge(self._unfolded(), self._resolved)
            files.write_note(self._spark, self._note, {"before": batch_id})
        log_df = changes.select(
            *self.columns, F.lit(batch_id).cast("bigint").alias("as_of")
        )
        log_index = batch_id - self._first_unfolded()
        return self._log.append(log_df, log_index).select(*self.columns)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._resolved(self._folded.read(), self._unfolded()).select(
            *self.columns
        )

    def read_around(
        self,
        changes: DataFrame,
        filter_rows: Callable[[DataFrame], DataFrame],
        whole_homes: bool = False,
    ) -> DataFrame:
        """Return the current rows selected by ``filter_rows``, using partition pruning.

        The selected rows must be in the partitions affected by ``changes``. With ``whole_homes``,
        they may be in any period of those partitions' buckets.
        """
        partitions = self._folded.partitions_of(changes)
        base_df = (self._folded.read_buckets if whole_homes else self._folded.read)(
            partitions
        )
        return self._resolve(
            self._together(filter_rows(base_df), filter_rows(self._unfolded()))
        )

    def _first_unfolded(self) -> int:
        return files.read_json_metadata(self._spark, self._note).get("before", 0)

    def _unfolded(self) -> DataFrame:
        return self._log.read().where(F.col("as_of") >= self._first_unfolded())

    def _resolved(self, base_df: DataFrame, log_df: DataFrame) -> DataFrame:
        def join_log_keys(how: str) -> DataFrame:
            return base_df.join(log_df.select(self._keys), self._keys, how)

        merged_df = self._resolve(self._together(join_log_keys("semi"), log_df))
        return join_log_keys("anti").unionByName(
            merged_df.select(*self._folded.columns)
        )

    @staticmethod
    def _together(base_df: DataFrame, log_df: DataFrame) -> DataFrame:
        flagged_base_df = base_df.withColumn("is_folded", F.lit(True))
        return flagged_base_df.unionByName(log_df.withColumn("is_folded", F.lit(False)))
