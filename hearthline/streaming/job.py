"""Shared infrastructure for streaming jobs: triggers, checkpoints and idempotent outputs.

Readings may arrive arbitrarily late, so there is no watermark and Spark could never evict
per-reading or per-window state. That state is kept in log-backed tables instead. After a failure,
Spark replays the last batch with the same ID, so applying a batch must be idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hearthline.sources import files, tables
from hearthline.sources.scratch import new_workspace
from hearthline.sources.stored_table import Layout

_ALL_FILES = 2**31 - 1


def start_query(
    writer: DataStreamWriter, checkpoint_path: str, every: timedelta | None = None
) -> StreamingQuery:
    """Start or resume a query with trigger interval ``every``, or ``availableNow`` if it is None."""
    writer = writer.option("checkpointLocation", checkpoint_path)
    if every is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{every.total_seconds():.3f} seconds").start()


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``location``.

    A new instance with the same location resumes from that checkpoint. The input stream has the
    schema of ``table``.
    """

    table = tables.MESSAGES
    needs_sending_order = False

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout | None = None
    ) -> None:
        self.spark = spark
        self.location = location
        self.layout = layout

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output stored so far."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return the stream writer whose batches are passed to :meth:`apply_batch`."""
        return stream.writeStream

    def start(
        self, stream: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the job in the background."""
        writer = self.writer(stream).foreachBatch(self.apply_batch)
        return start_query(writer, f"{self.location}/checkpoint", every)

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available input, then return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    @classmethod
    def stream_table(cls, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the job's input table in ``data_dir`` as a stream.

        A table's files are not ordered by time, so jobs that require send order read all
        available files in a single batch.
        """
        return cls.table.stream(
            spark, data_dir, _ALL_FILES if cls.needs_sending_order else None
        )

    @classmethod
    def drain_table(cls, spark: SparkSession, data_dir: str) -> DataFrame:
        """Run a new job over its entire input table, using a workspace in shared storage."""
        job = cls(spark, new_workspace(spark, cls.__name__))
        return job.drain(cls.stream_table(spark, data_dir))


class HomeStateStore:
    """Persists one state row per home between batches.

    Batches alternate between two directories, so a retried batch can still read its initial state.
    Unlike ``applyInPandasWithState``, this lets multiple tasks process a high-volume home's rows.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str) -> None:
        self._spark = spark
        self._folders = [f"{location}/even", f"{location}/odd"]
        self._schema = schema
        for path in self._folders:
            files.make_folder(spark, path)

    def after(self, batch_id: int) -> DataFrame:
        """Read the state saved by one of the last two batches; empty before the first batch."""
        return self._spark.read.schema(self._schema).parquet(
            self._folders[batch_id % 2]
        )

    def save(self, states: DataFrame, batch_id: int) -> None:
        """Save the state of all homes at the end of a batch."""
        states.write.parquet(self._folders[batch_id % 2], mode="overwrite")

    def recent(self) -> DataFrame:
        """Read the state rows from both of the last two batches."""
        return self._spark.read.schema(self._schema).parquet(*self._folders)
