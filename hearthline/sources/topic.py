"""Message topics backed by Kafka, or by a Parquet directory when no broker is available.

Both accept rows of ``home_id``, ``upload_id``, ``line_no`` and ``payload``, and return them with
``partition_no``, ``msg_offset`` and ``sent_at``. Messages have no key, so a high-volume home is
spread across all partitions; the source position sent with each payload preserves ordering.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import accumulate
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.arrays import array_literal
from hearthline.schema import PUBLISHED_MESSAGES
from hearthline.sources import files
from hearthline.sources.scratch import materialize
from hearthline.sources.tables import MAX_BATCH_BYTES

PARTITIONS = 4
MAX_BATCH_MESSAGES = 500_000_000

# The lower 33 bits of monotonically_increasing_id() hold the row index within a task.
_ROWS_PER_TASK = 2**33
_ORIGIN_COLUMNS = ("home_id", "upload_id", "line_no")


class Topic(Protocol):
    """The interface that jobs use to publish and consume messages."""

    def publish(self, messages: DataFrame) -> int:
        """Append the messages and return the number sent."""

    def stream(self) -> DataFrame:
        """Stream all messages from the earliest offset."""


class FileTopic:
    """A topic stored as Parquet files at ``location``. Concurrent publishers are not supported.

    Messages are numbered and assigned to ``partitions`` round-robin, without a shuffle or sort:
    each task's sequence numbers start where the previous task's end.
    """

    def __init__(
        self, spark: SparkSession, location: str, partitions: int = PARTITIONS
    ) -> None:
        self.spark = spark
        self.location = location
        self.partitions = partitions
        self._note = f"{location}/_offsets.json"
        files.make_folder(spark, location)

    def publish(self, messages: DataFrame) -> int:
        """Append the messages at each partition's next offsets and return the number sent.

        Offsets are reserved first, so a failed publish can leave gaps but never duplicate offsets.
        """
        row_index = F.monotonically_increasing_id() % _ROWS_PER_TASK
        df = materialize(
            messages.withColumns({"task": F.spark_partition_id(), "place": row_index})
        )
        task_sizes = dict(df.groupBy("task").count().collect())
        counts = (
            task_sizes.get(task, 0) for task in range(max(task_sizes, default=0) + 1)
        )
        task_offsets = list(accumulate(counts, initial=self._next_number()))
        files.write_note(
            self.spark, self._note, {str(self.partitions): task_offsets[-1]}
        )

        sequence_no = array_literal(task_offsets, "array<bigint>")[
            F.col("task")
        ] + F.col("place")
        df.withColumn("number", sequence_no).select(
            (F.col("number") % self.partitions).alias("partition_no"),
            F.expr(f"number div {self.partitions}").alias("msg_offset"),
            F.localtimestamp().alias("sent_at"),
            "payload",
            *_ORIGIN_COLUMNS,
        ).write.parquet(self.location, mode="append")
        return task_offsets[-1] - task_offsets[0]

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self.spark.read.schema(PUBLISHED_MESSAGES).parquet(self.location)

    def stream(self) -> DataFrame:
        """Stream all messages from the earliest offset in size-limited micro-batches."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        return reader.schema(PUBLISHED_MESSAGES).parquet(self.location)

    def _next_number(self) -> int:
        """Return the next sequence number.

        The topic is scanned only if the offset metadata has no entry for this partition count.
        """
        sequence_no = files.read_json_metadata(self.spark, self._note).get(
            str(self.partitions)
        )
        if sequence_no is None and files.list_folder(self.spark, self.location):
            (sequence_no,) = (
                self.read().select((F.max("msg_offset") + 1) * self.partitions).first()
            )
        return sequence_no or 0


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session requires the ``spark-sql-kafka-0-10`` package.

    The home ID and source position are sent as record headers. Messages from other producers
    lack these headers and are assigned to ``default_home_id``.
    """

    spark: SparkSession
    bootstrap_servers: str
    name: str
    default_home_id: int = 0
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages: DataFrame) -> int:
        """Publish the messages with at-least-once delivery and return the number sent."""
        observation = Observation()
        records = to_kafka_records(messages).observe(
            observation, F.count("*").alias("messages")
        )
        records.write.format("kafka").options(
            topic=self.name, **self._connection()
        ).save()
        return observation.get["messages"]

    def stream(self) -> DataFrame:
        """Stream all messages from the earliest offset."""
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.name,
            startingOffsets="earliest",
            includeHeaders="true",
            maxOffsetsPerTrigger=MAX_BATCH_MESSAGES,
        )
        return from_kafka_records(
            reader.options(**self._connection()).load(), self.default_home_id
        )

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in _ORIGIN_COLUMNS
    ]
    return messages.select(
        F.col("payload").cast("binary").alias("value"),
        F.array(*headers).alias("headers"),
    )


def from_kafka_records(records: DataFrame, default_home_id: int = 0) -> DataFrame:
    """Convert records from Spark's Kafka source to messages, leaving payloads unparsed."""

    def get_header(name: str) -> Column:
        matching = F.filter("headers", lambda header: header["key"] == name)
        return (
            F.try_element_at(matching, F.lit(-1))["value"]
            .cast("string")
            .try_cast("bigint")
        )

    return records.select(
        F.col("partition").cast("bigint").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.coalesce(get_header("home_id"), F.lit(default_home_id)).alias("home_id"),
        F.col("timestamp").cast("timestamp_ntz").alias("sent_at"),
        F.col("value").cast("string").alias("payload"),
        get_header("upload_id").alias("upload_id"),
        get_header("line_no").alias("line_no"),
    )
