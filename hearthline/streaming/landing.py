"""Exactly-once ingestion of unmodified topic messages into an append-only raw zone."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hearthline.errors import EmptyRawZoneError
from hearthline.functions import clock
from hearthline.schema import PUBLISHED_MESSAGES, TOPIC_POSITION
from hearthline.sources import files, tables
from hearthline.sources.scratch import new_workspace
from hearthline.streaming.job import start_query

RECORDS_PER_FILE = 2_000_000
COMMIT_INTERVAL = timedelta(seconds=60)

_POLL_SECONDS = 0.05


class Landing:
    """Writes messages to a Parquet raw zone with one directory per topic partition.

    Spark's file sink adds only complete files to its metadata log, which readers use to list
    files. Together with the checkpoint, this gives exactly-once output wherever a run stops.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        records_per_file: int = RECORDS_PER_FILE,
    ) -> None:
        self.spark = spark
        self.zone = f"{location}/raw"
        self._checkpoint = f"{location}/checkpoint"
        self._records_per_file = records_per_file

    def start(
        self, messages: DataFrame, every: timedelta | None = COMMIT_INTERVAL
    ) -> StreamingQuery:
        """Start or resume ingestion, committing files at interval ``every`` even if not full."""
        writer = messages.writeStream.format("parquet").partitionBy("partition_no")
        writer = writer.options(
            path=self.zone, maxRecordsPerFile=self._records_per_file
        )
        return start_query(writer, self._checkpoint, every)

    def drain(self, messages: DataFrame) -> None:
        """Ingest all available messages, then stop."""
        self.start(messages, every=None).awaitTermination()

    def land_next_batch(self, messages: DataFrame) -> None:
        """Ingest the next micro-batch, then stop even if more input is available."""
        query = self.start(messages, every=clock.DAY)
        try:
            while not query.awaitTermination(_POLL_SECONDS) and not query.lastProgress:
                if query.status["message"].startswith("Waiting"):
                    break
        finally:
            query.stop()

    def read(self) -> DataFrame:
        """Read the ingested messages. Raise ``EmptyRawZoneError`` if the job has never run."""
        if not files.exists(self.spark, self.zone):
            raise EmptyRawZoneError(f"There is no raw zone at {self.zone}.")
        return self.spark.read.schema(PUBLISHED_MESSAGES).parquet(self.zone)


def query_land_raw(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Ingest the topic in several batches, restarting after the first, and return the raw zone.

    Batches consist of whole files, so a single-file topic is repartitioned first.
    """
    workspace = new_workspace(spark, "landing")
    messages = tables.MESSAGES.read(spark, data_dir)
    file_count = len(messages.inputFiles())
    if file_count < 2:
        data_dir = f"{workspace}/topic"
        file_count = num_batches
        messages.repartition(num_batches).write.parquet(
            tables.MESSAGES.location(data_dir)
        )
    stream = tables.MESSAGES.stream(
        spark, data_dir, math.ceil(file_count / num_batches)
    )
    Landing(spark, workspace).land_next_batch(stream)
    restarted = Landing(spark, workspace)
    restarted.drain(stream)
    return restarted.read().select(*TOPIC_POSITION, "home_id", "sent_at", "payload")
