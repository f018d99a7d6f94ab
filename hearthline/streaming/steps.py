"""Queries that run each landing feature in isolation, for testing settings on a captured topic."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.sources import tables
from hearthline.sources.scratch import materialize, new_workspace
from hearthline.sources.stored_table import Layout
from hearthline.streaming.job import StreamJob
from hearthline.streaming.landing import Landing
from hearthline.streaming.logs import BatchLog


def _offset_ranges(messages: DataFrame) -> DataFrame:
    return messages.groupBy("partition_no").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


class TopicProgress(StreamJob):
    """Consumes a topic without parsing payloads and records each batch's offset ranges."""

    def __init__(
        self, spark: SparkSession, location: str, layout: Layout | None = None
    ) -> None:
        super().__init__(spark, location, layout)
        schema = "partition_no bigint, messages bigint, first_offset bigint, last_offset bigint"
        self.batches = BatchLog(spark, f"{location}/batches", schema)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.batches.append(_offset_ranges(batch), batch_id)

    def result(self) -> DataFrame:
        by_partition = self.batches.read().groupBy("partition_no")
        return by_partition.agg(
            F.sum("messages").alias("messages"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )


def query_topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume from the earliest offset and return each partition's count and offset range."""
    return TopicProgress.drain_table(spark, data_dir)


def query_roll_by_count(
    spark: SparkSession, data_dir: str, limit: int = 1000
) -> DataFrame:
    """Ingest with at most ``limit`` records per file and return file statistics per partition."""
    landing = Landing(spark, new_workspace(spark, "landing"), records_per_file=limit)
    landing.drain(tables.MESSAGES.stream(spark, data_dir))
    counts_per_file = (
        landing.read().groupBy("partition_no", "_metadata.file_path").count()
    )
    return counts_per_file.groupBy("partition_no").agg(
        F.sum("count").alias("messages"),
        F.count("*").alias("files"),
        F.max("count").alias("fullest_file"),
    )


def query_roll_by_time(
    spark: SparkSession, data_dir: str, every: timedelta = timedelta(seconds=1)
) -> DataFrame:
    """Return the offset ranges committed by the processing-time trigger before any file is full."""
    landing = Landing(spark, new_workspace(spark, "landing"))
    query = landing.start(tables.MESSAGES.stream(spark, data_dir), every)
    try:
        query.processAllAvailable()
        return _offset_ranges(landing.read())
    finally:
        query.stop()


def query_resume_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw zone offset ranges after an initial run and after a restart with no new data."""
    workspace = new_workspace(spark, "landing")
    snapshots = []
    for run_no in (1, 2):
        landing = Landing(spark, workspace)
        landing.drain(tables.MESSAGES.stream(spark, data_dir))
        snapshot = materialize(_offset_ranges(landing.read()))
        snapshots.append(snapshot.withColumn("run_no", F.lit(run_no).cast("bigint")))
    return reduce(DataFrame.union, snapshots)
