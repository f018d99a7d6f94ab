"""Rerunnable ingestion of uploaded CSV files into the raw zone via the topic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.ingest.publishing import FILE_KEY, publish
from hearthline.ingest.raw_zone import require_non_empty
from hearthline.sources import tables
from hearthline.sources.scratch import materialize, new_workspace
from hearthline.sources.topic import FileTopic, Topic
from hearthline.streaming.landing import Landing


class Ingestion:
    """A topic and its landing zone under ``location``, created on first use and then reused.

    If no ``topic`` is given, a file-backed topic under the same location is used.
    """

    def __init__(
        self, spark: SparkSession, location: str, topic: Topic | None = None
    ) -> None:
        self.topic = topic or FileTopic(spark, f"{location}/topic")
        self.landing = Landing(spark, f"{location}/landing")

    def run(self, source_lines: DataFrame) -> int:
        """Publish all records and drain the topic into the raw zone; return the number sent.

        The raw zone is never purged, so a rerun appends the same records again; cleaning
        deduplicates them. Raises an error if the raw zone is still empty afterwards.
        """
        sent_count = publish(source_lines, self.topic)
        self.landing.drain(self.topic.stream())
        require_non_empty(self.landing.read())
        return sent_count


def reconcile_delivery_counts(
    source_lines: DataFrame, published: DataFrame, landed: DataFrame
) -> DataFrame:
    """Count each home's source files, messages in the topic and messages in the raw zone."""
    dfs_by_metric = {
        "source_files": source_lines.select(*FILE_KEY).distinct(),
        "messages_published": published,
        "messages_landed": landed,
    }
    tagged = (
        df.select("home_id", F.lit(metric).alias("kind"))
        for metric, df in dfs_by_metric.items()
    )
    by_home = reduce(DataFrame.union, tagged).groupBy("home_id")
    return by_home.agg(
        *(F.count_if(F.col("kind") == metric).alias(metric) for metric in dfs_by_metric)
    )


def query_ingest_csv_to_raw(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Ingest all uploads ``num_runs`` times into one raw zone, reconciling counts after each run."""
    source_lines = tables.SOURCE_LINES.read(spark, data_dir)
    workspace = new_workspace(spark, "ingestion")
    topic = FileTopic(spark, f"{workspace}/topic")
    counts_per_run = []
    for run_no in range(1, num_runs + 1):
        ingestion = Ingestion(spark, workspace, topic)
        ingestion.run(source_lines)
        counts = reconcile_delivery_counts(
            source_lines, topic.read(), ingestion.landing.read()
        )
        counts_per_run.append(
            materialize(counts).withColumn("run_no", F.lit(run_no).cast("bigint"))
        )

    run_window = Window.partitionBy("home_id").orderBy("run_no")
    sent_count = F.col("messages_published") - F.lag(
        "messages_published", default=0
    ).over(run_window)
    return reduce(DataFrame.union, counts_per_run).select(
        "home_id",
        "run_no",
        "source_files",
        sent_count.alias("messages_sent"),
        "messages_landed",
    )
