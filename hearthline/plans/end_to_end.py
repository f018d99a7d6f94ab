"""End-to-end pipeline: CSV files, topic, raw zone, clean CSV, warehouse table, report.

Each stage persists its output for the next one and is safe to rerun. A run that fails at any
stage can be restarted and produces the same table and report.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from hearthline import schema
from hearthline.analytics.report import write_report
from hearthline.ingest.cleaning import clean_landed
from hearthline.plans.ingestion import Ingestion
from hearthline.sources import tables
from hearthline.sources.clean_csv import read_clean_csv, write_clean_csv
from hearthline.sources.scratch import new_workspace
from hearthline.sources.text_files import read_uploads
from hearthline.sources.topic import Topic
from hearthline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSummary:
    """Record counts and outputs of a pipeline run."""

    messages_sent: int
    readings_kept: int
    warehouse: Warehouse
    report: DataFrame


def csv_to_report(
    spark: SparkSession,
    source: str,
    working: str,
    output_dir: str,
    *,
    source_format: Literal["csv", "multiline-csv", "parquet"] = "csv",
    home_id: int | None = None,
    topic: Topic | None = None,
    table_name: str | None = None,
    csv_per_home: bool = False,
    timestamp_pattern: str | None = None,
    run_time: datetime | None = None,
) -> RunSummary:
    """Run the full pipeline, from the uploads at ``source`` to the report.

    ``source`` is either a directory of CSV files with headers or a Parquet table of their lines.
    CSV files are partitioned as ``home_id=<number>`` unless they all belong to the given
    ``home_id``. ``working`` persists the topic and the raw zone between runs. ``clean``,
    ``warehouse`` and ``report`` are written under ``output_dir``.
    """
    if source_format == "parquet":
        source_lines = spark.read.schema(schema.SOURCE_LINES).parquet(source)
    else:
        source_lines = read_uploads(
            spark, source, home_id, source_format == "multiline-csv"
        )

    ingestion = Ingestion(spark, working, topic)
    sent_count = ingestion.run(source_lines)

    records = clean_landed(ingestion.landing.read(), timestamp_pattern)
    clean_count = write_clean_csv(records, f"{output_dir}/clean", csv_per_home)

    warehouse = Warehouse(spark, f"{output_dir}/warehouse", table_name)
    warehouse.load(
        read_clean_csv(
            spark, f"{output_dir}/clean", timestamp_pattern=timestamp_pattern
        )
    )

    report = write_report(warehouse.read(), f"{output_dir}/report", run_time)
    log.info("Sent %d messages and kept %d unique readings.", sent_count, clean_count)
    return RunSummary(sent_count, clean_count, warehouse, report)


def query_csv_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the uploaded files and return each home's report metrics."""
    workspace = new_workspace(spark, "csv-to-report")
    summary = csv_to_report(
        spark,
        tables.SOURCE_LINES.location(data_dir),
        f"{workspace}/working",
        f"{workspace}/output",
        source_format="parquet",
    )
    return summary.report.where("line_no > 0").drop("line")
