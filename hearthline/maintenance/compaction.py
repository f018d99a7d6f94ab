"""Compact the raw zone's many small text files into a few large files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.ingest.raw_zone import readable_lines
from hearthline.operators.chunks import build_range_series
from hearthline.operators.sequences import with_running_aggregates
from hearthline.sources import files, tables
from hearthline.sources.scratch import new_workspace

TARGET_FILE_BYTES = 256 * 1024**2

# Number lines in blocks of this size so a huge file does not land in a single window partition.
_BLOCK_LINES = 100_000
_BLOCK_KEY = ["home_id", "file_path", "block"]


def compact_raw_zone(
    raw_lines: DataFrame, location: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write all lines from readable files to Parquet at ``location`` and read the result back.

    Each line keeps its lineage columns and gets ``scan_no``, its sequence number within its home
    in the order used for cleaning. Each output file holds about ``target_file_bytes`` of
    uncompressed text. Source files are not modified, and a rerun overwrites the compacted zone.
    """
    lines = readable_lines(raw_lines).withColumn(
        "block", F.expr(f"line_no div {_BLOCK_LINES}")
    )
    block_sizes = lines.groupBy(*_BLOCK_KEY).agg(
        F.count("*").alias("lines"), F.sum(F.octet_length("line") + 1).alias("bytes")
    )
    blocks, series = build_range_series(
        block_sizes, ["home_id"], ["file_path", "block"]
    )
    offsets = with_running_aggregates(blocks, series, sums=["lines"]).select(
        *_BLOCK_KEY, "lines_before"
    )

    block_row_number = F.row_number().over(
        Window.partitionBy(*_BLOCK_KEY).orderBy("line_no")
    )
    scan_no = (F.col("lines_before") + block_row_number).alias("scan_no")
    numbered = lines.join(offsets, _BLOCK_KEY).select(
        "home_id", scan_no, "file_path", "line_no", "line"
    )

    (total_bytes,) = blocks.agg(F.sum("bytes")).first()
    file_count = max(1, math.ceil((total_bytes or 0) / target_file_bytes))
    partitioned = numbered.repartitionByRange(file_count, "home_id", "scan_no")
    files.get_overwrite_writer(
        partitioned.sortWithinPartitions("home_id", "scan_no"), location
    ).parquet(location)
    return raw_lines.sparkSession.read.schema(numbered.schema).parquet(location)


def query_compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw zone and return its lines, numbered within each home."""
    raw_lines = tables.RAW_LINES.read(spark, data_dir)
    return compact_raw_zone(raw_lines, new_workspace(spark, "compacted"))
