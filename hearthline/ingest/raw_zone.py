"""File filters and pre-cleaning checks for a text raw zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.errors import EmptyRawZoneError
from hearthline.sources import tables

# Columns that define the arrival order of a home's lines. Paths are compared by code point.
SCAN_ORDER = ("file_path", "line_no")


def is_in_partition() -> Column:
    """Check whether ``file_path`` is in a partition directory, exactly one level below the root."""
    return F.col("file_path").rlike(r"^[^/]*+/[^/]*+\z")


def is_committed() -> Column:
    """Check whether ``file_path`` ends in ``.txt``, which marks a committed landing file."""
    return F.col("file_path").endswith(".txt")


def is_readable() -> Column:
    """Check whether the file at ``file_path`` is eligible for cleaning."""
    return is_committed() & is_in_partition()


def readable_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the lines from committed landing files across all runs."""
    return raw_lines.where(is_readable())


def require_non_empty(df: DataFrame) -> DataFrame:
    """Return the raw zone's rows, or raise :class:`EmptyRawZoneError` if it is empty."""
    if df.isEmpty():
        raise EmptyRawZoneError("The raw zone is empty: nothing has been landed yet.")
    return df


def read_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines from ``data_dir``, failing if the raw zone is missing or empty."""
    if not tables.RAW_LINES.size_in_bytes(spark, data_dir):
        raise EmptyRawZoneError(
            f"There is no raw zone at {tables.RAW_LINES.location(data_dir)}."
        )
    return require_non_empty(tables.RAW_LINES.read(spark, data_dir))


def landing_check(raw_lines: DataFrame, source_lines: DataFrame) -> DataFrame:
    """Count the files and lines in each home's raw zone, setting ``passed`` if it is non-empty.

    Homes that uploaded files but have no raw zone are included with zero counts.
    """
    root_entries = (
        raw_lines.groupBy("home_id", "file_path")
        .agg(F.count("*").alias("lines"))
        .groupBy("home_id", F.substring_index("file_path", "/", 1).alias("root_entry"))
        .agg(
            F.count_if(is_readable()).alias("readable_files"),
            F.count_if(~is_readable()).alias("skipped_files"),
            F.sum(F.when(is_readable(), F.col("lines"))).alias("readable_lines"),
        )
    )
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("readable_files", "skipped_files", "readable_lines")
    ]
    return (
        root_entries.unionByName(
            source_lines.select("home_id"), allowMissingColumns=True
        )
        .groupBy("home_id")
        .agg(F.count("root_entry").alias("root_entries"), *totals)
        .withColumn("passed", F.col("root_entries") > 0)
    )


def query_landing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw zone statistics per home. Fails if the entire zone is missing or empty."""
    return landing_check(
        read_raw_table(spark, data_dir), tables.SOURCE_LINES.read(spark, data_dir)
    )
