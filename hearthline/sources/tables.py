"""Parquet input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hearthline import schema
from hearthline.sources import files

MAX_BATCH_BYTES = 256 * 1024**3


@dataclass(frozen=True)
class InputTable:
    """A table with an explicit schema, stored as a single file or a directory of files."""

    name: str
    schema: str

    def location(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def size_in_bytes(self, spark: SparkSession, data_dir: str) -> int:
        """Return the total size of the table's files."""
        return files.size_in_bytes(spark, self.location(data_dir))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the whole table."""
        return spark.read.schema(self.schema).parquet(self.location(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, max_files: int | None = None
    ) -> DataFrame:
        """Stream the table's existing and newly arriving files, oldest first.

        Each micro-batch is limited to ``max_files`` files if set, otherwise ``MAX_BATCH_BYTES``.
        """
        reader = spark.readStream.schema(self.schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        else:
            reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        # A file stream treats a plain path as a directory. A glob also matches a single file.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


SOURCE_LINES = InputTable("source_lines", schema.SOURCE_LINES)
MESSAGES = InputTable("sensor_messages", schema.MESSAGES)
RAW_LINES = InputTable("raw_lines", schema.RAW_LINES)
LOAD_LINES = InputTable("load_lines", schema.LOAD_LINES)
READINGS = InputTable("sensor_readings", schema.READINGS)
VISIT_DIARY = InputTable("visit_diary", schema.VISIT_DIARY)
