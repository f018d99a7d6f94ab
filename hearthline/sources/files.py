"""Path and JSON metadata utilities for any file system that Spark can access."""

from __future__ import annotations

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from hearthline.errors import UnsafeOverwriteError

# Writer options for measure data. Only Parquet v2 dictionary-encodes high-precision decimals.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def _java_class(spark: SparkSession, name: str):
    return getattr(spark.sparkContext._jvm, name)


def _resolve(spark: SparkSession, location: str):
    path = _java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of ``location``, including the file system scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def is_same_path(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two locations resolve to the same path."""
    return qualify_path(spark, unquote(first)) == qualify_path(spark, unquote(second))


def list_folder(spark: SparkSession, location: str) -> set[str]:
    """Return the names of a directory's immediate children, or an empty set if it is missing."""
    file_system, path = _resolve(spark, location)
    entries = file_system.listStatus(path) if file_system.exists(path) else ()
    return {entry.getPath().getName() for entry in entries}


def find_first_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the first path that matches a glob pattern, or None if nothing matches."""
    file_system, path = _resolve(spark, pattern)
    entries = file_system.globStatus(path)
    return entries[0].getPath().toString() if entries else None


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or directory tree, or 0 if it does not exist."""
    file_system, path = _resolve(spark, location)
    return (
        file_system.getContentSummary(path).getLength()
        if file_system.exists(path)
        else 0
    )


def depth(spark: SparkSession, location: str) -> int:
    """Return the number of components in the absolute path of ``location``."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).depth()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _resolve(spark, location)
    file_system.mkdirs(path)


def move(spark: SparkSession, location: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (file_system, path), (_, target_path) = _resolve(spark, location), _resolve(
        spark, target
    )
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(path, target_path):
        raise OSError(f"{location} could not be moved to {target}.")


def move_into(spark: SparkSession, location: str, folder: str) -> None:
    """Move a file or directory into ``folder``, merging with any directory of the same name."""
    target = f"{folder}/{location.rpartition('/')[2]}"
    file_system, path = _resolve(spark, target)
    if file_system.isDirectory(path):
        for name in list_folder(spark, location):
            move_into(spark, f"{location}/{name}", target)
    else:
        move(spark, location, target)


def get_overwrite_writer(df: DataFrame, location: str) -> DataFrameWriter:
    """Return a writer for ``df`` that overwrites any previous output at ``location``.

    Overwrite mode deletes everything there, so to guard against mistyped paths, this raises
    ``UnsafeOverwriteError`` if the existing contents do not look like Spark output.
    """
    names = list_folder(df.sparkSession, location)
    has_spark_marker = not names.isdisjoint({"_SUCCESS", "_temporary"})
    if not has_spark_marker and not all(name.startswith("part-") for name in names):
        raise UnsafeOverwriteError(
            f"{location} holds files of another kind and was left as it is."
        )
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def overwrite_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and read it back."""
    get_overwrite_writer(df, location).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def read_json_metadata(spark: SparkSession, location: str) -> dict:
    """Read a small JSON metadata file, or return an empty dict if it does not exist.

    Invalid JSON from an interrupted write is also treated as empty, as nothing depends on it yet.
    """
    file_system, path = _resolve(spark, location)
    if not file_system.exists(path):
        return {}
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def write_note(spark: SparkSession, location: str, content: dict) -> None:
    """Write a small JSON metadata file."""
    file_system, path = _resolve(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
