"""Read directories of text files into DataFrames of numbered lines.

Jobs need line numbers because a line's position determines which of two readings is the later
one. Multi-home datasets store each home's files under a ``home_id=<number>`` directory. Files
for a single home can be stored directly at the location, with ``home_id`` passed as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.errors import EmptyRawZoneError, UnreadableFileError
from hearthline.operators.chunks import Series, build_range_series
from hearthline.operators.joins import join_salted
from hearthline.operators.sequences import with_row_number, with_running_aggregates
from hearthline.schema import RAW_LINES
from hearthline.sources import files
from hearthline.sources.scratch import materialize

_CHUNK_LINES = 100_000
_HOME_FOLDER = r"^home_id=(-?\d+)/"


def _scan(
    spark: SparkSession, file_format: str, location: str, home_id: int | None
) -> DataFrame:
    """Read ``location`` recursively, adding a nullable ``home_id`` and a relative ``file_path``."""
    df = (
        spark.read.format(file_format)
        .option("recursiveFileLookup", "true")
        .load(location)
    )
    # Spark reports paths as URIs, where a plus sign is literal and must not decode to a space.
    uri_path = F.regexp_replace("_metadata.file_path", r"^[^/]*(//[^/]*)?/", "")
    path = F.url_decode(F.replace(uri_path, F.lit("+"), F.lit("%2B")))
    rel_path = F.regexp_replace(
        path, rf"^([^/]*/){{0,{files.depth(spark, location)}}}", ""
    )
    if home_id is not None:
        return df.withColumns(
            {"home_id": F.lit(home_id).cast("bigint"), "file_path": rel_path}
        )
    return df.withColumns(
        {
            "home_id": F.regexp_extract(rel_path, _HOME_FOLDER, 1).try_cast("bigint"),
            "file_path": F.regexp_replace(rel_path, _HOME_FOLDER, ""),
        }
    )


def _require_visible(spark: SparkSession, location: str, suffix: str) -> None:
    """Raise if Spark would skip data because a file or directory name starts with . or _."""
    hidden_globs = ("[._]*", "[._]*/*", "*/[._]*", "*/[._]*/*", "*/*/[._]*")
    if path := files.find_first_match(
        spark, f"{location}/{{{','.join(hidden_globs)}}}{suffix}"
    ):
        raise UnreadableFileError(
            f"Spark cannot read {path}. No name may start with . or _."
        )


def _require_home_ids(df: DataFrame) -> None:
    if invalid_row := df.where("home_id IS NULL").select("file_path").first():
        raise UnreadableFileError(
            f"{invalid_row.file_path} belongs to no home. Put it in a folder home_id=<number>, or name "
            "the one home of all files."
        )


def _read_numbered_lines(
    spark: SparkSession, location: str, home_id: int | None
) -> DataFrame:
    lines = _scan(spark, "text", location, home_id).select(
        "home_id",
        "file_path",
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        # A single task reads each block sequentially, so these IDs follow line order in a block.
        F.monotonically_increasing_id().alias("read_order"),
    )
    series = Series(["file"], ["block", "read_order"], F.col("block"))
    return with_row_number(lines, series, "line_no").select(
        "home_id", "file_path", "line_no", "line"
    )


def read_lines(
    spark: SparkSession, location: str, home_id: int | None = None
) -> DataFrame:
    """Read UTF-8 files as rows of ``home_id``, ``file_path``, 1-based ``line_no`` and ``line``.

    Large files are split into blocks and read in parallel. Raises if a file has no home ID.
    """
    _require_home_ids(_scan(spark, "binaryFile", location, home_id))
    return _read_numbered_lines(spark, location, home_id)


def read_raw_files(
    spark: SparkSession, location: str, home_id: int | None = None
) -> DataFrame:
    """Read a raw zone of text files or compacted Parquet as raw lines.

    Raises if the zone does not exist or contains a completed file that cannot be read.
    """
    if not files.exists(spark, location):
        raise EmptyRawZoneError(f"There is no raw zone at {location}.")
    if files.find_first_match(spark, f"{location}/part-*.parquet"):
        return spark.read.schema(RAW_LINES).parquet(location)
    _require_visible(spark, location, ".txt")
    return read_lines(spark, location, home_id)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge multiline CSV records. A line starts a record unless it continues a quoted field."""
    series = Series(
        ["home_id", "file_path"], ["line_no"], F.expr(f"line_no div {_CHUNK_LINES}")
    )
    quote_counts = lines.withColumn("quotes", F.regexp_count("line", F.lit('"')))
    starts = with_running_aggregates(
        materialize(quote_counts), series, sums=["quotes"]
    ).withColumn("start", F.expr("if(quotes_before & 1 = 0, line_no, NULL)"))
    record = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n"
    )
    return (
        with_running_aggregates(starts, series, maxima=["start"])
        .groupBy(
            "home_id",
            "file_path",
            F.coalesce("start", "start_before").alias("first_line"),
        )
        .agg(record.alias("line"))
        .withColumnRenamed("first_line", "line_no")
    )


def read_uploads(
    spark: SparkSession,
    location: str,
    home_id: int | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read uploaded CSV files as source lines, numbering each home's uploads in path order.

    ``multi_line`` allows line breaks in quoted fields and requires balanced quotes in each file.
    """
    _require_visible(spark, location, ".csv")
    paths = _scan(spark, "binaryFile", location, home_id).select("home_id", "file_path")
    uploads = with_row_number(
        *build_range_series(paths, ["home_id"], ["file_path"]), "upload_id"
    )
    lines = read_lines(spark, location, home_id)
    if multi_line:
        lines = _merge_multiline_records(lines)
    return join_salted(
        lines, uploads, ["home_id", "file_path"], "line_no", "inner"
    ).select("home_id", "upload_id", "line_no", "line")


def read_load_files(
    spark: SparkSession, location: str, home_id: int | None = None
) -> DataFrame:
    """Read clean CSV files as load lines, numbered across each home's files in path order.

    If neither the path nor ``home_id`` identifies the home, the first field of each line is used.
    Raises if that field is not a valid home ID.
    """
    _require_visible(spark, location, ".csv")
    home_id_pattern = r"^(-?\d+),"
    parsed_home_id = F.regexp_extract("line", home_id_pattern, 1).try_cast("bigint")
    stripped_line = F.when(
        F.col("home_id").isNull(), F.regexp_replace("line", home_id_pattern, "")
    )
    lines = _read_numbered_lines(spark, location, home_id).select(
        F.coalesce("home_id", parsed_home_id).alias("home_id"),
        "file_path",
        F.col("line_no").alias("line_in_file"),
        stripped_line.otherwise(F.col("line")).alias("line"),
    )
    lines, series = build_range_series(
        lines, ["home_id"], ["file_path", "line_in_file"]
    )
    _require_home_ids(lines)
    return with_row_number(lines, series, "line_no").select(
        "home_id", "line_no", "line"
    )
