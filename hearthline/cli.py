"""Ingest, clean and analyse home climate telemetry."""

from __future__ import annotations

import argparse
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from hearthline.analytics.report import write_report
from hearthline.catalog import STREAM_JOBS, discover_queries
from hearthline.errors import HearthlineError
from hearthline.ingest.cleaning import clean_landed, clean_raw_lines
from hearthline.ingest.loading import full_refresh
from hearthline.ingest.raw_zone import require_non_empty
from hearthline.ingest.validation import cast_measures
from hearthline.maintenance.compaction import TARGET_FILE_BYTES, compact_raw_zone
from hearthline.maintenance.merging import replace_days, upsert_readings
from hearthline.plans.end_to_end import csv_to_report
from hearthline.session import build_session
from hearthline.sources import files, tables
from hearthline.sources.clean_csv import write_clean_csv
from hearthline.sources.jdbc import DatabaseTable
from hearthline.sources.scratch import materialize
from hearthline.sources.stored_table import (
    HOME_BUCKETS_SETTING,
    PERIOD_DAYS_SETTING,
    Layout,
)
from hearthline.sources.text_files import read_load_files, read_raw_files
from hearthline.sources.topic import KafkaTopic
from hearthline.sources.warehouse import Warehouse
from hearthline.streaming.landing import RECORDS_PER_FILE, Landing

# The environment variables that keep database credentials off the command line.
_CREDENTIAL_ENV_VARS = {
    "user": "HEARTHLINE_JDBC_USER",
    "password": "HEARTHLINE_JDBC_PASSWORD",
}
_LAYOUT_SETTINGS = {
    "period_days": PERIOD_DAYS_SETTING,
    "home_buckets": HOME_BUCKETS_SETTING,
}


def _get_or_create_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    return Warehouse(spark, f"{args.output}/warehouse")


def _get_existing_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    location = f"{args.output}/warehouse"
    if not files.exists(spark, location):
        raise HearthlineError(f"There is no warehouse at {location}.")
    return Warehouse(spark, location)


def _read_clean_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.landed:
        messages = require_non_empty(Landing(spark, args.source).read())
        return clean_landed(messages, args.timestamp_pattern)
    raw_lines = require_non_empty(read_raw_files(spark, args.source, args.home_id))
    return clean_raw_lines(raw_lines, args.timestamp_pattern)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take uploaded CSV files all the way to the report."""
    summary = csv_to_report(
        spark,
        args.source,
        args.working,
        args.output,
        source_format=args.source_format,
        home_id=args.home_id,
        topic=KafkaTopic(spark, *args.kafka) if args.kafka else None,
        csv_per_home=args.csv_per_home,
        timestamp_pattern=args.timestamp_pattern,
    )
    print(
        f"{summary.messages_sent} messages sent, {summary.readings_kept} unique readings kept"
    )


def _clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a raw zone into the sorted clean CSV."""
    kept = write_clean_csv(
        _read_clean_records(spark, args), f"{args.output}/clean", args.csv_per_home
    )
    print(f"{kept} unique readings kept")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a raw zone of text files as a few large Parquet files."""
    raw_lines = read_raw_files(spark, args.source, args.home_id)
    compact_raw_zone(raw_lines, f"{args.output}/compacted", args.file_bytes)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make the clean readings of a raw zone the only content of the warehouse table."""
    readings = cast_measures(materialize(_read_clean_records(spark, args)))
    _get_or_create_warehouse(spark, args).load(readings)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert or update the clean readings of a raw zone in the warehouse table."""
    outcomes = upsert_readings(
        _get_existing_warehouse(spark, args),
        cast_measures(_read_clean_records(spark, args)),
    )
    for outcome, readings in sorted(outcomes.groupBy("outcome").count().collect()):
        print(f"{readings} readings {outcome}")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the days that a raw zone covers in the warehouse table."""
    days = replace_days(
        _get_existing_warehouse(spark, args),
        cast_measures(_read_clean_records(spark, args)),
    )
    print(f"{days.count()} days of single homes replaced")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace each home's warehouse rows with its lines of a clean CSV, in either layout."""
    load_lines = read_load_files(spark, args.source, args.home_id)
    refresh = full_refresh(_get_or_create_warehouse(spark, args), load_lines)
    refresh.list_refused(f"{args.output}/refused")
    print(f"{refresh.rows_loaded} rows loaded, {refresh.refused.count()} files refused")


def _reorganize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the warehouse table with other periods or buckets."""
    _get_existing_warehouse(spark, args).reorganize(
        Layout(args.period_days, args.home_buckets)
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the report anew from the warehouse table."""
    write_report(_get_existing_warehouse(spark, args).read(), f"{args.output}/report")


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make the warehouse's readings the only content of a table in a relational database."""
    options = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    readings = _get_existing_warehouse(spark, args).read()
    table = DatabaseTable(args.jdbc_url, args.table, args.connections, options)
    table.load(readings)
    first, last = readings.selectExpr("min(ts)", "max(ts)").first()
    print(
        f"{table.read(spark, first, last).count() if first else 0} rows are in the database"
    )


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land a stream of messages unchanged in a raw zone, resuming where the last run stopped."""
    if args.kafka:
        messages = KafkaTopic(spark, *args.kafka).stream()
    else:
        messages = tables.MESSAGES.stream(spark, args.data_dir)
    landing = Landing(spark, args.location, args.records_per_file)
    landing.start(messages, args.every).awaitTermination()


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live table or alert current from a stream, resuming where the last run stopped."""
    kind = STREAM_JOBS[args.job]
    if args.kafka and kind.table != tables.MESSAGES:
        raise HearthlineError(
            f"{args.job} reads {kind.table.name}, so it needs --data-dir."
        )
    if args.kafka:
        stream = KafkaTopic(spark, *args.kafka).stream()
    else:
        stream = kind.stream_table(spark, args.data_dir)
    job = kind(spark, args.location)
    job.start(stream, args.every).awaitTermination()
    job.result().show(truncate=60)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on a folder of Parquet tables."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _add_stream_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("location", help="where the output and the progress are kept")
    origin = command.add_mutually_exclusive_group(required=True)
    origin.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="read from Kafka"
    )
    origin.add_argument(
        "--data-dir", help="read the growing Parquet table in this folder"
    )
    command.add_argument(
        "--every",
        type=_seconds,
        metavar="SECONDS",
        help="keep running with a batch this often, instead of stopping when the stream is drained",
    )


def _add_layout_options(command: argparse.ArgumentParser, required: bool) -> None:
    layout = command.add_argument_group("the partitions of a new or reorganised table")
    layout.add_argument(
        "--period-days", type=int, required=required, help="the days in each"
    )
    layout.add_argument(
        "--home-buckets", type=int, required=required, help="how many per period"
    )


def _create_session(args: argparse.Namespace) -> SparkSession:
    spark = SparkSession.getActiveSession() or build_session()
    for option, setting in _LAYOUT_SETTINGS.items():
        if value := vars(args).get(option):
            spark.conf.set(setting, str(value))
    return spark


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hearthline", description=__doc__)
    commands = parser.add_subparsers(required=True, dest="command")
    commands.add_parser("list", help="List the queries.")

    def command(action: Callable, *positional: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        sub.set_defaults(action=action)
        for name in positional:
            sub.add_argument(name)
        if "source" in positional:
            sub.add_argument(
                "--home-id", type=int, help="the one home that all files are from"
            )
        return sub

    run = command(_run, "source", "working", "output")
    run.add_argument(
        "--source-format", choices=("csv", "multiline-csv", "parquet"), default="csv"
    )
    run.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="publish to Kafka"
    )
    clean = command(_clean, "source", "output")
    loaders = [
        command(action, "source", "output") for action in (_rebuild, _merge, _backfill)
    ]
    for sub in (run, clean):
        sub.add_argument(
            "--csv-per-home", action="store_true", help="a CSV folder per home"
        )
    for sub in (clean, *loaders):
        sub.add_argument(
            "--landed", action="store_true", help="the source was written by land"
        )
    for sub in (run, clean, *loaders):
        sub.add_argument(
            "--timestamp-pattern", help="a format of timestamps to accept besides ISO"
        )

    compact = command(_compact, "source", "output")
    compact.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="text per file"
    )
    load = command(_load, "source", "output")
    reorganize = command(_reorganize, "output")
    command(_report, "output")
    export = command(_export, "output", "jdbc_url", "table")
    export.add_argument("--connections", type=int, default=DatabaseTable.connections)

    land, watch = command(_land), command(_watch)
    land.add_argument("--records-per-file", type=int, default=RECORDS_PER_FILE)
    watch.add_argument("job", choices=STREAM_JOBS)
    _add_stream_options(land)
    _add_stream_options(watch)
    for sub in (run, load, loaders[0], watch, reorganize):
        _add_layout_options(sub, required=sub is reorganize)

    query = command(_query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--save", metavar="LOCATION", help="write all rows to new Parquet files"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command line and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hearthline").setLevel(logging.INFO)
    try:
        args.action(_create_session(args), args)
    except HearthlineError as error:
        print(f"hearthline: {error}", file=sys.stderr)
        return 1
    return 0
