"""Command-line interface. Exits with status 1 if two outputs differ and 2 if an input is invalid."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial
from pkgutil import resolve_name

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tripsieve.archive.daily_speeds import DailyHourSpeeds
from tripsieve.archive.trip_archive import TripArchive
from tripsieve.catalog import named_queries
from tripsieve.errors import InputError
from tripsieve.operators.cleaning import clean
from tripsieve.operators.conform import conform_all
from tripsieve.plans.clean_files import clean_trip_files, standard_cleaning
from tripsieve.plans.publish import publish_by_date
from tripsieve.plans.quarantine import clean_with_quarantine
from tripsieve.reconcile.fingerprints import IDENTICAL
from tripsieve.reconcile.folders import reconcile_folders
from tripsieve.resources.samples import parse_samples
from tripsieve.resources.usage import format_peak_report, peaks
from tripsieve.schema import CORE_TYPES, RAW_TRIP_TYPES
from tripsieve.session import build_session
from tripsieve.sources import storage
from tripsieve.sources.log_files import read_log_lines, read_numbered_log_lines
from tripsieve.sources.parquet import write_table
from tripsieve.sources.trip_files import (
    list_trip_files,
    read_monthly_files,
    read_trip_files,
)
from tripsieve.sources.zone_csv import read_zone_file
from tripsieve.streaming.arrivals import read_file_stream
from tripsieve.streaming.trips import CleanTripsStream
from tripsieve.usercode.batch_cleaning import clean_with_speed, clean_with_steps

EXIT_DIFFERENT, EXIT_BAD_INPUT = 1, 2

_MAX_DISPLAY_ROWS = 200

_PATH_HELP = {
    "input": "folder of monthly trip files (*.parquet)",
    "zones": "zone lookup, a CSV file with a header",
    "output": "folder to write to",
    "archive": "folder of the stored tables",
    "progress": "folder in which the stream saves its progress",
    "data": "folder of tables named NAME.parquet",
}

Options = argparse.Namespace


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _read_raw_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    return conform_all(read_monthly_files(spark, input_dir), RAW_TRIP_TYPES)


def _clean(spark: SparkSession, options: Options) -> None:
    """clean trip files into trips/ and avg_speed_per_hour/"""
    clean_fn = standard_cleaning
    if options.speed_function:
        clean_fn = partial(clean_with_speed, speed=options.speed_function)
    elif options.batch_steps:
        clean_fn = partial(clean_with_steps, steps=options.batch_steps)
    result = clean_trip_files(
        spark,
        options.input,
        options.zones,
        options.output,
        clean_fn,
        options.keep_spelling,
    )
    print(f"files read: {result.files_read}\nrows written: {result.rows_written}")


def _quarantine(spark: SparkSession, options: Options) -> None:
    """clean trip files, and keep the dropped rows with their reason in quarantine/"""
    zones = read_zone_file(spark, options.zones)
    rejected = clean_with_quarantine(
        _read_raw_trips(spark, options.input), zones, options.output
    )
    _show(rejected.groupBy("reason").count().orderBy("reason"))


def _publish(spark: SparkSession, options: Options) -> None:
    """clean trip files into one folder per pickup date"""
    trips = read_trip_files(spark, list_trip_files(spark, options.input))
    _show(
        publish_by_date(
            clean(trips, read_zone_file(spark, options.zones)), options.output
        ).orderBy("pickup_date")
    )


def _load(spark: SparkSession, options: Options) -> None:
    """bring an archive in line with the zone lookup and merge the monthly files that it lacks"""
    deliveries = read_monthly_files(spark, options.input)
    archive = TripArchive(spark, options.archive)
    archive.use_zones(read_zone_file(spark, options.zones))
    print(f"deliveries loaded: {len(archive.load(deliveries))}")
    _show(archive.load_record().orderBy("file_month"))


def _reissue(spark: SparkSession, options: Options) -> None:
    """replace months of an archive by their reissued files"""
    replacement = TripArchive(spark, options.archive).replace(
        _read_raw_trips(spark, options.input)
    )
    _show(replacement.store_report().orderBy("pickup_date"))
    print(f"whole report: {replacement.report_folder}")


def _daily_speeds(spark: SparkSession, options: Options) -> None:
    """add new monthly files to a stored table of speeds per date and hour"""
    speeds = DailyHourSpeeds(spark, options.archive)
    speeds.update(
        _read_raw_trips(spark, options.input), read_zone_file(spark, options.zones)
    )
    print(f"hours stored: {speeds.read().count()}")


def _stream(spark: SparkSession, options: Options) -> None:
    """clean trip files as they land, appending each trip once"""
    job = CleanTripsStream(
        read_zone_file(spark, options.zones), options.progress, options.output
    )
    pattern = storage.join(storage.literal(options.input), "*.parquet")
    job.run(
        read_file_stream(spark, pattern, CORE_TYPES, options.files_per_batch),
        options.every,
    )


def _reconcile(spark: SparkSession, options: Options) -> int:
    """decide whether two output folders hold the same trips and hourly speeds"""
    result = reconcile_folders(spark, options.left, options.right)
    print(result.report())
    return 0 if result.verdict == IDENTICAL else EXIT_DIFFERENT


def _peaks(spark: SparkSession, options: Options) -> None:
    """report each worker's peak CPU and memory"""
    for line in format_peak_report(
        peaks(parse_samples(read_log_lines(spark, options.logs)))
    ):
        print(line)


def _import_logs(spark: SparkSession, options: Options) -> None:
    """store worker logs as a table of numbered lines, for the queries on resource_logs"""
    print(
        f"lines stored: {write_table(read_numbered_log_lines(spark, options.logs), options.output).count()}"
    )


def _query(spark: SparkSession, options: Options) -> None:
    """run a named query on a folder of tables"""
    result = named_queries()[options.name](spark, options.data)
    _show(write_table(result, options.output) if options.output else result)


def _import_object(name: str) -> object:
    try:
        return resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripsieve", description="Clean, reconcile and analyse taxi trips."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, run: Callable[[SparkSession, Options], int | None], *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=run)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_HELP[path_arg]
            )
        subparser.add_argument(
            "--partitions",
            type=int,
            help="shuffle partitions (default: the cluster's setting)",
        )
        return subparser

    clean_parser = add_command("clean", _clean, "input", "zones", "output")
    clean_parser.add_argument(
        "--keep-spelling",
        action="store_true",
        help="spell column names as the first file does",
    )
    add_override = partial(
        clean_parser.add_mutually_exclusive_group().add_argument,
        type=_import_object,
        metavar="MODULE:NAME",
    )
    add_override(
        "--speed-function",
        help="a function of miles and seconds to use as the speed rule; None drops a trip",
    )
    add_override(
        "--batch-steps",
        help="a BatchSteps object to use in place of all built-in steps",
    )

    add_command("quarantine", _quarantine, "input", "zones", "output")
    add_command("publish", _publish, "input", "zones", "output")
    add_command("load", _load, "input", "zones", "archive")
    add_command("reissue", _reissue, "input", "archive")
    add_command("daily-speeds", _daily_speeds, "input", "zones", "archive")

    stream_parser = add_command(
        "stream", _stream, "input", "zones", "output", "progress"
    )
    stream_parser.add_argument(
        "--every",
        help='keep running and look for files at this interval, such as "1 minute"',
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files to take in one batch"
    )

    reconcile_parser = add_command("reconcile", _reconcile)
    reconcile_parser.add_argument("left", help="an output folder")
    reconcile_parser.add_argument("right", help="the output folder to compare it with")

    for subparser in (
        add_command("peaks", _peaks),
        add_command("import-logs", _import_logs, "output"),
    ):
        subparser.add_argument(
            "logs", nargs="+", help="headerless log files, or folders of them"
        )

    queries = named_queries()
    query_parser = add_command("query", _query, "data")
    query_parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--output",
        help=f"folder to write the whole result to; only {_MAX_DISPLAY_ROWS} rows are shown",
    )
    query_parser.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripsieve").setLevel(logging.INFO)
    spark = build_session(f"tripsieve {options.command}")
    if options.partitions:
        spark.conf.set("spark.sql.shuffle.partitions", options.partitions)
    try:
        return options.run(spark, options) or 0
    except (InputError, AnalysisException) as error:
        print(f"tripsieve: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT
