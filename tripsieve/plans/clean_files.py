"""The main job: read monthly trip files and a zone CSV, and write cleaned trips and hourly speeds."""

import logging
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.operators.cleaning import clean
from tripsieve.operators.conform import conform_all
from tripsieve.operators.rules import DEFAULT_LIMITS, TripLimits
from tripsieve.operators.speed_totals import hourly_speeds
from tripsieve.schema import CORE_TYPES
from tripsieve.sources.outputs import OutputFolder
from tripsieve.sources.parquet import write_table
from tripsieve.sources.trip_files import list_trip_files, read_grouped_by_schema
from tripsieve.sources.zone_csv import read_zone_file

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningRun:
    """Metrics and hourly output of a cleaning run."""

    files_read: int
    rows_written: int
    hourly: DataFrame

    def report(self) -> DataFrame:
        """Return the hourly table with ``files_read`` and ``rows_written`` added to every row."""
        metrics = {"files_read": self.files_read, "rows_written": self.rows_written}
        return self.hourly.withColumns(
            {name: F.lit(value).cast("bigint") for name, value in metrics.items()}
        )


def write_output(cleaned: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the trips and then their hourly speeds, and return the written hourly table.

    Speeds are computed from the written trips: reading two columns back is much cheaper than
    rerunning the cleaning, and keeps the two tables consistent.
    """
    return write_table(hourly_speeds(write_table(cleaned, output.trips)), output.hourly)


def standard_cleaning(
    inputs: Mapping[str, DataFrame],
    zones: DataFrame,
    limits: TripLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Conform the named inputs to the core schema and clean them with the built-in rules."""
    return clean(conform_all(inputs, CORE_TYPES), zones, limits)


def clean_trip_files(
    spark: SparkSession,
    input_folder: str,
    zone_file: str,
    output_folder: str,
    clean_fn: Callable[
        [Mapping[str, DataFrame], DataFrame], DataFrame
    ] = standard_cleaning,
    preserve_case: bool = False,
) -> CleaningRun:
    """Clean every ``*.parquet`` in the input folder. Inputs are validated before any output is overwritten.

    Pass ``clean_fn`` to use custom limits, or user-supplied functions via ``usercode.batch_cleaning``.
    With ``preserve_case``, pass-through columns keep the first file's casing instead of being lowercased.
    """
    start_time = time.monotonic()
    paths = list_trip_files(spark, input_folder)
    inputs = read_grouped_by_schema(spark, paths)
    cleaned = clean_fn(inputs, read_zone_file(spark, zone_file))
    if preserve_case:
        cleaned = cleaned.withColumnsRenamed(
            {name.lower(): name for name in inputs[paths[0]].columns}
        )
    hourly = write_output(cleaned, OutputFolder(output_folder))
    run = CleaningRun(
        len(paths), hourly.agg(F.sum("trip_count")).first()[0] or 0, hourly
    )
    log.info(
        "read %d files and wrote %d trips in %.1f s",
        run.files_read,
        run.rows_written,
        time.monotonic() - start_time,
    )
    return run
