"""Quarantine the rows that cleaning rejects, each with the first rule it failed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.concurrency import run_concurrently
from tripsieve.operators.cleaning import clean, enrich_trips
from tripsieve.operators.repeats import repeat_rows, count_copies
from tripsieve.operators.rules import DEFAULT_LIMITS, TripLimits, with_first_failure
from tripsieve.plans.clean_files import write_output
from tripsieve.schema import CLEANED_COLUMNS, RAW_TRIP_TYPES
from tripsieve.sources.outputs import OutputFolder
from tripsieve.sources.parquet import write_table
from tripsieve.sources.scratch import materialize


def count_and_validate_trips(
    raw_trips: DataFrame, zones: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row per trip and file with ``copies``, ``is_first`` (earliest file) and any failure ``reason``."""
    is_first = F.col("file_month").eqNullSafe(F.col("first_month")).alias("is_first")
    counts = count_copies(raw_trips).all().select(*RAW_TRIP_TYPES, "copies", is_first)
    return with_first_failure(counts, zones, "reason", limits)


def _rejected_rows(counts: DataFrame) -> DataFrame:
    """Return the rejected rows. A complete trip's earliest copy is validated; its other copies are duplicates."""
    reason = (
        F.when(F.col("reason") == "missing_value", F.col("reason"))
        .otherwise("duplicate")
        .alias("reason")
    )
    duplicates = counts.select(
        *RAW_TRIP_TYPES,
        reason,
        (F.col("copies") - F.col("is_first").cast("int")).alias("copies")
    )
    failed = counts.where(F.col("is_first") & F.col("reason").isNotNull()).select(
        *RAW_TRIP_TYPES, "reason"
    )
    return failed.union(repeat_rows(duplicates, "copies"))


def clean_with_quarantine(
    raw_trips: DataFrame,
    zones: DataFrame,
    output_folder: str,
    limits: TripLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Write the standard output plus a ``quarantine`` folder, and return the written quarantine table.

    Both derive from the same materialized counts, so raw rows are shuffled once and all are accounted for.
    """
    output = OutputFolder(output_folder)
    counts = materialize(count_and_validate_trips(raw_trips, zones, limits), "tally")
    cleaned = enrich_trips(
        counts.where(F.col("is_first") & F.col("reason").isNull()), zones
    ).select(*CLEANED_COLUMNS)
    writes = [
        partial(write_table, _rejected_rows(counts), output.quarantine),
        partial(write_output, cleaned, output),
    ]
    quarantined, _ = run_concurrently(raw_trips.sparkSession, writes)
    return quarantined


def replay_quarantine(
    quarantined: DataFrame, zones: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Reprocess quarantined rows with an updated lookup or relaxed limits, and return the trips that now pass.

    Duplicates are excluded, since the original trip was either accepted or quarantined with its own reason.
    """
    return clean(quarantined.where(F.col("reason") != "duplicate"), zones, limits)
