"""Diff exports against the baseline, which is the export with the smallest ``export_id``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.errors import InputError
from tripsieve.operators.conform import union_all
from tripsieve.operators.reshape import count_column_values, explode_records
from tripsieve.reconcile.fingerprints import FINGERPRINT_TYPES, fingerprint, verdict
from tripsieve.schema import CLEANED_COLUMNS, CLEANED_TYPES, HOURLY_TYPES

_EXPORTS_PER_SHUFFLE = 16

# Limits the size of the query plan, since each export adds an aggregate expression.
MAX_EXPORTS = 4096


def _export_ids(exports: DataFrame) -> list[int]:
    """Return the sorted ids, one per export folder. Raise ``InputError`` if there are more than ``MAX_EXPORTS``."""
    id_rows = exports.select("export_id").distinct().take(MAX_EXPORTS + 1)
    if len(id_rows) > MAX_EXPORTS:
        raise InputError(
            f"more than {MAX_EXPORTS} exports; compare them with the baseline in several runs"
        )
    return sorted(row.export_id for row in id_rows)


def _count_against_baseline(
    df: DataFrame, export_ids: list[int], keys: Sequence[str], weight: Column
) -> DataFrame:
    """Compute ``baseline_copies`` and ``export_copies`` per non-baseline export and key present on either side.

    A single aggregation counts occurrences in the baseline and in a batch of exports. Unlike a join, it
    matches nulls and NaNs and combines the rows of a hot key before the shuffle.
    """
    baseline_id, *other_ids = export_ids or [0]

    def count_batch(batch_ids: list[int]) -> DataFrame:
        count_exprs = (
            F.sum(F.when(F.col("export_id") == export_id, weight).otherwise(0))
            for export_id in batch_ids
        )
        batch_counts = (
            df.where(F.col("export_id").isin(batch_ids))
            .groupBy(*keys)
            .agg(F.array(*count_exprs).alias("counts"))
        )
        unpivoted_counts = explode_records(
            {
                "export_id": F.lit(export_id).cast("bigint"),
                "baseline_copies": F.col("counts")[0],
                "export_copies": F.col("counts")[index],
            }
            for index, export_id in enumerate(batch_ids)
        )
        return batch_counts.select(*keys, unpivoted_counts).select(
            "export_id", *keys, "baseline_copies", "export_copies"
        )

    batch_starts = range(0, max(len(other_ids), 1), _EXPORTS_PER_SHUFFLE)
    counts = union_all(
        count_batch([baseline_id, *other_ids[start : start + _EXPORTS_PER_SHUFFLE]])
        for start in batch_starts
    )
    return counts.where(
        (F.col("export_id") != baseline_id)
        & (F.col("baseline_copies") + F.col("export_copies") > 0)
    )


def _counts_match() -> Column:
    return F.col("baseline_copies") == F.col("export_copies")


def _row_totals() -> list[Column]:
    return [
        F.sum("baseline_copies").alias("baseline_rows"),
        F.sum("export_copies").alias("export_rows"),
    ]


def _rows_against_baseline(exports: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _count_against_baseline(exports, _export_ids(exports), columns, F.lit(1))


def differing_rows(export_trips: DataFrame) -> DataFrame:
    """Return the trip rows whose occurrence count differs between an export and the baseline."""
    return _rows_against_baseline(export_trips, CLEANED_COLUMNS).where(~_counts_match())


def compare_trips(export_trips: DataFrame) -> DataFrame:
    """Check whether each export's trips exactly match the baseline, comparing values rather than hashes."""
    counts = _rows_against_baseline(export_trips, CLEANED_COLUMNS)
    return counts.groupBy("export_id").agg(
        *_row_totals(), F.bool_and(_counts_match()).alias("is_equal")
    )


def compare_dates(export_trips: DataFrame) -> DataFrame:
    """Compare each export with the baseline by pickup date. Only per-date fingerprints are shuffled."""
    daily_fingerprints = fingerprint(
        export_trips.select("export_id", *CLEANED_COLUMNS), ["export_id", "pickup_date"]
    )
    keys = ["pickup_date", *FINGERPRINT_TYPES]
    counts = _count_against_baseline(
        daily_fingerprints, _export_ids(export_trips), keys, F.col("row_count")
    )
    return counts.groupBy("export_id", "pickup_date").agg(
        *_row_totals(), verdict(F.bool_and(_counts_match()))
    )


def compare_columns(export_trips: DataFrame) -> DataFrame:
    """Count missing and extra values relative to the baseline for each export and column."""
    export_ids = _export_ids(export_trips)
    counts = union_all(
        _count_against_baseline(
            value_counts, export_ids, ["column_name", "value"], F.col("copies")
        ).drop("value")
        for value_counts in count_column_values(
            export_trips, "export_id", CLEANED_TYPES
        )
    )
    count_diff = F.col("export_copies") - F.col("baseline_copies")
    return counts.groupBy("export_id", "column_name").agg(
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("missing_values"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("extra_values"),
    )


def compare_hours(export_hourly: DataFrame) -> DataFrame:
    """Compare each export's hourly table with the baseline by hour, sorted ascending with nulls last."""
    counts = _rows_against_baseline(export_hourly, list(HOURLY_TYPES))
    hourly_results = counts.groupBy("export_id", "pickup_hour").agg(
        *_row_totals(), F.bool_and(_counts_match()).alias("is_equal")
    )
    row_number = F.row_number().over(
        Window.partitionBy("export_id").orderBy(F.asc_nulls_last("pickup_hour"))
    )
    ranked = hourly_results.withColumn("hour_position", row_number.cast("bigint"))
    columns = [
        "export_id",
        "pickup_hour",
        "hour_position",
        "baseline_rows",
        "export_rows",
        "is_equal",
    ]
    return ranked.select(columns).orderBy("export_id", "hour_position")
