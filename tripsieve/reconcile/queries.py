"""Reconciliation queries for the exports in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tripsieve.dataset import Dataset
from tripsieve.functions.hashing import to_hex_string, portable_row_hash, row_hash
from tripsieve.reconcile import audits, differences
from tripsieve.reconcile.fingerprints import (
    fingerprint,
    fingerprint_exports,
    with_canonical_export,
)
from tripsieve.reconcile.pairs import reconcile_exports
from tripsieve.schema import CLEANED_TYPES


def reconcile_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the trips and hourly tables match for each pair of exports."""
    dataset = Dataset(spark, data_dir)
    return reconcile_exports(
        dataset.table("export_trips"), dataset.table("export_hourly")
    )


def export_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's trip count, order-independent fingerprint and smallest matching export id."""
    return with_canonical_export(
        fingerprint_exports(Dataset(spark, data_dir).table("export_trips"))
    )


def export_row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported trip with the 64-bit row hash it contributes to the export's fingerprint."""
    return (
        Dataset(spark, data_dir)
        .table("export_trips")
        .withColumn("row_hash", to_hex_string(row_hash(CLEANED_TYPES)))
    )


def cleaned_trips_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of the cleaned trips and a portable fingerprint for cross-engine validation."""
    return fingerprint(
        Dataset(spark, data_dir).cleaned_trips, hash_of=portable_row_hash
    )


def compare_export_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each export's trips match the baseline by value."""
    return differences.compare_trips(Dataset(spark, data_dir).table("export_trips"))


def compare_hourly_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each export's hourly table with the baseline by hour, using exact equality."""
    return differences.compare_hours(Dataset(spark, data_dir).table("export_hourly"))


def diff_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip rows whose occurrence count differs between an export and the baseline."""
    return differences.differing_rows(Dataset(spark, data_dir).table("export_trips"))


def reconcile_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each export with the baseline by pickup date to identify dates that need reprocessing."""
    return differences.compare_dates(Dataset(spark, data_dir).table("export_trips"))


def diff_export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and extra values per export and column to help diagnose a mismatch."""
    return differences.compare_columns(Dataset(spark, data_dir).table("export_trips"))


def audit_export_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips in each export that violate the cleaning rules."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_rules(dataset.table("export_trips"), dataset.zones)


def audit_export_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours for which an export's hourly table is inconsistent with its trips."""
    dataset = Dataset(spark, data_dir)
    return audits.audit_hourly(
        dataset.table("export_trips"), dataset.table("export_hourly")
    )
