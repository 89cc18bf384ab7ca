"""Reconcile the output folders of two cleaning runs."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.concurrency import run_concurrently
from tripsieve.reconcile.fingerprints import DIFFERENT, IDENTICAL, fingerprint
from tripsieve.sources.outputs import OutputFolder
from tripsieve.sources.parquet import read_table


@dataclass(frozen=True)
class OutputSummary:
    """Row counts of an output folder's two tables and the fingerprint of its trips."""

    folder: str
    trip_rows: int
    fingerprint: str
    hourly_rows: int


@dataclass(frozen=True)
class Reconciliation:
    """The result of comparing two output folders."""

    left: OutputSummary
    right: OutputSummary
    hourly_equal: bool

    @property
    def trips_equal(self) -> bool:
        return (self.left.trip_rows, self.left.fingerprint) == (
            self.right.trip_rows,
            self.right.fingerprint,
        )

    @property
    def verdict(self) -> str:
        return IDENTICAL if self.trips_equal and self.hourly_equal else DIFFERENT

    def report(self) -> str:
        """Format the result as a human-readable report."""
        lines = [
            f"{s.folder}: {s.trip_rows} trips, fingerprint {s.fingerprint}"
            for s in (self.left, self.right)
        ]
        lines.append(f"hourly tables: {'equal' if self.hourly_equal else 'not equal'}")
        return "\n".join([*lines, f"verdict: {self.verdict}"])


def tables_equal(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two tables have the same column names, order and types, and the same multiset of rows."""
    if left.dtypes != right.dtypes:
        return False
    signed_rows = left.withColumn("_side", F.lit(1)).union(
        right.withColumn("_side", F.lit(-1))
    )
    return (
        signed_rows.groupBy(left.columns)
        .agg(F.sum("_side").alias("_surplus"))
        .where(F.col("_surplus") != 0)
        .isEmpty()
    )


def _summarise(spark: SparkSession, folder: str) -> tuple[OutputSummary, DataFrame]:
    output = OutputFolder(folder)
    trip_summary = fingerprint(read_table(spark, output.trips)).first()
    hourly = read_table(spark, output.hourly)
    return (
        OutputSummary(
            folder, trip_summary.row_count, trip_summary.fingerprint, hourly.count()
        ),
        hourly,
    )


def reconcile_folders(
    spark: SparkSession, left_folder: str, right_folder: str
) -> Reconciliation:
    """Compare the trips by row count and fingerprint, and the hourly tables by value."""
    results = run_concurrently(
        spark,
        (partial(_summarise, spark, folder) for folder in (left_folder, right_folder)),
    )
    (left, left_hourly), (right, right_hourly) = results
    return Reconciliation(left, right, tables_equal(left_hourly, right_hourly))
