"""Data quality reports for the trips in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tripsieve.dataset import Dataset
from tripsieve.quality import columns, deliveries, distributions, losses, retries


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each cleaning stage to show where rows are dropped."""
    dataset = Dataset(spark, data_dir)
    return losses.funnel(dataset.raw_trips, dataset.zones)


def rule_violations_by_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each cleaning rule per vendor and monthly file."""
    dataset = Dataset(spark, data_dir)
    return losses.violations_by_vendor(dataset.raw_trips, dataset.zones)


def zone_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unused zones and zone ids that would silently drop or duplicate trips in the lookup join."""
    dataset = Dataset(spark, data_dir)
    return losses.lookup_coverage(dataset.raw_trips, dataset.zones)


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean speed of cleaned trips under stricter and looser thresholds."""
    dataset = Dataset(spark, data_dir)
    return losses.limit_sensitivity(dataset.raw_trips, dataset.zones)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each core column's source type per monthly file, and the values changed by casting."""
    return columns.schema_drift(Dataset(spark, data_dir).trip_inputs)


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of each monthly file: missing values, distinct values and range."""
    return columns.profile_columns(Dataset(spark, data_dir).raw_trips)


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips within a file or across files and layouts."""
    return deliveries.find_duplicates(Dataset(spark, data_dir).raw_trips)


def file_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many months late or early trips arrive, to help decide when a month's data is final."""
    return deliveries.lateness(Dataset(spark, data_dir).raw_trips)


def reversed_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals to their original charges. Cleaning drops the reversal but keeps the charge."""
    return deliveries.find_reversals(Dataset(spark, data_dir).raw_trips)


def settled_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue before and after reversals, which cleaning does not account for."""
    dataset = Dataset(spark, data_dir)
    return deliveries.settled_revenue(dataset.raw_trips, dataset.zones)


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in a vendor's pickups, which suggest data loss."""
    return deliveries.feed_gaps(Dataset(spark, data_dir).raw_trips)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group retried trip records that exact deduplication misses because their timestamps differ by seconds."""
    return retries.retry_groups(Dataset(spark, data_dir).raw_trips)


def monthly_speed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the month-over-month drift in each vendor's speed distribution, from 0 to 1."""
    return distributions.monthly_drift(Dataset(spark, data_dir).timed_trips)


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned trips whose duration is unusually long or short for their route."""
    return distributions.duration_outliers(Dataset(spark, data_dir).timed_trips)
