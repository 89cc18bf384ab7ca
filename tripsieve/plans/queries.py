"""Run the cleaning jobs on a dataset directory, writing output to a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from tripsieve.dataset import Dataset
from tripsieve.operators.conform import conform_all
from tripsieve.operators.speed_totals import hourly_speeds
from tripsieve.plans.publish import publish_by_date
from tripsieve.plans.quarantine import clean_with_quarantine, replay_quarantine
from tripsieve.plans.zone_lookup import ZoneLookup, read_zone_updates
from tripsieve.schema import RAW_TRIP_TYPES, ZONE_TYPES
from tripsieve.sources.outputs import OutputFolder
from tripsieve.sources.parquet import write_table
from tripsieve.sources.scratch import scratch_folder


def conform_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform legacy and current raw rows to one schema, tagging each with its source table."""
    return conform_all(
        Dataset(spark, data_dir).trip_inputs, RAW_TRIP_TYPES, "source_table"
    )


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete, duplicate and invalid trips, and add calendar fields, zone names and speed."""
    output = OutputFolder(scratch_folder(spark, "cleaned"))
    return write_table(Dataset(spark, data_dir).cleaned_trips, output.trips)


def hourly_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and exact mean speed for each pickup hour of the day."""
    output = OutputFolder(scratch_folder(spark, "hourly"))
    return write_table(
        hourly_speeds(Dataset(spark, data_dir).cleaned_trips), output.hourly
    )


def publish_trips_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned trips partitioned by pickup date, and return row and file counts per partition."""
    return publish_by_date(
        Dataset(spark, data_dir).cleaned_trips, scratch_folder(spark, "published")
    )


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row that cleaning rejects, with the first rule it failed."""
    dataset = Dataset(spark, data_dir)
    return clean_with_quarantine(
        dataset.raw_trips, dataset.zones, scratch_folder(spark, "quarantine")
    )


def read_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every zone update file, resolving columns by header name."""
    return read_zone_updates(Dataset(spark, data_dir).table("zone_files")).select(
        "file_name", *ZONE_TYPES
    )


def upsert_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all dated updates into the zone lookup, keeping the latest record for each updated id."""
    dataset = Dataset(spark, data_dir)
    lookup = ZoneLookup(spark, scratch_folder(spark, "zones"))
    lookup.start_from(dataset.zones)
    lookup.apply(dataset.table("zone_files"))
    return lookup.read()


def replay_quarantined_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined trips that pass cleaning once the zone updates are applied."""
    return replay_quarantine(
        quarantine_rejected_trips(spark, data_dir), upsert_zone_lookup(spark, data_dir)
    )
