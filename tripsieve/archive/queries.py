"""Incremental jobs that run on a folder of tables. Each creates its own store in a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from tripsieve.archive.daily_speeds import DailyHourSpeeds
from tripsieve.archive.trip_archive import TripArchive
from tripsieve.dataset import Dataset
from tripsieve.plans.queries import upsert_zone_lookup
from tripsieve.sources.scratch import scratch_folder


def _create_empty_archive(dataset: Dataset) -> TripArchive:
    archive = TripArchive(dataset.spark, scratch_folder(dataset.spark, "archive"))
    archive.use_zones(dataset.zones)
    return archive


def _create_loaded_archive(dataset: Dataset) -> TripArchive:
    archive = _create_empty_archive(dataset)
    archive.replace(dataset.raw_trips)
    return archive


def load_months_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the monthly files into an archive sequentially and return the load log."""
    dataset = Dataset(spark, data_dir)
    archive = _create_empty_archive(dataset)
    archive.load(dataset.trip_inputs)
    return archive.load_record()


def upsert_daily_hour_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the mean speed per date and hour for each monthly file and return the final table."""
    dataset = Dataset(spark, data_dir)
    speeds = DailyHourSpeeds(spark, scratch_folder(spark, "daily-speeds"))
    speeds.update(dataset.raw_trips, dataset.zones)
    return speeds.read()


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the reissued monthly files to the archive and return the change counts per pickup date."""
    dataset = Dataset(spark, data_dir)
    return (
        _create_loaded_archive(dataset)
        .replace(dataset.table("trips_reissued"))
        .changes_by_date()
    )


def refresh_trip_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived trips with updated zone names, including trips in newly added zones."""
    archive = _create_loaded_archive(Dataset(spark, data_dir))
    archive.use_zones(upsert_zone_lookup(spark, data_dir))
    return archive.trips()
