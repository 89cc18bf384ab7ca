"""Standalone queries for inspecting the effect of each cleaning step on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.dataset import Dataset
from tripsieve.functions.rounding import to_fixed_point
from tripsieve.functions.speed import validated_speed, naive_speed
from tripsieve.functions.values import all_of
from tripsieve.operators.cleaning import deduplicate_trips, with_calendar
from tripsieve.operators.conform import conform
from tripsieve.operators.rules import drop_incomplete, range_rules, with_duration
from tripsieve.operators.speed_totals import hourly_speeds, speed_totals
from tripsieve.operators.zones import join_trip_zones, join_endpoint_zone
from tripsieve.schema import (
    CLEANED_COLUMNS,
    CORE_COLUMNS,
    CORE_TYPES,
    DROPOFF,
    PICKUP,
    ROUTE_KEYS,
)
from tripsieve.sources.parquet import read_table, write_table
from tripsieve.sources.scratch import scratch_folder


def _load_in_range_trips(dataset: Dataset) -> DataFrame:
    return with_duration(deduplicate_trips(drop_incomplete(dataset.raw_trips))).where(
        all_of(range_rules().values())
    )


def _with_guarded_speed(trips: DataFrame) -> DataFrame:
    return trips.withColumn(
        "avg_speed_mph", validated_speed(F.col("trip_distance"), F.col("duration_sec"))
    )


def delivered_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the export id, pickup hour and speed columns of the exported trips."""
    path = Dataset(spark, data_dir).path("export_trips")
    return read_table(spark, path, ["export_id", "pickup_hour", "avg_speed_mph"])


def conformed_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the core columns of the legacy files to the current schema."""
    return conform(
        Dataset(spark, data_dir).as_stored("trips_legacy"), CORE_TYPES, "trips_legacy"
    )


def pooled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the core columns of the legacy and current trips."""
    return Dataset(spark, data_dir).raw_trips.select(*CORE_COLUMNS)


def stored_pooled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy and current trips to one Parquet table with a single schema, and read it back."""
    return write_table(pooled_trips(spark, data_dir), scratch_folder(spark, "pooled"))


def complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have no null or NaN in a core column."""
    return drop_incomplete(Dataset(spark, data_dir).raw_trips)


def unique_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the complete trips."""
    return deduplicate_trips(complete_trips(spark, data_dir))


def trips_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated trips whose distance, duration and amounts are in range."""
    return _load_in_range_trips(Dataset(spark, data_dir))


def named_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pickup and dropoff zone names to each distinct route in the raw trips."""
    dataset = Dataset(spark, data_dir)
    return join_trip_zones(
        dataset.raw_trips.select(*ROUTE_KEYS).distinct(), dataset.zones
    )


def trips_with_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join in-range trips to their pickup zone, producing one row per lookup match."""
    dataset = Dataset(spark, data_dir)
    return join_endpoint_zone(_load_in_range_trips(dataset), dataset.zones, "pickup")


def trips_with_both_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join in-range trips to both zones, producing one row per pair of pickup and dropoff matches."""
    dataset = Dataset(spark, data_dir)
    return join_trip_zones(_load_in_range_trips(dataset), dataset.zones)


def trips_with_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add speed to the zone-enriched trips and keep those where it is valid."""
    return _with_guarded_speed(trips_with_both_zones(spark, data_dir)).where(
        F.col("avg_speed_mph").isNotNull()
    )


def trips_in_output_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of all the steps above in the 17-column output schema."""
    return with_calendar(trips_with_speed(spark, data_dir)).select(*CLEANED_COLUMNS)


def trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of every raw row in whole seconds."""
    return with_duration(Dataset(spark, data_dir).raw_trips).select(
        PICKUP, DROPOFF, "duration_sec"
    )


def pickup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup date of every raw row as a string."""
    return with_calendar(Dataset(spark, data_dir).raw_trips).select(
        PICKUP, "pickup_date"
    )


def pickup_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup hour of every raw row."""
    return with_calendar(Dataset(spark, data_dir).raw_trips).select(
        PICKUP, "pickup_hour"
    )


def pickup_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup day of week of every raw row (1 = Sunday)."""
    return with_calendar(Dataset(spark, data_dir).raw_trips).select(
        PICKUP, "pickup_dow"
    )


def guarded_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed of every raw row, or null where it is invalid."""
    trips = with_duration(Dataset(spark, data_dir).raw_trips)
    return _with_guarded_speed(trips.select("trip_distance", "duration_sec"))


def plain_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed of every cleaned trip without validation, rounded half up."""
    trips = Dataset(spark, data_dir).cleaned_trips.select(
        "trip_distance", "duration_sec"
    )
    return trips.withColumn(
        "speed_mph", naive_speed(F.col("trip_distance"), F.col("duration_sec"))
    )


def speeds_in_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed of every cleaned trip in the fixed-point units (ten-thousandths) used for summing."""
    speed_units = to_fixed_point(F.col("avg_speed_mph")).alias("speed_units")
    return Dataset(spark, data_dir).cleaned_trips.select("pickup_hour", speed_units)


def hourly_speed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and exact speed sum used to compute each hourly mean."""
    return speed_totals(Dataset(spark, data_dir).cleaned_trips, "pickup_hour")


def hourly_speeds_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly speeds sorted by pickup hour."""
    return hourly_speeds(Dataset(spark, data_dir).cleaned_trips).orderBy("pickup_hour")


def cleaned_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned trips."""
    return Dataset(spark, data_dir).cleaned_trips.agg(F.count("*").alias("row_count"))
