"""Transform conformed raw rows into cleaned trips with a single shuffle and no Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.functions import clock
from tripsieve.functions.reuse import built_once
from tripsieve.functions.rounding import round_exact
from tripsieve.operators.rules import (
    DEFAULT_LIMITS,
    TripLimits,
    filter_valid_trips,
    trip_speed,
    with_duration,
)
from tripsieve.operators.zones import join_trip_zones
from tripsieve.schema import CLEANED_COLUMNS, CORE_COLUMNS, PICKUP, TIMED_COLUMNS


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Select the core columns and drop duplicate rows.

    Duplicates are combined map-side before the shuffle, so repeats from a stuck meter cannot overload a reducer.
    """
    return trips.selectExpr(*CORE_COLUMNS).distinct()


@built_once
def _calendar_fields() -> dict[str, Column]:
    pickup = F.col(PICKUP)
    return {
        "pickup_date": clock.format_date(pickup),
        "pickup_hour": clock.hour_of_day(pickup),
        "pickup_dow": clock.day_of_week(pickup),
    }


@built_once
def _rounded_speed() -> Column:
    return round_exact(trip_speed())


def with_calendar(trips: DataFrame) -> DataFrame:
    """Add the pickup date, hour and day of week."""
    return trips.withColumns(_calendar_fields())


def with_derived_columns(valid_trips: DataFrame) -> DataFrame:
    """Add the calendar fields, the duration and the average speed rounded to four decimals."""
    return with_calendar(with_duration(valid_trips)).withColumn(
        "avg_speed_mph", _rounded_speed()
    )


def enrich_trips(valid_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add zone and derived columns to valid, deduplicated trips, keeping the pickup and dropoff timestamps."""
    return with_derived_columns(join_trip_zones(valid_trips, zones)).selectExpr(
        *TIMED_COLUMNS
    )


def clean_with_timestamps(
    trips: DataFrame, zones: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the cleaned trips with their pickup and dropoff timestamps.

    Validation runs before deduplication and zone names are joined after it, so only the ten
    fixed-width columns of valid rows are shuffled.
    """
    return enrich_trips(deduplicate_trips(filter_valid_trips(trips, limits)), zones)


def clean(
    trips: DataFrame, zones: DataFrame, limits: TripLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the cleaned trips in the 17-column output schema.

    Distinct trips can have identical rows once their timestamps are dropped, so the result must not be
    deduplicated again.
    """
    return clean_with_timestamps(trips, zones, limits).selectExpr(*CLEANED_COLUMNS)
