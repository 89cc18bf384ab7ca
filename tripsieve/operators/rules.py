"""Trip validation rules, shared by every job that validates trips."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.functions import clock
from tripsieve.functions.reuse import built_once
from tripsieve.functions.speed import MAX_SPEED_MPH, unrounded_speed
from tripsieve.functions.values import all_of, is_complete
from tripsieve.operators.zones import with_zone_match_counts
from tripsieve.schema import CORE_TYPES, DROPOFF, PICKUP


@dataclass(frozen=True)
class TripLimits:
    """Upper bounds for a valid trip. ``max_distance`` (miles) is exclusive; the other two are inclusive."""

    max_distance: float = 200
    max_duration_sec: int = 21_600
    max_speed_mph: float = MAX_SPEED_MPH


DEFAULT_LIMITS = TripLimits()


@built_once
def trip_duration() -> Column:
    """Return the trip duration in whole seconds."""
    return clock.seconds_between(F.col(PICKUP), F.col(DROPOFF))


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``duration_sec``, which the rules below depend on."""
    return trips.withColumn("duration_sec", trip_duration())


@built_once
def trip_speed() -> Column:
    """Return the unrounded trip speed."""
    return unrounded_speed(F.col("trip_distance"), F.col("duration_sec"))


@built_once
def range_rules(limits: TripLimits = DEFAULT_LIMITS) -> Mapping[str, Column]:
    """Return the range checks for distance, duration and amounts, keyed by rule name."""
    rules = {
        "distance": (F.col("trip_distance") > 0)
        & (F.col("trip_distance") < limits.max_distance),
        "duration": F.col("duration_sec").between(1, limits.max_duration_sec),
        "fare": F.col("fare_amount") >= 0,
        "total": F.col("total_amount") >= 0,
    }
    return MappingProxyType(rules)


@built_once
def speed_rule(limits: TripLimits = DEFAULT_LIMITS) -> Column:
    """Check that the unrounded speed is within the limit."""
    return trip_speed() <= limits.max_speed_mph


def drop_incomplete(
    trips: DataFrame, required: Mapping[str, str] = CORE_TYPES
) -> DataFrame:
    """Drop the rows with a null or NaN in a required column."""
    return trips.where(is_complete(required))


@built_once
def _is_within_limits(limits: TripLimits) -> Column:
    return all_of([*range_rules(limits).values(), speed_rule(limits)])


def filter_valid_trips(
    trips: DataFrame,
    limits: TripLimits = DEFAULT_LIMITS,
    required: Mapping[str, str] = CORE_TYPES,
) -> DataFrame:
    """Keep rows that pass all rules that need no lookup table: completeness, range and speed."""
    return (
        with_duration(drop_incomplete(trips, required))
        .where(_is_within_limits(limits))
        .drop("duration_sec")
    )


def with_first_failure(
    trips: DataFrame,
    zones: DataFrame,
    output_col: str,
    limits: TripLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Add ``output_col`` with the name of the first rule each row fails, or null for a valid row."""
    rules = {
        "missing_value": is_complete(CORE_TYPES),
        **range_rules(limits),
        "pickup_zone": F.col("pickup_listings") > 0,
        "dropoff_zone": F.col("dropoff_listings") > 0,
        "speed": speed_rule(limits),
    }
    first_failure = F.coalesce(
        *(F.when(~condition, rule_name) for rule_name, condition in rules.items())
    )
    return with_zone_match_counts(with_duration(trips), zones).select(
        *trips.columns, first_failure.alias(output_col)
    )


def count_failures(
    df: DataFrame, keys: Sequence[str], complete: Column, checks: Mapping[str, Column]
) -> DataFrame:
    """Count the rows that fail each check per key, evaluating the checks independently.

    Rows that are not ``complete`` count as ``missing_rows``, not as check failures. A null check result is a failure.
    """
    results = {name: F.coalesce(check, F.lit(False)) for name, check in checks.items()}
    validated = df.select(
        *keys,
        complete.alias("complete"),
        *(check.alias(name) for name, check in results.items()),
    )
    return validated.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(~F.col("complete")).alias("missing_rows"),
        *(F.count_if(F.col("complete") & ~F.col(name)).alias(name) for name in checks),
        F.count_if(all_of(map(F.col, ["complete", *checks]))).alias("sound_rows"),
    )
