"""Validate each export independently to catch errors that comparing exports would miss."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.functions import clock
from tripsieve.functions.rounding import FIXED_POINT_SCALE, fixed_point_mean
from tripsieve.functions.speed import validated_speed
from tripsieve.functions.values import all_of, binary_exponent, is_complete, is_finite
from tripsieve.operators.joins import broadcast_if_small
from tripsieve.operators.rules import count_failures, range_rules
from tripsieve.operators.zones import ENDPOINT_ID_COLUMNS, zones_for_endpoint
from tripsieve.schema import CLEANED_TYPES

_UNSHIFTED_BITS = 45


def audit_rules(export_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the rows in each export that fail each validation check for cleaned trips."""
    trips = export_trips
    for endpoint in ENDPOINT_ID_COLUMNS:
        zone_lookup = zones_for_endpoint(zones, endpoint).distinct()
        trips = trips.join(
            broadcast_if_small(
                zone_lookup.withColumn(f"{endpoint}_listed", F.lit(True))
            ),
            zone_lookup.columns,
            "left",
        )

    expected_speed = validated_speed(F.col("trip_distance"), F.col("duration_sec"))
    checks = {
        "out_of_range": all_of(range_rules().values()),
        "bad_calendar": _is_calendar_valid(),
        "bad_zone": all_of(
            F.col(f"{endpoint}_listed") for endpoint in ENDPOINT_ID_COLUMNS
        ),
        "bad_speed": expected_speed == F.col("avg_speed_mph"),
    }
    return count_failures(trips, ["export_id"], is_complete(CLEANED_TYPES), checks)


def _is_calendar_valid() -> Column:
    date_str = F.col("pickup_date")
    is_iso_date = date_str.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    weekday_matches = clock.day_of_week(date_str.try_cast("date")) == F.col(
        "pickup_dow"
    )
    return is_iso_date & weekday_matches & F.col("pickup_hour").between(0, 23)


def _recompute_mean_speeds(export_trips: DataFrame, keys: list[str]) -> DataFrame:
    """Compute ``trip_rows`` and the ``mean`` speed per key using an exact fixed-point sum.

    Speeds are rounded to four decimal places, half away from zero; non-finite speeds contribute 0. Exports
    may contain extreme values, so those that would overflow a 64-bit integer are right-shifted, which drops
    only zero bits, and summed separately for each shift.
    """
    speed = F.when(is_finite(F.col("avg_speed_mph")), F.col("avg_speed_mph")).otherwise(
        0.0
    )
    shift = F.when(F.abs(speed) < float(2**_UNSHIFTED_BITS), 0).otherwise(
        binary_exponent(speed) - _UNSHIFTED_BITS
    )
    scaled_trips = export_trips.withColumn("shift", shift).withColumn(
        "scaled", speed / F.pow(2, "shift") * FIXED_POINT_SCALE
    )
    scaled = F.col("scaled")
    nearest = F.rint("scaled")
    rounded = F.when(
        F.abs(scaled - nearest) == 0.5, scaled + F.signum(scaled) / 2
    ).otherwise(nearest)
    partial_sums = scaled_trips.groupBy(*keys, "shift").agg(
        F.count("*").alias("trip_rows"),
        F.sum(rounded.cast("bigint").cast("decimal(38,0)")).alias("units"),
    )
    # The collected list is bounded: a double has fewer than 1,000 possible shifts.
    sums_by_key = partial_sums.groupBy(keys).agg(
        F.sum("trip_rows").alias("trip_rows"),
        F.collect_list(F.struct("units", "shift")).alias("parts"),
    )
    total = F.udf(_total_as_double, "double", useArrow=False)("parts")
    return sums_by_key.select(
        *keys, "trip_rows", fixed_point_mean(total, F.col("trip_rows")).alias("mean")
    )


def _total_as_double(parts: list[tuple]) -> float:
    total = sum(int(units) << shift for units, shift in parts)
    try:
        return float(total)
    except OverflowError:
        return math.inf if total > 0 else -math.inf


def audit_hourly(export_trips: DataFrame, export_hourly: DataFrame) -> DataFrame:
    """Return the hours for which an export's hourly table is inconsistent with its trips."""
    group_keys = ["export_id", "pickup_hour"]
    recomputed = _recompute_mean_speeds(export_trips, group_keys)
    # Union and group so that null hours match, which they would not in an equi-join.
    combined = recomputed.unionByName(export_hourly, allowMissingColumns=True)
    hourly_checks = combined.groupBy(group_keys).agg(
        F.coalesce(F.sum("trip_rows"), F.lit(0)).alias("trip_rows"),
        F.count_if(F.col("trip_rows").isNull()).alias("hourly_rows"),
        (F.max("trip_count") == F.max("trip_rows")).alias("count_is_right"),
        (F.max("avg_speed_mph") == F.max("mean")).alias("mean_is_right"),
    )
    failure_reason = (
        F.when(F.col("hourly_rows") == 0, "no_hourly_row")
        .when(F.col("hourly_rows") > 1, "repeated_hour")
        .when(F.col("trip_rows") == 0, "no_trips")
        .when(~F.col("count_is_right").eqNullSafe(True), "wrong_count")
        .when(~F.col("mean_is_right").eqNullSafe(True), "wrong_mean")
    )
    return hourly_checks.select(
        *group_keys, "trip_rows", "hourly_rows", failure_reason.alias("problem")
    ).dropna(subset="problem")
