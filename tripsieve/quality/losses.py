"""Row loss metrics for the cleaning rules, by stage, vendor and threshold."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.functions.rounding import fixed_point_mean
from tripsieve.functions.values import all_of, is_complete
from tripsieve.operators.cleaning import clean
from tripsieve.operators.reshape import explode_records
from tripsieve.operators.rules import (
    TripLimits,
    count_failures,
    range_rules,
    speed_rule,
    trip_speed,
    with_duration,
)
from tripsieve.operators.speed_totals import speed_totals
from tripsieve.operators.zones import ENDPOINT_ID_COLUMNS, with_zone_match_counts
from tripsieve.schema import CORE_COLUMNS, CORE_TYPES


def funnel(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the rows remaining after each cleaning stage, using one scan and one shuffle."""
    trips = with_zone_match_counts(
        with_duration(raw_trips.groupBy(*CORE_COLUMNS).count()), zones
    )
    has_required_values = is_complete(CORE_TYPES)
    is_valid = has_required_values & all_of(range_rules().values())
    zone_match_count = F.col("pickup_listings") * F.col("dropoff_listings")
    rows_per_trip = {
        "raw": F.col("count"),
        "complete": F.when(has_required_values, F.col("count")),
        "distinct": F.when(has_required_values, 1),
        "valid": F.when(is_valid, 1),
        "pickup_zone": F.when(is_valid, F.col("pickup_listings")),
        "dropoff_zone": F.when(is_valid, zone_match_count),
        "speed": F.when(is_valid & speed_rule(), zone_match_count),
    }
    totals = trips.agg(
        *(
            F.coalesce(F.sum(row_count), F.lit(0)).alias(stage)
            for stage, row_count in rows_per_trip.items()
        )
    )
    previous_counts = [F.lit(None).cast("bigint"), *map(F.col, rows_per_trip)]
    return totals.select(
        explode_records(
            {
                "stage_no": F.lit(index + 1).cast("bigint"),
                "stage": stage,
                "row_count": F.col(stage),
                "row_change": F.col(stage) - previous_counts[index],
            }
            for index, stage in enumerate(rows_per_trip)
        )
    )


def violations_by_vendor(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count rule violations per vendor and monthly file. A row is counted once for each rule it violates."""
    range_checks = range_rules()
    checks = {
        "bad_distance": range_checks["distance"],
        "bad_duration": range_checks["duration"],
        "bad_amount": range_checks["fare"] & range_checks["total"],
        "unknown_zone": all_of(
            F.col(f"{endpoint}_listings") > 0 for endpoint in ENDPOINT_ID_COLUMNS
        ),
        "too_fast": (F.col("duration_sec") <= 0) | speed_rule(),
    }
    trips = with_zone_match_counts(with_duration(raw_trips), zones)
    return count_failures(
        trips, ["file_month", "vendorid"], is_complete(CORE_TYPES), checks
    )


def lookup_coverage(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the lookup entries and trip references for each zone id."""
    trip_refs = raw_trips.select(
        explode_records(
            {"locationid": F.col(id_column), "seen_as": endpoint}
            for endpoint, id_column in ENDPOINT_ID_COLUMNS.items()
        )
    )
    all_refs = trip_refs.unionByName(
        zones.select("locationid", F.lit("listing").alias("seen_as"))
    ).dropna()
    counts = all_refs.groupBy("locationid").agg(
        F.count_if(F.col("seen_as") == "listing").alias("listings"),
        *(
            F.count_if(F.col("seen_as") == endpoint).alias(f"{endpoint}_rows")
            for endpoint in ENDPOINT_ID_COLUMNS
        ),
    )
    status = (
        F.when(F.col("listings") == 0, "unknown")
        .when(F.col("listings") > 1, "repeated")
        .when(F.col("pickup_rows") + F.col("dropoff_rows") == 0, "unused")
        .otherwise("ok")
    )
    return counts.withColumn("status", status)


def limit_sensitivity(
    raw_trips: DataFrame,
    zones: DataFrame,
    distances: Sequence[int] = (100, 200, 400),
    durations: Sequence[int] = (10_800, 21_600, 86_400),
    speeds: Sequence[int] = (70, 100, 150),
) -> DataFrame:
    """Compute the trip count and mean speed for every combination of distance, duration and speed limits.

    Trips are cleaned once with the loosest limits and pre-aggregated by the strictest limits they
    satisfy. Each combination is then rolled up from this small set of partial aggregates.
    """

    def strictest_passing_limit(limits: Sequence[int], predicate) -> Column:
        return F.coalesce(
            *(F.when(predicate(limit), limit) for limit in sorted(limits))
        )

    limit_buckets = {
        "max_distance": strictest_passing_limit(
            distances, lambda limit: F.col("trip_distance") < limit
        ),
        "max_duration_sec": strictest_passing_limit(
            durations, lambda limit: F.col("duration_sec") <= limit
        ),
        "max_speed_mph": strictest_passing_limit(
            speeds, lambda limit: trip_speed() <= limit
        ),
    }
    trips = clean(
        raw_trips, zones, TripLimits(max(distances), max(durations), max(speeds))
    )
    totals = speed_totals(trips.withColumns(limit_buckets), *limit_buckets)

    def aggregate_scenario(limits: dict[str, int]) -> Column:
        within_limits = F.expr(
            " AND ".join(f"{name} <= {limit:d}" for name, limit in limits.items())
        )
        trip_count, speed_units = (
            F.sum(F.when(within_limits, F.col(column)))
            for column in ("trip_count", "speed_units")
        )
        return F.struct(
            *(
                F.lit(limit).cast("bigint").alias(name)
                for name, limit in limits.items()
            ),
            F.coalesce(trip_count, F.lit(0)).alias("trip_count"),
            fixed_point_mean(speed_units, trip_count).alias("mean_speed_mph"),
        )

    scenarios = (
        aggregate_scenario(dict(zip(limit_buckets, limits)))
        for limits in product(distances, durations, speeds)
    )
    return totals.agg(F.array(*scenarios).alias("outcomes")).select(
        F.inline("outcomes")
    )
