"""Deterministic stratified sampling of cleaned trips, with equal allocation per hour of the day."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.operators.cleaning import deduplicate_trips, with_derived_columns
from tripsieve.operators.rules import filter_valid_trips
from tripsieve.operators.zones import join_trip_zones, number_zone_duplicates
from tripsieve.schema import CLEANED_COLUMNS, CORE_COLUMNS


def sample_by_hour(
    raw_trips: DataFrame, zones: DataFrame, samples_per_hour: int = 100, seed: int = 0
) -> DataFrame:
    """Sample cleaned trips without replacement, adding the hour's trip count and a sampling weight.

    Each row gets a sort key between 0 and 1 from a hash of the seed and its key columns, and the rows with
    the lowest sort keys in each hour are selected. The sample is independent of row order and partitioning.
    """
    trips = deduplicate_trips(filter_valid_trips(raw_trips))
    trips = with_derived_columns(
        join_trip_zones(
            trips, number_zone_duplicates(zones), ("borough", "zone", "listing_no")
        )
    )
    key_columns = [*CORE_COLUMNS, "pickup_listing_no", "dropoff_listing_no"]
    sort_key = F.xxhash64(F.lit(seed).cast("bigint"), *key_columns) / float(2**64) + 0.5

    # Safe to broadcast: at most 24 rows.
    hourly_counts = F.broadcast(
        trips.groupBy("pickup_hour").agg(F.count("*").alias("hour_trips"))
    )
    # Pre-filter so that only likely candidates are sorted. The probability that this threshold cuts an
    # hour to fewer than ``samples_per_hour`` rows is under 10^-21 (Chernoff bound).
    expected_candidates = (math.sqrt(samples_per_hour) + 10) ** 2
    candidates = trips.join(hourly_counts, "pickup_hour").where(
        sort_key * F.col("hour_trips") <= expected_candidates
    )

    row_number = F.row_number().over(
        Window.partitionBy("pickup_hour").orderBy(sort_key, *key_columns)
    )
    weight = F.col("hour_trips") / F.least("hour_trips", F.lit(samples_per_hour))
    sampled = candidates.withColumn("place", row_number).where(
        F.col("place") <= samples_per_hour
    )
    return sampled.select(*CLEANED_COLUMNS, "hour_trips", weight.alias("weight"))
