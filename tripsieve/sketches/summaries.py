"""Compact monthly sketches that can be stored and merged later without rescanning the trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.functions import clock
from tripsieve.operators.rules import drop_incomplete
from tripsieve.schema import CORE_COLUMNS, PICKUP, ROUTE_KEYS

# A KLL sketch of this size takes about 10 kB and has a rank error below 0.7% at 99% confidence.
_KLL_SIZE = 400

# A HyperLogLog sketch with 2^17 registers takes at most 128 kB and has a standard error of 0.3%.
_HLL_LOG_REGISTERS = 17


def speed_sketches(timed_trips: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of speeds for each pickup zone and month."""
    sketches = timed_trips.groupBy(
        "pulocationid", clock.month_number(F.col(PICKUP)).alias("pickup_month")
    ).agg(
        F.count("*").alias("trip_count"),
        F.kll_sketch_agg_double("avg_speed_mph", _KLL_SIZE).alias("sketch"),
    )
    return sketches.withColumn(
        "pickup_month", clock.format_month(F.col("pickup_month"))
    )


def speed_quantiles(
    sketches: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Estimate percentiles from each sketch, plus a rollup per zone with ``pickup_month`` set to ``all``."""
    merged = sketches.groupBy("pulocationid").agg(
        F.lit("all").alias("pickup_month"),
        F.sum("trip_count").alias("trip_count"),
        F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )
    estimates = (
        F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}_mph")
        for p in percentiles
    )
    return sketches.unionByName(merged).select(
        "pulocationid", "pickup_month", "trip_count", *estimates
    )


def distinct_sketches(raw_trips: DataFrame) -> DataFrame:
    """Count complete rows and build HyperLogLog sketches of trips and routes for each monthly file."""
    by_file_month = drop_incomplete(raw_trips).groupBy("file_month")
    return by_file_month.agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64(*CORE_COLUMNS), _HLL_LOG_REGISTERS).alias("trips"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE_KEYS), _HLL_LOG_REGISTERS).alias("routes"),
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of trips and routes."""
    # One row per calendar month, so this unpartitioned window stays small for any number of trips.
    cumulative_window = Window.orderBy("file_month")
    sketch_columns = ("trips", "routes")
    return sketches.select(
        "file_month",
        "row_count",
        *(
            F.hll_sketch_estimate(name).alias(f"month_{name}")
            for name in sketch_columns
        ),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_so_far"
            )
            for name in sketch_columns
        ),
    )


def frequent_routes(raw_trips: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Return routes that account for at least ``1 / one_in_n`` of the raw rows with both zone IDs.

    Map-side aggregation reduces each task's rows to a count per route before the shuffle. That costs
    no more than a sketch would, so the counts are exact.
    """
    route_counts = (
        raw_trips.select(*ROUTE_KEYS)
        .dropna()
        .groupBy(*ROUTE_KEYS)
        .agg(F.count("*").alias("estimated_rows"))
    )
    route_counts = route_counts.withColumn(
        "total_rows", route_counts.agg(F.sum("estimated_rows")).scalar()
    )
    return route_counts.where(F.col("estimated_rows") * one_in_n >= F.col("total_rows"))
