"""Traffic between zones and boroughs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.functions import clock
from tripsieve.operators.quantiles import quantile, value_counts, with_cumulative_counts
from tripsieve.operators.speed_totals import (
    merge_total_aggregates,
    mean_speed,
    speed_total_aggregates,
    speed_totals,
)
from tripsieve.schema import ROUTE_KEYS

RUSH_HOURS = (7, 8, 9, 16, 17, 18)

# Aggregation levels of the borough cube, indexed by grouping ID.
_GRAINS = ("pair", "pickup", "dropoff", "all")


def borough_flows(trips: DataFrame) -> DataFrame:
    """Aggregate trips, miles and mean speed by borough pair, with pickup and dropoff subtotals and a grand total."""
    keys = ["pickup_borough", "dropoff_borough"]
    # Pre-aggregate by borough pair, because the cube quadruples its input.
    pair_totals = trips.groupBy(keys).agg(
        *speed_total_aggregates(), F.sum("trip_distance").alias("total_miles")
    )
    cube = pair_totals.cube(*keys).agg(
        F.grouping_id().cast("int").alias("grain_no"),
        *merge_total_aggregates(),
        F.sum("total_miles").alias("total_miles"),
    )
    grain = F.get(F.lit(list(_GRAINS)), "grain_no").alias("grain")
    return cube.select(
        grain, *keys, "trip_count", "total_miles", mean_speed().alias("mean_speed_mph")
    )


def busiest_routes(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top routes by trip count for each pickup hour, with their share of that hour's trips.

    Ranking runs on route totals, whose row count is bounded by the zone lookup.
    """
    hour_window = Window.partitionBy("pickup_hour")
    ranked = speed_totals(trips, "pickup_hour", *ROUTE_KEYS).select(
        "pickup_hour",
        F.row_number()
        .over(hour_window.orderBy(F.desc("trip_count"), *ROUTE_KEYS))
        .cast("bigint")
        .alias("route_rank"),
        *ROUTE_KEYS,
        "trip_count",
        (F.col("trip_count") / F.sum("trip_count").over(hour_window)).alias(
            "hour_share"
        ),
        mean_speed().alias("mean_speed_mph"),
    )
    return ranked.where(F.col("route_rank") <= top_n)


def travel_times(trips: DataFrame) -> DataFrame:
    """Return each route's exact median and 95th percentile duration, in and outside weekday rush hours."""
    is_rush = ~clock.is_weekend(F.col("pickup_dow")) & F.col("pickup_hour").isin(
        *RUSH_HOURS
    )
    keys = [*ROUTE_KEYS, "period"]
    trips = trips.withColumn("period", F.when(is_rush, "rush").otherwise("other"))
    counts = value_counts(
        trips, keys, "duration_sec", F.sum("trip_distance").alias("miles")
    )
    ranked = with_cumulative_counts(counts, keys, "duration_sec")
    return ranked.groupBy(keys).agg(
        F.sum("copies").alias("trip_count"),
        (F.sum("miles") / F.sum("copies")).alias("mean_miles"),
        quantile("duration_sec", 50).alias("median_sec"),
        quantile("duration_sec", 95).alias("p95_sec"),
    )
