"""Detect anomalies in cleaned trips: per-vendor speed drift and per-route duration outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.functions import clock
from tripsieve.operators.joins import filter_by_keys
from tripsieve.operators.quantiles import quantile, value_counts, with_cumulative_counts
from tripsieve.operators.reshape import explode_records
from tripsieve.schema import PICKUP, ROUTE_KEYS
from tripsieve.sources.scratch import materialize


def monthly_drift(timed_trips: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between a vendor's speeds in consecutive months.

    Uses value counts of the four-decimal speeds, which have at most a million distinct values per month.
    """
    trips = timed_trips.withColumn("month", clock.month_number(F.col(PICKUP)))
    counts = value_counts(trips, ["vendorid", "month"], "avg_speed_mph")
    zero = F.lit(0).cast("bigint")
    samples = explode_records(
        [
            {"month": F.col("month"), "current": F.col("copies"), "previous": zero},
            {"month": F.col("month") + 1, "current": zero, "previous": F.col("copies")},
        ]
    )
    window = Window.partitionBy("vendorid", "month")
    current_cdf, previous_cdf = (
        F.try_divide(
            F.sum(count_col).over(window.orderBy("avg_speed_mph")),
            F.sum(count_col).over(window),
        )
        for count_col in ("current", "previous")
    )
    cdf_diffs = counts.select("vendorid", "avg_speed_mph", samples).withColumn(
        "gap", F.abs(current_cdf - previous_cdf)
    )
    monthly_stats = cdf_diffs.groupBy("vendorid", "month").agg(
        F.sum("current").alias("trip_count"),
        F.sum("previous").alias("previous_count"),
        F.max("gap").alias("drift"),
    )
    return monthly_stats.where(F.col("drift").isNotNull()).select(
        "vendorid",
        clock.format_month(F.col("month")).alias("pickup_month"),
        "trip_count",
        "previous_count",
        "drift",
    )


def route_duration_stats(trips: DataFrame) -> DataFrame:
    """Compute each route's ``trip_count``, median duration and median absolute deviation (MAD)."""
    by_duration = with_cumulative_counts(
        value_counts(trips, ROUTE_KEYS, "duration_sec"), ROUTE_KEYS, "duration_sec"
    )
    medians = by_duration.withColumn(
        "median_sec", quantile("duration_sec", 50).over(Window.partitionBy(*ROUTE_KEYS))
    )
    deviations = medians.withColumn(
        "deviation", F.abs(F.col("duration_sec") - F.col("median_sec"))
    )
    by_deviation = with_cumulative_counts(deviations, ROUTE_KEYS, "deviation")
    return by_deviation.groupBy(*ROUTE_KEYS, "median_sec").agg(
        F.sum("copies").alias("trip_count"),
        quantile("deviation", 50).alias("spread_sec"),
    )


def duration_outliers(
    timed_trips: DataFrame, mad_threshold: float = 5, min_trips: int = 10
) -> DataFrame:
    """Return the trips whose duration is more than ``mad_threshold`` MADs from their route's median."""
    trips = materialize(
        timed_trips.select(*ROUTE_KEYS, PICKUP, "duration_sec"), "durations"
    )
    route_stats = route_duration_stats(trips).where(
        (F.col("trip_count") >= min_trips) & (F.col("spread_sec") > 0)
    )
    is_outlier = (
        F.abs(F.col("duration_sec") - F.col("median_sec"))
        > F.col("spread_sec") * mad_threshold
    )
    return filter_by_keys(
        trips, route_stats.drop("trip_count"), ROUTE_KEYS, F.col(PICKUP)
    ).where(is_outlier)
