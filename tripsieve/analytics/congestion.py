"""Traffic congestion metrics by location and time."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.functions import clock
from tripsieve.functions.clock import SECONDS_PER_HOUR
from tripsieve.functions.rounding import fixed_point_mean
from tripsieve.operators.periods import split_by_period
from tripsieve.operators.speed_totals import (
    TOTAL_TYPES,
    merge_total_aggregates,
    mean_speed,
    speed_totals,
)
from tripsieve.schema import PICKUP

_NIGHT_HOURS = (0, 5)


def zone_speeds_against_night(trips: DataFrame) -> DataFrame:
    """Compare mean speed by pickup zone, weekday and hour with the zone's night-time mean speed."""
    totals = speed_totals(trips, "pulocationid", "pickup_dow", "pickup_hour")
    is_night = F.col("pickup_hour").between(*_NIGHT_HOURS)
    zone_window = Window.partitionBy("pulocationid")
    night_count, night_units = (
        F.sum(F.when(is_night, F.col(column))).over(zone_window)
        for column in TOTAL_TYPES
    )
    speed_cols = {
        "mean_speed_mph": mean_speed(),
        "night_speed_mph": fixed_point_mean(night_units, night_count),
    }
    return (
        totals.withColumns(speed_cols)
        .withColumn("speed_ratio", F.try_divide(*speed_cols))
        .drop("speed_units")
    )


def time_weighted_speeds(timed_trips: DataFrame) -> DataFrame:
    """Compute miles divided by driving time per hour of day, prorating each trip across the hours it spans."""
    segments = split_by_period(timed_trips, SECONDS_PER_HOUR)
    segment_sec = F.col("until_sec") - F.col("from_sec")
    hourly_totals = segments.groupBy(F.pmod("period", 24).alias("hour_of_day")).agg(
        F.count("*").alias("trip_count"),
        F.sum(segment_sec).alias("driven_sec"),
        F.sum(F.col("trip_distance") * segment_sec / F.col("duration_sec")).alias(
            "driven_miles"
        ),
    )
    return hourly_totals.withColumn(
        "speed_mph", F.col("driven_miles") / (F.col("driven_sec") / SECONDS_PER_HOUR)
    )


def slow_episodes(
    timed_trips: DataFrame,
    threshold_ratio: Fraction = Fraction(3, 4),
    min_hours: int = 2,
) -> DataFrame:
    """Find runs of consecutive hours in which a borough's mean speed is below ``threshold_ratio`` of its baseline.

    The baseline is the borough's mean speed at that hour of day. The window functions operate on
    hourly aggregates, so they process at most 24 rows per borough per day.
    """
    clock_hour = clock.period_number(F.col(PICKUP), SECONDS_PER_HOUR).alias(
        "clock_hour"
    )
    hourly_totals = speed_totals(timed_trips, "pickup_borough", clock_hour)

    baseline_window = Window.partitionBy("pickup_borough", F.pmod("clock_hour", 24))
    baseline_count, baseline_units = (
        F.sum(column).over(baseline_window).cast("decimal(19,0)")
        for column in TOTAL_TYPES
    )
    # Cross-multiply to compare the two means exactly.
    threshold = baseline_units * F.col("trip_count") * threshold_ratio.numerator
    is_slow = (
        baseline_count * F.col("speed_units") * threshold_ratio.denominator < threshold
    )
    slow_hours = hourly_totals.withColumn("is_slow", is_slow).where("is_slow")

    row_number = F.row_number().over(
        Window.partitionBy("pickup_borough").orderBy("clock_hour")
    )
    episodes = (
        slow_hours.withColumn("run", F.col("clock_hour") - row_number)
        .groupBy("pickup_borough", "run")
        .agg(
            F.min("clock_hour").alias("clock_hour"),
            F.count("*").alias("hour_count"),
            *merge_total_aggregates()
        )
    )
    return episodes.where(F.col("hour_count") >= min_hours).select(
        "pickup_borough",
        clock.from_epoch_seconds(F.col("clock_hour") * SECONDS_PER_HOUR).alias(
            "first_hour"
        ),
        "hour_count",
        "trip_count",
        mean_speed().alias("mean_speed_mph"),
    )
