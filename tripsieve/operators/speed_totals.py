"""Mean speeds that are bit-for-bit reproducible regardless of partitioning.

*Totals* are partial aggregates: ``trip_count`` and ``speed_units``, the fixed-point speed sum in ten-thousandths.
They can be merged across tasks, files and runs, and are converted to a mean only in the final step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.functions.rounding import fixed_point_mean, to_fixed_point
from tripsieve.schema import HOURLY_TYPES

TOTAL_TYPES = {"trip_count": "bigint", "speed_units": "bigint"}


def speed_total_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute totals from cleaned trips."""
    return [
        F.count("*").alias("trip_count"),
        F.sum(to_fixed_point(F.col("avg_speed_mph"))).alias("speed_units"),
    ]


def merge_total_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial totals."""
    return [F.sum(name).alias(name) for name in TOTAL_TYPES]


def speed_totals(trips: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate cleaned trips into totals per key."""
    return trips.groupBy(*keys).agg(*speed_total_aggregates())


def merge_totals(totals: DataFrame, *keys: str | Column) -> DataFrame:
    """Merge the totals that share a key."""
    return totals.groupBy(*keys).agg(*merge_total_aggregates())


def mean_speed() -> Column:
    """Compute the mean speed from a row of totals."""
    return fixed_point_mean(F.col("speed_units"), F.col("trip_count"))


def hourly_from_totals(totals: DataFrame) -> DataFrame:
    """Build the hourly table from totals with one row per ``pickup_hour``."""
    return totals.withColumn("avg_speed_mph", mean_speed()).select(*HOURLY_TYPES)


def hourly_speeds(trips: DataFrame) -> DataFrame:
    """Compute the trip count and unweighted mean speed for each hour of the day that has trips."""
    return hourly_from_totals(speed_totals(trips, "pickup_hour"))
