"""Low-cardinality categorical trip features for use as grouping keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.functions import clock


def band(value: Column, buckets_per_doubling: int) -> Column:
    """Return the value's log-scale bucket index."""
    return F.floor(F.log2(value + 1) * buckets_per_doubling)


def with_categorical_features(trips: DataFrame) -> DataFrame:
    """Add ``is_weekend`` and fine- and coarse-grained distance buckets."""
    miles = F.col("trip_distance")
    return trips.withColumns(
        {
            "is_weekend": clock.is_weekend(F.col("pickup_dow")),
            "distance_band": band(miles, 4),
            "distance_class": band(miles, 2),
        }
    )
