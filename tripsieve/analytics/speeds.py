"""Trip speed statistics: percentiles, sigma-clipped means and rounding differences."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.functions.rounding import (
    FIXED_POINT_SCALE,
    round_exact,
    round_half_up,
    round_scaled,
    to_fixed_point,
)
from tripsieve.operators.quantiles import quantile, value_counts, with_cumulative_counts
from tripsieve.operators.rules import trip_speed

_CLIPPED_SCHEMA = "pickup_hour bigint, trip_count bigint, kept_count bigint, rounds bigint, mean_speed_mph double, stddev_mph double"


def percentiles_by_hour(
    trips: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Return exact speed percentiles for each pickup hour, without interpolation."""
    ranked = with_cumulative_counts(
        value_counts(trips, ["pickup_hour"], "avg_speed_mph"),
        ["pickup_hour"],
        "avg_speed_mph",
    )
    return ranked.groupBy("pickup_hour").agg(
        F.sum("copies").alias("trip_count"),
        *(
            quantile("avg_speed_mph", percent).alias(f"p{percent}_mph")
            for percent in percentiles
        ),
    )


def sigma_clipped_means(trips: DataFrame, n_sigma: int = 3) -> DataFrame:
    """Return each hour's mean speed after iteratively removing outliers until convergence (sigma clipping).

    The trips are scanned once. All iterations run on an hourly histogram of four-decimal speeds, which
    has at most a million rows regardless of the number of trips.
    """
    counts = value_counts(
        trips.withColumn("units", to_fixed_point(F.col("avg_speed_mph"))),
        ["pickup_hour"],
        "units",
    )

    def clip_hour(hour_counts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([_sigma_clip(hour_counts.sort_values("units"), n_sigma)])

    return counts.groupBy("pickup_hour").applyInPandas(clip_hour, _CLIPPED_SCHEMA)


def _sigma_clip(counts: pd.DataFrame, n_sigma: int) -> dict:
    """Sigma-clip a sorted speed histogram. Integer arithmetic ensures that speeds exactly on a bound are kept."""
    units = counts["units"].to_numpy()
    frequencies = counts["copies"].to_numpy().astype(object)
    bigint_units = units.astype(object)
    prefix_moments = [
        np.cumsum(np.insert(frequencies * bigint_units**power, 0, 0))
        for power in range(3)
    ]

    start, end, iterations = 0, len(units), 0
    while True:
        count, total, sum_squares = (
            moment[end] - moment[start] for moment in prefix_moments
        )
        scaled_variance = count * sum_squares - total**2
        scaled_threshold = math.isqrt(n_sigma**2 * scaled_variance)
        lower_bound = -((scaled_threshold - total) // count)
        upper_bound = (total + scaled_threshold) // count
        clipped_range = max(start, units.searchsorted(lower_bound)), min(
            end, units.searchsorted(upper_bound, "right")
        )
        if clipped_range == (start, end):
            break
        (start, end), iterations = clipped_range, iterations + 1

    return {
        "pickup_hour": counts["pickup_hour"].iloc[0],
        "trip_count": prefix_moments[0][-1],
        "kept_count": count,
        "rounds": iterations,
        "mean_speed_mph": total / count / FIXED_POINT_SCALE,
        "stddev_mph": math.sqrt(scaled_variance) / count / FIXED_POINT_SCALE,
    }


def rounding_differences(trips: DataFrame) -> DataFrame:
    """Return the distance and duration pairs whose speed differs between the three rounding methods."""
    speed = trip_speed()
    # The methods only differ near a tie, so filtering first leaves few trips to shuffle and round in decimal.
    is_near_tie = F.abs(speed - round_scaled(speed)) * FIXED_POINT_SCALE > 0.499999
    pairs = (
        trips.where(is_near_tie)
        .groupBy("trip_distance", "duration_sec")
        .agg(F.count("*").alias("trip_count"))
    )
    rounded_speeds = {
        "exact_mph": round_exact(speed),
        "half_up_mph": round_half_up(speed),
        "scaled_mph": round_scaled(speed),
    }
    return pairs.withColumns(rounded_speeds).where(
        F.least(*rounded_speeds) != F.greatest(*rounded_speeds)
    )
