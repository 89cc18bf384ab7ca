"""Estimate each month's tariff from its fares by least squares regression."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.functions import clock
from tripsieve.schema import PICKUP

# Distance and duration are treated as collinear when 1 - r^2 is at or below this threshold.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(
    timed_trips: DataFrame, fare_cutoff: float = 500, min_trips: int = 30
) -> DataFrame:
    """Return the fitted base fare, price per mile, price per minute and RMSE for each pickup month.

    Means and covariances are aggregated in one pass, and the regression is solved in closed form. The fit
    is null for months with too few trips, or where distance and duration are constant or collinear.
    """
    trips = timed_trips.where(F.col("fare_amount") < fare_cutoff).select(
        clock.month_number(F.col(PICKUP)).alias("month"),
        F.col("trip_distance").alias("miles"),
        (F.col("duration_sec") / 60).alias("minutes"),
        F.col("fare_amount").alias("fare"),
    )
    monthly_stats = trips.groupBy("month").agg(
        F.count("*").alias("trip_count"),
        (
            (F.min("miles") < F.max("miles")) & (F.min("minutes") < F.max("minutes"))
        ).alias("both_vary"),
        *(F.avg(name).alias(f"mean_{name}") for name in ("miles", "minutes", "fare")),
        *(
            F.var_pop(name).alias(f"var_{name}")
            for name in ("miles", "minutes", "fare")
        ),
        *(
            F.covar_pop(a, b).alias(f"{a}_{b}")
            for a, b in combinations(("miles", "minutes", "fare"), 2)
        ),
    )

    var_miles = F.col("var_miles")
    var_minutes = F.col("var_minutes")
    cov_miles_minutes = F.col("miles_minutes")
    cov_miles_fare = F.col("miles_fare")
    cov_minutes_fare = F.col("minutes_fare")
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    is_full_rank = F.col("both_vary") & (
        determinant > var_miles * var_minutes * _COLLINEARITY_TOLERANCE
    )
    divisor = F.when(is_full_rank & (F.col("trip_count") >= min_trips), determinant)
    coefficients = monthly_stats.withColumns(
        {
            "per_mile": (
                cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes
            )
            / divisor,
            "per_minute": (
                cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes
            )
            / divisor,
        }
    )

    per_mile = F.col("per_mile")
    per_minute = F.col("per_minute")
    residual_variance = (
        F.col("var_fare") - per_mile * cov_miles_fare - per_minute * cov_minutes_fare
    )
    return coefficients.select(
        clock.format_month(F.col("month")).alias("pickup_month"),
        "trip_count",
        (
            F.col("mean_fare")
            - per_mile * F.col("mean_miles")
            - per_minute * F.col("mean_minutes")
        ).alias("base_fare"),
        per_mile,
        per_minute,
        F.sqrt(F.when(residual_variance < 0, 0.0).otherwise(residual_variance)).alias(
            "rmse"
        ),
    )
