"""Forecast a week of pickups for every zone and hour."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.functions import clock
from tripsieve.functions.clock import SECONDS_PER_HOUR
from tripsieve.models.evaluation import report
from tripsieve.schema import PICKUP
from tripsieve.sources import storage
from tripsieve.sources.parquet import write_table
from tripsieve.sources.scratch import materialize

HOURS_PER_WEEK = 168

# A zone's hour-of-week count outweighs the citywide prior once this many trips are expected.
_PRIOR_TRIPS = 3


def forecast_week(
    timed_trips: DataFrame,
    first_day: dt.date,
    training_weeks: int,
    output_dir: str,
    peak_factor: float = 4,
    peak_allowance: float = 5,
) -> DataFrame:
    """Forecast the week starting on ``first_day`` from the preceding weeks, and return it with the actuals.

    The prior is the citywide weekly seasonality scaled to each zone's volume. It is updated with the zone's
    observed counts (a Poisson-gamma estimate), so high-volume zones keep their own seasonality and low-volume
    zones are not overfitted. Results and error metrics are written to the ``forecast`` and ``report`` subfolders.

    To limit the effect of one-off spikes, the highest count for each hour of the week is capped at ``peak_factor``
    times the mean of the other weeks plus ``peak_allowance`` trips. An infinite allowance disables the cap.
    """
    first_hour = (first_day - dt.date(1970, 1, 1)).days * 24
    counts = materialize(
        _weekly_counts(
            timed_trips, first_hour, training_weeks, peak_factor, peak_allowance
        ),
        "demand",
    )

    zone_totals = counts.groupBy("pulocationid").agg(
        *(F.sum(c).alias(f"zone_{c}") for c in ("past_trips", "usual_trips"))
    )
    all_slots = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    zone_slots = zone_totals.where(F.col("zone_past_trips") > 0).withColumn(
        "slot", all_slots
    )
    grid = zone_slots.join(counts, ["pulocationid", "slot"], "left").fillna(0)

    slot_window = Window.partitionBy("slot")
    city_share = (F.sum("usual_trips").over(slot_window) + 1) / (
        F.sum("zone_usual_trips").over(slot_window) + HOURS_PER_WEEK
    )
    expected = F.col("expected")
    correction = (F.col("usual_trips") + _PRIOR_TRIPS) / (expected + _PRIOR_TRIPS)
    forecast = grid.withColumn(
        "expected", F.col("zone_usual_trips") * city_share
    ).select(
        "pulocationid",
        clock.from_epoch_seconds(
            (F.col("slot").cast("bigint") + first_hour) * SECONDS_PER_HOUR
        ).alias("hour_start"),
        "actual_trips",
        (expected * correction / training_weeks).alias("forecast_trips"),
        (F.col("zone_past_trips") / (training_weeks * HOURS_PER_WEEK)).alias(
            "zone_mean"
        ),
        (F.col("past_trips") / training_weeks).alias("weekly_mean"),
    )
    saved_forecast = write_table(forecast, storage.join(output_dir, "forecast"))

    prediction_cols = ("forecast_trips", "zone_mean", "weekly_mean")
    metrics = (
        F.sum(F.pow(F.col(name) - F.col("actual_trips"), 2)).alias(f"{name}_sse")
        for name in prediction_cols
    )
    report(saved_forecast.agg(*metrics), output_dir, "zone demand")
    return saved_forecast.drop("zone_mean", "weekly_mean")


def _weekly_counts(
    timed_trips: DataFrame,
    first_hour: int,
    training_weeks: int,
    peak_factor: float,
    peak_allowance: float,
) -> DataFrame:
    """Count trips per zone and hour of the week (``slot``) for the training weeks and the forecast week.

    ``usual_trips`` is the training total with the busiest week's count capped.
    """
    hour = F.col("hour")
    trips = timed_trips.withColumn(
        "hour", clock.period_number(F.col(PICKUP), SECONDS_PER_HOUR) - first_hour
    )
    trips = trips.where(
        hour.between(-training_weeks * HOURS_PER_WEEK, HOURS_PER_WEEK - 1)
    )
    hourly_counts = trips.groupBy("pulocationid", "hour").count()

    past_count = F.when(hour < 0, F.col("count")).otherwise(0)
    non_peak_total = F.sum(past_count) - F.max(past_count)
    peak_cap = peak_allowance + peak_factor * F.try_divide(
        non_peak_total, F.lit(training_weeks - 1)
    )
    return hourly_counts.groupBy(
        "pulocationid", F.pmod(hour, HOURS_PER_WEEK).alias("slot")
    ).agg(
        F.sum(past_count).alias("past_trips"),
        (non_peak_total + F.least(F.max(past_count), peak_cap)).alias("usual_trips"),
        F.sum(F.col("count") - past_count).alias("actual_trips"),
    )
