"""Fleet metrics: concurrent trips, net flow by zone, and revenue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.functions import clock
from tripsieve.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from tripsieve.functions.values import is_finite
from tripsieve.operators.periods import split_by_period
from tripsieve.operators.reshape import explode_records
from tripsieve.schema import DROPOFF, PICKUP


def net_flows(timed_trips: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per zone and hour, with a running total that resets at midnight."""
    events = explode_records(
        {
            "locationid": F.col(zone_col),
            "hour": clock.period_number(F.col(time_col), SECONDS_PER_HOUR),
            "arrives": F.lit(is_arrival),
        }
        for zone_col, time_col, is_arrival in [
            ("pulocationid", PICKUP, False),
            ("dolocationid", DROPOFF, True),
        ]
    )
    hourly_counts = (
        timed_trips.select(events)
        .groupBy("locationid", "hour")
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
    )
    net_flow = F.col("arrivals") - F.col("departures")
    zone_day_window = Window.partitionBy(
        "locationid", clock.floor_div(F.col("hour"), 24)
    ).orderBy("hour")
    return hourly_counts.select(
        "locationid",
        clock.from_epoch_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
        "departures",
        "arrivals",
        net_flow.alias("net_flow"),
        F.sum(net_flow).over(zone_day_window).alias("day_balance"),
    )


def daily_peaks(timed_trips: DataFrame) -> DataFrame:
    """Return each date's peak concurrent trip count, when it was first reached, and the total seconds driven.

    Trips are split at midnight so each date can be processed independently. Start and end events are
    pre-aggregated per second, which limits each running-sum window partition to 86,401 rows.
    """
    deltas = explode_records(
        [
            {"second": F.col("from_sec"), "change": F.lit(1)},
            {"second": F.col("until_sec"), "change": F.lit(-1)},
        ]
    )
    events = split_by_period(timed_trips, SECONDS_PER_DAY).select(
        F.col("period").alias("day"), deltas
    )
    deltas_by_second = events.groupBy("day", "second").agg(
        F.sum("change").alias("change")
    )
    concurrent_trips = F.sum("change").over(Window.partitionBy("day").orderBy("second"))
    daily_stats = (
        deltas_by_second.withColumn("under_way", concurrent_trips)
        .groupBy("day")
        .agg(
            F.max("under_way").alias("peak_trips"),
            F.min_by("second", F.struct(-F.col("under_way"), "second")).alias(
                "peak_second"
            ),
            F.sum(-F.col("change") * F.col("second")).alias("occupied_sec"),
        )
    )
    return daily_stats.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("service_date"),
        "peak_trips",
        clock.from_epoch_seconds(
            F.col("day") * SECONDS_PER_DAY + F.col("peak_second")
        ).alias("peak_time"),
        "occupied_sec",
    )


def revenue_trend(timed_trips: DataFrame) -> DataFrame:
    """Compute daily trip count and revenue per borough, with 7-day rolling and 7-day lagged revenue."""
    trip_revenue = F.when(
        is_finite(F.col("total_amount")), F.col("total_amount")
    ).otherwise(0.0)
    daily_totals = timed_trips.groupBy(
        "pickup_borough", F.col(PICKUP).cast("date").alias("day")
    ).agg(F.count("*").alias("trip_count"), F.sum(trip_revenue).alias("revenue"))
    borough_window = Window.partitionBy("pickup_borough").orderBy(F.unix_date("day"))
    return daily_totals.select(
        "pickup_borough",
        clock.format_date(F.col("day")).alias("pickup_date"),
        "trip_count",
        "revenue",
        F.sum("revenue").over(borough_window.rangeBetween(-6, 0)).alias("revenue_7d"),
        F.sum("revenue")
        .over(borough_window.rangeBetween(-7, -7))
        .alias("revenue_week_before"),
    )
