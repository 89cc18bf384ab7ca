"""Analytics queries over the cleaned trips in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tripsieve.analytics import congestion, fleet, recent, routes, speeds
from tripsieve.dataset import Dataset


def speed_percentiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact speed percentiles per pickup hour to show the distribution beyond the mean."""
    return speeds.percentiles_by_hour(Dataset(spark, data_dir).cleaned_trips)


def clipped_hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sigma-clipped mean speed per pickup hour, excluding outliers beyond three standard deviations."""
    return speeds.sigma_clipped_means(Dataset(spark, data_dir).cleaned_trips)


def speed_rounding_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose speed depends on the rounding method, a common cause of output mismatches."""
    return speeds.rounding_differences(Dataset(spark, data_dir).cleaned_trips)


def zone_weekday_hour_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure congestion as speed by pickup zone, weekday and hour relative to the zone's night-time speed."""
    return congestion.zone_speeds_against_night(Dataset(spark, data_dir).cleaned_trips)


def time_weighted_hourly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic speed per hour of day, computed as total miles divided by total driving time."""
    return congestion.time_weighted_speeds(Dataset(spark, data_dir).timed_trips)


def recent_zone_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with the speed of trips that ended in its pickup zone in the preceding 30 minutes."""
    return recent.recent_zone_speeds(Dataset(spark, data_dir).timed_trips)


def slow_traffic_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive hours in which a borough's mean speed was below 75% of its baseline."""
    return congestion.slow_episodes(Dataset(spark, data_dir).timed_trips)


def borough_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, miles and speed per borough pair, with pickup and dropoff subtotals and a grand total."""
    return routes.borough_flows(Dataset(spark, data_dir).cleaned_trips)


def top_routes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes per hour of day, with their speed and share of trips."""
    return routes.busiest_routes(Dataset(spark, data_dir).cleaned_trips)


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical and high-percentile trip durations per route, for rush hours and off-peak hours."""
    return routes.travel_times(Dataset(spark, data_dir).cleaned_trips)


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cab surplus or deficit (arrivals minus departures) per zone and hour, with a daily running total."""
    return fleet.net_flows(Dataset(spark, data_dir).timed_trips)


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day, a lower bound on fleet size."""
    return fleet.daily_peaks(Dataset(spark, data_dir).timed_trips)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip count and revenue per borough, with 7-day rolling and 7-day lagged revenue."""
    return fleet.revenue_trend(Dataset(spark, data_dir).timed_trips)
