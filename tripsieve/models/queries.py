"""Entry points that train the models on a data directory. Models and reports are written to a new scratch folder."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripsieve.dataset import Dataset
from tripsieve.models import predictions
from tripsieve.models.anomalies import rank_anomalies
from tripsieve.models.demand import forecast_week
from tripsieve.models.rhythms import cluster_hourly_profiles
from tripsieve.models.tariff import fit_tariffs
from tripsieve.sources.scratch import scratch_folder


def fit_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's effective tariff: base fare, price per mile and price per minute."""
    return fit_tariffs(Dataset(spark, data_dir).timed_trips)


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip durations for every fifth day of the month, training on the remaining days."""
    return predictions.predict_durations(
        Dataset(spark, data_dir).timed_trips, scratch_folder(spark, "durations")
    )


def predict_cash_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of cash payment for trips on every fifth day of the month."""
    return predictions.predict_cash(
        Dataset(spark, data_dir).timed_trips, scratch_folder(spark, "cash")
    )


def impute_passenger_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate passenger counts for trips that cleaning drops for a null count, and for holdout trips."""
    dataset = Dataset(spark, data_dir)
    return predictions.impute_passengers(
        dataset.raw_trips, dataset.zones, scratch_folder(spark, "passengers")
    )


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by hourly pickup profile, such as commuter, office, nightlife and airport."""
    return cluster_hourly_profiles(
        Dataset(spark, data_dir).cleaned_trips, scratch_folder(spark, "rhythms")
    )


def forecast_zone_demand(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = dt.date(2024, 4, 24),
    training_weeks: int = 25,
) -> DataFrame:
    """Return a week of forecast and actual pickups for every zone and hour."""
    trips = Dataset(spark, data_dir).timed_trips
    return forecast_week(
        trips, first_day, training_weeks, scratch_folder(spark, "demand")
    )


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cleaned trips by how far their distance, duration and fare deviate from their peer groups."""
    return rank_anomalies(
        Dataset(spark, data_dir).timed_trips, scratch_folder(spark, "anomalies")
    )
