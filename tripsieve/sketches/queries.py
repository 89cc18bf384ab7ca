"""Approximate queries and sampling over a dataset directory. Sketches are written to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from tripsieve.dataset import Dataset
from tripsieve.sketches import summaries
from tripsieve.sketches.sampling import sample_by_hour
from tripsieve.sketches.screening import flag_resent_trips
from tripsieve.sources.parquet import replace_partitions, write_table
from tripsieve.sources.scratch import scratch_folder


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles for each pickup zone, per month and across all months."""
    sketches = summaries.speed_sketches(Dataset(spark, data_dir).timed_trips)
    return summaries.speed_quantiles(
        write_table(sketches, scratch_folder(spark, "speed-sketches"))
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trip and route counts, per monthly file and cumulatively."""
    sketches = summaries.distinct_sketches(Dataset(spark, data_dir).raw_trips)
    stored_sketches = replace_partitions(
        sketches, scratch_folder(spark, "distinct-sketches"), "file_month"
    )
    return summaries.distinct_estimates(stored_sketches)


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes with at least 0.2% of the raw rows, as a quick skew check before cleaning."""
    return summaries.frequent_routes(Dataset(spark, data_dir).raw_trips)


def screen_resent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips in each monthly file whose hash matches a trip from an earlier file."""
    return flag_resent_trips(
        Dataset(spark, data_dir).raw_trips, scratch_folder(spark, "trip-hashes")
    )


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample up to 100 cleaned trips per pickup hour, with weights that sum to that hour's trip count."""
    dataset = Dataset(spark, data_dir)
    return sample_by_hour(dataset.raw_trips, dataset.zones, seed=seed)
