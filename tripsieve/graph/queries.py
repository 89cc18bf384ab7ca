"""Graph queries over the cleaned trips of a dataset."""

from pyspark.sql import DataFrame, SparkSession

from tripsieve.dataset import Dataset
from tripsieve.graph.districts import districts
from tripsieve.graph.paths import fastest_paths, route_legs
from tripsieve.graph.rank import compute_pagerank


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank, weighted by the number of trips on each route."""
    return compute_pagerank(Dataset(spark, data_dir).cleaned_trips)


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times between zones over observed routes, including pairs with no direct trips."""
    return fastest_paths(route_legs(Dataset(spark, data_dir).cleaned_trips))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities (districts) of zones that mostly exchange trips with each other."""
    return districts(Dataset(spark, data_dir).cleaned_trips)
