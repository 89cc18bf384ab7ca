"""Cluster zones by hourly pickup profile, using k-means weighted by trip count."""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripsieve.functions.reuse import built_once
from tripsieve.sources import storage
from tripsieve.sources.parquet import write_table
from tripsieve.sources.scratch import materialize

_HOURS = range(24)


def cluster_hourly_profiles(
    trips: DataFrame, output_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Return each pickup zone's cluster, identified by its lowest zone ID, and its distance to the centroid.

    Each iteration assigns zones and aggregates clusters in Spark, collecting only the totals to the driver.
    Centroids are ratios of integer counts and are initialised deterministically, so results are reproducible.
    The centroids are written to the ``centres`` subfolder.
    """
    hourly_counts = trips.groupBy("pulocationid", "pickup_hour").count()
    counts = _hourly_array("sum(if(pickup_hour = {hour}, count, 0))").alias("counts")
    zones = materialize(
        hourly_counts.groupBy("pulocationid").agg(
            F.sum("count").alias("trip_count"), counts
        ),
        "rhythms",
    )

    centroids, seen = [[0.0] * len(_HOURS)], []
    while centroids not in seen:
        seen.append(centroids)
        centroids = (
            _update_centroids(
                _cluster_totals(_assign_clusters(zones, centroids)).collect(),
                num_clusters,
            )
            or centroids
        )

    assignments = _assign_clusters(zones, centroids)
    clusters = _cluster_totals(assignments).select(
        "cluster_no", "cluster_id", "trip_count", _hourly_shares().alias("centre")
    )
    clusters = write_table(clusters, storage.join(output_dir, "centres"))
    labelled = assignments.join(
        clusters.select("cluster_no", "cluster_id"), "cluster_no"
    )
    return labelled.select(
        "pulocationid",
        "trip_count",
        "cluster_id",
        F.sqrt("squared_distance").alias("centre_distance"),
    )


def _hourly_array(template: str) -> Column:
    return F.expr(f"array({', '.join(template.format(hour=hour) for hour in _HOURS)})")


@built_once
def _hourly_shares() -> Column:
    return F.transform("counts", lambda count: count / F.col("trip_count"))


@built_once
def _squared_distances() -> Column:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            _hourly_shares(), centroid, lambda x, y: (x - y) * (x - y)
        )
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform("centres", squared_distance)


def _assign_clusters(zones: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the 1-based index of each zone's nearest centroid and the squared distance to it."""
    # Pass the centroids as a JSON string to make one JVM call instead of one per value.
    with_centroids = zones.withColumn(
        "centres", F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>")
    )
    return with_centroids.withColumn("distances", _squared_distances()).selectExpr(
        "*",
        "array_min(distances) AS squared_distance",
        "array_position(distances, array_min(distances)) AS cluster_no",
    )


@built_once
def _cluster_aggregates() -> tuple[Column, ...]:
    weighted_error = F.col("squared_distance") * F.col("trip_count")
    return (
        F.min("pulocationid").alias("cluster_id"),
        F.sum("trip_count").alias("trip_count"),
        _hourly_array("sum(counts[{hour}])").alias("counts"),
        F.max(F.struct(weighted_error.alias("misfit"), "counts")).alias("worst"),
    )


def _cluster_totals(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("cluster_no").agg(*_cluster_aggregates())


def _update_centroids(totals: list[Row], num_clusters: int) -> list[list[float]]:
    """Return the cluster means. If there are too few clusters, seed another from the worst-fitting zone."""
    counts = [
        cluster.counts
        for cluster in sorted(totals, key=lambda cluster: cluster.cluster_no)
    ]
    worst_zone = max((cluster.worst for cluster in totals), default=None)
    if len(totals) < num_clusters and worst_zone and worst_zone.misfit > 0:
        counts.append(worst_zone.counts)
    return [
        [count / sum(hourly_counts) for count in hourly_counts]
        for hourly_counts in counts
    ]
