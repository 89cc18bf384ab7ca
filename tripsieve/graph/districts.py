"""Detect service districts: communities of zones that exchange more trips than their degrees would predict.

Modularity is optimized with a variant of the Louvain method (Blondel et al., "Fast unfolding of
communities in large networks", 2008), alternating zone moves and community merges until neither improves it.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.concurrency import run_concurrently
from tripsieve.graph.modularity import (
    refine_communities,
    modularity,
    find_initial_communities,
)
from tripsieve.operators.reshape import explode_records
from tripsieve.schema import ROUTE_KEYS
from tripsieve.sources.scratch import materialize


def districts(trips: DataFrame) -> DataFrame:
    """Return each zone's ``trip_ends``, ``district`` (its community's lowest zone ID) and the overall ``modularity``.

    Refines the better of two initial assignments: the boroughs, or communities built up from singletons.
    """
    links = materialize(_edges_with_boroughs(trips), "links")
    members = links.groupBy("node").agg(
        F.sum("trips").alias("ends"), F.xxhash64(F.min("borough")).alias("group")
    )
    modularity_score = 0.0
    if total_degree := links.agg(F.sum("trips")).first()[0]:
        candidates = [
            members,
            find_initial_communities(links, members.drop("group"), total_degree),
        ]
        scores = run_concurrently(
            trips.sparkSession,
            (partial(modularity, links, candidate) for candidate in candidates),
        )
        members = refine_communities(
            links, candidates[scores.index(max(scores))], total_degree
        )
        modularity_score = modularity(links, members)

    district_ids = members.groupBy("group").agg(F.min("node").alias("district"))
    zone_districts = members.join(district_ids, "group").selectExpr(
        "node AS locationid", "ends AS trip_ends", "district"
    )
    return zone_districts.withColumn("modularity", F.lit(modularity_score))


def _edges_with_boroughs(trips: DataFrame) -> DataFrame:
    interzone_trips = trips.where(F.col("pulocationid") != F.col("dolocationid"))
    routes = interzone_trips.groupBy(
        *ROUTE_KEYS, "pickup_borough", "dropoff_borough"
    ).agg(F.count("*").alias("trips"))
    endpoints = explode_records(
        [
            {
                "node": F.col("pulocationid"),
                "other": F.col("dolocationid"),
                "borough": F.col("pickup_borough"),
            },
            {
                "node": F.col("dolocationid"),
                "other": F.col("pulocationid"),
                "borough": F.col("dropoff_borough"),
            },
        ]
    )
    return routes.select(endpoints, "trips")
