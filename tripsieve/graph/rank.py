"""Weighted PageRank: the stationary distribution of a random walk over zones, weighted by trip counts.

One walk starts in every zone and terminates instead of teleporting. The expected number of ``visits``
to a zone is proportional to its rank, and can be updated without a global aggregation in each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.operators.reshape import explode_records
from tripsieve.schema import ROUTE_KEYS
from tripsieve.sources.scratch import IterationCheckpoint, materialize

_STEPS_PER_CHECKPOINT = 6


def compute_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return each zone's departures, arrivals and PageRank ``score``, iterating to convergence within ``tolerance``."""
    flows = materialize(
        trips.groupBy(*ROUTE_KEYS).agg(F.count("*").alias("trips")), "flows"
    )
    zero = F.lit(0).cast("bigint")
    endpoints = explode_records(
        [
            {
                "locationid": F.col("pulocationid"),
                "departures": F.col("trips"),
                "arrivals": zero,
            },
            {
                "locationid": F.col("dolocationid"),
                "departures": zero,
                "arrivals": F.col("trips"),
            },
        ]
    )
    zones = (
        flows.select(endpoints)
        .groupBy("locationid")
        .agg(*(F.sum(n).alias(n) for n in ("departures", "arrivals")))
    )

    # A zero-probability self-loop on each zone carries its previous visit count through an iteration.
    transitions = flows.toDF("locationid", "to_id", "trips").join(zones, "locationid")
    transitions = transitions.select(
        "locationid",
        "to_id",
        (damping * F.col("trips") / F.col("departures")).alias("chance"),
    )
    transitions = materialize(
        transitions.union(zones.select("locationid", "locationid", F.lit(0.0))), "rides"
    )

    checkpoint = IterationCheckpoint("visits")
    visits = zones.select("locationid", F.lit(1 / (1 - damping)).alias("visits"))
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            visits = _pagerank_step(visits, transitions)
        visits = checkpoint.keep(visits)
        delta = F.col("visits") - F.col("previous")
        num_zones, total, net_delta, l1_delta = visits.agg(
            F.count("*"), *map(F.sum, ("visits", delta, F.abs(delta)))
        ).first()
        if not num_zones or l1_delta <= tolerance * total:
            scores = visits.select(
                "locationid", (F.col("visits") / (total or 1.0)).alias("score")
            )
            return zones.join(scores, "locationid")
        # The total is the slowest component to converge, so rescale it to make as many walks terminate as start.
        visits = visits.withColumn(
            "visits", F.col("visits") * (num_zones / (num_zones - net_delta))
        )


def _pagerank_step(visits: DataFrame, transitions: DataFrame) -> DataFrame:
    contributions = transitions.join(
        visits.select("locationid", "visits"), "locationid"
    )
    return contributions.groupBy(F.col("to_id").alias("locationid")).agg(
        (1 + F.sum(F.col("visits") * F.col("chance"))).alias("visits"),
        F.max(F.when(F.col("locationid") == F.col("to_id"), F.col("visits"))).alias(
            "previous"
        ),
    )
