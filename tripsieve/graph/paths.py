"""All-pairs shortest paths between zones over observed routes, weighted by travel time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.operators.joins import broadcast_if_small
from tripsieve.operators.quantiles import quantile, value_counts, with_cumulative_counts
from tripsieve.schema import ROUTE_KEYS
from tripsieve.sources.scratch import IterationCheckpoint, materialize

_STEPS_PER_CHECKPOINT = 4


def route_legs(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return ``from_id``, ``to_id`` and median duration ``leg_sec`` per interzone route with at least ``min_trips``."""
    counts = value_counts(
        trips.where(F.col("pulocationid") != F.col("dolocationid")),
        ROUTE_KEYS,
        "duration_sec",
    )
    routes = (
        with_cumulative_counts(counts, ROUTE_KEYS, "duration_sec")
        .where(F.col("group_size") >= min_trips)
        .groupBy(*ROUTE_KEYS)
    )
    return routes.agg(quantile("duration_sec", 50)).toDF("from_id", "to_id", "leg_sec")


def fastest_paths(legs: DataFrame) -> DataFrame:
    """Return the minimum travel time for each reachable zone pair, and the fewest legs that achieve it.

    Runs Bellman-Ford from all zones at once, extending only the paths improved in the previous iteration.
    ``cost`` packs the travel time into its high digits and the leg count into its low digits.
    """
    legs = materialize(legs, "legs")
    destinations = legs.select("to_id").distinct()
    base = destinations.count() + 2
    paths = legs.select("from_id", "to_id", (F.col("leg_sec") * base + 1).alias("cost"))
    # Zero-cost self-loops carry the known paths into the next iteration.
    edges = materialize(
        paths.union(destinations.selectExpr("to_id", "to_id", "0")).toDF(
            "to_id", "next_id", "price"
        ),
        "moves",
    )

    checkpoint = IterationCheckpoint("paths")
    leg_count = F.col("cost") % base
    depth = 1
    while not paths.where(leg_count == depth).isEmpty():
        for _ in range(_STEPS_PER_CHECKPOINT):
            extended = paths.join(broadcast_if_small(edges), "to_id").where(
                F.col("from_id") != F.col("next_id")
            )
            by_pair = extended.where(
                (leg_count == depth) | (F.col("price") == 0)
            ).groupBy("from_id", "next_id")
            paths = by_pair.agg(F.min(F.col("cost") + F.col("price"))).toDF(
                "from_id", "to_id", "cost"
            )
            depth += 1
        paths = checkpoint.keep(paths)
    return paths.select(
        "from_id",
        "to_id",
        F.expr(f"cost DIV {base} AS total_sec"),
        leg_count.alias("leg_count"),
    )
