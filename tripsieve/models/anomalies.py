"""Rank cleaned trips by how anomalous their combination of route, distance, duration and fare is.

Each feature gets a robust z-score: the distance of its logarithm from the peer group's median, in units
of normalised IQR. Medians and quartiles are used because they are robust to the outliers being detected.
"""

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.models.features import band, with_categorical_features
from tripsieve.operators.joins import broadcast_if_small, filter_by_keys
from tripsieve.operators.quantiles import quantile, value_counts, with_cumulative_counts
from tripsieve.operators.reshape import explode_records
from tripsieve.operators.running import running_totals
from tripsieve.schema import PICKUP, ROUTE_KEYS
from tripsieve.sources import storage
from tripsieve.sources.parquet import write_table
from tripsieve.sources.scratch import materialize

_OUTPUT_COLUMNS = (PICKUP, *ROUTE_KEYS, "trip_distance", "duration_sec", "fare_amount")

# Comparison name -> (feature, peer group columns).
_COMPARISONS = {
    "distance_on_route": ("distance", ROUTE_KEYS),
    "distance_anywhere": ("distance", ()),
    "pace_at_that_time": ("pace", ("distance_band", "is_weekend", "pickup_hour")),
    "pace_anywhere": ("pace", ()),
    "fare_on_meter": ("rate", ("distance_band", "duration_band")),
    "fare_on_route": ("fare", ROUTE_KEYS),
    "fare_anywhere": ("rate", ()),
}

_MIN_COMPARABLE_TRIPS = 10
_STEPS_PER_LOG = 100
_MIN_SPREAD_STEPS = 5
_IQR_PER_STDDEV = 1.349


def rank_anomalies(timed_trips: DataFrame, output_dir: str) -> DataFrame:
    """Return each trip with its per-feature deviations, combined ``anomaly_score``, main cause and rank.

    Rank 1 is the most anomalous, and ties share a rank. Peer group statistics are written to ``output_dir/norms``.
    """
    trips = _with_anomaly_features(
        materialize(
            timed_trips.select(*_OUTPUT_COLUMNS, "pickup_hour", "pickup_dow"),
            "examples",
        )
    )
    scored = materialize(
        _score_trips(
            trips,
            write_table(_compute_peer_stats(trips), storage.join(output_dir, "norms")),
        ),
        "scores",
    )

    counts = value_counts(scored, [], "anomaly_score").withColumns(
        {"reached": F.col("copies"), "wanted": F.lit(True)}
    )
    cumulative = running_totals(
        counts, [F.desc("anomaly_score")], ["reached"], "wanted"
    )
    ranks = cumulative.select(
        "anomaly_score", (F.col("reached") - F.col("copies") + 1).alias("anomaly_rank")
    )
    return filter_by_keys(scored, ranks, ["anomaly_score"], F.col(PICKUP)).select(
        *scored.columns, "anomaly_rank"
    )


def _with_anomaly_features(trips: DataFrame) -> DataFrame:
    miles = F.col("trip_distance")
    minutes = F.col("duration_sec") / 60
    fare = F.col("fare_amount") + 1
    # Approximate a typical meter: one unit for the base fare, one per mile and one per five minutes.
    billable_units = 1 + miles + minutes / 5
    features = {
        "distance": miles,
        "pace": minutes / miles,
        "fare": fare,
        "rate": fare / billable_units,
    }
    log_features = {name: _quantize_log(value) for name, value in features.items()}
    return with_categorical_features(trips).withColumns(
        log_features | {"duration_band": band(minutes, 4)}
    )


def _quantize_log(value: Column) -> Column:
    """Return the logarithm scaled to 1% steps. Infinity is capped at one step above the largest double."""
    return F.least(
        F.log(value) * _STEPS_PER_LOG,
        F.lit(math.log(sys.float_info.max) * _STEPS_PER_LOG + 1),
    )


def _peer_group_key(comparison: str) -> Column:
    return F.xxhash64(F.lit(comparison), *_COMPARISONS[comparison][1])


def _compute_peer_stats(trips: DataFrame) -> DataFrame:
    """Compute the median and spread of rounded log steps per large enough peer group, for all comparisons at once."""
    measurements = explode_records(
        {
            "comparison": F.lit(index),
            "peers": _peer_group_key(name),
            "steps": F.rint(feature).cast("int"),
        }
        for index, (name, (feature, _)) in enumerate(_COMPARISONS.items())
    )
    keys = ["comparison", "peers"]
    cumulative = with_cumulative_counts(
        value_counts(trips.select(measurements), keys, "steps"), keys, "steps"
    )
    robust_stddev = (quantile("steps", 75) - quantile("steps", 25)) / _IQR_PER_STDDEV
    large_groups = cumulative.where(
        F.col("group_size") >= _MIN_COMPARABLE_TRIPS
    ).groupBy(keys)
    return large_groups.agg(
        quantile("steps", 50).alias("usual"),
        F.greatest(robust_stddev, F.lit(_MIN_SPREAD_STEPS)).alias("spread"),
    )


def _score_trips(trips: DataFrame, peer_stats: DataFrame) -> DataFrame:
    for index, (name, (feature, _)) in enumerate(_COMPARISONS.items()):
        comparison_stats = broadcast_if_small(
            peer_stats.where(F.col("comparison") == index).drop("comparison")
        )
        joined = trips.withColumn("peers", _peer_group_key(name)).join(
            comparison_stats, "peers", "left"
        )
        trips = joined.select(
            *trips.columns,
            (F.abs(F.col(feature) - F.col("usual")) / F.col("spread")).alias(name),
        )

    zero = F.lit(0.0)
    deviations = {
        "distance": F.coalesce("distance_on_route", "distance_anywhere", zero),
        "duration": F.coalesce("pace_at_that_time", "pace_anywhere", zero),
        # A flat fare is an outlier among metered fares but typical for its route, so take the smaller deviation.
        "fare": F.least(
            F.coalesce("fare_on_meter", "fare_anywhere", zero), "fare_on_route"
        ),
    }
    max_deviation = F.greatest(*deviations.values())
    score = F.sqrt(sum(deviation * deviation for deviation in deviations.values()))
    return trips.select(
        *_OUTPUT_COLUMNS,
        *(
            deviation.alias(f"{name}_deviation")
            for name, deviation in deviations.items()
        ),
        F.coalesce(
            *(
                F.when(deviation == max_deviation, name)
                for name, deviation in deviations.items()
            )
        ).alias("main_cause"),
        score.alias("anomaly_score"),
    )
