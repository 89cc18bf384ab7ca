"""Recent traffic at a trip's start, based on the trips that had just ended in its pickup zone.

To avoid a self-join, each dropoff emits a +1 event for its zone and a -1 expiry event one lookback window
later. Each pickup reads its recent trips from the running total of these events.

Events are partitioned by zone and time range, and each partition is aggregated independently. Pickups and
dropoffs are shuffled once, and expiry events are generated only after that shuffle.

A skewed time range is split across tasks. Its events are pre-aggregated per timestamp before the shuffle,
running totals are computed within short time buckets, and the totals of earlier buckets are added as an
offset. This takes several shuffles, so it is only worthwhile for dense time ranges.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.functions import clock
from tripsieve.functions.rounding import (
    FIXED_POINT_SCALE,
    fixed_point_mean,
    to_fixed_point,
)
from tripsieve.operators.repeats import repeat_rows
from tripsieve.operators.reshape import explode_records
from tripsieve.schema import DROPOFF, PICKUP

_RUNNING_TOTAL_COLUMNS = ("recent_count", "recent_units")
_TIME_RANGE_KEYS = ["zone", "stretch"]
_BUCKET_KEYS = [*_TIME_RANGE_KEYS, "bucket"]

# Dropoffs in a time range's last lookback window are copied to the next range: about one in this many.
_SPANS_PER_TIME_RANGE = 48


def recent_zone_speeds(
    timed_trips: DataFrame,
    lookback_sec: int = 1800,
    bucket_sec: int = 60,
    crowded_above: int = 1_000_000,
) -> DataFrame:
    """For each trip, return the count and mean speed of trips ending in its pickup zone in the lookback window.

    A time range with more than ``crowded_above`` pickups and dropoffs is treated as skewed and split into
    buckets of ``bucket_sec`` seconds. Neither setting changes the result.
    """
    stops = _assign_time_ranges(timed_trips, lookback_sec)
    # Small enough to broadcast: at most one row for every ``crowded_above`` stops.
    skewed_keys = F.broadcast(
        stops.groupBy(_TIME_RANGE_KEYS)
        .count()
        .where(F.col("count") > crowded_above)
        .select(_TIME_RANGE_KEYS)
    )
    regular_events = _build_events(
        stops.join(skewed_keys, _TIME_RANGE_KEYS, "anti").repartition(
            *_TIME_RANGE_KEYS
        ),
        lookback_sec,
    )
    skewed_events = _build_events(
        stops.join(skewed_keys, _TIME_RANGE_KEYS, "semi"), lookback_sec
    )

    running_totals = regular_events.withColumns(
        {
            name: _running_total(name, _TIME_RANGE_KEYS)
            for name in _RUNNING_TOTAL_COLUMNS
        }
    )
    return _select_pickups(running_totals).unionByName(
        _pickups_by_bucket(skewed_events, bucket_sec)
    )


def _assign_time_ranges(trips: DataFrame, lookback_sec: int) -> DataFrame:
    """Assign each pickup to its time range, and each dropoff to every range in which it counts as recent."""
    endpoints = explode_records(
        {"zone": F.col(zone), "time": F.col(time), "is_dropoff": F.lit(time == DROPOFF)}
        for zone, time in [("pulocationid", PICKUP), ("dolocationid", DROPOFF)]
    )
    stops = trips.select(
        endpoints, to_fixed_point(F.col("avg_speed_mph")).alias("units")
    ).dropna(subset=["zone", "time"])
    start_time = F.col("time")
    end_time = F.when(
        F.col("is_dropoff"), start_time + clock.seconds(lookback_sec)
    ).otherwise(start_time)
    first, last = (
        clock.period_number(time, lookback_sec * _SPANS_PER_TIME_RANGE)
        for time in (start_time, end_time)
    )
    return stops.withColumn("stretch", F.explode(F.sequence(first, last)))


def _build_events(stops: DataFrame, lookback_sec: int) -> DataFrame:
    """Build pickup, dropoff and expiry events with their count and speed deltas. Only pickups have ``own_units``."""
    deltas = F.when(F.col("is_dropoff"), F.lit([1, -1])).otherwise(F.lit([0]))
    delta = F.col("recent_count")
    time = F.col("time")
    units = F.col("units")
    return stops.withColumn("recent_count", F.explode(deltas)).select(
        *_TIME_RANGE_KEYS,
        F.when(delta < 0, time + clock.seconds(lookback_sec))
        .otherwise(time)
        .alias("time"),
        F.when(delta == 0, units).alias("own_units"),
        "recent_count",
        (delta * units).alias("recent_units"),
    )


def _running_total(column: str, partition_keys: list[str]) -> Column:
    """Return the cumulative sum of a column per partition. On timestamp ties, pickups sort before other events."""
    window = Window.partitionBy(partition_keys).orderBy(
        "time", F.asc_nulls_last("own_units")
    )
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _select_pickups(running_totals: DataFrame, *extra_columns: str) -> DataFrame:
    """Filter events with running totals to pickups and select the output columns."""
    return running_totals.dropna(subset="own_units").select(
        F.col("zone").alias("pulocationid"),
        F.col("time").alias(PICKUP),
        (F.col("own_units") / FIXED_POINT_SCALE).alias("avg_speed_mph"),
        "recent_count",
        fixed_point_mean(F.col("recent_units"), F.col("recent_count")).alias(
            "recent_speed_mph"
        ),
        *extra_columns,
    )


def _pickups_by_bucket(events: DataFrame, bucket_sec: int) -> DataFrame:
    """Apply :func:`_select_pickups` to totals computed by bucket, so no task sorts a whole range or lookback window."""
    bucket_columns = {"bucket": clock.period_number(F.col("time"), bucket_sec)}
    timestamp_totals = events.groupBy(*_TIME_RANGE_KEYS, "time", "own_units").agg(
        F.count("*").alias("copies"),
        *(F.sum(name).alias(name) for name in _RUNNING_TOTAL_COLUMNS),
    )
    total_columns = {
        name: F.col(f"carried_{name}") + _running_total(name, _BUCKET_KEYS)
        for name in _RUNNING_TOTAL_COLUMNS
    }
    running_totals = (
        timestamp_totals.withColumns(bucket_columns)
        .join(_bucket_start_totals(events.withColumns(bucket_columns)), _BUCKET_KEYS)
        .withColumns(total_columns)
    )
    return repeat_rows(_select_pickups(running_totals, "copies"), "copies")


def _bucket_start_totals(events: DataFrame) -> DataFrame:
    """Return the running totals at the start of each bucket."""
    buckets = events.groupBy(_BUCKET_KEYS).agg(
        *(F.sum(name).alias(name) for name in _RUNNING_TOTAL_COLUMNS)
    )
    window = (
        Window.partitionBy(_TIME_RANGE_KEYS)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets = {
        f"carried_{name}": F.sum(name).over(window) - F.col(name)
        for name in _RUNNING_TOTAL_COLUMNS
    }
    return buckets.withColumns(offsets).select(*_BUCKET_KEYS, *offsets)
