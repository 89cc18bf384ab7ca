import datetime as dt
import math
import re
from collections import Counter
from fractions import Fraction
from itertools import product
from statistics import mean, pvariance

import pytest

from tests.comparing import (
    to_multiset,
    physical_plan,
    run_sql,
    count_shuffled_rows,
    to_tuples,
)
from tests.rows import make_df
from tripsieve.analytics import queries
from tripsieve.analytics.recent import recent_zone_speeds
from tripsieve.analytics.speeds import sigma_clipped_means
from tripsieve.schema import DROPOFF, PICKUP, ROUTE_KEYS

QUERY_CASES = [
    (queries.speed_percentiles_by_hour, "hourly_percentiles", []),
    (queries.speed_rounding_differences, "rounding_differences", []),
    (queries.zone_weekday_hour_speed, "zone_speeds_against_night", []),
    (
        queries.time_weighted_hourly_speed,
        "time_weighted_speeds",
        ["driven_miles", "speed_mph"],
    ),
    (queries.recent_zone_speed, "recent_zone_speeds", []),
    (queries.slow_traffic_episodes, "slow_episodes", []),
    (queries.borough_flow_totals, "borough_flows", ["total_miles"]),
    (queries.top_routes_by_hour, "busiest_routes", []),
    (queries.route_travel_times, "travel_times", ["mean_miles"]),
    (queries.zone_net_flow, "net_flows", []),
    (queries.peak_concurrent_trips, "daily_peaks", []),
    (
        queries.daily_revenue_trend,
        "revenue_trend",
        ["revenue", "revenue_7d", "revenue_week_before"],
    ),
]


def test_skewed_timestamps_need_no_eager_scan_or_python_udf(spark):
    trips_df = spark.range(600_000).selectExpr(
        "1L AS pulocationid",
        "1L AS dolocationid",
        "12D AS avg_speed_mph",
        f"TIMESTAMP_NTZ '2024-01-07 10:00:00' + id % 2 * INTERVAL 20 MINUTES AS {PICKUP}",
        f"TIMESTAMP_NTZ '2024-01-07 10:10:00' + id % 2 * INTERVAL 20 MINUTES AS {DROPOFF}",
    )
    recent_zone_speeds(trips_df.where("raise_error('the trips were read') IS NULL"))
    recent_df = recent_zone_speeds(trips_df)
    assert not re.search("Python|Pandas|Arrow", physical_plan(recent_df))
    counts_df = recent_df.groupBy("recent_count", "recent_speed_mph").count()
    assert sorted(to_tuples(counts_df)) == [
        (0, None, 300_000),
        (300_000, 12.0, 300_000),
    ]


def make_synthetic_trips(spark, count: int, apart_sec: int):
    return spark.range(count).selectExpr(
        "id % 3 AS pulocationid",
        "id % 5 AS dolocationid",
        "12D AS avg_speed_mph",
        f"TIMESTAMP_NTZ '2024-01-07 10:00:00' + id * INTERVAL {apart_sec} SECONDS AS {PICKUP}",
        f"TIMESTAMP_NTZ '2024-01-07 10:10:00' + id * INTERVAL {apart_sec} SECONDS AS {DROPOFF}",
    )


def test_recent_speeds_shuffle_each_pickup_and_dropoff_once(spark):
    recent_df = recent_zone_speeds(make_synthetic_trips(spark, 10_000, apart_sec=37))
    assert 20_000 <= count_shuffled_rows(recent_df) < 20_500


def test_skewed_time_range_is_preaggregated_before_shuffle(spark, no_broadcasts):
    skewed_dfs = (
        make_synthetic_trips(spark, count, apart_sec=0) for count in (1000, 20_000)
    )
    small_shuffled, large_shuffled = (
        count_shuffled_rows(recent_zone_speeds(df, crowded_above=100))
        for df in skewed_dfs
    )
    assert 0 < small_shuffled == large_shuffled


@pytest.mark.parametrize(
    ("span_sec", "bucket_sec", "crowded_above"),
    [
        (1800, 60, 10_000),
        (1800, 60, 40),
        (1800, 1, 0),
        (1800, 7, 0),
        (1800, 5000, 0),
        (60, 7, 40),
    ],
)
def test_recent_speeds_are_exact_around_midnight_for_any_skew_threshold(
    spark, configure, span_sec, bucket_sec, crowded_above
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    span = dt.timedelta(seconds=span_sec)
    microsecond = dt.timedelta(microseconds=1)
    trips = []
    for midnight in (
        dt.datetime(1969, 12, 31),
        dt.datetime(1970, 1, 1),
        dt.datetime(2024, 3, 10),
    ):
        for offset_spans, offset_us, route in product(
            range(-2, 2), range(-1, 2), [(1, 1)] * 3 + [(1, 2), (2, 1)]
        ):
            pickup = midnight + offset_spans * span + offset_us * microsecond
            trips.append(
                (
                    *route,
                    pickup,
                    pickup + span,
                    20.0 + 3 * offset_spans + offset_us + route[0],
                )
            )

    expected = Counter()
    for zone, _, pickup, _, trip_speed in trips:
        speeds = [
            speed
            for _, dest, _, dropoff, speed in trips
            if dest == zone and pickup - span <= dropoff < pickup
        ]
        recent_speed = sum(speeds) * 10_000 / len(speeds) / 10_000 if speeds else None
        expected[zone, pickup, trip_speed, len(speeds), recent_speed] += 1

    column_types = dict.fromkeys(ROUTE_KEYS, "bigint") | dict.fromkeys(
        [PICKUP, DROPOFF], "timestamp_ntz"
    )
    trips_df = make_df(spark, trips, column_types | {"avg_speed_mph": "double"})
    assert (
        to_multiset(recent_zone_speeds(trips_df, span_sec, bucket_sec, crowded_above))
        == expected
    )


def reference_sigma_clip(speeds: list[float]) -> tuple:
    remaining, iterations = [Fraction(str(speed)) for speed in speeds], 0
    while True:
        mean_speed, variance = mean(remaining), pvariance(remaining)
        inliers = [
            speed for speed in remaining if (speed - mean_speed) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(remaining):
            return (
                len(speeds),
                len(remaining),
                iterations,
                float(mean_speed),
                math.sqrt(variance),
            )
        remaining, iterations = inliers, iterations + 1


def test_sigma_clipping_matches_iterative_outlier_removal(result_of, any_dir):
    hourly_rows = run_sql(
        any_dir,
        "SELECT pickup_hour, list(avg_speed_mph) FROM ${cleaned_trips} GROUP BY ALL",
    )
    speeds = dict(to_tuples(hourly_rows))
    actual = {
        hour: tuple(stats)
        for hour, *stats in to_tuples(result_of(queries.clipped_hourly_speed))
    }
    assert actual == {
        hour: pytest.approx(reference_sigma_clip(values), rel=1e-12)
        for hour, values in speeds.items()
    }


def test_sigma_clipping_keeps_speed_at_exactly_three_sigma(spark):
    speeds = {0: [0.1] * 9 + [1.1], 1: [0.1] * 10 + [1.1], 2: [33.3333] * 7}
    rows = [(hour, speed) for hour, values in speeds.items() for speed in values]
    result_df = sigma_clipped_means(
        make_df(spark, rows, {"pickup_hour": "bigint", "avg_speed_mph": "double"})
    )
    assert sorted(to_tuples(result_df)) == [
        (0, 10, 10, 0, 0.2, 0.3),
        (1, 11, 10, 1, 0.1, 0.0),
        (2, 7, 7, 0, 33.3333, 0.0),
    ]
