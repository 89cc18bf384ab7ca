import math

import pytest

from tests.comparing import (
    assert_matches_definition,
    to_multiset,
    physical_plan,
    records,
)
from tests.rows import ZONES, cleaned_trip, make_df, trip, make_zones_df
from tripsieve.dataset import Dataset
from tripsieve.operators import joins
from tripsieve.operators.cleaning import clean
from tripsieve.operators.rules import TripLimits
from tripsieve.operators.speed_totals import hourly_speeds
from tripsieve.schema import CORE_COLUMNS

INVALID_TRIPS = [
    *(trip(**{name: None}) for name in CORE_COLUMNS),
    *(
        trip(**{name: math.nan})
        for name in ("trip_distance", "fare_amount", "total_amount")
    ),
    *(trip(lasting=seconds) for seconds in (0, -60, 21_601)),
    trip(trip_distance=0.0),
    trip(lasting=21_600, trip_distance=200.0),
    trip(lasting=3600, trip_distance=100.00001),
    trip(fare_amount=-0.01),
    trip(total_amount=-0.01),
    trip(pulocationid=99),
    trip(dolocationid=99),
]

# Each case is (valid raw trip, expected duration in seconds, expected speed in mph).
VALID_TRIP_CASES = [
    (trip(lasting=21_600, trip_distance=199.99), 21_600, 33.3317),
    (trip(lasting=21_600, trip_distance=0.0001), 21_600, 0.0),
    (trip(lasting=3600, trip_distance=100.0), 3600, 100.0),
    (trip(fare_amount=0.0, total_amount=0.0), 600, 12.0),
    (trip("2009-01-01", passenger_count=0, fare_amount=math.inf), 600, 12.0),
    (trip(lasting=128, trip_distance=0.01), 128, 0.2812),
    (trip(lasting=640, trip_distance=0.01), 640, 0.0563),
    (trip(lasting=640, trip_distance=0.23), 640, 1.2937),
    (trip("2024-01-07 10:00:00.9", 0.2, trip_distance=0.01), 1, 36.0),
    (trip("1969-12-31 23:59:59.9", 0.2, trip_distance=0.01), 1, 36.0),
    (trip("2024-03-10 01:55", 4200), 4200, 1.7143),
]


def cleaned(spark, trips, zones=ZONES, **options) -> list[dict]:
    return records(clean(make_df(spark, trips), make_zones_df(spark, zones), **options))


def test_enriches_valid_trip_with_calendar_fields_zone_names_and_speed(spark):
    assert cleaned(spark, [trip()]) == [cleaned_trip()]


def test_drops_trips_that_fail_any_validation_rule(spark):
    assert cleaned(spark, INVALID_TRIPS) == []


def test_keeps_trips_with_valid_boundary_values(spark):
    rows = cleaned(
        spark, [raw | {"vendorid": i} for i, (raw, _, _) in enumerate(VALID_TRIP_CASES)]
    )
    actual = {
        row["vendorid"]: (row["duration_sec"], row["avg_speed_mph"]) for row in rows
    }
    assert actual == {i: case[1:] for i, case in enumerate(VALID_TRIP_CASES)}


def test_removes_duplicates_but_keeps_distinct_trips_with_identical_output(spark):
    trips = [
        trip(fare_amount=0.0),
        trip(fare_amount=-0.0),
        trip("2024-01-07 10:00:01", fare_amount=0.0),
    ]
    assert cleaned(spark, trips) == [cleaned_trip(fare_amount=0.0)] * 2


def test_duplicate_zone_keys_cause_join_fan_out(spark):
    assert (
        cleaned(spark, [trip()], [*ZONES, ZONES[0], ZONES[1]]) == [cleaned_trip()] * 4
    )


def test_limits_are_configurable(spark):
    assert (
        len(
            cleaned(
                spark,
                [trip(), trip(trip_distance=1.0)],
                limits=TripLimits(max_speed_mph=10),
            )
        )
        == 1
    )


def test_plan_has_one_shuffle_with_predicate_pushdown_and_column_pruning(
    spark, small_dir
):
    plan = physical_plan(Dataset(spark, small_dir).cleaned_trips)
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.count("PushedFilters: [IsNotNull(") == 4
    assert "Python" not in plan
    assert "tip_amount" not in plan


def test_oversized_lookup_is_not_broadcast(spark, awkward_dir, configure, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    trips_df = Dataset(spark, awkward_dir).cleaned_trips
    assert "Broadcast" not in physical_plan(trips_df)
    assert_matches_definition(trips_df, awkward_dir, "cleaned_trips")


@pytest.mark.parametrize(
    ("setting", "value"),
    [
        ("spark.sql.ansi.enabled", False),
        ("spark.sql.adaptive.enabled", False),
        ("spark.sql.caseSensitive", True),
        ("spark.sql.session.timeZone", "Asia/Kathmandu"),
    ],
)
def test_result_is_independent_of_session_config(
    spark, awkward_dir, configure, setting, value
):
    configure(setting, value)
    assert_matches_definition(
        Dataset(spark, awkward_dir).cleaned_trips, awkward_dir, "cleaned_trips"
    )


def test_hourly_means_are_bitwise_identical_regardless_of_partitioning(
    spark, medium_dir
):
    trips_df = Dataset(spark, medium_dir).cleaned_trips
    assert to_multiset(hourly_speeds(trips_df.repartition(13))) == to_multiset(
        hourly_speeds(trips_df.orderBy("avg_speed_mph").coalesce(1))
    )
