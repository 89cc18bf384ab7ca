import pytest

from tests.comparing import assert_matches_definition
from tripsieve.plans import queries, steps

QUERY_CASES = [
    (queries.conform_trip_files, "conformed_trips"),
    (queries.clean_trips, "cleaned_trips"),
    (queries.hourly_avg_speed, "hourly_speeds"),
    (queries.quarantine_rejected_trips, "rejected_rows"),
    (steps.delivered_speeds, "delivered_speeds"),
    (steps.conformed_legacy_trips, "conformed_legacy_trips"),
    (steps.pooled_trips, "pooled_trips"),
    (steps.stored_pooled_trips, "pooled_trips"),
    (steps.complete_trips, "complete_trips"),
    (steps.unique_trips, "unique_trips"),
    (steps.trips_in_range, "trips_in_range"),
    (steps.named_routes, "named_routes"),
    (steps.trips_with_pickup_zone, "trips_with_pickup_zone"),
    (steps.trips_with_both_zones, "trips_with_both_zones"),
    (steps.trips_with_speed, "trips_with_speed"),
    (steps.trips_in_output_columns, "cleaned_trips"),
    (steps.trip_durations, "trip_durations"),
    (steps.pickup_dates, "pickup_dates"),
    (steps.pickup_hours, "pickup_hours"),
    (steps.pickup_weekdays, "pickup_weekdays"),
    (steps.guarded_speeds, "guarded_speeds"),
    (steps.plain_speeds, "plain_speeds"),
    (steps.speeds_in_units, "speeds_in_units"),
    (steps.hourly_speed_totals, "hourly_speed_totals"),
    (steps.hourly_speeds_in_order, "hourly_speeds"),
    (steps.cleaned_trip_count, "cleaned_trip_count"),
]


@pytest.mark.parametrize(("query", "definition"), QUERY_CASES)
def test_query_matches_sql_definition(result_of, any_dir, query, definition):
    assert_matches_definition(result_of(query), any_dir, definition)


def test_hourly_speeds_are_sorted_by_hour(spark, small_dir):
    assert [
        row.pickup_hour
        for row in steps.hourly_speeds_in_order(spark, small_dir).collect()
    ] == list(range(24))
