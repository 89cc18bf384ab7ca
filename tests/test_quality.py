import datetime as dt
import random

import pytest

from tests.comparing import assert_matches_definition, shuffle_input_nodes, to_tuples
from tests.rows import make_df, trip, write_dataset
from tripsieve.quality import queries, retries
from tripsieve.quality.retries import retry_groups
from tripsieve.schema import DROPOFF, PICKUP

QUERY_CASES = [
    (queries.cleaning_funnel, "stage_counts"),
    (queries.rule_violations_by_vendor, "vendor_violations"),
    (queries.zone_lookup_coverage, "lookup_coverage"),
    (queries.threshold_sensitivity, "limit_sensitivity"),
    (queries.schema_drift_report, "schema_drift"),
    (queries.duplicate_trips, "repeated_trips"),
    (queries.file_lateness, "lateness"),
    (queries.reversed_fares, "matched_reversals"),
    (queries.vendor_feed_gaps, "feed_gaps"),
    (queries.near_duplicate_groups, "retry_groups"),
    (queries.monthly_speed_drift, "speed_drift"),
    (queries.route_duration_outliers, "duration_outliers"),
]


def test_column_profiles_match_sql_definition(result_of, any_dir):
    assert_matches_definition(
        result_of(queries.profile_trip_columns),
        any_dir,
        "column_profiles",
        ["mean_value"],
    )


def test_settled_revenue_matches_sql_definition(result_of, any_dir):
    amount_columns = ["charged_amount", "settled_amount"]
    assert_matches_definition(
        result_of(queries.settled_daily_revenue),
        any_dir,
        "settled_revenue",
        amount_columns,
    )


def make_retried_trip(
    pickup_delay_micros: int, dropoff_delay_micros: int, **overrides
) -> dict:
    row = trip(**overrides)
    delays = {PICKUP: pickup_delay_micros, DROPOFF: dropoff_delay_micros}
    return row | {
        column: row[column] + dt.timedelta(microseconds=delay)
        for column, delay in delays.items()
    }


@pytest.mark.parametrize("tick_micros", [1, 500_000, 2_500_000])
def test_retry_groups_match_pairwise_comparison(
    spark, tmp_path, configure, tick_micros
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    rng = random.Random(tick_micros)
    rows = [
        make_retried_trip(
            *(rng.randrange(0, 40_000_000, tick_micros) for _ in range(2)),
            at=start,
            vendorid=vendor,
        )
        for vendor in range(40)
        for start in ("1969-12-31 23:59:40", "2024-03-10 01:59:40")
        for _ in range(vendor + 10)
    ]
    data_dir = write_dataset(tmp_path, trips=rows)
    assert_matches_definition(
        queries.near_duplicate_groups(spark, data_dir), data_dir, "retry_groups"
    )


def test_retry_groups_link_diagonal_cells_when_closer_records_do_not_match(spark):
    delays_sec = [(4.9, 3.0), (3.5, 3.5), (5.1, 8.6), (8.4, 8.4)]
    linked = [make_retried_trip(round(x * 1e6), round(y * 1e6)) for x, y in delays_sec]
    unlinked = [row | {"vendorid": 2} for row in linked[:3]] + [
        make_retried_trip(8_600_000, 8_400_000, vendorid=2)
    ]
    groups = retry_groups(make_df(spark, linked + unlinked)).select(
        "vendorid", "member_count"
    )
    assert sorted(to_tuples(groups)) == [(1, 4), (2, 2), (2, 2)]


def test_long_retry_chain_forms_single_group(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    rows = [
        make_retried_trip(step * 5_000_000, step * 4_000_000) for step in range(20_000)
    ]
    group = retry_groups(make_df(spark, rows)).select(
        PICKUP, "member_count", "last_pickup"
    )
    assert to_tuples(group) == [(rows[0][PICKUP], len(rows), rows[-1][PICKUP])]


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    ("query", "definition", "inexact"),
    [
        (queries.reversed_fares, "matched_reversals", []),
        (
            queries.settled_daily_revenue,
            "settled_revenue",
            ["charged_amount", "settled_amount"],
        ),
        (queries.near_duplicate_groups, "retry_groups", []),
    ],
)
def test_duplicates_are_aggregated_before_shuffle(
    spark, awkward_dir, monkeypatch, query, definition, inexact
):
    dfs = []
    original_materialize = retries.materialize
    monkeypatch.setattr(
        retries,
        "materialize",
        lambda table, label: dfs.append(table) or original_materialize(table, label),
    )
    dfs.append(query(spark, awkward_dir))
    shuffle_inputs = [node for df in dfs for node in shuffle_input_nodes(df)]
    assert shuffle_inputs and all("Aggregate(" in node for node in shuffle_inputs)
    assert_matches_definition(dfs[-1], awkward_dir, definition, inexact)
