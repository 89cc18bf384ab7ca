from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import (
    assert_matches_definition,
    to_multiset,
    run_sql_definition,
    records,
    run_sql,
    to_tuples,
)
from tests.rows import ZONES, make_df, trip, make_zones_df
from tripsieve.dataset import Dataset
from tripsieve.schema import CLEANED_COLUMNS
from tripsieve.sketches import queries
from tripsieve.sketches.sampling import sample_by_hour
from tripsieve.sketches.screening import flag_resent_trips


def test_frequent_routes_match_sql_definition(result_of, any_dir):
    assert_matches_definition(
        result_of(queries.approx_frequent_routes), any_dir, "frequent_routes"
    )


def test_screening_flags_all_resent_trips_with_few_false_positives(result_of, any_dir):
    flagged = to_multiset(result_of(queries.screen_resent_trips))
    resent = to_multiset(run_sql_definition(any_dir, "resent_trips"))
    assert resent <= flagged and set(flagged.values()) <= {1}
    monthly_counts = Counter(
        run_sql_definition(any_dir, "raw_trips")["file_month"].to_pylist()
    )
    for month, false_positives in Counter(row[0] for row in flagged - resent).items():
        assert (
            month > min(monthly_counts)
            and false_positives <= 0.001 * monthly_counts[month]
        )


def test_approx_quantile_rank_error_is_within_two_percent(result_of, any_dir):
    groups = run_sql(
        any_dir,
        """SELECT pulocationid, coalesce(left(pickup_date, 7), 'all'), list(avg_speed_mph) FROM ${cleaned_trips}
           GROUP BY pulocationid, ROLLUP (left(pickup_date, 7))""",
    )
    speeds = {
        (zone, month): np.array(values) for zone, month, values in to_tuples(groups)
    }
    actual = to_tuples(result_of(queries.approx_speed_quantiles))
    assert sorted(row[:3] for row in actual) == sorted(
        (*group, len(values)) for group, values in speeds.items()
    )
    for zone, month, count, *estimates in actual:
        values = speeds[zone, month]
        assert (
            values.min() <= estimates[0] <= estimates[1] <= estimates[2] <= values.max()
        )
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert (values < estimate).sum() <= (quantile + 0.02) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.02) * count - 1


def test_approx_distinct_counts_are_within_two_percent(result_of, any_dir):
    rows = to_tuples(run_sql_definition(any_dir, "complete_trips"))
    actual = to_tuples(result_of(queries.approx_distinct_trips))
    assert {row[0]: row[1] for row in actual} == Counter(row[0] for row in rows)
    for month, _, *estimates in actual:
        monthly, cumulative = {row[1:] for row in rows if row[0] == month}, {
            row[1:] for row in rows if row[0] <= month
        }
        exact = [
            len(group)
            for trips in (monthly, cumulative)
            for group in (trips, {values[5:7] for values in trips})
        ]
        assert estimates == pytest.approx(exact, rel=0.02, abs=3)


def test_incremental_screening_needs_only_persisted_state(spark, awkward_dir, tmp_path):
    raw_trips = Dataset(spark, awkward_dir).raw_trips
    flagged = Counter()
    for (month,) in sorted(to_multiset(raw_trips.select("file_month"))):
        monthly_trips = raw_trips.where(F.col("file_month") == month)
        flagged += (
            last_flagged := to_multiset(flag_resent_trips(monthly_trips, str(tmp_path)))
        )
    assert flagged == to_multiset(run_sql_definition(awkward_dir, "resent_trips"))
    assert to_multiset(flag_resent_trips(monthly_trips, str(tmp_path))) == last_flagged


def test_screening_state_uses_under_two_bytes_per_trip_with_no_false_negatives(
    spark, tmp_path
):
    numbered = make_df(spark, [trip()]).withColumn(
        "number", F.explode(F.sequence(F.lit(0), F.lit(199_999)))
    )
    month = F.add_months("file_month", (F.col("number") / 100_000).cast("int"))
    trips = numbered.withColumns(
        {"file_month": month, "vendorid": (F.col("number") % 199_000).cast("bigint")}
    )
    flagged = {
        row["vendorid"] for row in records(flag_resent_trips(trips, str(tmp_path)))
    }
    assert flagged >= set(range(1000)) and len(flagged) < 1000 + 100
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 2 * 200_000
    )


def test_stratified_sample_is_representative_of_every_hour(result_of, any_dir):
    trips = run_sql_definition(any_dir, "cleaned_trips")
    sample = result_of(queries.stratified_trip_sample)
    assert to_multiset(sample.select(CLEANED_COLUMNS)) <= to_multiset(trips)
    strata = sample.to_pandas().groupby("pickup_hour")
    for hour, speeds in trips.to_pandas().groupby("pickup_hour")["avg_speed_mph"]:
        stratum = strata.get_group(hour)
        assert len(stratum) == min(100, len(speeds))
        assert set(zip(stratum["hour_trips"], stratum["weight"])) == {
            (len(speeds), len(speeds) / len(stratum))
        }
        assert (
            abs(stratum["avg_speed_mph"].mean() - speeds.mean())
            <= 0.6 * speeds.std(ddof=0) + 1e-9
        )


def test_sample_depends_on_seed_not_partitioning(spark, medium_dir):
    dataset = Dataset(spark, medium_dir)
    sample = to_multiset(sample_by_hour(dataset.raw_trips, dataset.zones))
    assert (
        to_multiset(
            sample_by_hour(
                dataset.raw_trips.repartition(5), dataset.zones.repartition(3)
            )
        )
        == sample
    )
    assert (
        to_multiset(sample_by_hour(dataset.raw_trips, dataset.zones, seed=1)) != sample
    )


def test_duplicate_rows_are_sampled_independently(spark):
    trips = make_df(spark, [trip(vendorid=vendor_id) for vendor_id in range(200)])
    sample = records(sample_by_hour(trips, make_zones_df(spark, [*ZONES, ZONES[0]])))
    assert set(Counter(row["vendorid"] for row in sample).values()) == {1, 2}
