import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.comparing import (
    assert_matches_definition,
    to_multiset,
    run_sql_definition,
    physical_plan,
    to_tuples,
)
from tests.rows import make_df, trip
from tripsieve.dataset import Dataset
from tripsieve.errors import InputError
from tripsieve.operators.zones import join_trip_zones
from tripsieve.schema import ROUTE_KEYS
from tripsieve.usercode import queries
from tripsieve.usercode.apply import (
    Lookup,
    MatchingRows,
    make_vectorized_udf,
    map_batches,
    reduce_batches,
    make_row_udf,
)
from tripsieve.usercode.batch_cleaning import (
    BatchSteps,
    compare_cleaning_pipelines,
    clean_with_steps,
)
from tripsieve.usercode.numpy_steps import NUMPY_STEPS, with_zone_names
from tripsieve.usercode.speed_functions import speeds_of_rows

QUERY_CASES = [
    (queries.speed_row_function, "row_speeds"),
    (queries.speed_column_function, "column_speeds"),
    (queries.map_trip_batches, "named_raw_trips"),
    (queries.batch_partial_sums, "reducer_totals"),
    (queries.speed_totals_two_ways, "speed_totals"),
    (queries.trips_with_python_speed, "trips_with_speed"),
    (queries.uncapped_speeds, "uncapped_speeds"),
    (queries.uncapped_speed_totals, "uncapped_speed_totals"),
    (queries.uncapped_partial_sums, "uncapped_reducer_totals"),
    (queries.hourly_speeds_from_pandas, "hourly_speeds"),
]


def test_standard_and_batch_function_pipelines_reconcile(result_of, any_dir):
    row_counts = [
        run_sql_definition(any_dir, name).num_rows
        for name in ("cleaned_trips", "hourly_speeds")
    ]
    batch_result, standard_result = sorted(
        to_tuples(result_of(queries.clean_twice_and_reconcile))
    )
    assert standard_result == ("standard", *row_counts, batch_result[3], "IDENTICAL")
    assert batch_result == ("batch_functions", *standard_result[1:])


def test_pipeline_comparison_detects_modified_step(spark, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    lenient_steps = BatchSteps(
        **vars(NUMPY_STEPS) | {"keep_valid": lambda batch: batch}
    )
    comparison = compare_cleaning_pipelines(
        dataset.trip_inputs, dataset.zones, lenient_steps, str(tmp_path)
    )
    assert to_multiset(comparison.select("verdict")) == {("DIFFERENT",): 2}


def test_small_and_fully_filtered_batches_do_not_affect_results(
    spark, awkward_dir, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    dataset = Dataset(spark, awkward_dir)
    assert_matches_definition(
        clean_with_steps(dataset.trip_inputs, dataset.zones, NUMPY_STEPS),
        awkward_dir,
        "cleaned_trips",
    )
    assert_matches_definition(
        queries.batch_partial_sums(spark, awkward_dir), awkward_dir, "reducer_totals"
    )


def test_row_udf_receives_null_and_nan_unchanged(spark):
    df = make_df(
        spark,
        [(None, 2**53 + 1), (math.nan, None), (1.5, 2)],
        {"x": "double", "n": "bigint"},
    )
    format_udf = make_row_udf(lambda x, n: None if n == 2 else f"{x} {n}", "string")
    assert to_tuples(df.select(format_udf("x", "n"))) == [
        (f"None {2**53 + 1}",),
        ("nan None",),
        (None,),
    ]


def test_row_udf_is_evaluated_once_when_result_is_filtered(spark, small_dir):
    assert (
        physical_plan(queries.trips_with_python_speed(spark, small_dir)).count(
            "EvalPython"
        )
        == 1
    )


def test_vectorized_udf_length_mismatch_raises(spark):
    with pytest.raises(PythonException, match="length"):
        spark.range(4, numPartitions=1).select(
            make_vectorized_udf(lambda ids: ids[1:], "bigint")("id")
        ).collect()


@pytest.mark.parametrize("batch_format", ["arrow", "pandas"])
def test_map_batches_preserves_nulls_large_integers_nan_and_microseconds(
    spark, batch_format
):
    edge_case_trip = trip(
        "2024-03-10 02:30:00.000001", vendorid=2**53 + 1, fare_amount=math.nan
    )
    rows = [edge_case_trip, trip(vendorid=None, fare_amount=None)]
    trips = make_df(spark, rows).coalesce(1)
    assert to_multiset(
        map_batches(trips, lambda batch: batch, trips.schema, batch_format)
    ) == to_multiset(trips)


def test_map_batches_supports_row_and_schema_changes_and_scalar_side_inputs(spark):
    def repeat_odd(batch: dict, times: int) -> dict:
        return {"half": batch["id"][batch["id"] % 2 == 1].repeat(times) / 2}

    assert to_multiset(
        map_batches(spark.range(4), repeat_odd, "half double", "numpy", {"times": 2})
    ) == {(0.5,): 2, (1.5,): 2}


def test_lookup_too_large_to_broadcast_is_joined_to_batches(
    spark, awkward_dir, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    dataset = Dataset(spark, awkward_dir)
    routes = dataset.raw_trips.select(*ROUTE_KEYS)
    expected = join_trip_zones(routes, dataset.zones)
    side_inputs = {"zones": MatchingRows(dataset.zones, "locationid", ROUTE_KEYS)}
    actual = map_batches(
        routes, with_zone_names, expected.schema, side_inputs=side_inputs
    )
    assert "Join" in physical_plan(actual)
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.usefixtures("no_broadcasts")
def test_lookup_is_passed_in_full_or_raises_above_max_rows(spark):
    def get_lookup_sizes(lookup: Lookup) -> set:
        sizes = map_batches(
            spark.range(2),
            lambda _, side: {"n": [len(side)]},
            "n bigint",
            "arrow",
            {"side": lookup},
        )
        return set(to_tuples(sizes))

    assert (
        get_lookup_sizes(Lookup(spark.range(243)))
        == get_lookup_sizes(Lookup(spark.range(243), max_rows=243))
        == {(243,)}
    )
    with pytest.raises(InputError, match="MatchingRows"):
        get_lookup_sizes(Lookup(spark.range(10**12), max_rows=243))


def test_vectorized_speed_rounding_matches_row_function():
    miles, seconds = np.meshgrid(np.arange(-1, 300) / 100, np.arange(-1, 1300))
    batch = pa.table({"trip_distance": miles.ravel(), "duration_sec": seconds.ravel()})
    expected = [speed for speed in speeds_of_rows(batch) if speed is not None]
    assert NUMPY_STEPS.add_speed(batch)["avg_speed_mph"].to_numpy().tolist() == expected


def test_each_batch_is_reduced_to_one_row(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    df = spark.range(95, numPartitions=1)
    partial_sums = reduce_batches(
        df, lambda batch: {"total": batch["id"].sum()}, "total bigint", "numpy"
    )
    assert to_tuples(partial_sums.agg(F.count("*"), F.sum("total"))) == [
        (10, sum(range(95)))
    ]
