"""Example queries that run UDFs and batch functions on a folder of tables."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tripsieve.dataset import Dataset
from tripsieve.functions.rounding import FIXED_POINT_SCALE
from tripsieve.operators.rules import with_duration
from tripsieve.operators.speed_totals import (
    TOTAL_TYPES,
    merge_totals,
    hourly_from_totals,
)
from tripsieve.plans.queries import clean_trips
from tripsieve.plans.steps import trips_in_range, trips_with_both_zones
from tripsieve.schema import CLEANED_TYPES, CORE_TYPES, PICKUP, ROUTE_KEYS, to_ddl
from tripsieve.sources.scratch import scratch_folder
from tripsieve.usercode.apply import (
    Lookup,
    make_vectorized_udf,
    map_batches,
    make_row_udf,
)
from tripsieve.usercode.batch_cleaning import compare_cleaning_pipelines
from tripsieve.usercode.numpy_steps import NUMPY_STEPS, with_zone_names
from tripsieve.usercode.speed_functions import (
    speed_of_columns,
    speed_of_row,
    total_by_columns,
    total_by_rows,
)
from tripsieve.usercode.speed_sums import (
    SPEED_INPUTS,
    totals_by_formula_and_function,
    totals_by_reducers,
)

_REDUCERS = {"whole_column": total_by_columns, "row_loop": total_by_rows}


def speed_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw trip's speed with a row UDF, returning null for invalid speeds."""
    trips = with_duration(Dataset(spark, data_dir).table("trips"))
    speed = make_row_udf(speed_of_row, "double")(*SPEED_INPUTS)
    return trips.select(PICKUP, *SPEED_INPUTS, speed.alias("avg_speed_mph"))


def speed_column_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cleaned trip's speed with a vectorized NumPy UDF."""
    speed = make_vectorized_udf(speed_of_columns, "double")(*SPEED_INPUTS)
    return Dataset(spark, data_dir).cleaned_trips.select(
        *SPEED_INPUTS, speed.alias("speed_mph")
    )


def map_trip_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add pickup and dropoff zone names to raw trips using a batch function with the zone lookup as a side input."""
    dataset = Dataset(spark, data_dir)
    input_types = {
        name: CORE_TYPES[name]
        for name in ("vendorid", PICKUP, "passenger_count", *ROUTE_KEYS)
    }
    zone_types = {
        name: dtype
        for name, dtype in CLEANED_TYPES.items()
        if name.endswith(("_borough", "_zone"))
    }
    trips = dataset.table("trips").select(*input_types)
    side_inputs = {"zones": Lookup(dataset.zones)}
    return map_batches(
        trips,
        with_zone_names,
        to_ddl(input_types | zone_types),
        side_inputs=side_inputs,
    )


def batch_partial_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the speeds of cleaned trips from per-batch partial sums, using vectorized and row-wise reducers."""
    return totals_by_reducers(Dataset(spark, data_dir).cleaned_trips, _REDUCERS)


def speed_totals_two_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the speeds in the written cleaning output, using both the built-in formula and a row UDF."""
    return totals_by_formula_and_function(clean_trips(spark, data_dir), speed_of_row)


def clean_twice_and_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean with the standard job and with NumPy batch functions, and reconcile the two outputs."""
    dataset = Dataset(spark, data_dir)
    return compare_cleaning_pipelines(
        dataset.trip_inputs,
        dataset.zones,
        NUMPY_STEPS,
        scratch_folder(spark, "variants"),
    )


def trips_with_python_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a row UDF as the last cleaning rule, keeping zone-enriched trips with a non-null speed."""
    speed = make_row_udf(speed_of_row, "double")(*SPEED_INPUTS)
    return (
        trips_with_both_zones(spark, data_dir)
        .withColumn("avg_speed_mph", speed)
        .dropna(subset="avg_speed_mph")
    )


def uncapped_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each in-range trip's uncapped speed with NumPy, to show what the speed limit filters out."""
    speed = make_vectorized_udf(speed_of_columns, "double")(*SPEED_INPUTS)
    return trips_in_range(spark, data_dir).select(
        *SPEED_INPUTS, speed.alias("speed_mph")
    )


def uncapped_speed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the speeds of in-range trips, using both the built-in formula and a row UDF that applies the speed limit."""
    return totals_by_formula_and_function(trips_in_range(spark, data_dir), speed_of_row)


def uncapped_partial_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the speeds of in-range trips from per-batch partial sums, with and without the speed limit."""
    return totals_by_reducers(trips_in_range(spark, data_dir), _REDUCERS)


def hourly_speeds_from_pandas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean speeds from per-batch totals aggregated in pandas."""

    def aggregate_batch(batch: pd.DataFrame) -> pd.DataFrame:
        speed_units = (batch["avg_speed_mph"] * FIXED_POINT_SCALE).round()
        return (
            speed_units.groupby(batch["pickup_hour"])
            .agg(trip_count="size", speed_units="sum")
            .reset_index()
        )

    trips = Dataset(spark, data_dir).cleaned_trips.select(
        "pickup_hour", "avg_speed_mph"
    )
    partial_totals = map_batches(
        trips,
        aggregate_batch,
        to_ddl({"pickup_hour": "bigint"} | TOTAL_TYPES),
        "pandas",
    )
    return hourly_from_totals(merge_totals(partial_totals, "pickup_hour"))
