"""Sum trip speeds with user-defined functions, to check them against the built-in formula."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.functions.rounding import FIXED_POINT_SCALE, exact_sum
from tripsieve.functions.speed import naive_speed
from tripsieve.usercode.apply import reduce_batches, make_row_udf

SPEED_INPUTS = ("trip_distance", "duration_sec")

# Reduces a batch of distances and durations to its ``speed_count`` and ``speed_units``.
SpeedReducer = Callable[[pa.Table], Mapping[str, int]]


def totals_by_formula_and_function(
    trips: DataFrame, speed: Callable[[float, int], float | None]
) -> DataFrame:
    """Return one row with the trip count and the speed totals from the built-in formula and ``speed``, in one pass."""
    input_columns = [F.col(name) for name in SPEED_INPUTS]
    return trips.withColumn(
        "own_speed", make_row_udf(speed, "double")(*input_columns)
    ).agg(
        F.count("*").alias("trip_count"),
        exact_sum(naive_speed(*input_columns)).alias("plain_total"),
        exact_sum(F.col("own_speed")).alias("row_function_total"),
    )


def totals_by_reducers(
    trips: DataFrame, reducers: Mapping[str, SpeedReducer]
) -> DataFrame:
    """Return one row per named reducer with its partial sums aggregated. Each batch is sent to Python only once."""
    reducer_names = {f"partial_{index}": name for index, name in enumerate(reducers)}

    def apply_reducers(batch: pa.Table) -> dict:
        return {column: reducers[name](batch) for column, name in reducer_names.items()}

    schema = ", ".join(
        f"{column} struct<speed_count: bigint, speed_units: bigint>"
        for column in reducer_names
    )
    partial_totals = reduce_batches(trips.select(*SPEED_INPUTS), apply_reducers, schema)
    totals = (
        F.struct(
            F.lit(name).alias("reducer"),
            F.coalesce(F.sum(f"{column}.speed_count"), F.lit(0)).alias("speed_count"),
            (
                F.coalesce(F.sum(f"{column}.speed_units"), F.lit(0)) / FIXED_POINT_SCALE
            ).alias("speed_total"),
        )
        for column, name in reducer_names.items()
    )
    return partial_totals.agg(F.array(*totals).alias("totals")).select(
        F.inline("totals")
    )
