"""The cleaning job with its per-row steps supplied by the caller, as functions on rows or Arrow batches.

Use this to validate an alternative implementation of the rules: run it alongside the standard job and
reconcile the two outputs.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsieve.concurrency import run_concurrently
from tripsieve.functions.values import all_of
from tripsieve.operators.cleaning import clean, deduplicate_trips, with_calendar
from tripsieve.operators.conform import conform_all, find_columns, union_all
from tripsieve.operators.rules import drop_incomplete, range_rules, with_duration
from tripsieve.operators.zones import join_trip_zones
from tripsieve.plans.clean_files import write_output
from tripsieve.reconcile.folders import reconcile_folders
from tripsieve.schema import CLEANED_COLUMNS, CLEANED_TYPES, CORE_TYPES, to_ddl
from tripsieve.sources import storage
from tripsieve.sources.outputs import OutputFolder
from tripsieve.usercode.apply import Lookup, map_batches, make_row_udf

Step = Callable[[pa.Table], pa.Table]


@dataclass(frozen=True)
class BatchSteps:
    """The cleaning steps in execution order. Spark deduplicates across all batches after ``keep_valid``."""

    cast: Step
    drop_missing: Step
    keep_valid: Step
    add_calendar: Step
    add_zone_names: Callable[[pa.Table, pa.Table], pa.Table]
    add_speed: Step


def clean_with_steps(
    inputs: Mapping[str, DataFrame], zones: DataFrame, steps: BatchSteps
) -> DataFrame:
    """Clean named inputs whose schemas may differ. Rows pass through Python once before the shuffle and once after."""

    def apply_pre_shuffle(batch: pa.Table) -> pa.Table:
        return steps.keep_valid(steps.drop_missing(steps.cast(batch)))

    def apply_post_shuffle(batch: pa.Table, zones: pa.Table) -> pa.Table:
        return steps.add_speed(steps.add_zone_names(steps.add_calendar(batch), zones))

    valid_trips = union_all(
        map_batches(
            _select_core_columns(df, name), apply_pre_shuffle, to_ddl(CORE_TYPES)
        )
        for name, df in inputs.items()
    )
    side_inputs = {"zones": Lookup(zones)}
    return map_batches(
        deduplicate_trips(valid_trips),
        apply_post_shuffle,
        to_ddl(CLEANED_TYPES),
        side_inputs=side_inputs,
    )


def clean_with_speed(
    inputs: Mapping[str, DataFrame],
    zones: DataFrame,
    speed: Callable[[float, int], float | None],
) -> DataFrame:
    """Clean named inputs with ``speed(miles, seconds)`` in place of the speed rule. Returning None drops the trip."""
    complete_trips = with_duration(drop_incomplete(conform_all(inputs, CORE_TYPES)))
    trips = with_duration(
        deduplicate_trips(complete_trips.where(all_of(range_rules().values())))
    )
    trips = trips.withColumn(
        "avg_speed_mph", make_row_udf(speed, "double")("trip_distance", "duration_sec")
    )
    return with_calendar(
        join_trip_zones(trips.where("avg_speed_mph IS NOT NULL"), zones)
    ).select(*CLEANED_COLUMNS)


def _select_core_columns(df: DataFrame, input_name: str) -> DataFrame:
    core_fields = find_columns(df, CORE_TYPES, input_name)
    return df.select(
        *(F.col(field.name).alias(name) for name, field in core_fields.items())
    )


def compare_cleaning_pipelines(
    inputs: Mapping[str, DataFrame], zones: DataFrame, steps: BatchSteps, folder: str
) -> DataFrame:
    """Write and reconcile the standard and custom outputs, returning a summary row with the verdict for each."""
    spark = zones.sparkSession
    variants = {
        "standard": clean(conform_all(inputs, CORE_TYPES), zones),
        "batch_functions": clean_with_steps(inputs, zones, steps),
    }
    outputs = [OutputFolder(storage.join(folder, name)) for name in variants]
    run_concurrently(
        spark,
        (partial(write_output, *args) for args in zip(variants.values(), outputs)),
    )

    result = reconcile_folders(spark, *(output.root for output in outputs))
    rows = [
        {
            "variant": name,
            "trip_rows": summary.trip_rows,
            "hourly_rows": summary.hourly_rows,
            "fingerprint": summary.fingerprint,
            "verdict": result.verdict,
        }
        for name, summary in zip(variants, (result.left, result.right))
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
