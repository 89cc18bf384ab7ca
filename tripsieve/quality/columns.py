"""Per-file schema drift detection and column profiling for the raw trips."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.functions.values import is_finite
from tripsieve.operators.conform import find_columns, is_lossy_cast, union_all
from tripsieve.operators.reshape import count_column_values, explode_records
from tripsieve.schema import CORE_TYPES, METER_TYPES

# Scaling by a power of two loses no precision and prevents overflow when summing extreme values.
_OVERFLOW_SCALE = 2.0**64


def schema_drift(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Report the actual type and the number of lossy casts per input, month and core column."""
    return union_all(
        _detect_input_schema_drift(df, name) for name, df in inputs.items()
    )


def _detect_input_schema_drift(df: DataFrame, input_name: str) -> DataFrame:
    fields = find_columns(df, CORE_TYPES, input_name)
    lossy_counts = (
        F.count_if(is_lossy_cast(fields[name], dtype)).alias(name)
        for name, dtype in CORE_TYPES.items()
    )
    file_stats = df.groupBy("file_month").agg(
        F.count("*").alias("row_count"), *lossy_counts
    )
    column_stats = explode_records(
        {
            "column_name": name,
            "found_type": fields[name].dataType.simpleString(),
            "wanted_type": dtype,
            "row_count": F.col("row_count"),
            "altered_count": F.col(name),
        }
        for name, dtype in CORE_TYPES.items()
    )
    return file_stats.select(
        F.lit(input_name).alias("source_table"), "file_month", column_stats
    )


def profile_columns(raw_trips: DataFrame) -> DataFrame:
    """Profile numeric core columns by month: missing values, and distinct count, range and mean of finite values."""
    value = F.col("value")
    counts_by_type = count_column_values(raw_trips, "file_month", METER_TYPES)
    counts = union_all(
        df.withColumn("value", value.cast("double")) for df in counts_by_type
    )
    finite_value = F.when(is_finite(value), value)
    scaled_sum = F.sum(finite_value / _OVERFLOW_SCALE * F.col("copies"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return counts.groupBy("file_month", "column_name").agg(
        F.sum("copies").alias("row_count"),
        count_rows_where(value.isNull()).alias("null_count"),
        count_rows_where(F.isnan(value)).alias("nan_count"),
        count_rows_where(~is_finite(value) & ~F.isnan(value)).alias("infinite_count"),
        F.count(finite_value).alias("distinct_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        (
            F.try_divide(scaled_sum, count_rows_where(is_finite(value)))
            * _OVERFLOW_SCALE
        ).alias("mean_value"),
    )
