"""Wrap plain Python functions as Spark UDFs and batch transformations. Data is transferred in Arrow batches."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any, Literal

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from tripsieve.errors import InputError
from tripsieve.operators.joins import join_salted

BatchFormat = Literal["arrow", "pandas", "numpy"]

# Pandas DataFrames keep their Arrow types, so nullable integer columns do not lose precision.
_BATCH_CONVERTERS: dict[str, Callable[[pa.Table], Any]] = {
    "arrow": lambda table: table,
    "pandas": lambda table: table.to_pandas(types_mapper=pd.ArrowDtype),
    "numpy": lambda table: {
        name: table[name].to_numpy() for name in table.column_names
    },
}


@dataclass(frozen=True)
class Lookup:
    """A side input broadcast in full to every call of a batch function. Tables over ``max_rows`` are rejected."""

    table: DataFrame
    max_rows: int = 1_000_000


@dataclass(frozen=True)
class MatchingRows:
    """A side input of any size. Each batch receives the rows whose ``key`` appears in its ``used_by`` columns."""

    table: DataFrame
    key: str
    used_by: tuple[str, ...]


def python_values(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert a column to a list, with None for null. Numbers are converted via NumPy, which is several times faster."""
    if not (pa.types.is_integer(column.type) or pa.types.is_floating(column.type)):
        return column.to_pylist()
    if not column.null_count:
        return np.asarray(column).tolist()
    values = np.asarray(column.fill_null(0)).astype(object)
    values[np.asarray(column.is_null())] = None
    return values.tolist()


def make_row_udf(
    func: Callable[..., Any], return_type: str | DataType
) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` once per row. Nulls map to and from None.

    The UDF is marked nondeterministic so Spark does not evaluate it twice when filtering on its result.
    """
    arrow_type = to_arrow_type(
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )

    def apply_to_rows(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(python_values, columns))), arrow_type)

    return F.arrow_udf(apply_to_rows, return_type).asNondeterministic()


def make_vectorized_udf(
    func: Callable[..., Any], return_type: str | DataType
) -> Callable[..., Column]:
    """Create a pandas UDF that calls ``func`` on NumPy arrays and expects one array of the same length.

    NumPy has no null: missing numbers are passed as NaN, and NaN in the result becomes null.
    """

    def apply_to_columns(*columns: pd.Series) -> pd.Series:
        return pd.Series(func(*(column.to_numpy() for column in columns)))

    return F.pandas_udf(apply_to_columns, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[..., Any],
    schema: str | StructType,
    batch_format: BatchFormat = "arrow",
    side_inputs: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Transform each batch of rows with ``func(batch, **side_inputs)``.

    The batch is an Arrow table, a pandas DataFrame or a dict of NumPy arrays, and is never empty. The
    function may return any of the three, with any number of rows; the columns of ``schema`` are selected
    from the result by name. A :class:`Lookup` or :class:`MatchingRows` is converted to the batch's format;
    any other side input is passed unchanged.
    """
    if batch_format not in _BATCH_CONVERTERS:
        raise ValueError(f"batch_format must be one of {', '.join(_BATCH_CONVERTERS)}")
    convert = _BATCH_CONVERTERS[batch_format]
    result_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    input_columns = df.columns

    providers = {}
    for name, side_input in (side_inputs or {}).items():
        df, providers[name] = _attach_side_input(df, name, side_input, convert)

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in (pa.table(batch) for batch in batches if batch.num_rows):
            side_input_values = {
                name: provider(table) for name, provider in providers.items()
            }
            result = pa.table(
                func(convert(table.select(input_columns)), **side_input_values)
            )
            if result.num_rows:
                yield from result.select(result_schema.names).cast(
                    result_schema
                ).to_batches()

    return df.mapInArrow(apply_to_batches, schema)


def reduce_batches(
    df: DataFrame,
    reducer: Callable[[Any], Mapping[str, Any]],
    schema: str | StructType,
    batch_format: BatchFormat = "arrow",
) -> DataFrame:
    """Reduce each batch to one row, the dict returned by ``reducer``, for the caller to aggregate further."""

    def reduce_batch(batch: Any) -> pa.Table:
        return pa.Table.from_pylist([reducer(batch)])

    return map_batches(df, reduce_batch, schema, batch_format)


def _attach_side_input(
    df: DataFrame, name: str, side_input: Any, convert: Callable[[pa.Table], Any]
) -> tuple[DataFrame, Callable[[pa.Table], Any]]:
    """Return ``df`` with any required lookup columns joined, and a function that gets a batch's side input."""
    if isinstance(side_input, Lookup):
        lookup_table = side_input.table.limit(side_input.max_rows + 1).toArrow()
        if lookup_table.num_rows > side_input.max_rows:
            raise InputError(
                f"the lookup {name} has over {side_input.max_rows} rows; pass it as MatchingRows"
            )
        broadcast_lookup = df.sparkSession.sparkContext.broadcast(lookup_table)
        return df, lambda _: convert(broadcast_lookup.value)
    if not isinstance(side_input, MatchingRows):
        return df, lambda _: side_input

    rows_by_key = side_input.table.groupBy(side_input.key).agg(
        F.collect_list(F.struct(*side_input.table.columns))
    )
    lookup_columns = {
        join_key: f"_{name}_for_{join_key}" for join_key in side_input.used_by
    }
    salt_source = F.struct(*(column for column, dtype in df.dtypes if "<" not in dtype))
    for join_key, lookup_column in lookup_columns.items():
        df = join_salted(
            df,
            rows_by_key.toDF(join_key, lookup_column),
            [join_key],
            salt_source,
            "left",
        )
    return df, lambda batch: convert(_extract_lookup_rows(batch, lookup_columns))


def _extract_lookup_rows(
    batch: pa.Table, lookup_columns: Mapping[str, str]
) -> pa.Table:
    """Return the lookup rows joined to a batch, including each join key's rows only once."""
    pairs = (
        pa.table({"key": batch[join_key], "rows": batch[column]})
        for join_key, column in lookup_columns.items()
    )
    matched = pa.concat_tables(pairs, promote_options="permissive").drop_null()
    first_indices = np.unique(matched["key"].to_numpy(), return_index=True)[1]
    return pa.Table.from_struct_array(
        matched["rows"].take(first_indices).combine_chunks().flatten()
    )
