"""Compare query results against reference SQL definitions run by DuckDB on the same tables."""

import math
from collections import Counter
from collections.abc import Collection, Iterator
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripsieve.definitions import expand_definitions
from tripsieve.schema import PICKUP


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Expand ``${name}`` definitions and run the statement in DuckDB against the Parquet tables in ``data_dir``."""
    statement = expand_definitions(statement)
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(data_dir: str, definition: str) -> pa.Table:
    return run_sql(data_dir, f"SELECT * FROM ${{{definition}}}")


def _normalize_nan(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, replacing NaN with a sentinel so that NaN values compare equal."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(map(_normalize_nan, column.to_pylist()) for column in table.columns))
    )


def records(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def to_multiset(table: DataFrame | pa.Table) -> Counter:
    return Counter(to_tuples(table))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, inexact: Collection[str] = ()
) -> None:
    """Assert that schemas and rows match, ignoring row order. Only ``inexact`` columns are compared with a tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    exact_cols = [name for name in actual.column_names if name not in inexact]
    actual_rows = to_multiset(actual.select(exact_cols))
    expected_rows = to_multiset(expected.select(exact_cols))
    unexpected = list(actual_rows - expected_rows)[:5]
    missing = list(expected_rows - actual_rows)[:5]
    assert (unexpected, missing) == ([], [])
    sort_keys = [(name, "ascending") for name in (*exact_cols, *inexact)]
    for name in inexact:
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name] for table in (actual, expected)
        )
        assert actual_values.is_null().equals(expected_values.is_null()), name
        np.testing.assert_allclose(
            actual_values.to_numpy(),
            expected_values.to_numpy(),
            rtol=1e-9,
            atol=1e-9,
            err_msg=name,
        )


def assert_matches_definition(
    result: DataFrame, data_dir: str, definition: str, inexact: Collection[str] = ()
) -> None:
    assert_same_rows(result, run_sql_definition(data_dir, definition), inexact)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return physical_plan(df).partition("== Initial Plan ==")[0]


def shuffle_input_nodes(df: DataFrame) -> list[str]:
    """For each trip scan upstream of a shuffle, return the plan line of the operator feeding the nearest Exchange."""

    def walk(node, shuffle_input: str | None) -> Iterator[str]:
        children = [node.children().apply(i) for i in range(node.children().size())]
        if not children and shuffle_input and PICKUP in node.schemaString():
            yield shuffle_input
        for child in children:
            yield from walk(
                child,
                (
                    child.simpleString(100)
                    if node.nodeName() == "Exchange"
                    else shuffle_input
                ),
            )

    return list(walk(df._jdf.queryExecution().executedPlan().initialPlan(), None))


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written by its final plan."""

    def count_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_records(node.plan())
        num_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return num_written + sum(
            count_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_records(df._jdf.queryExecution().executedPlan().executedPlan())


def parquet_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each Parquet file under ``directory`` to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}
