"""Read monthly trip files, handling schema drift in column types, order and names across years."""

import datetime as dt
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripsieve.concurrency import run_concurrently
from tripsieve.errors import InputError
from tripsieve.functions.clock import from_epoch_micros
from tripsieve.operators.conform import conform_all
from tripsieve.schema import CORE_TYPES, DROPOFF, PICKUP
from tripsieve.sources import storage
from tripsieve.sources.parquet import read_table

_MONTH_IN_NAME = re.compile(r"(?<!\d)([12]\d{3})-(0[1-9]|1[0-2])(?!\d)")


def list_trip_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted ``*.parquet`` files and directories directly under ``folder``."""
    matches = storage.find(spark, folder, "*.parquet")
    paths = [
        path for path in matches if not storage.base_name(path).startswith((".", "_"))
    ]
    if not paths:
        raise InputError(f"no trip files (*.parquet) in {folder}")
    return paths


class FileSchema(NamedTuple):
    """A file's schema. Spark has no nanosecond timestamp type, so such columns are read as ``bigint``."""

    schema: StructType
    has_nanoseconds: bool

    def read(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read files with this schema into one DataFrame, flooring trip timestamps to microseconds."""
        df = spark.read.schema(self.schema).parquet(*map(storage.literal, paths))
        for name, dtype in df.dtypes:
            if (
                self.has_nanoseconds
                and dtype == "bigint"
                and name.lower() in (PICKUP, DROPOFF, "file_month")
            ):
                df = df.withColumn(
                    name,
                    from_epoch_micros(
                        F.expr(f"({name} - pmod({name}, 1000)) DIV 1000")
                    ),
                )
        return df


def _read_file_schema(spark: SparkSession, path: str) -> FileSchema:
    try:
        return FileSchema(read_table(spark, path).schema, False)
    except AnalysisException as error:
        if "NANOS" not in str(error):
            raise InputError(f"{path} cannot be read: {error}") from error
    nanos_session = spark.newSession()
    nanos_session.conf.set("spark.sql.legacy.parquet.nanosAsLong", True)
    return FileSchema(read_table(nanos_session, path).schema, True)


def read_file_schemas(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, FileSchema]:
    """Return the schema of each file or directory, keyed by path."""
    return dict(
        zip(
            paths,
            run_concurrently(
                spark, (partial(_read_file_schema, spark, path) for path in paths)
            ),
        )
    )


def read_grouped_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, DataFrame]:
    """Read files into one DataFrame per source schema, keyed by the first path in each group.

    Grouping makes the query plan grow with the number of schemas rather than the number of files.
    """
    schemas = read_file_schemas(spark, paths)
    groups = defaultdict(list)
    for path, file_schema in schemas.items():
        # Spark's partition discovery supports only one root, so each partitioned directory gets its own group.
        partition_root = path if storage.find(spark, path, "*=*") else None
        groups[
            file_schema.schema.simpleString(),
            file_schema.has_nanoseconds,
            partition_root,
        ].append(path)
    return {group[0]: schemas[group[0]].read(spark, group) for group in groups.values()}


def read_trip_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each file with its own schema, conform it to the core columns, and union the results."""
    return conform_all(read_grouped_by_schema(spark, paths), CORE_TYPES)


def read_monthly_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read each trip file in ``folder`` with its source schema and a ``file_month`` column, keyed by path.

    If a file lacks that column, it is derived from the ``yyyy-MM`` in the file name.
    """
    schemas = read_file_schemas(spark, list_trip_files(spark, folder))
    return {
        path: _with_file_month(file_schema.read(spark, [path]), path)
        for path, file_schema in schemas.items()
    }


def _with_file_month(df: DataFrame, path: str) -> DataFrame:
    if "file_month" in map(str.lower, df.columns):
        return df
    month_match = _MONTH_IN_NAME.search(storage.base_name(path))
    if not month_match:
        raise InputError(
            f"{path} has neither a file_month column nor yyyy-MM in its name"
        )
    return df.withColumn(
        "file_month", F.lit(dt.date(int(month_match[1]), int(month_match[2]), 1))
    )
