"""Builders for small synthetic test datasets."""

import csv
import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripsieve import dataset
from tripsieve.schema import (
    CLEANED_TYPES,
    RAW_TRIP_TYPES,
    DROPOFF,
    PICKUP,
    ZONE_TYPES,
    to_ddl,
)

ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
}

_LEGACY_TYPE_OVERRIDES = {
    "vendorid": "int",
    "pulocationid": "int",
    "dolocationid": "int",
    "payment_type": "int",
}
LEGACY_TYPES = dict(
    reversed(
        (
            RAW_TRIP_TYPES | _LEGACY_TYPE_OVERRIDES | {"passenger_count": "double"}
        ).items()
    )
)

TABLE_TYPES = dataset.TABLE_TYPES | {"trips_legacy": LEGACY_TYPES}

NOV = dt.date(2023, 11, 1)
DEC = dt.date(2023, 12, 1)
JAN = dt.date(2024, 1, 1)
FEB = dt.date(2024, 2, 1)
MAR = dt.date(2024, 3, 1)

ZONES = [(1, "North", "Harbour"), (2, "South", "Market"), (3, "N/A", "")]


def trip(
    at: str | dt.datetime = "2024-01-07 10:00:00", lasting: float = 600, **overrides
) -> dict:
    """Build a raw trip with optional column overrides. Defaults to a valid Sunday trip of 2 miles at 12 mph."""
    pickup = dt.datetime.fromisoformat(at) if isinstance(at, str) else at
    return {
        "file_month": JAN,
        "vendorid": 1,
        PICKUP: pickup,
        DROPOFF: pickup + dt.timedelta(seconds=lasting),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "total_amount": 12.0,
    } | overrides


def cleaned_trip(**overrides) -> dict:
    """Build the expected cleaned row for the default :func:`trip`, with optional column overrides."""
    values = (
        1,
        1,
        2.0,
        1,
        2,
        1,
        10.0,
        12.0,
        "2024-01-07",
        10,
        1,
        600,
        "North",
        "Harbour",
        "South",
        "Market",
        12.0,
    )
    return dict(zip(CLEANED_TYPES, values)) | overrides


def make_arrow_table(rows: list, column_types: dict[str, str]) -> pa.Table:
    """Build an Arrow table from dicts, or from tuples in ``column_types`` order."""
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def make_df(
    spark: SparkSession, rows: list, column_types: dict[str, str] = RAW_TRIP_TYPES
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, column_types), to_ddl(column_types)
    )


def make_zones_df(spark: SparkSession, zones: list = ZONES) -> DataFrame:
    return make_df(spark, zones, ZONE_TYPES)


def write_parquet(
    path: Path, rows: list, column_types: dict[str, str] = RAW_TRIP_TYPES
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, column_types), path)
    return str(path)


def write_zone_csv(path: Path, zones: list = ZONES) -> str:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("LocationID", "Borough", "Zone"), *zones])
    return str(path)


def write_dataset(data_dir: Path, **tables: list) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, column_types in TABLE_TYPES.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), column_types)
    return str(data_dir)
