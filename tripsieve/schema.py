"""Names and types of the columns that the jobs read and write."""

from collections.abc import Mapping

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The raw trip columns used in cleaning. Trips have no id, so these ten columns form the natural key.
CORE_TYPES = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "total_amount": "double",
}

# The core columns other than the two timestamps.
METER_TYPES = {
    name: dtype for name, dtype in CORE_TYPES.items() if name not in (PICKUP, DROPOFF)
}

# The columns derived during cleaning.
DERIVED_TYPES = {
    "pickup_date": "string",
    "pickup_hour": "bigint",
    "pickup_dow": "bigint",
    "duration_sec": "bigint",
    "pickup_borough": "string",
    "pickup_zone": "string",
    "dropoff_borough": "string",
    "dropoff_zone": "string",
    "avg_speed_mph": "double",
}

# The core columns plus file_month, the first day of the source file's month.
RAW_TRIP_TYPES = {"file_month": "date"} | CORE_TYPES

CLEANED_TYPES = METER_TYPES | DERIVED_TYPES
HOURLY_TYPES = {
    "pickup_hour": "bigint",
    "trip_count": "bigint",
    "avg_speed_mph": "double",
}
ZONE_TYPES = {"locationid": "bigint", "borough": "string", "zone": "string"}
ZONE_FILE_TYPES = {"file_name": "string", "issued_on": "date", "csv_text": "string"}
EXPORT_TRIP_TYPES = {"export_id": "bigint"} | CLEANED_TYPES
EXPORT_HOURLY_TYPES = {"export_id": "bigint"} | HOURLY_TYPES
LOG_LINE_TYPES = {"log_file": "string", "line_no": "bigint", "line_text": "string"}

CORE_COLUMNS = tuple(CORE_TYPES)
METER_COLUMNS = tuple(METER_TYPES)
CLEANED_COLUMNS = tuple(CLEANED_TYPES)
TIMED_COLUMNS = (PICKUP, DROPOFF, *CLEANED_COLUMNS)
ROUTE_KEYS = ("pulocationid", "dolocationid")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
