"""The cleaning rules stated a second time, with NumPy on Arrow batches, as a check on the first."""

import numpy as np
import pyarrow as pa

from tripsieve.functions.clock import SECONDS_PER_HOUR
from tripsieve.functions.rounding import FIXED_POINT_SCALE
from tripsieve.operators.rules import DEFAULT_LIMITS
from tripsieve.operators.zones import ENDPOINT_ID_COLUMNS
from tripsieve.schema import CORE_TYPES, DROPOFF, PICKUP
from tripsieve.usercode.batch_cleaning import BatchSteps

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_REFERENCE_SUNDAY = np.datetime64("1970-01-04")


def _truncate_timestamps(batch: pa.Table, column: str, unit: str) -> np.ndarray:
    """A timestamp column rounded down to a NumPy time unit."""
    return batch[column].to_numpy().astype(f"datetime64[{unit}]")


def _durations(batch: pa.Table) -> np.ndarray:
    return (
        _truncate_timestamps(batch, DROPOFF, "s")
        - _truncate_timestamps(batch, PICKUP, "s")
    ).astype(np.int64)


def _with_columns(batch: pa.Table, **columns) -> pa.Table:
    return pa.table(dict(zip(batch.column_names, batch.columns)) | columns)


def _cast_column(column: pa.ChunkedArray, wanted: str):
    if wanted != "bigint" or not pa.types.is_floating(column.type):
        return column.cast(_ARROW_TYPES[wanted], safe=False)
    numbers = np.nan_to_num(column.to_numpy())
    fits = (numbers >= -(2.0**63)) & (numbers < 2.0**63) & column.is_valid().to_numpy()
    return pa.array(np.where(fits, numbers, 0).astype(np.int64), mask=~fits)


def to_core_types(batch: pa.Table) -> pa.Table:
    """Give the core columns their standard types."""
    return pa.table(
        {name: _cast_column(batch[name], kind) for name, kind in CORE_TYPES.items()}
    )


def complete_rows(batch: pa.Table) -> pa.Table:
    """Keep the rows without a null or NaN."""
    gaps = [column.is_null(nan_is_null=True).to_numpy() for column in batch.columns]
    return batch.filter(~np.any(gaps, axis=0))


def possible_rows(batch: pa.Table) -> pa.Table:
    """Keep the rows whose distance, duration and amounts lie within the limits."""
    miles = batch["trip_distance"].to_numpy()
    seconds = _durations(batch)
    lower_amount = np.minimum(
        batch["fare_amount"].to_numpy(), batch["total_amount"].to_numpy()
    )
    too_small = (np.minimum(miles, seconds) <= 0) | (lower_amount < 0)
    too_large = (miles >= DEFAULT_LIMITS.max_distance) | (
        seconds > DEFAULT_LIMITS.max_duration_sec
    )
    return batch.filter(~(too_small | too_large))


def with_calendar_fields(batch: pa.Table) -> pa.Table:
    """Add the pickup's date, hour and weekday, and the duration."""
    days = _truncate_timestamps(batch, PICKUP, "D")
    return _with_columns(
        batch,
        pickup_date=pa.array(days).cast(pa.string()),
        pickup_hour=(_truncate_timestamps(batch, PICKUP, "h") - days).astype(np.int64),
        pickup_dow=(days - _REFERENCE_SUNDAY).astype(np.int64) % 7 + 1,
        duration_sec=_durations(batch),
    )


def with_zone_names(batch: pa.Table, zones: pa.Table) -> pa.Table:
    """Name both ends of each trip. A null or unknown id drops the trip; a repeated id multiplies it."""
    for end, id_column in ENDPOINT_ID_COLUMNS.items():
        names = {
            id_column: zones["locationid"],
            f"{end}_borough": zones["borough"],
            f"{end}_zone": zones["zone"],
        }
        batch = batch.join(
            pa.table(names), id_column, join_type="inner", use_threads=False
        )
    return batch


def with_plausible_speed(batch: pa.Table) -> pa.Table:
    """Keep the rows with a plausible speed, and add it. Only a speed beside a tie needs Python's exact rounding."""
    miles = batch["trip_distance"].to_numpy()
    seconds = batch["duration_sec"].to_numpy()
    speeds = miles / (np.maximum(seconds, 1) / SECONDS_PER_HOUR)
    plausible = (np.minimum(miles, seconds) > 0) & (
        speeds <= DEFAULT_LIMITS.max_speed_mph
    )
    speeds = speeds[plausible]
    rounded = np.rint(speeds * FIXED_POINT_SCALE) / FIXED_POINT_SCALE
    on_tie = speeds * FIXED_POINT_SCALE % 1 == 0.5
    rounded[on_tie] = [round(speed, 4) for speed in speeds[on_tie].tolist()]
    return _with_columns(batch.filter(plausible), avg_speed_mph=rounded)


NUMPY_STEPS = BatchSteps(
    cast=to_core_types,
    drop_missing=complete_rows,
    keep_valid=possible_rows,
    add_calendar=with_calendar_fields,
    add_zone_names=with_zone_names,
    add_speed=with_plausible_speed,
)
