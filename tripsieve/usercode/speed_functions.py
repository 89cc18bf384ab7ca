"""Example speed functions in plain Python and NumPy, for use with the wrappers in ``apply``."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from tripsieve.functions.clock import SECONDS_PER_HOUR
from tripsieve.functions.rounding import FIXED_POINT_SCALE
from tripsieve.functions.speed import MAX_SPEED_MPH
from tripsieve.usercode.apply import python_values


def speed_of_row(miles: float | None, duration_sec: int | None) -> float | None:
    """Return a trip's speed to four decimals, or None unless both inputs are positive and the speed is plausible."""
    if miles and duration_sec and miles > 0.0 and duration_sec > 0:
        mph = miles / (duration_sec / SECONDS_PER_HOUR)
        if mph <= MAX_SPEED_MPH:
            return round(mph, 4)
    return None


def speeds_of_rows(batch: pa.Table) -> list[float | None]:
    """Apply :func:`speed_of_row` to each trip in a batch."""
    return list(
        map(
            speed_of_row,
            python_values(batch["trip_distance"]),
            python_values(batch["duration_sec"]),
        )
    )


def _vectorized_speed_units(miles: np.ndarray, duration_sec: np.ndarray) -> np.ndarray:
    return np.rint(miles / (duration_sec / SECONDS_PER_HOUR) * FIXED_POINT_SCALE)


def speed_of_columns(miles: np.ndarray, duration_sec: np.ndarray) -> np.ndarray:
    """Compute an array of speeds rounded to four decimals, without validation."""
    return _vectorized_speed_units(miles, duration_sec) / FIXED_POINT_SCALE


def total_by_columns(batch: pa.Table) -> Mapping[str, int]:
    """Reduce a batch to the count and sum of its unvalidated speeds, in fixed-point units of 0.0001 mph."""
    speed_units = _vectorized_speed_units(
        batch["trip_distance"].to_numpy(), batch["duration_sec"].to_numpy()
    )
    return {"speed_count": len(speed_units), "speed_units": int(speed_units.sum())}


def total_by_rows(batch: pa.Table) -> Mapping[str, int]:
    """Reduce a batch to the count and sum of its plausible speeds, computed row by row."""
    speeds = pa.array(speeds_of_rows(batch), pa.float64()).drop_null().to_numpy()
    return {
        "speed_count": len(speeds),
        "speed_units": int(np.rint(speeds * FIXED_POINT_SCALE).sum()),
    }
