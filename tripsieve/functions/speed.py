"""Column expressions for trip speed in miles per hour."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripsieve.functions.clock import SECONDS_PER_HOUR
from tripsieve.functions.rounding import round_exact, round_half_up

MAX_SPEED_MPH = 100


def unrounded_speed(miles: Column, duration_sec: Column) -> Column:
    """Return the speed in mph, or null for a zero duration. Reordering the divisions can change the last bit."""
    return F.try_divide(miles, duration_sec / float(SECONDS_PER_HOUR))


def validated_speed(
    miles: Column, duration_sec: Column, max_speed_mph: float = MAX_SPEED_MPH
) -> Column:
    """Return the speed to four decimals; null unless both inputs are positive and it is at most ``max_speed_mph``."""
    speed = unrounded_speed(miles, duration_sec)
    return F.when(
        (miles > 0) & (duration_sec > 0) & (speed <= max_speed_mph), round_exact(speed)
    )


def naive_speed(miles: Column, duration_sec: Column) -> Column:
    """Return the speed with SQL-style half-up rounding and no validation."""
    return round_half_up(unrounded_speed(miles, duration_sec))
