"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Taxi meters record local time without a time zone. ``date_format``, ``date_trunc`` and ``timestampdiff``
implicitly cast such values to the session time zone, which shifts timestamps that fall in a DST gap.
These expressions avoid that cast, so their results are the same on any cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripsieve.functions.reuse import built_once

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

SUNDAY, SATURDAY = 1, 7


@built_once
def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


@built_once
def seconds(count: int) -> Column:
    """Return an interval of ``count`` seconds."""
    return F.expr(f"INTERVAL '{count:d}' SECOND")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide and round toward negative infinity. Exact up to 2^53."""
    return F.floor(dividend / divisor)


def from_epoch_seconds(count: Column) -> Column:
    """Convert seconds since the Unix epoch to ``timestamp_ntz``."""
    return _epoch() + seconds(1) * count


def from_epoch_micros(count: Column) -> Column:
    """Convert microseconds since the Unix epoch to ``timestamp_ntz``."""
    return _epoch() + F.expr("INTERVAL '0.000001' SECOND") * count


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    truncated = F.unix_timestamp(timestamp)
    was_rounded_up = (timestamp < _epoch()) & (
        from_epoch_seconds(truncated) > timestamp
    )
    return truncated - was_rounded_up.cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return ((timestamp - _epoch()).cast("decimal(20,6)") * MICROS_PER_SECOND).cast(
        "bigint"
    )


def period_number(timestamp: Column, period_sec: int) -> Column:
    """Return the index of the ``period_sec``-second bucket containing the timestamp, counted from the Unix epoch."""
    return floor_div(epoch_seconds(timestamp), period_sec)


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, flooring each to a whole second first."""
    return epoch_seconds(end) - epoch_seconds(start)


def format_date(timestamp: Column) -> Column:
    """Format the date as ``yyyy-MM-dd``."""
    return timestamp.cast("date").cast("string")


def hour_of_day(timestamp: Column) -> Column:
    """Return the hour, from 0 to 23."""
    return F.hour(timestamp).cast("bigint")


def day_of_week(timestamp: Column) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(timestamp.cast("date")).cast("bigint")


def is_weekend(weekday: Column) -> Column:
    """Return whether a :func:`day_of_week` value is Saturday or Sunday."""
    return weekday.isin(SATURDAY, SUNDAY)


def month_number(timestamp: Column) -> Column:
    """Return calendar months since January of year 0, so that consecutive months differ by one."""
    date = timestamp.cast("date")
    return F.year(date).cast("bigint") * 12 + F.month(date) - 1


def format_month(month_index: Column) -> Column:
    """Format a :func:`month_number` as ``yyyy-MM``."""
    return F.format_string(
        "%04d-%02d", floor_div(month_index, 12), F.pmod(month_index, 12) + 1
    )
