"""Rounding to four decimal places, and exact fixed-point sums.

The three common rounding methods disagree on values near a tie, which is enough to make
two outputs fail reconciliation. Cleaned trips use :func:`round_exact`.

Floating-point sums depend on the order of their terms. Totals are therefore stored in fixed point, as
integer ten-thousandths, so they are bit-identical regardless of partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIXED_POINT_SCALE = 10_000

_DEKKER_SPLITTER = float(2**27 + 1)


def _scaling_error(value: Column, scaled: Column) -> Column:
    """Return the exact product ``value * 10000`` minus its floating-point approximation ``scaled``.

    The value is split into high and low parts that can each be multiplied exactly (Dekker, "A floating-point
    technique for extending the available precision", 1971).
    """
    split_product = value * _DEKKER_SPLITTER
    high_part = split_product - (split_product - value)
    return (high_part * FIXED_POINT_SCALE - scaled) + (
        value - high_part
    ) * FIXED_POINT_SCALE


def round_exact(value: Column) -> Column:
    """Round the double's exact binary value, ties to even, as Python's ``round(value, 4)`` does."""
    scaled = value * FIXED_POINT_SCALE
    nearest = F.rint(scaled)
    is_apparent_tie = F.abs(scaled - nearest) == 0.5
    corrected = F.rint(scaled + F.signum(_scaling_error(value, scaled)) / 4)
    return F.when(is_apparent_tie, corrected).otherwise(nearest) / FIXED_POINT_SCALE


def round_half_up(value: Column) -> Column:
    """Round the double's shortest decimal representation half up, as SQL's ``round`` does."""
    # Decimal rounding is slow, so skip it away from ties, where all methods agree.
    scaled = value * FIXED_POINT_SCALE
    use_fast_path = (F.abs(scaled - F.rint(scaled)) < 0.49) & (F.abs(scaled) < 1e12)
    return F.when(use_fast_path, round_scaled(value)).otherwise(F.round(value, 4))


def round_scaled(value: Column) -> Column:
    """Scale, round to an integer and scale back, all in double precision, as NumPy does."""
    return F.rint(value * FIXED_POINT_SCALE) / FIXED_POINT_SCALE


def to_fixed_point(value: Column) -> Column:
    """Convert a four-decimal value to fixed point (integer ten-thousandths)."""
    return F.rint(value * FIXED_POINT_SCALE).cast("bigint")


def fixed_point_mean(fixed_point_sum: Column, count: Column) -> Column:
    """Return the mean of ``count`` values from their fixed-point sum, or null if ``count`` is 0."""
    return F.try_divide(fixed_point_sum, count) / FIXED_POINT_SCALE


def exact_sum(value: Column) -> Column:
    """Aggregate four-decimal values into an exact, order-independent sum."""
    return F.sum(to_fixed_point(value)) / FIXED_POINT_SCALE
