"""Row hashes and order-independent table fingerprints."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripsieve.functions.reuse import built_once
from tripsieve.functions.values import FLOATING_TYPES, binary_exponent, is_finite
from tripsieve.schema import CORE_COLUMNS

_HASH_BITS = 64
_LIMB_BITS = 16
_NARROW_INTEGERS = ("tinyint", "smallint", "int")


@built_once
def trip_hash() -> Column:
    """Return a 64-bit hash of the core columns of a trip with no missing values."""
    return F.xxhash64(*CORE_COLUMNS)


def _columns_sorted_by_name(types: Mapping[str, str]) -> list[tuple[Column, str]]:
    return [(F.col(f"`{name}`"), types[name]) for name in sorted(types, key=str.lower)]


def row_hash(types: Mapping[str, str]) -> Column:
    """Return a 64-bit hash of the columns in ``types``, sorted case-insensitively by name.

    ``xxhash64`` skips nulls, so each value is paired with a null flag to make the hash sensitive to
    which column is null. All NaNs hash equally, as do -0.0 and 0.0, and equal integers of any width.
    """
    values = [
        value.cast("bigint") if dtype in _NARROW_INTEGERS else value
        for value, dtype in _columns_sorted_by_name(types)
    ]
    return F.xxhash64(*(part for value in values for part in (value.isNull(), value)))


def portable_row_hash(types: Mapping[str, str]) -> Column:
    """Return a row hash that any SQL engine can reproduce, for validating tables that Spark cannot read.

    Slower than :func:`row_hash`. Serializes values as ``length:value`` (``-`` for null) and takes the MD5's first 64 bits.
    Engines format doubles differently, so a double is encoded as its signed 53-bit significand, ``p`` and its exponent.
    """
    strings = [
        _binary_form(v) if dtype in FLOATING_TYPES else v.cast("string")
        for v, dtype in _columns_sorted_by_name(types)
    ]
    fields = (
        F.coalesce(
            F.concat(F.octet_length(s).cast("string"), F.lit(":"), s), F.lit("-")
        )
        for s in strings
    )
    return F.conv(F.substring(F.md5(F.concat(*fields)), 1, 16), 16, -10).cast("bigint")


def _binary_form(value: Column) -> Column:
    """Encode a double as a string, losslessly except for the sign of zero."""
    exponent = binary_exponent(value)
    significand = (value / F.pow(2, exponent) * float(2**52)).cast("bigint")
    non_finite = (
        F.when(F.isnan(value), "nan").when(value > 0, "inf").when(value < 0, "-inf")
    )
    return F.when(is_finite(value), F.concat_ws("p", significand, exponent)).otherwise(
        non_finite
    )


def wrapping_sum(hashes: Column) -> Column:
    """Aggregate 64-bit hashes into a signed sum modulo 2^64, or 0 for empty input.

    Unlike XOR, a sum does not cancel pairs of duplicate rows. Each 16-bit limb is summed separately, which
    uses native integer arithmetic and cannot overflow below 10^14 rows.
    """
    total = F.lit(Decimal(2 ** (_HASH_BITS - 1)))
    for shift in range(0, _HASH_BITS, _LIMB_BITS):
        limb = F.shiftrightunsigned(hashes, shift).bitwiseAND(2**_LIMB_BITS - 1)
        total += F.shiftleft(F.coalesce(F.sum(limb), F.lit(0)), shift)
    wrapped = F.pmod(total, F.lit(Decimal(2**_HASH_BITS)))
    return (wrapped - F.lit(Decimal(2 ** (_HASH_BITS - 1)))).cast("bigint")


def to_hex_string(value: Column) -> Column:
    """Format a 64-bit value as unsigned lowercase hex without leading zeros."""
    return F.lower(F.hex(value))
