"""Order-independent fingerprints, computed in one scan without shuffling rows, regardless of table size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.functions.hashing import to_hex_string, row_hash, wrapping_sum
from tripsieve.schema import EXPORT_TRIP_TYPES

IDENTICAL, DIFFERENT = "IDENTICAL", "DIFFERENT"
FINGERPRINT_TYPES = {"row_count": "bigint", "fingerprint": "string"}


def verdict(is_equal: Column) -> Column:
    """Return ``IDENTICAL`` where the condition is true, otherwise ``DIFFERENT``."""
    return F.when(is_equal, IDENTICAL).otherwise(DIFFERENT).alias("verdict")


def fingerprint(
    df: DataFrame,
    keys: Sequence[str] = (),
    hash_of: Callable[[Mapping[str, str]], Column] = row_hash,
) -> DataFrame:
    """Compute ``row_count`` and a ``fingerprint`` of the non-key columns, per key or for the whole table."""
    value_types = {name: dtype for name, dtype in df.dtypes if name not in keys}
    hashes = df.select(*keys, hash_of(value_types).alias("row_hash"))
    return hashes.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        to_hex_string(wrapping_sum(F.col("row_hash"))).alias("fingerprint"),
    )


def fingerprint_exports(export_trips: DataFrame) -> DataFrame:
    """Compute the fingerprint of each export's trips. Also supports streaming DataFrames."""
    return fingerprint(export_trips.select(*EXPORT_TRIP_TYPES), ["export_id"])


def with_canonical_export(fingerprints: DataFrame) -> DataFrame:
    """Add ``same_as``, the smallest ``export_id`` with the same row count and fingerprint."""
    return fingerprints.withColumn(
        "same_as", F.min("export_id").over(Window.partitionBy(*FINGERPRINT_TYPES))
    )
