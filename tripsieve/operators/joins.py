"""Join helpers that broadcast tables within a size threshold and use salting to avoid skew above it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.sources.scratch import materialize

MAX_BROADCAST_BYTES = 8 * 2**20


def _is_broadcastable(df: DataFrame) -> bool:
    """Check Spark's size estimate (file size scaled to the selected columns) against the broadcast threshold."""
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is known to be small; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if _is_broadcastable(df) else df


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_salt(rows: DataFrame, salt_by: Column) -> DataFrame:
    """Add ``_salt``, the hash of ``salt_by`` modulo the number of shuffle partitions."""
    return rows.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), F.lit(shuffle_partitions(rows)))
    )


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup of any size on salted keys, replicating each lookup row only for the salts in use."""
    salted = with_salt(rows, salt_by)
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup, list(join_keys))
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], salt_by: Column
) -> DataFrame:
    """Join a large DataFrame to a lookup, which must be file-backed so that its size is known.

    A small lookup is broadcast to avoid a shuffle. Otherwise the join is salted on ``salt_by`` to distribute
    hot keys across tasks.
    """
    return (
        rows.join(F.broadcast(lookup), list(on))
        if _is_broadcastable(lookup)
        else join_salted(rows, lookup, on, salt_by)
    )


def filter_by_keys(
    rows: DataFrame, unique_keys: DataFrame, on: Sequence[str], salt_by: Column
) -> DataFrame:
    """Materialize a derived table of unique keys, then join to it with :func:`broadcast_or_salted_join`."""
    return broadcast_or_salted_join(rows, materialize(unique_keys, "keys"), on, salt_by)
