"""Exact quantiles computed from value counts.

Rows are pre-aggregated to one per group and value, with the count in ``copies``. This removes skew:
regardless of trip count, a group has at most 21,600 distinct durations or a million four-decimal speeds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and value, with its count in ``copies`` and any extra aggregates."""
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"), *aggregates)


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``group_size`` and ``at_or_below``, the group's cumulative row count up to and including the value.

    Each group is processed by a single task, so its cardinality must be bounded.
    """
    window = Window.partitionBy(*keys)
    return counts.withColumns(
        {
            "at_or_below": F.sum("copies").over(window.orderBy(value_col)),
            "group_size": F.sum("copies").over(window),
        }
    )


def _reaches_percentile(rank: Column, percent: int) -> Column:
    return rank * 100 >= F.col("group_size") * percent


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate :func:`with_cumulative_counts` output to the smallest value covering ``percent`` % of rows."""
    return F.min(
        F.when(_reaches_percentile(F.col("at_or_below"), percent), F.col(value_col))
    )


def banded_quantile(
    counts: DataFrame, keys: Sequence[str], value_col: str, band: Column, percent: int
) -> DataFrame:
    """Compute the exact ``quantile`` per group for values of unbounded cardinality.

    ``band`` buckets the value and must be monotonically non-decreasing in it. The per-band counts
    identify the band containing the quantile, so only that band's values need sorting.
    """
    counts = counts.withColumn("band", band)
    bands = with_cumulative_counts(
        counts.groupBy(*keys, "band").agg(F.sum("copies").alias("copies")), keys, "band"
    )
    target_bands = (
        bands.withColumn("below_band", F.col("at_or_below") - F.col("copies"))
        .where(
            _reaches_percentile(F.col("at_or_below"), percent)
            & ~_reaches_percentile(F.col("below_band"), percent)
        )
        .select(*keys, "band", "below_band", "group_size")
    )
    rank_in_band = F.sum("copies").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )
    ranked = counts.join(target_bands, [*keys, "band"]).withColumn(
        "at_or_below", F.col("below_band") + rank_in_band
    )
    return (
        ranked.groupBy(*keys, "band")
        .agg(quantile(value_col, percent).alias("quantile"))
        .drop("band")
    )
