"""Skew-resistant aggregations and joins for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.operators.joins import broadcast_if_small, with_salt
from tripsieve.sources.scratch import materialize


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add a column with the minimum value of each row's group. The keys must not contain nulls.

    Groups are salted by value and pre-aggregated, so the final task for a group sees only one minimum per salt.
    """
    salted = with_salt(df, value)
    partial_mins = salted.groupBy(*keys, "_salt").agg(F.min(value).alias(output_col))
    group_mins = partial_mins.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(*keys))
    )
    return salted.join(group_mins, [*keys, "_salt"]).drop("_salt")


def select_most_frequent(
    table: DataFrame, count_col: str, cost: Column, budget: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the highest-count rows in each group whose total cost fits the budget. Assumes few groups.

    The cutoff comes from a log-scale histogram with four bins per power of two, so the rows are not sorted and
    ties are kept or dropped together. A group's histogram has at most 256 rows, which bounds the broadcast.
    """
    binned = table.withColumn("bin", F.floor(4 * F.log2(count_col)))
    histogram = binned.groupBy(*by, "bin").agg(F.sum(cost).alias("cost"))
    cumulative_cost = F.sum("cost").over(Window.partitionBy(*by).orderBy(F.desc("bin")))
    selected_bins = histogram.withColumn("spent", cumulative_cost).where(
        F.col("spent") <= budget
    )
    return binned.join(F.broadcast(selected_bins), [*by, "bin"], "left_semi").drop(
        "bin"
    )


def sized(table: DataFrame, label: str) -> DataFrame:
    """Materialize one side of a join so that it is broadcast only if its actual size is small."""
    return broadcast_if_small(materialize(table, label))
