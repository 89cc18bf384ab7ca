"""Skew-resistant running totals over a globally ordered DataFrame."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.sources.scratch import materialize


def running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    sum_cols: Sequence[str],
    keep_col: str,
) -> DataFrame:
    """Replace ``sum_cols`` with cumulative sums over all rows, and return the rows where ``keep_col`` is true.

    ``sum_cols`` must be non-null ``bigint`` columns. Ties in ``order_by`` are broken arbitrarily.

    A window would send all rows of a key to one task. Instead, the rows are range-partitioned evenly,
    and each partition is summed independently and then offset by the totals of the preceding partitions.
    """

    def cumsum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_row = None
        for batch in (batch for batch in batches if batch.num_rows):
            for name in sum_cols:
                sums = np.cumsum(batch[name].to_numpy()) + (
                    0 if last_row is None else last_row[name][0].as_py()
                )
                batch = _with_column(batch, name, sums)
            last_row = batch.slice(batch.num_rows - 1)
            yield batch.filter(batch[keep_col])
        if last_row is not None:
            # Emit the partition totals as a sentinel: the only output row where keep_col is false.
            yield _with_column(last_row, keep_col, [False])

    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    summed = materialize(
        ordered.mapInArrow(cumsum_partition, df.schema).withColumn(
            "range", F.spark_partition_id()
        ),
        "sums",
    )

    # An unpartitioned window is safe here: it sees at most one row per shuffle partition.
    preceding = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        F.coalesce(F.sum(name).over(preceding), F.lit(0)).alias(f"carried_{name}")
        for name in sum_cols
    )
    joined = summed.where(keep_col).join(
        F.broadcast(summed.where(~F.col(keep_col)).select("range", *offsets)), "range"
    )
    return joined.withColumns(
        {name: F.col(name) + F.col(f"carried_{name}") for name in sum_cols}
    ).select(df.columns)


def _with_column(batch: pa.RecordBatch, name: str, values) -> pa.RecordBatch:
    return batch.set_column(
        batch.schema.get_field_index(name), batch.schema.field(name), pa.array(values)
    )
