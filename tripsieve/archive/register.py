"""Deduplicate trips across batches, regardless of how late a duplicate arrives."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.archive.shelves import (
    PartitionedTable,
    PartitionSizes,
    count_rows_by_partition,
)
from tripsieve.schema import CORE_TYPES


class TripRegistry(PartitionedTable):
    """Stores the core columns of every trip seen so far. Each batch commits one version containing its new trips."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, CORE_TYPES)

    def admit(
        self,
        batch: DataFrame,
        version: int,
        sizes: PartitionSizes | None = None,
        **metadata: Any
    ) -> DataFrame:
        """Register a batch with non-null core columns and return the trips not seen in any earlier batch.

        Replaying the latest version is idempotent: it returns the same trips and writes nothing.
        """
        if version >= self.upcoming:
            self.begin()
            sizes = count_rows_by_partition(batch) if sizes is None else sizes
            self.write(version, self.look_up(batch, sizes).where(~F.col("is_stored")))
            self.commit(version, **metadata)
            self.expire()
        return self.written_by(version)
