"""Count the copies of each trip per monthly file, and expand counts back into rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.operators.joins import shuffle_partitions
from tripsieve.schema import CORE_COLUMNS, PICKUP

_COPIES_PER_CHUNK = 100_000


class CopyCounts(NamedTuple):
    """Per-file counts: the core columns, ``file_month``, ``copies`` in that file and the trip's ``first_month``."""

    once: DataFrame
    repeated: DataFrame

    def all(self) -> DataFrame:
        """Return one row per trip and source file."""
        return self.once.unionByName(self.repeated)


def count_copies(raw_trips: DataFrame) -> CopyCounts:
    """Count each trip's copies per file, returning unique and duplicated trips separately.

    Grouping by trip and file and then again by trip would shuffle all rows twice. Nearly all rows
    are in their *home* file, the one for their pickup month, so a single aggregation by trip
    counts those copies. Only rows from other files need a second aggregation.
    """
    pickup_month = F.trunc(F.col(PICKUP).cast("date"), "month")
    flagged = raw_trips.withColumn(
        "at_home", F.col("file_month").eqNullSafe(pickup_month)
    )
    trip_counts = flagged.groupBy(*CORE_COLUMNS).agg(
        F.min("file_month").alias("first_month"),
        F.count_if("at_home").alias("home_copies"),
        F.count_if(~F.col("at_home")).alias("other_copies"),
    )
    total_copies = F.col("home_copies") + F.col("other_copies")
    unique = trip_counts.where(total_copies == 1).select(
        *CORE_COLUMNS,
        F.col("first_month").alias("file_month"),
        total_copies.alias("copies"),
        "first_month",
    )
    in_month = trip_counts.where(total_copies > 1).select(
        *CORE_COLUMNS,
        pickup_month.alias("file_month"),
        F.col("home_copies").alias("copies"),
        "first_month",
    )
    off_month = (
        flagged.where(~F.col("at_home"))
        .groupBy(*CORE_COLUMNS, "file_month")
        .agg(F.count("*").alias("copies"))
    )
    duplicated = (
        in_month.unionByName(off_month, allowMissingColumns=True)
        .withColumn(
            "first_month", F.min("first_month").over(Window.partitionBy(*CORE_COLUMNS))
        )
        .where(F.col("first_month").isNotNull() & (F.col("copies") > 0))
    )
    return CopyCounts(unique, duplicated)


def repeat_rows(
    df: DataFrame, count_col: str, copies_per_piece: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    Large counts are split into chunks and repartitioned first to spread the output across tasks.
    """
    columns = [name for name in df.columns if name != count_col]
    offsets = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(copies_per_piece))
    chunks = df.where(F.col(count_col) > 0).withColumn(
        "piece_start", F.explode(offsets)
    )
    # Set the partition count explicitly, or Spark would coalesce these tiny rows into one partition.
    repartitioned = chunks.repartition(shuffle_partitions(df), *columns, "piece_start")
    chunk_size = F.least(
        F.col(count_col) - F.col("piece_start"), F.lit(copies_per_piece)
    )
    return repartitioned.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(1), chunk_size))
    ).select(*columns)
