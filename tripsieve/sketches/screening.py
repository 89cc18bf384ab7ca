"""Detect re-sent trips using a compact hash history instead of scanning the archive.

For each month, the history stores the sorted trip hashes, reduced modulo 2,048 times the trip count.
With Parquet delta encoding, this takes about two bytes per trip.
"""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.archive.shelves import partition_sizes_by_file_month, shelf
from tripsieve.functions.hashing import trip_hash
from tripsieve.operators.joins import filter_by_keys
from tripsieve.operators.rules import drop_incomplete
from tripsieve.schema import RAW_TRIP_TYPES, to_ddl
from tripsieve.sources import storage
from tripsieve.sources.parquet import read_folders, write_table
from tripsieve.sources.scratch import scratch_folder

_HASH_RANGE_PER_TRIP = 2**11
_HISTORY_TYPES = {"pickup_month": "int", "range": "bigint", "fingerprint": "bigint"}
_DELTA_ENCODING = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}


def flag_resent_trips(raw_trips: DataFrame, history_dir: str) -> DataFrame:
    """Check each monthly file against earlier months and add it to the hash history, oldest first.

    Returns the flagged trips. There are no false negatives. The false positive rate is about 1 in 2,000
    per full earlier file of trips with the same pickup month. Reprocessing a month overwrites its
    partition of the history.
    """
    spark = raw_trips.sparkSession
    trips = drop_incomplete(raw_trips).select(*RAW_TRIP_TYPES)
    result_paths = []
    for month, partition_sizes in partition_sizes_by_file_month(trips).items():
        month_trips = trips.where(F.col("file_month") == month)
        if earlier_partitions := _list_earlier_partitions(spark, history_dir, month):
            result_paths.append(scratch_folder(spark, "flagged"))
            history = read_folders(spark, earlier_partitions, to_ddl(_HISTORY_TYPES))
            write_table(
                _find_probable_duplicates(
                    month_trips, history, {day // 100 for day in partition_sizes}
                ),
                result_paths[-1],
            )

        entries = _distinct_trip_hashes(month_trips).withColumn(
            "range",
            F.lit(sum(partition_sizes.values()) * _HASH_RANGE_PER_TRIP).cast("bigint"),
        )
        entries = entries.withColumn("fingerprint", _fingerprint()).select(
            *_HISTORY_TYPES
        )
        writer = entries.orderBy("pickup_month", "fingerprint").write.options(
            **_DELTA_ENCODING
        )
        writer.mode("overwrite").parquet(
            storage.join(history_dir, f"file_month={month}")
        )
    return read_folders(spark, result_paths, to_ddl(RAW_TRIP_TYPES))


def _list_earlier_partitions(
    spark: SparkSession, history_dir: str, month: dt.date
) -> list[str]:
    return [
        path
        for path in storage.find(spark, history_dir, "file_month=*")
        if path.rpartition("=")[2] < str(month)
    ]


def _distinct_trip_hashes(trips: DataFrame) -> DataFrame:
    return trips.select(
        (shelf() / 100).cast("int").alias("pickup_month"), trip_hash().alias("digest")
    ).distinct()


def _fingerprint() -> Column:
    return F.pmod("digest", "range")


def _find_probable_duplicates(
    trips: DataFrame, history: DataFrame, pickup_months: Collection[int]
) -> DataFrame:
    """Return trips that match the history. Duplicates share a pickup month, so only those months are read."""
    pruned_history = history.where(F.col("pickup_month").isin(list(pickup_months)))
    # Safe to broadcast: one row per monthly file and pickup month.
    hash_ranges = F.broadcast(pruned_history.select("pickup_month", "range").distinct())
    probes = (
        _distinct_trip_hashes(trips)
        .join(hash_ranges, "pickup_month")
        .withColumn("fingerprint", _fingerprint())
    )
    matched_hashes = (
        probes.join(pruned_history, list(_HISTORY_TYPES), "left_semi")
        .select("digest")
        .distinct()
    )
    hashed_trips = trips.distinct().withColumn("digest", trip_hash())
    return filter_by_keys(
        hashed_trips, matched_hashes, ["digest"], F.col("digest")
    ).select(*RAW_TRIP_TYPES)
