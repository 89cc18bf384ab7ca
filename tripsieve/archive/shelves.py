"""Versioned Parquet storage, partitioned by pickup date (the ``shelf`` column).

Duplicates of a trip share a pickup time, so they fall in the same partition. Deduplicating or correcting
a batch therefore touches only the partitions it has trips for, regardless of the size of the history.
"""

import datetime as dt
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.errors import InputError
from tripsieve.functions.hashing import trip_hash
from tripsieve.functions.reuse import built_once
from tripsieve.schema import CORE_COLUMNS, PICKUP, to_ddl
from tripsieve.sources import storage
from tripsieve.sources.parquet import read_folders
from tripsieve.sources.versions import VersionStore

# Pickups outside these years go to partition 0, so bad timestamps cannot create more than 36,526 partitions.
_PARTITION_YEAR_RANGE = (2000, 2099)
MAX_BROADCAST_HASHES = 500_000
MAX_FOLDERS_PER_PARTITION = 8

# A batch's row counts by partition key.
PartitionSizes = Mapping[int, int]


@built_once
def shelf(time_column: str = PICKUP) -> Column:
    """Return a row's partition key: its date as an integer such as 20240131, or 0 if null or out of range."""
    day = F.col(time_column).cast("date")
    date_key = F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)
    return F.when(F.year(day).between(*_PARTITION_YEAR_RANGE), date_key).otherwise(0)


def count_rows_by_partition(
    rows: DataFrame, time_column: str = PICKUP
) -> PartitionSizes:
    """Count the rows in each date partition."""
    return dict(rows.groupBy(shelf(time_column)).count().collect())


def partition_sizes_by_file_month(
    raw_trips: DataFrame, skip: Collection[dt.date] = ()
) -> dict[dt.date, PartitionSizes]:
    """Return row counts by partition for each ``file_month`` not in ``skip``, in chronological order."""
    month = F.col("file_month")
    counts = (
        raw_trips.where(month.isNull() | ~month.isin(list(skip)))
        .groupBy(month, shelf())
        .count()
    )
    sizes = defaultdict(dict)
    for file_month, key, row_count in counts.collect():
        sizes[file_month][key] = row_count
    if None in sizes:
        raise InputError(f"{sum(sizes[None].values())} rows have no file_month")
    return dict(sorted(sizes.items()))


class PartitionedTable:
    """A versioned table in which each version appends folders to partitions or overwrites whole partitions.

    An instance sees the latest snapshot at the time it was opened, plus its own commits.
    ``facts`` holds that version's commit metadata, which lists each partition's folders relative to the root.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        types: Mapping[str, str],
        time_column: str = PICKUP,
    ):
        self.spark = spark
        self.types = dict(types)
        self.versions = VersionStore(spark, root)
        latest = self.versions.latest()
        self.upcoming = 0 if latest is None else latest + 1
        self.facts = {"shelves": {}} if latest is None else self.versions.facts(latest)
        if "shelves" not in self.facts:
            raise InputError(
                f"{root} is not shelved by day; fill a new folder from the raw files"
            )
        self._time_column = time_column
        self._drafted = {}
        self._recently_in_use = set()

    def read(self, shelves: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions listed in ``shelves``."""
        selected = (
            folders
            for key, folders in self._folders().items()
            if shelves is None or key in shelves
        )
        return self._read([folder for folders in selected for folder in folders])

    def written_by(self, version: int) -> DataFrame:
        """Read the rows added by ``version``, which should be the latest, as older versions may have expired."""
        return read_folders(
            self.spark, [self.versions.path(version, "rows")], to_ddl(self.types)
        )

    def occupied(self) -> set[int]:
        """Return the keys of the non-empty partitions."""
        return set(self._folders())

    def versions_in_use(self) -> set[int]:
        """Return the versions whose data folders are referenced by the current snapshot."""
        return {
            self.versions.number_in(folder)
            for folders in self._folders().values()
            for folder in folders
        }

    def look_up(
        self, rows: DataFrame, sizes: PartitionSizes, *extra_columns: str
    ) -> DataFrame:
        """Return the distinct trips in ``rows``, with an ``is_stored`` flag and the minimum of each extra column.

        Core columns must be non-null. A single shuffle both deduplicates the batch and matches it to stored trips.
        """
        combined = rows.selectExpr(*CORE_COLUMNS, "false AS is_stored", *extra_columns)
        for stored in self._possible_matches(rows, sizes):
            combined = combined.unionByName(
                stored.selectExpr(*CORE_COLUMNS, "true AS is_stored"),
                allowMissingColumns=True,
            )
        trips = combined.groupBy(*CORE_COLUMNS).agg(
            F.bool_or("is_stored").alias("is_stored"),
            F.bool_and("is_stored").alias("only_stored"),
            *(F.min(name).alias(name) for name in extra_columns),
        )
        return trips.where("NOT only_stored").drop("only_stored")

    def _possible_matches(
        self, rows: DataFrame, sizes: PartitionSizes
    ) -> Iterator[DataFrame]:
        """Yield the stored trips that ``rows`` might duplicate.

        To avoid shuffling whole historical partitions for a few late-arriving rows, up to
        ``MAX_BROADCAST_HASHES`` row hashes are broadcast to filter those partitions during the scan.
        """
        overlapping_keys = sorted(self.occupied() & set(sizes), key=sizes.get)
        cumulative_counts = accumulate(sizes[key] for key in overlapping_keys)
        prefilter_keys = [
            key
            for key, count in zip(overlapping_keys, cumulative_counts)
            if count <= MAX_BROADCAST_HASHES
        ]
        if prefilter_keys:
            hashes = F.broadcast(
                rows.where(shelf().isin(prefilter_keys)).select(
                    trip_hash().alias("offered_hash")
                )
            )
            yield self.read(set(prefilter_keys)).join(
                hashes, trip_hash() == F.col("offered_hash"), "left_semi"
            )
        if len(overlapping_keys) > len(prefilter_keys):
            yield self.read(set(overlapping_keys[len(prefilter_keys) :]))

    def begin(self) -> int:
        """Begin a transaction and return its version number."""
        if self.versions.upcoming() != self.upcoming:
            raise RuntimeError(f"{self.versions.root} has changed since it was opened")
        self._drafted = {}
        return self.upcoming

    def write(self, version: int, rows: DataFrame) -> None:
        """Stage the rows of the current transaction."""
        self.versions.claim(version)
        self._drafted = self._write(rows, version, "rows")

    def commit(
        self, version: int, replaced: Collection[int] = (), **metadata: Any
    ) -> None:
        """Commit the transaction, overwriting the ``replaced`` partitions. Unspecified metadata carries over."""
        retained = {
            key: folders
            for key, folders in self._folders().items()
            if key not in replaced
        }
        partitions = self._compacted(retained, version)
        for key, folder in self._drafted.items():
            partitions[key] = [*partitions.get(key, []), folder]
        metadata = (
            self.facts
            | metadata
            | {"shelves": {str(key): folders for key, folders in partitions.items()}}
        )
        self.versions.commit(version, metadata)
        self.facts, self.upcoming = metadata, version + 1

    def expire(self) -> None:
        """Delete the versions written by this instance that neither of the two latest snapshots references."""
        in_use = {self.upcoming - 1, *self.versions_in_use()}
        self.versions.expire(keep=in_use | self._recently_in_use)
        self._recently_in_use = in_use

    def _compacted(
        self, shelves: Mapping[int, list[str]], version: int
    ) -> dict[int, list[str]]:
        """Compact the small folders of partitions that are at the folder limit and have staged rows."""
        keys_to_compact = (
            key
            for key in self._drafted
            if len(shelves.get(key, [])) >= MAX_FOLDERS_PER_PARTITION
        )
        small_folders = {
            folder
            for key in keys_to_compact
            for folder in self._small_folders(shelves[key])
        }
        merged = (
            self._write(self._read(sorted(small_folders)), version, "merged")
            if small_folders
            else {}
        )
        compacted = {
            key: [f for f in shelves[key] if f not in small_folders] + [merged[key]]
            for key in merged
        }
        return dict(shelves) | compacted

    def _small_folders(self, folders: list[str]) -> list[str]:
        """Select at least half of the folders for compaction, smallest first.

        To limit write amplification, the largest candidate is skipped while it exceeds all smaller ones combined.
        """
        sizes = {
            folder: storage.size(self.spark, storage.join(self.versions.root, folder))
            for folder in folders
        }
        candidates = sorted(folders, key=sizes.get)
        while 2 * len(candidates) > len(folders) and sizes[candidates[-1]] > sum(
            map(sizes.get, candidates[:-1])
        ):
            candidates.pop()
        return candidates

    def _folders(self) -> dict[int, list[str]]:
        return {int(key): folders for key, folders in self.facts["shelves"].items()}

    def _read(self, folders: list[str]) -> DataFrame:
        return read_folders(
            self.spark,
            [storage.join(self.versions.root, f) for f in folders],
            to_ddl(self.types),
        )

    def _write(self, rows: DataFrame, version: int, name: str) -> dict[int, str]:
        """Write rows partitioned by date and return each partition's folder.

        The rebalance hint writes one file per small partition instead of one per task, and splits large partitions.
        """
        path = self.versions.path(version, name)
        partitioned = (
            rows.selectExpr(*self.types)
            .withColumn("shelf", shelf(self._time_column))
            .hint("rebalance", "shelf")
        )
        partitioned.write.partitionBy("shelf").mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(path)
        written_folders = storage.find(self.spark, path, "shelf=*")
        return {
            int(folder.rpartition("=")[2]): "/".join(folder.split("/")[-3:])
            for folder in written_folders
        }
