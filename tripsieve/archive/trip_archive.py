"""Cleaned trips and hourly speeds, updated incrementally for new batches, reissued files and lookup changes.

The archive stores one *occurrence* of each valid trip per monthly file that contained it, even if the
trip is a duplicate or its zones are missing from the lookup. The cleaned trips are the first occurrences
whose zones match the lookup. Keeping these few extra rows lets corrections avoid rescanning the raw history.

Zone names are joined at read time, so a lookup change does not rewrite any trips.
"""

import datetime as dt
import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.archive.shelves import (
    PartitionedTable,
    PartitionSizes,
    partition_sizes_by_file_month,
    shelf,
)
from tripsieve.concurrency import run_concurrently
from tripsieve.errors import InputError
from tripsieve.functions.reuse import built_once
from tripsieve.functions.rounding import to_fixed_point
from tripsieve.operators.cleaning import with_derived_columns
from tripsieve.operators.conform import conform_all
from tripsieve.operators.repeats import count_copies
from tripsieve.operators.rules import filter_valid_trips
from tripsieve.operators.speed_totals import merge_totals, hourly_from_totals
from tripsieve.operators.zones import join_trip_zones, with_zone_match_counts
from tripsieve.reconcile.folders import tables_equal
from tripsieve.schema import (
    CLEANED_COLUMNS,
    CORE_COLUMNS,
    RAW_TRIP_TYPES,
    DERIVED_TYPES,
    HOURLY_TYPES,
    ZONE_TYPES,
    to_ddl,
)
from tripsieve.sources import storage
from tripsieve.sources.parquet import read_folders, write_table

log = logging.getLogger(__name__)

_MEASURE_TYPES = {
    name: dtype
    for name, dtype in DERIVED_TYPES.items()
    if not name.endswith(("_borough", "_zone"))
}

# ``is_first`` marks the occurrence that is kept after deduplication.
_ROW_TYPES = RAW_TRIP_TYPES | _MEASURE_TYPES | {"is_first": "boolean"}

# Schemas of the small auxiliary tables stored alongside the trips.
_TABLE_SCHEMAS = {
    "zones": to_ddl(ZONE_TYPES),
    "totals": (
        "shelf int, file_month date, pickup_hour bigint, trip_count bigint, speed_units bigint, known_count bigint"
    ),
    "avg_speed_per_hour": to_ddl(HOURLY_TYPES),
    "load_record": "file_month date, rows_read bigint, rows_added bigint, rows_known bigint, rows_stored bigint",
}


class TripArchive:
    """A versioned trip store. Each change commits trips, hourly speeds and the load log atomically as one version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._shelves = PartitionedTable(spark, folder, _ROW_TYPES)

    def trips(self) -> DataFrame:
        """Return the cleaned trips."""
        return join_trip_zones(
            self._shelves.read().where("is_first"), self._table("zones")
        ).select(*CLEANED_COLUMNS)

    def hourly_speeds(self) -> DataFrame:
        """Return the count and mean speed of the cleaned trips for each pickup hour."""
        return self._table("avg_speed_per_hour")

    def load_record(self) -> DataFrame:
        """Return the load log: rows read, added and already seen per batch, and the total stored after each load."""
        return self._table("load_record")

    def deliveries(self) -> list[dt.date]:
        """Return the file months loaded into the archive."""
        return [
            dt.date.fromisoformat(month)
            for month in self._shelves.facts.get("deliveries", [])
        ]

    def superseded_folders(self) -> list[str]:
        """Return the unreferenced version folders. They are safe to expire once no reader is using them."""
        in_use = self._shelves.versions_in_use() | set(
            self._shelves.facts.get("tables", {}).values()
        )
        return [
            self._shelves.versions.path(version)
            for version in sorted(set(range(self._shelves.upcoming)) - in_use)
        ]

    def use_zones(self, zones: DataFrame) -> None:
        """Set the zone lookup, which updates zone names and includes or excludes trips without rewriting them.

        Trips are scanned only to recompute the totals, when the number of lookup rows for a location ID changes.
        """
        zones = zones.select(*ZONE_TYPES)
        previous_zones = self._table("zones")
        if self._shelves.upcoming > 0 and tables_equal(zones, previous_zones):
            return
        version = self._shelves.begin()
        zones = write_table(zones, self._shelves.versions.path(version, "zones"))
        written_tables = ["zones"]
        if self._shelves.occupied() and not tables_equal(
            zones.select("locationid"), previous_zones.select("locationid")
        ):
            written_tables += self._write_totals(
                version, _aggregate_totals(self._shelves.read(), zones)
            )
        self._commit(version, written_tables, ())

    def load(self, inputs: Mapping[str, DataFrame]) -> list[dt.date]:
        """Merge pending monthly batches in chronological order and return their months.

        A batch consists of all input rows with the same ``file_month``. All inputs are checked for
        the core columns before anything is written.
        """
        raw_trips = conform_all(inputs, RAW_TRIP_TYPES)
        pending = partition_sizes_by_file_month(raw_trips, skip=self.deliveries())
        valid_trips = filter_valid_trips(raw_trips)
        for month, sizes in pending.items():
            self._load_delivery(
                month, valid_trips.where(F.col("file_month") == month), sizes
            )
            log.info("loaded the delivery of %s", month)
        return list(pending)

    def replace(self, raw_trips: DataFrame) -> "Replacement":
        """Overwrite all archived rows of the file months in ``raw_trips``, and add any new months.

        All months are processed in one pass, so this is also the fast way to backfill an empty archive.
        """
        sizes_by_month = partition_sizes_by_file_month(raw_trips)
        is_replaced = F.col("file_month").isin(list(sizes_by_month))
        previous_partitions = (
            self._table("totals").where(is_replaced).select("shelf").distinct()
        )
        affected_partitions = {
            row.shelf for row in previous_partitions.collect()
        }.union(*sizes_by_month.values())
        before = self._shelves.read(affected_partitions)
        zones = self._zones()
        version = self._shelves.begin()
        if sizes_by_month:
            retained = before.where(~is_replaced).select(*RAW_TRIP_TYPES)
            occurrences = count_copies(
                retained.unionByName(filter_valid_trips(raw_trips))
            ).all()
            occurrences = occurrences.withColumn(
                "is_first", F.col("file_month") == F.col("first_month")
            )
            self._commit(
                version,
                self._write_rows(version, occurrences, affected_partitions),
                affected_partitions,
                sizes_by_month,
            )
        report_folder = storage.join(
            self._shelves.versions.root, "changes", f"{version:06d}"
        )
        return Replacement(
            before,
            self._shelves.read(affected_partitions),
            zones,
            list(sizes_by_month),
            report_folder,
        )

    def _load_delivery(
        self, month: dt.date, valid_trips: DataFrame, sizes: PartitionSizes
    ) -> None:
        occurrences = self._shelves.look_up(
            valid_trips, sizes, "file_month"
        ).withColumn("is_first", ~F.col("is_stored"))

        def build_load_log(totals: DataFrame) -> DataFrame:
            return (
                self.load_record()
                .unionByName(_build_load_log_entry(totals, month, sum(sizes.values())))
                .coalesce(1)
            )

        version = self._shelves.begin()
        self._commit(
            version,
            self._write_rows(version, occurrences, (), load_record=build_load_log),
            (),
            [month],
        )

    def _write_rows(
        self,
        version: int,
        occurrences: DataFrame,
        replaced_partitions: Collection[int],
        **reports: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        """Write the trip occurrences, update the auxiliary tables and return those tables' names."""
        zones = self._zones()
        self._shelves.write(version, with_derived_columns(occurrences))
        retained_totals = self._table("totals").where(
            ~F.col("shelf").isin(list(replaced_partitions))
        )
        totals = retained_totals.unionByName(
            _aggregate_totals(self._shelves.written_by(version), zones)
        )
        return self._write_totals(version, totals, **reports)

    def _write_totals(
        self,
        version: int,
        totals: DataFrame,
        **reports: Callable[[DataFrame], DataFrame],
    ) -> list[str]:
        """Write the totals and the tables derived from them, and return the table names."""
        path = partial(self._shelves.versions.path, version)
        # The totals have at most 24 rows per partition and monthly file, regardless of the number of trips.
        totals = write_table(totals.coalesce(1), path("totals")).coalesce(1)
        reports["avg_speed_per_hour"] = _hourly_speeds
        run_concurrently(
            self.spark,
            [
                partial(write_table, report(totals), path(name))
                for name, report in reports.items()
            ],
        )
        return ["totals", *reports]

    def _commit(
        self,
        version: int,
        written_tables: Collection[str],
        replaced_partitions: Collection[int],
        months: Collection[dt.date] = (),
    ) -> None:
        table_versions = self._shelves.facts.get("tables", {}) | dict.fromkeys(
            written_tables, version
        )
        loaded_months = sorted(str(month) for month in {*self.deliveries(), *months})
        self._shelves.commit(
            version,
            replaced_partitions,
            tables=table_versions,
            deliveries=loaded_months,
        )

    def _table(self, name: str) -> DataFrame:
        version = self._shelves.facts.get("tables", {}).get(name)
        folders = (
            [] if version is None else [self._shelves.versions.path(version, name)]
        )
        return read_folders(self.spark, folders, _TABLE_SCHEMAS[name])

    def _zones(self) -> DataFrame:
        if self._shelves.upcoming == 0:
            raise InputError(
                f"the archive in {self._shelves.versions.root} has no zone lookup yet"
            )
        return self._table("zones")


@dataclass(frozen=True)
class Replacement:
    """Snapshots of the affected partitions before and after monthly files were replaced."""

    before: DataFrame
    after: DataFrame
    zones: DataFrame
    months: list[dt.date]
    report_folder: str

    def store_report(self) -> DataFrame:
        """Write :meth:`changes_by_date` to ``report_folder`` in the archive and return the written table."""
        return write_table(self.changes_by_date(), self.report_folder)

    def changes_by_date(self) -> DataFrame:
        """Return the before, removed, added and after counts of cleaned rows for each pickup date that changed."""
        snapshots = self.before.withColumn("side", F.lit(-1)).unionByName(
            self.after.withColumn("side", F.lit(1))
        )
        occurrences = join_trip_zones(snapshots, self.zones, ())
        # Cleaned rows are all occurrences minus the duplicates, and occurrences from other files are the
        # same in both snapshots, so only replaced and duplicate occurrences need to be compared.
        weight = F.col("file_month").isin(self.months).cast("int") - (
            ~F.col("is_first")
        ).cast("int")
        by_trip = occurrences.where(weight != 0).groupBy(*CORE_COLUMNS, "pickup_date")
        deltas = by_trip.agg(F.sum(weight * F.col("side")).alias("gained")).where(
            F.col("gained") != 0
        )
        changes = deltas.groupBy("pickup_date").agg(
            F.sum(F.greatest(-F.col("gained"), F.lit(0))).alias("rows_removed"),
            F.sum(F.greatest(F.col("gained"), F.lit(0))).alias("rows_added"),
        )
        by_date = occurrences.where("is_first").groupBy("pickup_date")
        counts = by_date.agg(
            F.count_if(F.col("side") < 0).alias("rows_before"),
            F.count_if(F.col("side") > 0).alias("rows_after"),
        )
        columns = [
            "pickup_date",
            "rows_before",
            "rows_removed",
            "rows_added",
            "rows_after",
        ]
        return changes.join(counts, "pickup_date").select(columns)


@built_once
def _total_aggregates() -> tuple[Column, ...]:
    match_count = F.col("pickup_listings") * F.col("dropoff_listings")
    cleaned_count = F.when(F.col("is_first"), match_count).otherwise(0)
    return (
        F.sum(cleaned_count).alias("trip_count"),
        F.sum(cleaned_count * to_fixed_point(F.col("avg_speed_mph"))).alias(
            "speed_units"
        ),
        F.sum(match_count - cleaned_count).alias("known_count"),
    )


def _aggregate_totals(occurrences: DataFrame, zones: DataFrame) -> DataFrame:
    by_hour = with_zone_match_counts(occurrences, zones).groupBy(
        shelf().alias("shelf"), "file_month", "pickup_hour"
    )
    return by_hour.agg(*_total_aggregates())


def _hourly_speeds(totals: DataFrame) -> DataFrame:
    return hourly_from_totals(
        merge_totals(totals.where(F.col("trip_count") > 0), "pickup_hour")
    )


def _build_load_log_entry(
    totals: DataFrame, month: dt.date, rows_read: int
) -> DataFrame:
    def sum_or_zero(count: Column) -> Column:
        return F.coalesce(F.sum(count), F.lit(0))

    is_current_batch = F.col("file_month") == month
    return totals.agg(
        F.lit(month).alias("file_month"),
        F.lit(rows_read).cast("bigint").alias("rows_read"),
        sum_or_zero(F.when(is_current_batch, F.col("trip_count"))).alias("rows_added"),
        sum_or_zero(F.when(is_current_batch, F.col("known_count"))).alias("rows_known"),
        sum_or_zero(F.col("trip_count")).alias("rows_stored"),
    )
