"""A persisted table of mean speed per date and hour, in which late-arriving trips update earlier dates."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.archive.register import TripRegistry
from tripsieve.archive.shelves import partition_sizes_by_file_month
from tripsieve.operators.cleaning import enrich_trips
from tripsieve.operators.rules import filter_valid_trips
from tripsieve.operators.speed_totals import (
    TOTAL_TYPES,
    merge_total_aggregates,
    mean_speed,
    speed_totals,
)
from tripsieve.sources import storage
from tripsieve.sources.versions import VersionedTable

_KEY_TYPES = {"pickup_date": "string", "pickup_hour": "bigint"}
_TYPES = (
    _KEY_TYPES
    | TOTAL_TYPES
    | {"avg_speed_mph": "double", "inserted_month": "date", "updated_month": "date"}
)


class DailyHourSpeeds:
    """Incremental speed aggregates. Each monthly batch is registered, then merged, under the same version number."""

    def __init__(self, spark: SparkSession, folder: str):
        self._register = TripRegistry(spark, storage.join(folder, "seen"))
        self._table = VersionedTable(spark, storage.join(folder, "speeds"), _TYPES)

    def update(self, raw_trips: DataFrame, zones: DataFrame) -> None:
        """Apply pending monthly batches in chronological order."""
        self._merge_registered(zones)
        applied_months = self._deliveries()
        for month, sizes in partition_sizes_by_file_month(
            raw_trips, skip=applied_months
        ).items():
            applied_months.append(month)
            valid_trips = filter_valid_trips(
                raw_trips.where(F.col("file_month") == month)
            )
            self._register.admit(
                valid_trips,
                len(applied_months) - 1,
                sizes,
                deliveries=[str(month) for month in applied_months],
            )
            self._merge_registered(zones)

    def read(self) -> DataFrame:
        """Return the current table, with the first and last file month that contributed a trip to each row."""
        return self._table.read().drop("speed_units")

    def _deliveries(self) -> list[dt.date]:
        return [
            dt.date.fromisoformat(month)
            for month in self._register.facts.get("deliveries", [])
        ]

    def _merge_registered(self, zones: DataFrame) -> None:
        registered_months = self._deliveries()
        for version in range(self._table.versions.upcoming(), len(registered_months)):
            updates = speed_totals(
                enrich_trips(self._register.written_by(version), zones), *_KEY_TYPES
            )
            updates = updates.withColumns(
                dict.fromkeys(
                    ["inserted_month", "updated_month"],
                    F.lit(registered_months[version]),
                )
            )
            combined = self._table.read().drop("avg_speed_mph").unionByName(updates)
            merged = combined.groupBy(*_KEY_TYPES).agg(
                *merge_total_aggregates(),
                F.min("inserted_month").alias("inserted_month"),
                F.max("updated_month").alias("updated_month"),
            )
            self._table.supersede(
                merged.withColumn("avg_speed_mph", mean_speed()), version
            )
