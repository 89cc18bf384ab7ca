"""Maintain the zone lookup by upserting dated CSV updates."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.schema import ZONE_TYPES
from tripsieve.sources.versions import VersionedTable
from tripsieve.sources.zone_csv import parse_zone_texts, find_invalid_zone_texts

log = logging.getLogger(__name__)

# Columns that determine the latest record for an id, in priority order. Null for the original rows.
_PRECEDENCE_TYPES = {"issued_on": "date", "file_name": "string", "record_no": "int"}


def read_zone_updates(files: DataFrame) -> DataFrame:
    """Parse the update files. Files whose header lacks a required column are logged and skipped."""
    for file in find_invalid_zone_texts(files).toLocalIterator():
        log.warning(
            "zone file %s is skipped: its header lacks %s",
            file.file_name,
            file.missing_columns,
        )
    return parse_zone_texts(files)


def upsert_latest_records(lookup: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert updates into the lookup, replacing all rows of an updated id with its latest record.

    Previously applied updates are ranked alongside the new ones, so the order of application does not matter.
    """
    is_update = F.col("file_name").isNotNull()
    record = F.struct(*_PRECEDENCE_TYPES, "borough", "zone")
    candidates = lookup.where(is_update).unionByName(updates.select(lookup.columns))
    latest = (
        candidates.groupBy("locationid")
        .agg(F.max(record).alias("record"))
        .select("locationid", "record.*")
    )
    return (
        lookup.where(~is_update)
        .join(updates, "locationid", "left_anti")
        .unionByName(latest)
    )


class ZoneLookup:
    """The persisted zone lookup. An interrupted job leaves either the old or the new version readable."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, ZONE_TYPES | _PRECEDENCE_TYPES)

    def start_from(self, zones: DataFrame) -> None:
        """Initialize the lookup from ``zones``, unless a version already exists."""
        if self._table.versions.latest() is None:
            null_columns = {
                name: F.lit(None).cast(dtype)
                for name, dtype in _PRECEDENCE_TYPES.items()
            }
            self._table.write(zones.withColumns(null_columns))

    def apply(self, files: DataFrame) -> None:
        """Merge update files, given as rows of ``file_name``, ``issued_on`` and ``csv_text``."""
        self._table.write(
            upsert_latest_records(self._table.read(), read_zone_updates(files))
        )

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``file_name`` of the update that set it."""
        return self._table.read().select(*ZONE_TYPES, "file_name")
