"""Versioned tables with atomic commits.

A writer populates a new version directory and then commits it by adding a marker file. Readers see only
committed versions, so a job that fails at any point leaves the previous version intact, and a
rerun rewrites the uncommitted version. Each table supports only one writer at a time.
"""

import json
from collections.abc import Collection, Mapping
from contextlib import suppress
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripsieve.schema import to_ddl
from tripsieve.sources import storage
from tripsieve.sources.parquet import read_folders, write_table

_VERSION_PREFIX = "version-"
_COMMIT_MARKER = "_COMMITTED"


class VersionStore:
    """Manage the version directories under ``root`` and their commit metadata."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._own: dict[int, storage.ManagedFolder] = {}

    def path(self, version: int, *parts: str) -> str:
        """Return a version's directory, or a path inside it."""
        return storage.join(self.root, f"{_VERSION_PREFIX}{version:06d}", *parts)

    @staticmethod
    def number_in(relative_path: str) -> int:
        """Parse the version number from a path relative to the root."""
        return int(relative_path.partition("/")[0].removeprefix(_VERSION_PREFIX))

    def claim(self, version: int) -> None:
        """Create a version's directory. A directory left by an interrupted run is reused but never expired."""
        with suppress(FileExistsError):
            self._own[version] = storage.ManagedFolder(self.spark, self.path(version))

    def expire(self, keep: Collection[int]) -> None:
        """Delete the version directories created by this instance, except the versions in ``keep``."""
        for version in self._own.keys() - keep:
            self._own.pop(version).remove()

    def committed(self) -> list[int]:
        """Return the committed versions, oldest first."""
        markers = storage.find(
            self.spark, self.root, f"{_VERSION_PREFIX}*/{_COMMIT_MARKER}"
        )
        return sorted(self.number_in(marker.split("/")[-2]) for marker in markers)

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed version, optionally limited to versions older than ``before``."""
        return max(
            (v for v in self.committed() if before is None or v < before), default=None
        )

    def upcoming(self) -> int:
        """Return the next version number."""
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def commit(self, version: int, metadata: Mapping[str, Any] | None = None) -> None:
        """Commit a version with optional metadata, making it visible to readers."""
        storage.write_marker(
            self.spark, self.path(version, _COMMIT_MARKER), json.dumps(metadata or {})
        )

    def facts(self, version: int) -> dict[str, Any]:
        """Return a version's commit metadata."""
        return json.loads(
            storage.read_marker(self.spark, self.path(version, _COMMIT_MARKER))
        )


class VersionedTable:
    """A Parquet table stored as one directory per version."""

    def __init__(self, spark: SparkSession, root: str, column_types: Mapping[str, str]):
        self.spark = spark
        self.types = dict(column_types)
        self.versions = VersionStore(spark, root)

    def read_versions(self, versions: list[int]) -> DataFrame:
        """Read the given versions into one DataFrame."""
        return read_folders(
            self.spark, [self.versions.path(v) for v in versions], to_ddl(self.types)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version (older than ``before``, if given), or an empty DataFrame if there is none."""
        version = self.versions.latest(before)
        return self.read_versions([] if version is None else [version])

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write and commit ``df`` as the given version (default: the next one), then read it back."""
        version = self.versions.upcoming() if version is None else version
        written_df = write_table(df.select(*self.types), self.versions.path(version))
        self.versions.commit(version)
        return written_df

    def supersede(self, df: DataFrame, version: int) -> None:
        """Write a version and expire this instance's older ones, retaining the previous version for replay."""
        self.versions.claim(version)
        self.write(df, version)
        self.versions.expire(keep={version, self.versions.latest(before=version)})
