"""Access to the directory of input tables used by the named queries."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tripsieve import schema
from tripsieve.concurrency import run_concurrently
from tripsieve.operators.cleaning import clean, clean_with_timestamps
from tripsieve.operators.conform import conform, conform_all
from tripsieve.sources import storage
from tripsieve.sources.parquet import read_table

TRIP_TABLES = ("trips", "trips_legacy")

# Expected schema of each table, limited to the columns the jobs use.
TABLE_TYPES = {
    "trips": schema.RAW_TRIP_TYPES,
    "trips_legacy": schema.RAW_TRIP_TYPES,
    "trips_reissued": schema.RAW_TRIP_TYPES,
    "zones": schema.ZONE_TYPES,
    "zone_files": schema.ZONE_FILE_TYPES,
    "export_trips": schema.EXPORT_TRIP_TYPES,
    "export_hourly": schema.EXPORT_HOURLY_TYPES,
    "resource_logs": schema.LOG_LINE_TYPES,
}


class Dataset:
    """Tables stored as ``NAME.parquet``, each a file or a directory. See the README for the list of tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return storage.join(self.folder, f"{name}.parquet")

    def as_stored(self, name: str) -> DataFrame:
        """Read a table with its source schema."""
        return read_table(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        """Read a table and conform it to the expected columns, order and types."""
        return conform(self.as_stored(name), TABLE_TYPES[name], name)

    @cached_property
    def zones(self) -> DataFrame:
        """The zone lookup table."""
        return self.table("zones")

    @cached_property
    def trip_inputs(self) -> dict[str, DataFrame]:
        """The raw trip tables with their source schemas, keyed by table name."""
        tables = run_concurrently(
            self.spark, (partial(self.as_stored, name) for name in TRIP_TABLES)
        )
        return dict(zip(TRIP_TABLES, tables))

    @cached_property
    def raw_trips(self) -> DataFrame:
        """The union of current and legacy raw trips, with ``file_month`` and the core columns."""
        return conform_all(self.trip_inputs, schema.RAW_TRIP_TYPES)

    @cached_property
    def timed_trips(self) -> DataFrame:
        """The cleaned trips with pickup and dropoff timestamps."""
        return clean_with_timestamps(*self._cleaning_inputs())

    @cached_property
    def cleaned_trips(self) -> DataFrame:
        """The cleaned trips in the 17-column output schema."""
        return clean(*self._cleaning_inputs())

    def _cleaning_inputs(self) -> list[DataFrame]:
        # Open the tables concurrently, since each triggers a Spark job to read its schema.
        return run_concurrently(
            self.spark, [lambda: self.raw_trips, lambda: self.zones]
        )
