"""Streaming jobs on raw trips.

A trip may be redelivered months later, and a faulty clock may put a pickup decades ahead, so no
watermark can bound the deduplication state. Spark's streaming deduplication would keep every trip in
executor state and send all duplicates from a stuck meter to one task. These jobs deduplicate each batch
against a Parquet-backed :class:`TripRegistry` instead.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.archive.register import TripRegistry
from tripsieve.archive.shelves import PartitionedTable, count_rows_by_partition
from tripsieve.concurrency import run_concurrently
from tripsieve.functions import clock
from tripsieve.operators.cleaning import enrich_trips
from tripsieve.operators.conform import conform
from tripsieve.operators.rules import filter_valid_trips, with_first_failure
from tripsieve.operators.speed_totals import (
    TOTAL_TYPES,
    merge_totals,
    mean_speed,
    speed_totals,
)
from tripsieve.schema import (
    CLEANED_COLUMNS,
    CLEANED_TYPES,
    CORE_TYPES,
    RAW_TRIP_TYPES,
    HOURLY_TYPES,
    PICKUP,
)
from tripsieve.sources.versions import VersionedTable
from tripsieve.streaming.job import StreamJob, read_batches, write_batch

WINDOW_STEP_SEC = 15 * 60
STEPS_PER_WINDOW = 4

# A pickup is on time if it falls within (days before, days after) the start of its file's month.
ON_TIME_WINDOW_DAYS = (7, 32)


class _DeduplicatingJob(StreamJob):
    """Base class for jobs that process cleaned trips, deduplicated across batches."""

    def __init__(self, zones: DataFrame, folder: str):
        super().__init__(zones.sparkSession, folder)
        self._zones = zones
        self._register = TripRegistry(self.spark, self.path("seen"))

    def prepare(self, raw_trips: DataFrame) -> DataFrame:
        return filter_valid_trips(conform(raw_trips, CORE_TYPES))

    def _new_trips(self, valid_trips: DataFrame, batch_id: int) -> DataFrame:
        return enrich_trips(self._register.admit(valid_trips, batch_id), self._zones)


class CleanTripsStream(_DeduplicatingJob):
    """Append each cleaned trip to a Parquet folder exactly once."""

    def __init__(self, zones: DataFrame, state_folder: str, output_folder: str):
        super().__init__(zones, state_folder)
        self._output = output_folder

    def store(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(
            self._new_trips(batch, batch_id).select(*CLEANED_COLUMNS),
            self._output,
            batch_id,
        )

    def result(self) -> DataFrame:
        return read_batches(self.spark, self._output, CLEANED_TYPES)


class HourlySpeedStream(_DeduplicatingJob):
    """Maintain the exact mean speed per pickup hour."""

    def __init__(self, zones: DataFrame, folder: str):
        super().__init__(zones, folder)
        self._table = VersionedTable(
            self.spark, self.path("avg_speed_per_hour"), HOURLY_TYPES | TOTAL_TYPES
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_totals = speed_totals(self._new_trips(batch, batch_id), "pickup_hour")
        totals = merge_totals(
            self._table.read(before=batch_id)
            .select(new_totals.columns)
            .union(new_totals),
            "pickup_hour",
        )
        self._table.supersede(
            totals.withColumn("avg_speed_mph", mean_speed()), batch_id
        )

    def result(self) -> DataFrame:
        return self._table.read().select(*HOURLY_TYPES)


class BoroughWindowStream(_DeduplicatingJob):
    """Maintain each borough's mean speed over one-hour pickup-time windows that slide every 15 minutes.

    Whether a row is on time depends on its file's month rather than the latest pickup seen, so one faulty
    clock cannot make other rows late. Rows that are not on time go to the subfolder ``untimely``.
    A batch rewrites only the daily partitions that contain its windows.
    """

    _KEY_TYPES = {"window_start": "timestamp_ntz", "pickup_borough": "string"}

    def __init__(self, zones: DataFrame, folder: str):
        super().__init__(zones, folder)
        column_types = self._KEY_TYPES | TOTAL_TYPES | {"mean_speed_mph": "double"}
        self._windows = PartitionedTable(
            self.spark, self.path("windows"), column_types, "window_start"
        )

    def prepare(self, raw_trips: DataFrame) -> DataFrame:
        return conform(raw_trips, RAW_TRIP_TYPES)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        write_untimely = partial(
            write_batch, batch.where(~_is_on_time()), self.path("untimely"), batch_id
        )
        run_concurrently(
            self.spark,
            [
                write_untimely,
                partial(self._update_windows, batch.where(_is_on_time()), batch_id),
            ],
        )

    def result(self) -> DataFrame:
        return self._windows.read().drop("speed_units")

    def untimely_rows(self) -> DataFrame:
        """Return the rows that failed the on-time check."""
        return read_batches(self.spark, self.path("untimely"), RAW_TRIP_TYPES)

    def _update_windows(self, on_time_trips: DataFrame, batch_id: int) -> None:
        if batch_id < self._windows.upcoming:
            return
        step = clock.period_number(F.col(PICKUP), WINDOW_STEP_SEC).alias("step")
        step_totals = speed_totals(
            self._new_trips(filter_valid_trips(on_time_trips), batch_id),
            step,
            "pickup_borough",
        )
        # Explode the pre-aggregated 15-minute totals, rather than individual trips, into their four windows.
        first_step = F.explode(
            F.sequence(F.col("step") - (STEPS_PER_WINDOW - 1), "step")
        )
        new_totals = step_totals.withColumn("first_step", first_step).select(
            clock.from_epoch_seconds(F.col("first_step") * WINDOW_STEP_SEC).alias(
                "window_start"
            ),
            "pickup_borough",
            *TOTAL_TYPES,
        )
        partitions = count_rows_by_partition(new_totals, "window_start")
        totals = merge_totals(
            self._windows.read(partitions).select(new_totals.columns).union(new_totals),
            *self._KEY_TYPES,
        )
        self._windows.begin()
        self._windows.write(batch_id, totals.withColumn("mean_speed_mph", mean_speed()))
        self._windows.commit(batch_id, replaced=partitions)
        self._windows.expire()


def _is_on_time() -> Column:
    days_before, days_after = ON_TIME_WINDOW_DAYS
    day_offset = F.datediff(F.col(PICKUP).cast("date"), "file_month")
    return F.coalesce(
        (day_offset >= -days_before) & (day_offset < days_after), F.lit(False)
    )


class RejectionStream(StreamJob):
    """Count all rows by file, vendor and outcome, and append the rejected ones to the subfolder ``quarantine``."""

    _KEY_TYPES = {"file_month": "date", "vendorid": "bigint", "outcome": "string"}

    def __init__(self, zones: DataFrame, folder: str):
        super().__init__(zones.sparkSession, folder)
        self._zones = zones
        self._table = VersionedTable(
            self.spark, self.path("counts"), self._KEY_TYPES | {"row_count": "bigint"}
        )

    def prepare(self, raw_trips: DataFrame) -> DataFrame:
        return conform(raw_trips, RAW_TRIP_TYPES)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        labeled_trips = with_first_failure(batch, self._zones, "outcome")
        new_counts = labeled_trips.fillna({"outcome": "sound"}).select(
            *self._KEY_TYPES, F.lit(1).alias("row_count")
        )
        combined_counts = self._table.read(before=batch_id).union(new_counts)
        counts = combined_counts.groupBy(*self._KEY_TYPES).agg(
            F.sum("row_count").alias("row_count")
        )
        write_rejected = partial(
            write_batch,
            labeled_trips.dropna(subset="outcome"),
            self.path("quarantine"),
            batch_id,
        )
        run_concurrently(
            self.spark,
            [write_rejected, partial(self._table.supersede, counts, batch_id)],
        )

    def result(self) -> DataFrame:
        return self._table.read()

    def rejected_rows(self) -> DataFrame:
        """Return the quarantined rows, each with its first failed rule as ``outcome``."""
        return read_batches(
            self.spark, self.path("quarantine"), RAW_TRIP_TYPES | {"outcome": "string"}
        )
