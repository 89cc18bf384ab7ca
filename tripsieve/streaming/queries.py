"""Run the streaming jobs on a dataset directory until all available files are processed."""

from pyspark.sql import DataFrame, SparkSession

from tripsieve.dataset import TABLE_TYPES, Dataset
from tripsieve.sources import storage
from tripsieve.sources.scratch import scratch_folder
from tripsieve.streaming.arrivals import read_file_stream
from tripsieve.streaming.exports import FingerprintStream
from tripsieve.streaming.resources import MemoryAlertStream, PeakStream
from tripsieve.streaming.trips import (
    BoroughWindowStream,
    CleanTripsStream,
    HourlySpeedStream,
    RejectionStream,
)


def _read_table_stream(dataset: Dataset, table_name: str) -> DataFrame:
    # The file source requires a directory or a glob. Braces make the path a glob, so it can also match a single file.
    pattern = storage.join(storage.literal(dataset.folder), f"{{{table_name}}}.parquet")
    return read_file_stream(dataset.spark, pattern, TABLE_TYPES[table_name])


def stream_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trip files as they arrive, deduplicating trips even if they are re-sent months later."""
    dataset = Dataset(spark, data_dir)
    job = CleanTripsStream(
        dataset.zones,
        scratch_folder(spark, "progress"),
        scratch_folder(spark, "cleaned"),
    )
    return job.catch_up(_read_table_stream(dataset, "trips"))


def stream_hourly_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean speed per pickup hour, updated after each micro-batch of trip files."""
    dataset = Dataset(spark, data_dir)
    return HourlySpeedStream(dataset.zones, scratch_folder(spark, "hourly")).catch_up(
        _read_table_stream(dataset, "trips")
    )


def stream_borough_speed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute speed per borough over sliding one-hour windows, excluding rows that arrive too late or too early."""
    dataset = Dataset(spark, data_dir)
    job = BoroughWindowStream(dataset.zones, scratch_folder(spark, "windows"))
    return job.catch_up(_read_table_stream(dataset, "trips"))


def stream_rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of valid and rejected rows per monthly file, vendor and rule."""
    dataset = Dataset(spark, data_dir)
    job = RejectionStream(dataset.zones, scratch_folder(spark, "rejections"))
    return job.catch_up(_read_table_stream(dataset, "trips"))


def stream_reconcile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each export's row count, fingerprint and reconciliation status as its files arrive."""
    export_stream = _read_table_stream(Dataset(spark, data_dir), "export_trips")
    return FingerprintStream(spark, scratch_folder(spark, "fingerprints")).catch_up(
        export_stream
    )


def stream_peak_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each worker's peak CPU and memory usage, updated after each micro-batch of log lines."""
    log_stream = _read_table_stream(Dataset(spark, data_dir), "resource_logs")
    return PeakStream(spark, scratch_folder(spark, "peaks")).catch_up(log_stream)


def stream_memory_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an alert when a worker reaches 90% of its memory limit, and close it when usage drops below 80%."""
    log_stream = _read_table_stream(Dataset(spark, data_dir), "resource_logs")
    return MemoryAlertStream(spark, scratch_folder(spark, "alerts")).catch_up(
        log_stream
    )
