"""Resource usage reports for the worker logs in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from tripsieve.dataset import Dataset
from tripsieve.resources import usage
from tripsieve.resources.samples import parse_with_quarantine, parse_samples
from tripsieve.sources.scratch import scratch_folder


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_samples(Dataset(spark, data_dir).table("resource_logs"))


def parse_resource_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CPU load, memory usage and memory limit from each log line, quarantining malformed lines."""
    lines = Dataset(spark, data_dir).table("resource_logs")
    return parse_with_quarantine(lines, scratch_folder(spark, "unreadable-lines"))


def peak_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak CPU load and memory usage per worker and log file."""
    return usage.peaks(_load_samples(spark, data_dir)).drop("sample_count")


def resource_usage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each worker's typical CPU load and memory headroom for cluster sizing."""
    return usage.usage_summary(_load_samples(spark, data_dir))


def worker_busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in each log during which a worker used at least half a CPU core."""
    return usage.busy_periods(_load_samples(spark, data_dir))


def worker_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure load skew in each run as the ratio of the busiest worker's load to the average."""
    return usage.imbalance(_load_samples(spark, data_dir))
