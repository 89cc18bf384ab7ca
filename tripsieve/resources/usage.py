"""Peak and typical resource usage per worker and run."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.functions.readings import MIB_PER_GIB
from tripsieve.operators.episodes import find_episodes
from tripsieve.operators.quantiles import banded_quantile, value_counts
from tripsieve.operators.reshape import explode_records
from tripsieve.resources.samples import memory_utilization
from tripsieve.sources.scratch import materialize

WORKER_KEYS = ("log_file", "node")
BUSY_CPU_PCT = 50

_BANDS_PER_DOUBLING = 16


def peaks(samples: DataFrame) -> DataFrame:
    """Return each worker's sample count and its CPU and memory peaks, which may come from different samples."""
    return samples.groupBy(*WORKER_KEYS).agg(
        F.count("*").alias("sample_count"),
        F.max("cpu_pct").alias("peak_cpu_pct"),
        (F.max("mem_mib") / MIB_PER_GIB).alias("peak_mem_gib"),
    )


def format_peak_report(worker_peaks: DataFrame) -> Iterator[str]:
    """Yield a human-readable line of peak usage per worker, ordered by log file and node."""

    def format_metric(value: float | None, template: str) -> str:
        return "unknown" if value is None else template.format(value)

    for worker in worker_peaks.orderBy(*WORKER_KEYS).toLocalIterator():
        cpu = format_metric(worker.peak_cpu_pct, "{:.1f}%")
        memory = format_metric(worker.peak_mem_gib, "{:.2f} GiB")
        yield f"{worker.log_file}: {worker.node} peaked at {cpu} CPU and {memory} memory"


def usage_summary(samples: DataFrame) -> DataFrame:
    """Compute each worker's mean and exact p95 of CPU and memory usage, and its peak memory utilization."""
    readings = explode_records(
        [
            {
                "is_cpu": F.lit(True),
                "reading": F.col("cpu_pct"),
                "share": F.lit(None).cast("double"),
            },
            {
                "is_cpu": F.lit(False),
                "reading": F.col("mem_mib"),
                "share": memory_utilization(),
            },
        ]
    )
    series_keys = [*WORKER_KEYS, "is_cpu"]
    counts = value_counts(
        samples.select(*WORKER_KEYS, readings),
        series_keys,
        "reading",
        F.max("share").alias("share"),
    )
    counts = materialize(counts, "readings")

    band = F.floor(F.log2(F.col("reading") + 1) * _BANDS_PER_DOUBLING)
    percentiles = banded_quantile(
        counts.dropna(subset="reading"), series_keys, "reading", band, 95
    )
    is_cpu = F.col("is_cpu")
    is_memory = ~F.col("is_cpu")
    combined = counts.unionByName(percentiles, allowMissingColumns=True)
    return combined.groupBy(*WORKER_KEYS).agg(
        F.sum(F.when(is_cpu, F.col("copies"))).alias("sample_count"),
        _mean_reading(is_cpu).alias("mean_cpu_pct"),
        F.max(F.when(is_cpu, F.col("quantile"))).alias("p95_cpu_pct"),
        _mean_reading(is_memory).alias("mean_mem_mib"),
        F.max(F.when(is_memory, F.col("quantile"))).alias("p95_mem_mib"),
        F.max("share").alias("peak_mem_share"),
    )


def _mean_reading(metric_filter: Column) -> Column:
    weight = F.when(metric_filter & F.col("reading").isNotNull(), F.col("copies"))
    return F.sum(weight * F.col("reading")) / F.sum(weight)


def busy_periods(samples: DataFrame, busy_cpu_pct: float = BUSY_CPU_PCT) -> DataFrame:
    """Find runs of consecutive samples in which a worker's CPU load is at least ``busy_cpu_pct``."""
    is_busy = F.col("cpu_pct") >= busy_cpu_pct
    aggregations = {
        "last_line": (F.max, F.col("line_no")),
        "sample_count": (F.sum, F.lit(1)),
        "cpu_total": (F.sum, F.col("cpu_pct")),
        "peak_mem_mib": (F.max, F.col("mem_mib")),
    }
    cpu_samples = samples.where(F.col("cpu_pct").isNotNull())
    return find_episodes(
        cpu_samples, WORKER_KEYS, "line_no", is_busy, ~is_busy, aggregations
    ).select(
        *WORKER_KEYS,
        F.col("opened_at").alias("first_line"),
        "last_line",
        "sample_count",
        (F.col("cpu_total") / F.col("sample_count")).alias("mean_cpu_pct"),
        "peak_mem_mib",
    )


def imbalance(samples: DataFrame) -> DataFrame:
    """Compute the ratio of the busiest worker's mean CPU load to the mean across workers, per log file."""
    worker_loads = (
        samples.groupBy(*WORKER_KEYS)
        .agg(F.avg("cpu_pct").alias("load"))
        .where(F.col("load").isNotNull())
    )
    # Round away floating-point differences caused by summation order, then break ties by smallest node name.
    sort_key = F.struct((-F.round("load", 9)).alias("order"), "node", "load")
    log_stats = worker_loads.groupBy("log_file").agg(
        F.count("*").alias("node_count"),
        F.min(sort_key).alias("busiest"),
        F.avg("load").alias("mean_load"),
    )
    return log_stats.select(
        "log_file",
        "node_count",
        F.col("busiest.node").alias("busiest_node"),
        F.col("busiest.load").alias("busiest_load"),
        "mean_load",
        F.try_divide("busiest.load", "mean_load").alias("imbalance"),
    )
