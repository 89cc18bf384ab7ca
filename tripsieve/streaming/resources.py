"""Monitor worker resource usage from streaming logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.operators.episodes import find_episodes
from tripsieve.resources.samples import memory_utilization, parse_samples
from tripsieve.resources.usage import WORKER_KEYS, peaks
from tripsieve.sources.versions import VersionedTable
from tripsieve.streaming.job import StreamJob

_WORKER_TYPES = dict.fromkeys(WORKER_KEYS, "string")


class PeakStream(StreamJob):
    """Maintain each worker's sample count and peak CPU and memory usage. The state is one row per worker."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        column_types = _WORKER_TYPES | {
            "sample_count": "bigint",
            "peak_cpu_pct": "double",
            "peak_mem_gib": "double",
        }
        self._table = VersionedTable(spark, self.path("peaks"), column_types)

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return peaks(parse_samples(arrivals))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # The batch holds running aggregates for updated workers. These never decrease, so max acts as an upsert.
        agg_exprs = (
            F.max(name).alias(name)
            for name in batch_df.columns
            if name not in WORKER_KEYS
        )
        combined = self._table.read(before=batch_id).unionByName(batch_df)
        self._table.supersede(combined.groupBy(*WORKER_KEYS).agg(*agg_exprs), batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class MemoryAlertStream(StreamJob):
    """Open an alert when a worker nears its memory limit, and close it when utilization recovers.

    The gap between the two thresholds (hysteresis) prevents alert flapping when a worker stays near
    the limit. Each log's lines must arrive in order across batches.

    Each batch stores the alerts it closed and all open alerts. An open alert is carried into the next
    batch as a single pre-aggregated sample, so the stored alerts are the only state, and
    a large log can be processed in parallel.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        opening_share: float = 0.9,
        closing_share: float = 0.8,
    ):
        if closing_share > opening_share:
            raise ValueError("closing_share must not be above opening_share")
        super().__init__(spark, folder)
        self._opening_share = opening_share
        self._closing_share = closing_share
        line_and_count_types = dict.fromkeys(
            ["opened_line", "closed_line", "sample_count"], "bigint"
        )
        column_types = _WORKER_TYPES | line_and_count_types | {"peak_share": "double"}
        self._table = VersionedTable(spark, self.path("alerts"), column_types)

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        samples = parse_samples(arrivals).select(
            *WORKER_KEYS, "line_no", memory_utilization().alias("share")
        )
        return samples.dropna(subset="share").withColumn("samples", F.lit(1))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        open_alerts = self._table.read(before=batch_id).where(
            F.col("closed_line").isNull()
        )
        samples = batch_df.union(
            open_alerts.select(
                *WORKER_KEYS, "opened_line", "peak_share", "sample_count"
            )
        )
        utilization = F.col("share")
        aggregations = {
            "sample_count": (F.sum, F.col("samples")),
            "peak_share": (F.max, utilization),
        }
        open_condition = utilization >= self._opening_share
        close_condition = utilization < self._closing_share
        alerts = find_episodes(
            samples,
            WORKER_KEYS,
            "line_no",
            open_condition,
            close_condition,
            aggregations,
        )
        self._table.write(
            alerts.withColumnsRenamed(
                {"opened_at": "opened_line", "closed_at": "closed_line"}
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        versions = self._table.versions.committed()
        previously_closed = self._table.read_versions(versions[:-1]).dropna(
            subset="closed_line"
        )
        return previously_closed.unionByName(self._table.read_versions(versions[-1:]))
