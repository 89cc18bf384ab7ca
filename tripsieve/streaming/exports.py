"""Reconcile exports incrementally as their files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.reconcile.fingerprints import (
    FINGERPRINT_TYPES,
    fingerprint_exports,
    verdict,
)
from tripsieve.sources.versions import VersionedTable
from tripsieve.streaming.job import StreamJob


class FingerprintStream(StreamJob):
    """Maintain each export's row count and fingerprint. Both are sums, so the state is one row per export."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = VersionedTable(
            spark,
            self.path("fingerprints"),
            {"export_id": "bigint"} | FINGERPRINT_TYPES,
        )

    def prepare(self, arrivals: DataFrame) -> DataFrame:
        return fingerprint_exports(arrivals)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.supersede(batch_df, batch_id)

    def result(self) -> DataFrame:
        """Return each export's stored metrics and whether they match the export with the lowest ID."""
        fingerprints = self._table.read()
        metrics = F.struct(*FINGERPRINT_TYPES)
        return fingerprints.select(
            "*",
            verdict(
                metrics == fingerprints.agg(F.min_by(metrics, "export_id")).scalar()
            ),
        )
