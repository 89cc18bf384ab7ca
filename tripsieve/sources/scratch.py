"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tripsieve.sources import storage
from tripsieve.sources.parquet import write_table

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripsieve-"))
    return sc.getCheckpointDir()


def _create_folder(spark: SparkSession, label: str) -> storage.ManagedFolder:
    folder = storage.ManagedFolder(
        spark,
        storage.join(_shared_folder(spark), f"tripsieve-{label}-{uuid.uuid4().hex}"),
    )
    folder.remove_at_exit()
    return folder


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the application exits, and return its path."""
    return _create_folder(spark, label).path


def materialize(table: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size statistics.
    """
    return write_table(table, scratch_folder(table.sparkSession, label))


class IterationCheckpoint:
    """Checkpoint for an iterative computation that retains only the latest state."""

    def __init__(self, label: str):
        self._label = label
        self._folder = None

    def keep(self, table: DataFrame) -> DataFrame:
        """Checkpoint ``table`` as in :func:`materialize`, then delete the previous checkpoint."""
        folder = _create_folder(table.sparkSession, self._label)
        materialized = write_table(table, folder.path)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return materialized
