"""Shared streaming job infrastructure: checkpointing, input schema validation and idempotent batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripsieve.errors import InputError
from tripsieve.schema import to_ddl
from tripsieve.sources import storage
from tripsieve.sources.parquet import read_folders
from tripsieve.streaming.arrivals import validate_file_schemas, list_batch_files


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Idempotently append a micro-batch to an unpartitioned Parquet directory.

    Files are staged in a hidden subdirectory, then moved into place. A replay only moves the remaining staged files.
    """
    spark = rows.sparkSession
    staging_dir = storage.join(folder, "_draft")
    success_marker = storage.join(staging_dir, f"_BATCH-{batch_id}")
    if not storage.exists(spark, success_marker):
        rows.write.mode("overwrite").parquet(staging_dir)
        storage.write_marker(spark, success_marker, "")
    for path in storage.find(spark, staging_dir, "part-*"):
        storage.move(
            spark,
            path,
            storage.join(folder, f"batch-{batch_id:06d}-{storage.base_name(path)}"),
        )


def read_batches(
    spark: SparkSession, folder: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read all rows appended to ``folder`` by :func:`write_batch`."""
    return read_folders(
        spark, [folder] if storage.exists(spark, folder) else [], to_ddl(column_types)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and state in one directory on shared storage.

    After an interruption, Spark replays the last micro-batch with the same ID. Each job keys its writes
    by that ID and builds on the state from earlier batches, so every row is counted exactly once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._refusal: InputError | None = None

    def path(self, name: str) -> str:
        """Return the path of a subdirectory of the job directory."""
        return storage.join(self.folder, name)

    @abstractmethod
    def prepare(self, arrivals: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input stream."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one transformed micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

    def start(self, arrivals: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted.

        If a file does not match the declared schema, the query fails before writing any of that batch.
        """
        checkpoint_dir = self.path("checkpoint")
        expected_types = dict(arrivals.dtypes)
        self._refusal = None

        def validate_and_store(batch_df: DataFrame, batch_id: int) -> None:
            try:
                validate_file_schemas(
                    self.spark,
                    list_batch_files(self.spark, checkpoint_dir, batch_id),
                    expected_types,
                )
            except InputError as error:
                self._refusal = error
                raise
            self.store(batch_df, batch_id)

        writer = (
            self.prepare(arrivals)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(validate_and_store)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", checkpoint_dir).start()

    def run(self, arrivals: DataFrame, every: str | None = None) -> None:
        """Start the query and await termination. An invalid file raises an :class:`InputError` with its path."""
        try:
            self.start(arrivals, every).awaitTermination()
        except StreamingQueryException:
            if self._refusal:
                raise self._refusal from None
            raise

    def catch_up(self, arrivals: DataFrame) -> DataFrame:
        """Process all available files and return the result."""
        self.run(arrivals)
        return self.result()
