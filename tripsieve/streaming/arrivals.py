"""Streaming Parquet file source with a declared schema."""

import json
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tripsieve.errors import InputError
from tripsieve.schema import to_ddl
from tripsieve.sources import storage
from tripsieve.sources.trip_files import read_file_schemas

# The narrower types that Spark's Parquet reader can widen to each declared type.
_WIDENED_FROM = {
    "bigint": ("tinyint", "smallint", "int"),
    "double": ("tinyint", "smallint", "int", "float"),
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    files_per_batch: int | None = None,
    bytes_per_batch: int = 64 * 2**30,
) -> DataFrame:
    """Stream Parquet files from a directory or glob, oldest first.

    Each micro-batch is limited by ``files_per_batch`` if set, and by ``bytes_per_batch`` otherwise.
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": bytes_per_batch}
    )
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return (
        spark.readStream.schema(to_ddl(column_types))
        .options(maxFileAge="36500d", **rate_limit)
        .parquet(path)
    )


def list_batch_files(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> list[str]:
    """List a micro-batch's input files, which Spark logs in the checkpoint before running the batch."""
    offsets = storage.read_marker(
        spark, storage.join(checkpoint_dir, "offsets", str(batch_id))
    )
    log_offset = json.loads(offsets.splitlines()[-1])["logOffset"]
    (log_path,) = storage.find(
        spark,
        storage.join(checkpoint_dir, "sources", "0"),
        f"{{{log_offset},{log_offset}.compact}}",
    )
    entries = map(json.loads, storage.read_marker(spark, log_path).splitlines()[1:])
    return [
        unquote(entry["path"]) for entry in entries if entry["batchId"] == log_offset
    ]


def validate_file_schemas(
    spark: SparkSession, paths: Sequence[str], column_types: Mapping[str, str]
) -> None:
    """Reject files with an incompatible column type or a missing column, which Spark would fill with nulls."""
    for path, file_schema in read_file_schemas(spark, paths).items():
        actual_types = {
            field.name.lower(): field.dataType.simpleString()
            for field in file_schema.schema
        }
        for name, expected_type in column_types.items():
            if name not in actual_types:
                raise InputError(f"{path} lacks the column {name}")
            if actual_types[name] not in (
                expected_type,
                *_WIDENED_FROM.get(expected_type, ()),
            ):
                raise InputError(
                    f"{path} has the column {name} as {actual_types[name]}, but the stream reads {expected_type}"
                )
