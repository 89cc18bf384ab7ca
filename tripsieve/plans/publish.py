"""Publish cleaned trips partitioned by pickup date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.schema import CLEANED_COLUMNS, CLEANED_TYPES, to_ddl
from tripsieve.sources import storage
from tripsieve.sources.outputs import OutputFolder
from tripsieve.sources.parquet import read_table, replace_partitions, write_table
from tripsieve.sources.scratch import materialize


def publish_by_date(cleaned: DataFrame, folder: str) -> DataFrame:
    """Overwrite only the date partitions present in ``cleaned``, and return the stored manifest.

    The rebalance hint colocates each date's rows, producing a few large files rather than one per
    task, and splits skewed dates across several tasks.
    """
    rebalanced = cleaned.select(*CLEANED_COLUMNS).hint("rebalance", "pickup_date")
    published = replace_partitions(
        rebalanced, OutputFolder(folder).trips, "pickup_date"
    )
    path = storage.join(folder, "manifest")
    if not storage.exists(cleaned.sparkSession, storage.join(path, "_SUCCESS")):
        return write_table(_build_manifest(published), path)
    return write_table(
        materialize(
            _update_manifest(read_table(cleaned.sparkSession, path), published),
            "manifest",
        ),
        path,
    )


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published trips with the cleaned schema. Filters on ``pickup_date`` prune partitions."""
    return (
        spark.read.schema(to_ddl(CLEANED_TYPES))
        .parquet(OutputFolder(folder).trips)
        .select(*CLEANED_COLUMNS)
    )


def _update_manifest(manifest: DataFrame, published: DataFrame) -> DataFrame:
    """Recount only dates with files at least as new as the manifest. This also repairs it after an interrupted run."""
    modified_at = F.col("_metadata.file_modification_time")
    cutoff = manifest.agg(F.min(F.unix_micros(modified_at))).first()[0] or 0
    changed_dates = (
        published.where(modified_at >= F.timestamp_micros(F.lit(cutoff)))
        .select("pickup_date")
        .distinct()
    )
    is_changed = F.col("pickup_date").isin(
        [row.pickup_date for row in changed_dates.collect()]
    )
    return manifest.where(~is_changed).union(
        _build_manifest(published.where(is_changed))
    )


def _build_manifest(published: DataFrame) -> DataFrame:
    return published.groupBy("pickup_date").agg(
        F.count("*").alias("row_count"),
        F.sum("duration_sec").alias("total_duration_sec"),
        F.count_distinct("_metadata.file_name").alias("file_count"),
    )
