"""Read headerless worker logs into a DataFrame with one row per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripsieve.sources import storage


def _open_logs(
    spark: SparkSession, paths: Sequence[str], use_full_path: bool
) -> tuple[DataFrame, Column]:
    lines = spark.read.text(
        list(dict.fromkeys(paths)), lineSep="\n", recursiveFileLookup=True
    )
    file_names = [storage.base_name(path) for path in lines.inputFiles()]
    use_full_path = use_full_path or len(set(file_names)) < len(file_names)
    encoded_name = F.col(
        "_metadata.file_path" if use_full_path else "_metadata.file_name"
    )
    return lines, F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "log_file"
    )


def read_log_lines(
    spark: SparkSession, paths: Sequence[str], use_full_path: bool = False
) -> DataFrame:
    """Read log files or directories as ``log_file`` and ``line_text``.

    ``log_file`` is the file name, or the full path if ``use_full_path`` is set or any two files share a name.
    """
    lines, log_file = _open_logs(spark, paths, use_full_path)
    return lines.select(log_file, F.col("value").alias("line_text"))


def read_numbered_log_lines(
    spark: SparkSession, paths: Sequence[str], use_full_path: bool = False
) -> DataFrame:
    """Read logs as ``log_file``, ``line_no`` (1-based) and ``line_text``.

    A large log spans multiple input splits. Lines are numbered within each split, then shifted by an
    offset from a first pass that counts the lines per split.
    """
    lines, log_file = _open_logs(spark, paths, use_full_path)
    split_keys = ["log_file", "split_start"]
    lines = lines.select(
        log_file, F.col("_metadata.file_block_start").alias("split_start"), "value"
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("log_file").orderBy("split_start")
    )
    offsets = (
        lines.groupBy(split_keys)
        .count()
        .select(*split_keys, (cumulative_count - F.col("count")).alias("lines_before"))
    )
    numbered = lines.withColumn(
        "read_order", F.monotonically_increasing_id()
    ).withColumn(
        "place",
        F.row_number().over(Window.partitionBy(split_keys).orderBy("read_order")),
    )
    return numbered.join(offsets, split_keys).select(
        "log_file",
        (F.col("lines_before") + F.col("place")).alias("line_no"),
        F.col("value").alias("line_text"),
    )
