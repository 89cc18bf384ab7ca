"""Parse log lines into numeric samples. Malformed lines never fail the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.functions.readings import is_sample, extract_metric_fields, readings
from tripsieve.sources.parquet import write_table


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the first three comma-separated fields of ``line_text`` as ``node``, ``cpu`` and ``mem``."""
    split_lines = lines.withColumn("fields", F.split("line_text", ",", 4))
    fields = {
        name: F.get("fields", index)
        for index, name in enumerate(["node", "cpu", "mem"])
    }
    return split_lines.withColumns(fields).drop("fields")


def parse_samples(lines: DataFrame) -> DataFrame:
    """Parse the lines that have a node and a valid CPU or memory reading. Also supports streaming DataFrames.

    Replaces ``line_text`` with ``node``, ``cpu_pct``, ``mem_mib`` and ``limit_mib``.
    """
    line = F.col("line_text")
    # The generator blocks predicate pushdown, so downstream filters on a reading do not re-parse the line.
    fields = {
        "node": F.substring_index(line, ",", 1),
        "texts": F.explode(F.array(extract_metric_fields(line))),
    }
    samples = (
        lines.where(is_sample(line))
        .withColumns(fields)
        .withColumns(readings(F.col("texts")))
    )
    return samples.drop("line_text", "texts")


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines that :func:`parse_samples` skips."""
    return lines.where(~is_sample(F.col("line_text")))


def parse_with_quarantine(lines: DataFrame, quarantine_folder: str) -> DataFrame:
    """Write malformed lines to a quarantine folder for inspection and return the parsed samples."""
    write_table(unreadable_lines(lines), quarantine_folder)
    return parse_samples(lines)


def memory_utilization() -> Column:
    """Return memory usage as a fraction of the limit, or null if either is missing or the limit is 0."""
    return F.try_divide("mem_mib", "limit_mib")
