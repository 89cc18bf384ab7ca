"""Spark session setup for the command-line jobs."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings never affect results. Values passed to spark-submit take precedence.
_DEFAULT_SPARK_CONF = {
    # Split skewed join partitions even when that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Trips expand to about six times their Parquet size in the hash table used for map-side
    # deduplication. This split size keeps that table in memory on a typical executor.
    "spark.sql.files.maxPartitionBytes": "64m",
    # Trip rows are narrow, so the default batch of 10,000 rows incurs too much per-call Python UDF overhead.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "65536",
}

_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


def build_session(
    app_name: str = "tripsieve", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, applying the library's tuning defaults to options that are not already set."""
    builder = SparkSession.builder.appName(app_name)
    # Recording the Python call site of every column expression doubles the time to build a plan.
    builder = builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        # Without spark-submit, this process launches the JVM itself, so tune it for batch throughput.
        builder = builder.config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    existing_conf = spark.sparkContext.getConf()
    for key, value in _DEFAULT_SPARK_CONF.items():
        if not existing_conf.contains(key):
            spark.conf.set(key, value)
    return spark
