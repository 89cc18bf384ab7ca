"""Read and write Parquet tables. Paths are treated literally, never as globs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripsieve.sources.storage import literal


def read_table(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet file or directory, optionally selecting only the given columns."""
    table = spark.read.parquet(literal(path))
    return table if columns is None else table.select(*columns)


def read_folders(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read directories that share a known schema into one DataFrame, which is empty if there are no paths."""
    if paths:
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*map(literal, paths))
        )
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in StructType.fromDDL(schema)
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with an unpartitioned Parquet table and read it back."""
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(literal(path))


def replace_partitions(table: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Overwrite only the partitions present in ``table``, then read back all partitions."""
    table.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(partition_column).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(literal(path))
