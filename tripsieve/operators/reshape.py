"""Unpivot columns into rows."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_records(records: Iterable[Mapping[str, Column | str]]) -> Column:
    """Explode records into one row each. A record maps column names to columns or string literals."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def count_column_values(
    df: DataFrame, key: str, column_types: Mapping[str, str]
) -> Iterator[DataFrame]:
    """Yield value counts for the given columns as rows of the key, ``column_name``, ``value`` and ``copies``.

    Yields one DataFrame per data type to avoid lossy casts. Each reads only the columns it needs.
    """
    for dtype in dict.fromkeys(column_types.values()):
        columns = [name for name in column_types if column_types[name] == dtype]
        unpivoted = df.select(
            key, F.posexplode(F.array(*columns)).alias("position", "value")
        )
        counts = unpivoted.groupBy(key, "position", "value").agg(
            F.count("*").alias("copies")
        )
        yield counts.select(
            key,
            F.get(F.lit(columns), "position").alias("column_name"),
            "value",
            "copies",
        )
