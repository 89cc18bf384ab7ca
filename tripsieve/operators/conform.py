"""Handle schema drift by conforming inputs to a common set of column names and types."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tripsieve.errors import InputError
from tripsieve.functions.clock import from_epoch_micros
from tripsieve.functions.values import FLOATING_TYPES


def find_columns(
    df: DataFrame, names: Iterable[str], input_name: str
) -> dict[str, StructField]:
    """Resolve each name to its schema field, ignoring case. Raise ``InputError`` if any are missing."""
    fields = {field.name.lower(): field for field in df.schema}
    missing = [name for name in names if name.lower() not in fields]
    if missing:
        raise InputError(f"{input_name} lacks the column(s) {', '.join(missing)}")
    return {name: fields[name.lower()] for name in names}


def _truncate_to_long(value: Column) -> Column:
    """Truncate toward zero. NaN becomes 0; infinity and values that overflow 64 bits become null."""
    number = F.nanvl(value, F.lit(0.0))
    return F.when(number < float(2**63), number.try_cast("bigint"))


def safe_cast(field: StructField, target_type: str) -> Column:
    """Cast the field to ``target_type``. Values that cannot be cast become null instead of raising an error."""
    value = F.col(f"`{field.name}`")
    source_type = field.dataType.simpleString()
    if source_type == target_type:
        return value
    if target_type == "bigint" and source_type in FLOATING_TYPES:
        return _truncate_to_long(value)
    if target_type == "bigint" and source_type == "string":
        return F.coalesce(
            value.try_cast(target_type), _truncate_to_long(value.try_cast("double"))
        )
    if target_type == "timestamp_ntz" and source_type == "timestamp":
        # Convert in UTC rather than the session time zone.
        return from_epoch_micros(F.unix_micros(value))
    return value.try_cast(target_type)


def is_lossy_cast(field: StructField, target_type: str) -> Column:
    """Return whether :func:`safe_cast` fails to preserve a non-null value."""
    value = F.col(f"`{field.name}`")
    source_type = field.dataType.simpleString()
    if source_type == target_type or (source_type, target_type) == ("int", "bigint"):
        return F.lit(False)
    result = safe_cast(field, target_type)
    if target_type == "bigint" and source_type.startswith((*FLOATING_TYPES, "decimal")):
        return ~result.eqNullSafe(value)
    if target_type == "bigint" and source_type == "string":
        return value.isNotNull() & (
            result.isNull() | (result != value.try_cast("double"))
        )
    return value.isNotNull() & result.isNull()


def conform(
    df: DataFrame, schema: Mapping[str, str], input_name: str = "the input"
) -> DataFrame:
    """Select exactly the columns in ``schema``, in order, and cast them to its types."""
    fields = find_columns(df, schema, input_name)
    selected = df.selectExpr(*(f"`{field.name}`" for field in fields.values()))
    cols_to_cast = (
        name
        for name, field in fields.items()
        if field.dataType.simpleString() != schema[name]
    )
    return selected.withColumns(
        {
            fields[name].name: safe_cast(fields[name], schema[name])
            for name in cols_to_cast
        }
    ).toDF(*schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def conform_all(
    inputs: Mapping[str, DataFrame],
    schema: Mapping[str, str],
    source_col: str | None = None,
) -> DataFrame:
    """Conform and union the named inputs. If given, ``source_col`` records each row's input name."""
    if not inputs:
        raise InputError("there are no inputs to read")
    conformed = {name: conform(df, schema, name) for name, df in inputs.items()}
    if source_col is None:
        return union_all(conformed.values())
    return union_all(
        df.select(F.lit(name).alias(source_col), "*") for name, df in conformed.items()
    )
