"""Parse zone lookup CSVs. Columns are resolved by header name, and no string is treated as a null marker."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.operators.conform import find_columns
from tripsieve.schema import ZONE_TYPES
from tripsieve.sources import storage

# A field is either quoted, with embedded quotes doubled, or extends to the next comma or line ending.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def _zone_rows(
    records: DataFrame, fields: dict[str, Column], *passthrough_columns: str
) -> DataFrame:
    """Convert the three fields to the zone schema and drop records without an integer ID."""
    return records.select(
        *passthrough_columns,
        F.trim(fields["locationid"]).try_cast("bigint").alias("locationid"),
        F.coalesce(fields["borough"], F.lit("")).alias("borough"),
        F.coalesce(fields["zone"], F.lit("")).alias("zone"),
    ).where(F.col("locationid").isNotNull())


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup file as ``locationid``, ``borough`` and ``zone``."""
    # Read the header separately, because Spark's multiline reader treats the path as a glob during schema inference.
    reader = spark.read.options(header=True, escape='"')
    escaped_path = storage.literal(path)
    records = reader.csv(escaped_path, reader.csv(escaped_path).schema, multiLine=True)
    matched_fields = find_columns(records, ZONE_TYPES, path)
    return _zone_rows(
        records, {name: F.col(field.name) for name, field in matched_fields.items()}
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def _fields(record: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
        ),
        _unquote,
    )


def _with_records(files: DataFrame) -> DataFrame:
    """Add each file's non-empty ``records`` and its ``header`` as an array of lowercase column names."""
    text = F.ltrim("csv_text", F.lit(_BYTE_ORDER_MARK))
    files = files.withColumn(
        "records",
        F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN)), ""),
    )
    return files.withColumn(
        "header", _fields(F.lower(F.coalesce(F.get("records", 0), F.lit(""))))
    )


def _missing_columns() -> Column:
    return F.array_except(F.lit(list(ZONE_TYPES)), F.col("header"))


def parse_zone_texts(files: DataFrame) -> DataFrame:
    """Parse the whole lookup files stored in the ``csv_text`` column into one row per record.

    Each file has its own header, which Spark's CSV parser does not support for string columns. Other
    input columns are passed through, and ``record_no`` is the record's position in its file.
    """
    passthrough_columns = [name for name in files.columns if name != "csv_text"]
    valid_files = _with_records(files).where(F.size(_missing_columns()) == 0)
    records = valid_files.select(
        *passthrough_columns,
        "header",
        F.posexplode("records").alias("record_no", "record"),
    )
    records = records.where(F.col("record_no") > 0).withColumn(
        "fields", _fields(F.col("record"))
    )
    fields = {
        name: F.get("fields", (F.array_position("header", name) - 1).cast("int"))
        for name in ZONE_TYPES
    }
    return _zone_rows(records, fields, *passthrough_columns, "record_no")


def find_invalid_zone_texts(files: DataFrame) -> DataFrame:
    """Return the files whose header lacks a required column, with their ``missing_columns``."""
    invalid_files = _with_records(files).where(F.size(_missing_columns()) > 0)
    return invalid_files.select(
        "file_name", F.array_join(_missing_columns(), ", ").alias("missing_columns")
    )
