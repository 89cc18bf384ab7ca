"""Sample data and helpers for the corpus tests. All text in this module is synthetic."""

import random
import re
import string
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 34 ?!",
    "  Leading AND trailing\r\n\r\n",
    "it's they'LL  we've\u00a0 \u00a0gone\u2003 \u3000 \u0085x \x1c y\x00z",
    "ΟΔΟΣ İstanbul e\u0301 \u0301 ﬁn 漢字 かな 🙂🙂 ½",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|ENDOFTEXT|>  <|endoftext",
    "a" * 301 + " " * 67 + "ab" * 150 + "\n" * 9 + "=" * 131,
]


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the columns an operator creates."""
    return df.withColumns({name: F.lit("clash") for name in names})


def random_words(
    rng: random.Random, count: int, letters: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(
    rng: random.Random, count: int, letters: str = string.ascii_lowercase
) -> str:
    return " ".join(random_words(rng, count, letters))


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


def get_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir) / f"{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]
