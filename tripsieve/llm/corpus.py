"""Shared helpers for operators on document DataFrames, which have at least ``doc_id`` and ``text`` columns."""

import os
import pickle
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsieve.llm.arrays import SLICE_BYTES, text_slices

Model = TypeVar("Model")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokeniser file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids never match."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def row_key(docs: DataFrame) -> Column:
    """Build a compact join key from ``doc_id`` and a text hash, to distinguish rows with null or duplicate ids."""
    return F.struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(docs["text"]).alias("text_hash"),
    )


class _PickleByValue:
    """A wrapper that serialises a value and its classes with cloudpickle, and unpickles as the value itself."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Executors do not need this library installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def make_text_udf(
    spark: SparkSession,
    model: Model,
    apply_fn: Callable[[Model, pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Broadcast a model of bounded size and return an Arrow UDF that applies it to texts in size-limited chunks."""
    broadcast = share(spark, model)

    def apply_model(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                apply_fn(broadcast.value, texts[rows])
                for rows in text_slices(texts, max_bytes)
            ]
        )

    return F.arrow_udf(apply_model, return_type)
