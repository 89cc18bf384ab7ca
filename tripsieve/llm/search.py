"""Exact top-k inner product search that runs blocks of queries against M-trees built over blocks of vectors."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.llm.arrays import RaggedArray
from tripsieve.llm.mtree import MTree

# Up to this squared norm, every inner product fits in a long.
_MAX_SQUARED_NORM = 9.2e18

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantise each component to the integer ``floor(scale * x)``.

    Returns null if the vector is null, has a null or non-finite component, or has a norm so large
    that its inner products could overflow a long.
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.when(
        squared_norm <= _MAX_SQUARED_NORM, F.transform(scaled, lambda x: F.floor(x))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    rows_per_tree: int = 16_384,
    queries_per_block: int = 8192,
) -> DataFrame:
    """Return up to k best matches per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and a ``vector`` produced by :func:`quantize`. Rows with a null in either column are
    dropped. A query never matches its own id, and ties are broken by smaller id. Shorter vectors are zero-padded.
    Duplicate vectors are separate candidates; queries that share an id share one ranking.

    Each task holds roughly one tree and one block of queries in memory, regardless of input size.
    """
    vectors = _select_valid_vectors(vectors)
    queries = _select_valid_vectors(queries).distinct()
    num_trees = max(1, math.ceil(vectors.count() / rows_per_tree))
    num_blocks = max(1, math.ceil(queries.count() / queries_per_block))

    def assign_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    # Cap duplicates of a row at k: further copies cannot be in the top k and would skew one tree.
    deduplicated = vectors.groupBy("vec_id", "vector").agg(
        F.least(F.count("*"), F.lit(k)).alias("copies")
    )
    index_df = deduplicated.withColumn("tree", assign_bucket(num_trees)).withColumn(
        "block", explode_buckets(num_blocks)
    )
    probe_df = queries.withColumn("block", assign_bucket(num_blocks)).withColumn(
        "tree", explode_buckets(num_trees)
    )
    cogrouped = index_df.groupBy("tree", "block").cogroup(
        probe_df.groupBy("tree", "block")
    )
    matches = cogrouped.applyInArrow(
        lambda left, right: _search_top_k(left, right, k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()


def _search_top_k(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    if not vectors.num_rows or not queries.num_rows:
        return _MATCH_SCHEMA.empty_table()
    vectors = vectors.take(
        np.repeat(np.arange(vectors.num_rows), vectors["copies"].to_numpy())
    )
    vector_rows = RaggedArray.of_lists(vectors["vector"])
    query_rows = RaggedArray.of_lists(queries["vector"])
    width = max(vector_rows.lengths.max(), query_rows.lengths.max())
    query_ids = queries["vec_id"].to_numpy()
    top_k = MTree(
        vectors["vec_id"].to_numpy(), _to_padded_matrix(vector_rows, width)
    ).search(query_ids, _to_padded_matrix(query_rows, width), k)
    return pa.table(
        [
            query_ids[np.nonzero(top_k.found)[0]],
            top_k.ids[top_k.found],
            top_k.scores[top_k.found],
        ],
        _MATCH_SCHEMA,
    )


def _to_padded_matrix(rows: RaggedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(rows.lengths), width), np.int64)
    matrix[np.arange(width) < rows.lengths[:, None]] = rows.values
    return matrix
