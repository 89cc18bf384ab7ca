import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_definition, to_tuples
from tests.llm.samples import table, with_conflicting_columns
from tripsieve.llm import queries
from tripsieve.llm.mtree import MTree
from tripsieve.llm.search import quantize, top_inner_products

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    query_rows: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    ("spread", "width"), [(0, 3), (1, 2), (3, 4), (200, 32), (10**9, 3)]
)
def test_mtree_search_matches_brute_force(spread, width):
    rng = np.random.default_rng(spread)
    ids = rng.permutation(700)
    vectors = rng.integers(-spread, spread + 1, (700, width))
    vectors[::3] = vectors[0]
    top_k = MTree(ids, vectors, leaf_size=8, fanout=4).search(ids[:40], vectors[:40], 5)
    rows = list(zip(ids.tolist(), vectors.tolist()))
    expected = [row[2:] for row in brute_force_top_k(rows[:40], rows, 5)]
    assert (
        list(zip(top_k.ids.ravel().tolist(), top_k.scores.ravel().tolist())) == expected
    )


def test_mtree_pruning_skips_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(6)
    vectors = rng.choice([-100, 100], (40, 16))[
        rng.integers(0, 40, 8000)
    ] + rng.integers(-3, 4, (8000, 16))
    top_k = MTree(np.arange(8000), vectors, leaf_size=64).search(
        np.arange(100), vectors[:100], 5
    )
    assert top_k.products < 0.15 * 100 * 8000


def test_partitioned_search_handles_ties_duplicates_and_mixed_dimensions(spark):
    rng = np.random.default_rng(7)
    rows = [
        (n, rng.integers(-2, 3, rng.integers(0, 5)).tolist()) for n in range(90)
    ] + [(95, [9, 9])] * 7
    vectors = with_conflicting_columns(
        table(spark, [*rows, (None, [9]), (91, None)], VECTOR_SCHEMA),
        "tree",
        "block",
        "score",
        "rank",
    )
    top_k_df = top_inner_products(
        vectors.where("vec_id % 7 = 0"),
        vectors,
        4,
        rows_per_tree=30,
        queries_per_block=5,
    )
    assert sorted(to_tuples(top_k_df)) == brute_force_top_k(rows[:90:7], rows, 4)


def test_search_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors = table(spark, [(0, [1]), (1, [-2])], VECTOR_SCHEMA)
    assert sorted(to_tuples(top_inner_products(vectors, vectors))) == [
        (0, 1, 1, -2),
        (1, 1, 0, -2),
    ]
    assert to_tuples(top_inner_products(vectors, table(spark, [], VECTOR_SCHEMA))) == []
    assert to_tuples(top_inner_products(table(spark, [], VECTOR_SCHEMA), vectors)) == []


def test_quantize_scales_valid_vectors_and_returns_null_otherwise(spark):
    embeddings = [
        [0.5, -0.001, 0.999],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    quantized_df = table(spark, zip(embeddings), "embedding array<float>").select(
        quantize(F.col("embedding"))
    )
    assert [row[0] for row in to_tuples(quantized_df)] == [
        [128, -1, 255],
        [],
        None,
        None,
        None,
        None,
        None,
    ]


def test_query_matches_sql_definition(spark, small_dir):
    assert_matches_definition(
        queries.nearest_vectors(spark, small_dir), small_dir, "best_inner_products"
    )
