import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_matches_definition, to_multiset, records
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_words,
    plain_words,
    random_text,
    table,
    with_conflicting_columns,
)
from tripsieve.llm import queries, voronoi
from tripsieve.llm.shingles import shingle_set_keys, shingle_sets
from tripsieve.llm.similarity_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_documents,
)


def brute_force_components(
    texts: list, width: int = 5, threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in map(plain_words, texts)
    ]
    adjacency = np.array(
        [[bool(a) and len(a & b) >= threshold * len(a | b) for b in sets] for a in sets]
    )
    np.fill_diagonal(adjacency, True)
    labels = np.arange(len(sets))
    while (
        (min_labels := np.where(adjacency, labels, len(sets)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return list(
        zip(
            range(len(sets)),
            map(len, sets),
            labels.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
        )
    )


def apply_random_edits(rng: random.Random, words: list[str], num_edits: int) -> str:
    words = list(words)
    for word in random_words(rng, num_edits):
        words[rng.randrange(len(words))] = word
    return " ".join(words)


def edge_case_texts(seed: int) -> list:
    """Generate duplicates, dense and sparse clusters, a long chain, shared boilerplate and exact-threshold pairs."""
    rng = random.Random(seed)
    dense_base, sparse_base, chain_words, boundary_words = (
        random_words(rng, count) for count in (120, 70, 200, 8)
    )
    boilerplate = random_text(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\nWORDS",
        "two words more",
    ]
    texts += [" ".join(boundary_words[:count]) for count in (8, 7, 6)]
    texts += [apply_random_edits(rng, dense_base, rng.randrange(2)) for _ in range(60)]
    texts += [apply_random_edits(rng, sparse_base, rng.randrange(4)) for _ in range(60)]
    texts += [" ".join(chain_words[start : start + 40]) for start in range(0, 160, 3)]
    texts += [f"{boilerplate} {random_text(rng, rng.randrange(14))}" for _ in range(40)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(5, 60))) for _ in range(40)]
    rng.shuffle(texts)
    return texts


def make_tile(texts: list[str]) -> pa.Table:
    sets = shingle_sets(5, pa.array(texts))
    all_true = np.ones(len(texts), bool)
    columns = {
        "doc_id": np.arange(len(texts)),
        "key": shingle_set_keys(sets),
        "size": sets.lengths,
        "copies": 1 * all_true,
    }
    list_columns = {
        "shingles": sets.to_lists(),
        "earlier": pa.array([[]] * len(texts), pa.list_(pa.int64())),
    }
    return pa.table(
        columns | list_columns | {"is_home": all_true, "is_guest": all_true}
    )


@pytest.mark.parametrize("pivots_per_step", [1, 3, 64])
def test_recursive_pivot_join_finds_all_similar_pairs(pivots_per_step):
    texts = [text for text in edge_case_texts(13) if plain_words(text)]
    actual = records(
        voronoi.join_tile(make_tile(texts), Fraction(3, 4), pivots_per_step)
    )
    assert [(row["root"]["doc_id"], row["links"] - 1) for row in actual] == [
        row[2:] for row in brute_force_components(texts)
    ]


def test_windows_prune_most_comparisons_when_distances_vary(monkeypatch):
    words = random_words(random.Random(14), 1500)
    comparison_counts = []
    original_overlaps = voronoi.overlaps

    def overlaps_spy(sets, pivots):
        comparison_counts.append(len(sets.lengths) * len(pivots.lengths))
        return original_overlaps(sets, pivots)

    monkeypatch.setattr(voronoi, "overlaps", overlaps_spy)
    voronoi.join_tile(
        make_tile([" ".join(words[start : start + 300]) for start in range(1200)]),
        Fraction(3, 4),
    )
    assert sum(comparison_counts) < 0.25 * 1200**2


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(tile_shingles=1500),
        SimilarityConfig(3, Fraction(1, 2), tile_shingles=2500),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, similarity):
    texts = edge_case_texts(similarity.tile_shingles)
    docs_df = with_conflicting_columns(
        table(spark, enumerate(texts)).repartition(3),
        "key",
        "size",
        "component_id",
        "text_hash",
    )
    result_df = find_similar_documents(docs_df, similarity)
    assert to_multiset(result_df) == Counter(
        brute_force_components(texts, similarity.width, similarity.threshold)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_matches_brute_force_when_regions_are_not_broadcast(spark):
    texts = edge_case_texts(19)
    result_df = find_similar_documents(
        table(spark, enumerate(texts)), SimilarityConfig(tile_shingles=1500)
    )
    assert to_multiset(result_df) == Counter(brute_force_components(texts))


def test_passage_shared_with_unrelated_text_causes_no_false_negatives(spark, configure):
    # In separate Arrow batches, the passage's two occurrences are not detected as boilerplate.
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    rng, texts = random.Random(18), []
    for _ in range(10):
        base_text = random_text(rng, 100)
        passage = " ".join(word * 4 for word in random_words(rng, 7))
        texts += [
            base_text,
            f"{base_text} {passage}",
            f"{random_text(rng, 85)} {passage}",
        ]
    assert to_multiset(
        find_similar_documents(table(spark, enumerate(texts)))
    ) == Counter(brute_force_components(texts))


def test_counts_all_links_in_large_exact_and_near_duplicate_clusters(spark):
    rng = random.Random(15)
    base_words = random_words(rng, 150)
    texts = [random_text(rng, 30)] * 1500 + [
        apply_random_edits(rng, base_words, 1) for _ in range(1500)
    ]
    texts += [random_text(rng, 30) for _ in range(1500)]
    result_df = find_similar_documents(
        table(spark, enumerate(texts)), SimilarityConfig(tile_shingles=20_000)
    )
    singletons = {(n, 0): 1 for n in range(3000, 4500)}
    assert (
        to_multiset(result_df.select("component_id", "n_links"))
        == {(0, 1499): 1500, (1500, 1499): 1500} | singletons
    )


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    rng = random.Random(16)
    long_text = random_text(rng, 60_000)
    short_text = random_text(rng, 9)
    expected = [
        (1, long_text),
        (5, short_text),
        (None, short_text),
        (7, None),
        (7, None),
        (8, ""),
        (2, "other"),
        (1, "more"),
    ]
    duplicates = [
        (2, f"{long_text} and more"),
        (5, short_text),
        (5, short_text),
        (6, short_text.upper()),
        (9, "More"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, duplicates + expected), "row_key", "count", "n_links"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert to_multiset(drop_near_duplicates(table(spark, []))) == {}


def test_query_matches_definition(spark, small_dir):
    assert_matches_definition(
        queries.near_duplicate_components(spark, small_dir),
        small_dir,
        "jaccard_components",
    )
