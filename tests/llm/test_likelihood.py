import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import records, to_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    get_fold,
    plain_words,
    random_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tripsieve.llm import queries
from tripsieve.llm.corpus import tokenizer_file
from tripsieve.llm.lattice import END_PIECE, PieceModel
from tripsieve.llm.likelihood import score_likelihood

SCORES = {
    b" ": -2.0,
    b"a": -1.0,
    b"b": -1.5,
    b" a": -2.5,
    b"ab": -2.0,
    b"aba": -3.0,
    "é".encode(): -4.0,
    b"bb": -9.0,
}
PIECES = list(SCORES | {bytes([byte]): 0 for byte in range(256)})
MODEL = PieceModel.from_scores(SCORES)


def segmentations(word_bytes: bytes) -> list[list[int]]:
    if not word_bytes:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word_bytes.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in segmentations(word_bytes[len(piece) :])
    ]


def test_forward_algorithm_sums_over_all_segmentations():
    words = ["a", "ababa", "", "bébb", "zab", "abababab"]
    frequencies = np.array([1, 2, 3, 4, 5, 6])
    log_marginals, counts = [], np.zeros(len(PIECES))
    for word, frequency in zip(words, frequencies):
        paths = segmentations(f" {word}".encode() if word else END_PIECE)
        probs = np.exp([MODEL.log_probabilities[path].sum() for path in paths])
        log_marginals.append(math.log(probs.sum()))
        for path, prob in zip(paths, probs):
            np.add.at(counts, path, frequency * prob / probs.sum())
    assert np.exp(MODEL.log_probabilities).sum() == pytest.approx(1)
    assert MODEL.log_marginals(pa.array(words)) == pytest.approx(log_marginals)
    assert MODEL.expected_counts(pa.array(words), frequencies) == pytest.approx(counts)


def test_long_word_does_not_underflow():
    space_log_prob, letter_log_prob = (
        MODEL.log_probabilities[PIECES.index(piece)] for piece in (b" ", b"z")
    )
    assert MODEL.log_marginals(pa.array(["z" * 70_000])) == pytest.approx(
        [space_log_prob + 70_000 * letter_log_prob]
    )


def reference_add_one_scores(docs: list[tuple], is_training) -> list[tuple]:
    doc_tokens = [[*plain_words(text), ""] for _, text in docs]
    counts = Counter(
        token
        for (doc_id, _), tokens in zip(docs, doc_tokens)
        if is_training(doc_id)
        for token in tokens
    )
    denominator = counts.total() + len(counts) + 1
    train_freqs = (
        np.array([counts[token] for token in tokens]) for tokens in doc_tokens
    )
    return [
        (
            doc_id,
            len(freqs),
            int((freqs > 0).sum()),
            counts.total(),
            float(np.log10((freqs + 1) / denominator).sum()),
        )
        for (doc_id, _), freqs in zip(docs, train_freqs)
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [0, 300, 2**20])
def test_scores_are_independent_of_broadcast_limit(spark, max_broadcast_bytes):
    rng = random.Random(5)
    docs = [
        *enumerate(
            [*EDGE_CASE_TEXTS, random_text(rng, 20_000, "ab"), "AB ab aba", "ab new"]
        ),
        (11, "AB ab aba"),
        (None, "b"),
    ]
    docs.append((11, "same id, other text"))
    docs_df = with_conflicting_columns(
        table(spark, docs), "word", "score", "is_training", "rare", "key"
    )
    actual = score_likelihood(
        docs_df, MODEL, F.col("doc_id") < 12, None, max_broadcast_bytes
    )
    lattice_scores = [
        MODEL.log_marginals(pa.array([*plain_words(text), ""])).sum() / math.log(10)
        for _, text in docs
    ]
    baseline_rows = reference_add_one_scores(
        docs, lambda doc_id: doc_id is not None and doc_id < 12
    )
    expected = sorted(
        ((*row, score) for row, score in zip(baseline_rows, lattice_scores)), key=repr
    )
    actual = [(row[0], row[1:]) for row in sorted(to_tuples(actual), key=repr)]
    assert actual == [(row[0], pytest.approx(row[1:], rel=1e-10)) for row in expected]


def test_all_words_are_out_of_vocabulary_without_training_rows(spark):
    (row,) = to_tuples(score_likelihood(table(spark, [(1, "a")]), MODEL, F.lit(False)))
    assert row == pytest.approx(
        (1, 2, 0, 0, 0.0, MODEL.log_marginals(pa.array(["a", ""])).sum() / math.log(10))
    )
    assert to_tuples(score_likelihood(table(spark, []), MODEL, F.lit(True))) == []


def test_query_matches_reference_and_training_improves_held_out_likelihood(
    spark, small_dir
):
    docs = sorted(read_rows(small_dir, "documents", "doc_id", "text"))
    actual = queries.document_likelihoods(spark, small_dir).toArrow().sort_by("doc_id")
    expected = reference_add_one_scores(docs, lambda doc_id: get_fold(doc_id, 7) != 2)
    assert to_tuples(actual.drop_columns(["held_out", "score"])) == [
        pytest.approx(row, rel=1e-10) for row in expected
    ]
    assert actual["held_out"].to_pylist() == [
        get_fold(doc_id, 7) == 2 for doc_id, _ in docs
    ]

    held_out_words = [
        word
        for doc_id, text in docs
        if get_fold(doc_id, 7) == 2
        for word in [*plain_words(text), ""]
    ]
    initial_model = PieceModel.from_file(tokenizer_file(queries.PIECE_VOCABULARY))
    initial_score = initial_model.log_marginals(
        pa.array(held_out_words)
    ).sum() / math.log(10)
    assert (
        0.9 * initial_score
        < sum(row["score"] for row in records(actual) if row["held_out"])
        < 0
    )
