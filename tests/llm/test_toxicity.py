import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import records, to_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    get_fold,
    random_words,
    read_rows,
    table,
    with_conflicting_columns,
)
from tripsieve.llm import queries
from tripsieve.llm.toxicity import (
    FeatureConfig,
    FtrlOptimizer,
    drop_toxic,
    fit_toxicity_model,
    with_toxicity,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def make_synthetic_examples(count: int, seed: int) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and labels. A text is toxic if it contains "grok" or has "you" two words before "fool"."""
    rng = random.Random(seed)
    filler_words = random_words(random.Random(0), 60)
    docs, labels = [], []
    for doc_id in range(count):
        gap_word = rng.choice(filler_words)
        phrase = ["GROK!", f"you {gap_word} fool", f"fool {gap_word} you", "", ""][
            doc_id % 5
        ]
        docs.append(
            (
                doc_id,
                " ".join(
                    [
                        *rng.choices(filler_words, k=8),
                        phrase,
                        *rng.choices(filler_words, k=8),
                    ]
                ),
            )
        )
        labels.append((doc_id, int(doc_id % 5 < 2)))
    return docs, labels


def test_features_do_not_cross_document_boundaries():
    features = FeatureConfig()
    texts = ["one two three", *EDGE_CASE_TEXTS, "One, two... THREE!"]
    batched = [row.tolist() for row in features.present(pa.array(texts)).rows()]
    assert batched == [
        features.present(pa.array([text], pa.string())).values.tolist()
        for text in texts
    ]
    unigrams = 3
    shorter_stems = 1
    bigrams = 2
    skip_grams = 1
    bias = 1
    assert (
        batched[0] == batched[-1]
        and len(batched[0]) == unigrams + shorter_stems + bigrams + skip_grams + bias
    )


@pytest.mark.parametrize("acquittal_factor", [1, 3])
def test_single_shard_matches_reference_ftrl_update(spark, acquittal_factor):
    docs, labels = make_synthetic_examples(60, 1)
    features = FeatureConfig(bits=12)
    optimizer = FtrlOptimizer(
        alpha=0.5, l1=0.5, acquittal_factor=acquittal_factor, epochs=1
    )
    values = features.values()
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i: int) -> float:
        l1 = 0.5 * acquittal_factor if z[i] > 0 else 0.5
        return (
            0.0
            if abs(z[i]) <= l1
            else (math.copysign(l1, z[i]) - z[i]) / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for doc_id, text in to_tuples(
        table(spark, docs).orderBy(F.xxhash64("doc_id", "text"))
    ):
        weights = {
            i: compute_weight(i)
            for i in features.present(pa.array([text])).values.tolist()
        }
        error = (
            1 / (1 + math.exp(-sum(w * values[i] for i, w in weights.items())))
            - labels[doc_id][1]
        )
        for i, w in weights.items():
            gradient = error * values[i] * optimizer.toxic_weight ** labels[doc_id][1]
            z[i] += (
                gradient - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / 0.5 * w
            )
            n[i] += gradient**2

    model = fit_toxicity_model(
        table(spark, docs).repartition(3),
        table(spark, labels, LABEL_SCHEMA),
        features,
        optimizer,
    )
    expected = {i: compute_weight(i) * values[i] for i in z if compute_weight(i)}
    assert dict(zip(model.coordinates.tolist(), model.effects)) == pytest.approx(
        expected
    )


def test_sharded_training_learns_sparse_unigram_and_skip_gram_weights(spark):
    docs, labels = make_synthetic_examples(3000, 2)
    train_df = with_conflicting_columns(
        table(spark, [*docs, (None, "x"), (3000, None), docs[0]]), "toxic", "ticket"
    )
    labels = table(
        spark, [*labels, (0, 0), (1, None), (None, 1), (3000, 0)], LABEL_SCHEMA
    )
    model = fit_toxicity_model(
        train_df, labels, learner=FtrlOptimizer(examples_per_shard=1100)
    )
    assert len(model.coordinates) < 300

    test_docs, test_labels = make_synthetic_examples(200, 3)
    edge_cases = [(200, None), (201, ""), (202, "fine " * 500_000 + "grok")]
    test_docs = with_conflicting_columns(table(spark, test_docs + edge_cases), "score")
    scores = dict(to_tuples(with_toxicity(test_docs, model).select("doc_id", "score")))
    assert (
        np.mean([(scores[doc_id] >= 0.5) == toxic for doc_id, toxic in test_labels])
        > 0.97
    )
    assert 0 < scores[200] == scores[201] < 0.5 < scores[202]
    non_toxic_rows = to_tuples(drop_toxic(test_docs, model).select("doc_id", "score"))
    assert non_toxic_rows == [
        (doc_id, "clash") for doc_id, score in scores.items() if score <= 0.5
    ]


def test_model_without_labels_scores_one_half_and_drops_nothing(spark):
    docs_df = table(spark, [(1, "a")])
    model = fit_toxicity_model(
        docs_df, table(spark, [], LABEL_SCHEMA), learner=FtrlOptimizer(epochs=2)
    )
    assert to_tuples(with_toxicity(docs_df, model)) == [(1, "a", 0.5)]
    assert to_tuples(drop_toxic(docs_df, model)) == [(1, "a")]
    assert to_tuples(with_toxicity(table(spark, []), model)) == []


def test_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows_by_id = {
        row["doc_id"]: row
        for row in records(queries.document_toxicity(spark, data_dir))
    }
    assert all(
        row["held_out"] == (get_fold(doc_id, 5) == 0)
        for doc_id, row in rows_by_id.items()
    )
    labels = [
        (doc_id, toxic)
        for doc_id, toxic in read_rows(data_dir, "labels", "doc_id", "toxic")
        if get_fold(doc_id, 5) == 0
    ]
    assert (
        np.mean([rows_by_id[doc_id]["predicted"] for doc_id, toxic in labels if toxic])
        > 0.85
    )
    assert (
        np.mean(
            [rows_by_id[doc_id]["predicted"] for doc_id, toxic in labels if not toxic]
        )
        < 0.02
    )
