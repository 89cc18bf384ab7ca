import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import physical_plan, records, to_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    get_fold,
    random_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tripsieve.llm import language, queries
from tripsieve.llm.language import fit_language_model, filter_by_language, with_language

LABELLED_SCHEMA = "lang string, text string"
RNG = random.Random(11)
EXAMPLES = [
    ("aa", random_text(RNG, 80, "abcde")),
    ("aa", "ab"),
    ("zz", random_text(RNG, 80, "déxyz")),
    (None, "q"),
    ("no", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(
            table(spark, EXAMPLES, LABELLED_SCHEMA), "gram", "count", "order"
        )
    )


def reference_total_bits(
    train_texts: list[str], text: str | None, order: int = 3
) -> float:
    def extract_ngrams(doc: str) -> list[tuple[bytes, int]]:
        data = b"\xff" * order + doc.encode()
        return [(data[n - order : n], data[n]) for n in range(order, len(data))]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        ngram for doc in train_texts for ngram in extract_ngrams(doc)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1

    def get_distribution(context: bytes | None) -> np.ndarray:
        if context is None:
            return np.full(256, 1 / 256)
        backoff_probs = get_distribution(context[1:] if context else None)
        seen = counts_by_context[context]
        if not seen:
            return backoff_probs
        counts = np.array([seen[byte] for byte in range(256)])
        unseen_probs = backoff_probs * (counts == 0)
        return (counts + len(seen) * unseen_probs / unseen_probs.sum()) / (
            counts.sum() + len(seen)
        )

    return -sum(
        math.log2(get_distribution(context)[byte])
        for context, byte in extract_ngrams(text or "")
    )


@pytest.mark.parametrize("bytes_at_once", [7, 2**21])
def test_code_lengths_match_bytewise_reference(model, monkeypatch, bytes_at_once):
    monkeypatch.setattr(language, "_BYTES_AT_ONCE", bytes_at_once)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab",
        EXAMPLES[0][1],
        random_text(random.Random(12), 30, "abdéx"),
    ]
    train_sets = [
        [text for lang, text in EXAMPLES if lang == target_lang]
        for target_lang in ("aa", "zz")
    ]
    expected = [
        [reference_total_bits(train_texts, text) for train_texts in train_sets]
        for text in texts
    ]
    assert list(model.trees) == ["aa", "zz"]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_pruned_tree_respects_node_limit_and_stays_normalized(spark):
    pruned_model = fit_language_model(
        table(spark, EXAMPLES, LABELLED_SCHEMA), order=4, max_nodes=200
    )
    for tree in pruned_model.trees.values():
        assert 0 < sum(len(level.grams) for level in tree.levels[1:]) <= 100
        for context in (b"abcd", b"zz x", b"????"):
            ngrams = int.from_bytes(context) << 8 | np.arange(256)
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mixed_language_text = "abc bad " * 1000 + "xyz déz " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?"),
        (4, "abc bad"),
        (4, "abc bad"),
        (None, mixed_language_text),
    ]
    docs = with_conflicting_columns(table(spark, rows), "lang_pred", "score")
    actual = [
        (row["lang_pred"], round(row["score"], 3))
        for row in records(with_language(docs, model))
    ]
    assert actual == [("und", 0)] * 3 + [("aa", 1), ("aa", 1), ("zz", 1)]
    filtered_df = filter_by_language(docs, model, languages=["aa"])
    assert to_tuples(filtered_df) == [(4, "abc bad", "clash", "clash")] * 2
    assert physical_plan(filtered_df).count("on_batch(") == 1


def test_tied_prediction_picks_first_language_and_is_filtered_out(spark):
    tied_model = fit_language_model(
        table(spark, [("b", "same"), ("a", "same")], LABELLED_SCHEMA)
    )
    docs = table(spark, [(1, "same")])
    assert to_tuples(with_language(docs, tied_model).select("lang_pred", "score")) == [
        ("a", 0.5)
    ]
    assert (
        to_tuples(filter_by_language(docs, tied_model))
        == to_tuples(with_language(table(spark, []), tied_model))
        == []
    )


def test_empty_model_predicts_undetermined(spark):
    empty_model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    docs = table(spark, [(1, "a"), (2, "1")])
    assert (
        to_tuples(with_language(docs, empty_model).select("lang_pred", "score"))
        == [("und", 0.0)] * 2
    )
    assert to_tuples(filter_by_language(docs, empty_model)) == [(1, "a")]


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = dict(read_rows(medium_dir, "documents", "doc_id", "lang"))
    rows = records(queries.document_languages(spark, medium_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: get_fold(doc_id, 5) == 0 for doc_id in labels
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.95
    )
