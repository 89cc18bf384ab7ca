"""Language identification using prediction by partial matching (PPM).

The predicted language is the one whose model gives the text the shortest code length. Each language has a tree of
byte contexts. A byte is encoded in the longest context in which it was observed, after one escape from each longer
context, using method C with exclusion (Moffat, 1990). Counts are not updated during encoding.

N-grams are packed into integers with the last byte least significant, so a right shift gives the context and a
bit mask gives a shorter suffix.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsieve.llm.arrays import (
    RaggedArray,
    find_sorted,
    lengths_to_offsets,
    run_starts,
    split_batches,
)
from tripsieve.llm.corpus import make_text_udf
from tripsieve.llm.skew import select_most_frequent
from tripsieve.sources.scratch import materialize

UNDETERMINED = "und"

_MAX_ORDER = 6
_START_PADDING_BYTE = 0xFF
_BYTES_AT_ONCE = 2**21


class _ContextLevel(NamedTuple):
    """One level of a context tree, sorted for binary search.

    ``log_probabilities`` is aligned with ``grams``, and ``log_escapes`` with ``contexts``. Each escape probability
    includes the factor that renormalises the next shorter context after excluding the bytes observed in this one.
    """

    grams: np.ndarray
    log_probabilities: np.ndarray
    contexts: np.ndarray
    log_escapes: np.ndarray


class ContextTree:
    """A static PPM model for one language, built from a table of ``order``, ``gram`` and ``count``."""

    def __init__(self, nodes: pa.Table):
        self.levels: list[_ContextLevel] = []
        for order in range(pc.max(nodes["order"]).as_py() + 1):
            level = nodes.filter(pc.equal(nodes["order"], order)).sort_by("gram")
            grams = level["gram"].to_numpy()
            counts = level["count"].to_numpy()
            starts = np.flatnonzero(run_starts(grams >> 8))
            num_symbols = np.diff(starts, append=len(grams))
            totals = np.add.reduceat(counts, starts) + num_symbols
            excluded_mass = np.add.reduceat(np.exp2(-self.code_lengths(grams)), starts)
            scale = 1 / np.maximum(1 - excluded_mass, np.finfo(float).eps)
            probs = counts / np.repeat(totals, num_symbols)
            self.levels.append(
                _ContextLevel(
                    grams,
                    np.log2(probs),
                    grams[starts] >> 8,
                    np.log2(num_symbols / totals * scale),
                )
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for order, level in reversed(list(enumerate(self.levels))):
            suffixes = grams[pending] & (256 ** (order + 1) - 1)
            node = find_sorted(level.grams, suffixes)
            bits[pending[node >= 0]] -= level.log_probabilities[node[node >= 0]]
            pending = pending[node < 0]
            context = find_sorted(level.contexts, suffixes[node < 0] >> 8)
            bits[pending[context >= 0]] -= level.log_escapes[context[context >= 0]]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model with one context tree per language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length in bits of each text (rows) in each language (columns)."""
        bits = np.zeros((len(texts), len(self.trees)))
        for grams in _byte_ngrams(texts, self.order):
            encoded = pa.array(grams.values).dictionary_encode()
            distinct_grams = encoded.dictionary.to_numpy()
            index = encoded.indices.to_numpy().astype(np.intp)
            sort_order = np.argsort(distinct_grams)
            gram_bits = np.empty(len(distinct_grams))
            for column, tree in enumerate(self.trees.values()):
                gram_bits[sort_order] = tree.code_lengths(distinct_grams[sort_order])
                bits[:, column] += grams.sums(gram_bits[index])
        return bits

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely ``lang``, posterior ``score`` under a uniform prior, and ``bits``."""
        bits = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        best_lang = pa.array(list(self.trees)).take(bits.argmin(axis=1))
        return pa.StructArray.from_arrays(
            [best_lang, pa.array(posterior), pa.array(min_bits)],
            ["lang", "score", "bits"],
        )


def fit_language_model(
    labelled_docs: DataFrame, order: int = 3, max_nodes: int = 2**20
) -> LanguageModel:
    """Fit a model by counting all byte n-grams in ``text`` per ``lang``. Rows with a null in either are ignored.

    ``max_nodes`` is split equally among the languages. Each tree keeps the most frequent contexts that fit its
    budget, with all their counts, and always keeps the empty context. This bounds model size for any corpus.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {_MAX_ORDER}")
    texts = labelled_docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    total_count = F.sum("count").alias("count")
    gram_counts = texts.mapInArrow(
        partial(_count_ngrams, order), "lang string, gram long, count long"
    )
    suffixes = (
        F.col("gram").bitwiseAND(256 ** (suffix_order + 1) - 1)
        for suffix_order in range(order + 1)
    )
    nodes = (
        gram_counts.groupBy("lang", "gram")
        .agg(total_count)
        .select(
            "lang", "count", F.posexplode(F.array(*suffixes)).alias("order", "gram")
        )
        .groupBy("lang", "order", "gram")
        .agg(total_count)
        .withColumn(
            "visits",
            F.sum("count").over(
                Window.partitionBy("lang", "order", F.shiftright("gram", 8))
            ),
        )
    )
    nodes = materialize(nodes, "contexts")
    roots = nodes.where(F.col("order") == 0).toArrow()
    languages = sorted(roots["lang"].unique().to_pylist())
    nodes_per_lang = max_nodes // max(1, len(languages))
    top_nodes = select_most_frequent(
        nodes.where(F.col("order") > 0), "visits", F.lit(1), nodes_per_lang, by=["lang"]
    )
    node_table = pa.concat_tables(
        [roots, top_nodes.select(*roots.column_names).toArrow()]
    )
    return LanguageModel(
        order,
        {
            lang: ContextTree(node_table.filter(pc.equal(node_table["lang"], lang)))
            for lang in languages
        },
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the columns ``lang_pred``, ``score`` (its probability) and ``bits_per_byte``.

    Only ``text`` is used. If it is null or has no letters, or the model has no languages, the result is ``und``
    with score 0 and null ``bits_per_byte``. Ties go to the alphabetically first language. No rows are dropped.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns(
        {
            "lang_pred": F.coalesce(
                F.when(_has_letter(), prediction["lang"]), F.lit(UNDETERMINED)
            ),
            "score": F.coalesce(F.when(_has_letter(), prediction["score"]), F.lit(0.0)),
            "bits_per_byte": F.when(
                _has_letter(), F.try_divide(prediction["bits"], F.octet_length("text"))
            ),
        }
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.9,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose text has a letter and is classified as one of ``languages`` with at least ``min_score``.

    ``languages`` defaults to all of the model's languages. If the model has none, only texts without letters
    are dropped.
    """
    if not model.trees:
        return docs.where(_has_letter())
    prediction = _predict_language(docs, model)
    allowed_languages = list(model.trees if languages is None else languages)
    return docs.where(
        _has_letter()
        & (prediction["score"] >= min_score)
        & prediction["lang"].isin(allowed_languages)
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    return_type = "struct<lang: string, score: double, bits: double>"
    if not model.trees:
        return F.lit(None).cast(return_type)
    predict_udf = make_text_udf(
        docs.sparkSession, model, LanguageModel.predict, return_type, _BYTES_AT_ONCE
    )
    return predict_udf(F.col("text").cast("string"))


def _byte_ngrams(texts: pa.Array, order: int) -> Iterator[RaggedArray]:
    """Yield the n-gram ending at each byte, in size-limited chunks that each have one row per text."""
    data, offsets = RaggedArray.of_bytes(texts)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    byte_windows = np.ndarray(len(data), ">i8", padded, strides=1)
    for start in range(0, len(data), _BYTES_AT_ONCE):
        grams = byte_windows[start : start + _BYTES_AT_ONCE].astype(np.int64)
        for position in range(order):
            pad_indices = (offsets[:-1] + position)[np.diff(offsets) > position] - start
            padding = int.from_bytes(
                [_START_PADDING_BYTE] * (order - position)
            ) << 8 * (position + 1)
            grams[
                pad_indices[(pad_indices >= 0) & (pad_indices < len(grams))]
            ] |= padding
        grams &= 256 ** (order + 1) - 1
        yield RaggedArray(
            grams,
            lengths_to_offsets(np.diff(np.clip(offsets, start, start + len(grams)))),
        )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, max_bytes=4 * _BYTES_AT_ONCE):
        for lang in batch["lang"].unique():
            for grams in _byte_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            ):
                distinct_grams, counts = pa.array(grams.values).value_counts().flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "gram": distinct_grams,
                        "count": counts,
                    }
                )
