"""Score document likelihood under a subword lattice model and an add-one smoothed word unigram baseline.

Pieces never span whitespace, so a document's lattice is the product of its words' lattices, and each distinct
word in the corpus is scored once. The word table grows with the corpus and stays distributed. Only the most
frequent words are broadcast, up to a byte limit; the rest are joined, so the join has no hot keys.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsieve.llm.arrays import RaggedArray, split_batches, split_words
from tripsieve.llm.corpus import select_id_and_text, share, make_text_udf
from tripsieve.llm.lattice import PieceModel
from tripsieve.llm.skew import select_most_frequent
from tripsieve.sources.scratch import materialize

_END_TOKEN = ""
_SLICE_BYTES = 12 * 2**20
_ENTRY_BYTES = 32

# Per-word values that are summed over a document's tokens.
_SCORE_COLUMNS = ("n_known", "base_score", "score")


def score_likelihood(
    docs: DataFrame,
    piece_model: PieceModel,
    is_training: Column,
    prior_weight: float | None = 10_000.0,
    max_broadcast_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

    Text is split on ASCII whitespace with A-Z lowercased, and an end token is appended; null or empty text yields
    only the end token. Duplicate rows are each counted and scored. Both scores are base-10 log probabilities.

    ``score`` marginalises over all subword segmentations. The model is first re-estimated from the expected piece
    counts of the training words, using its original scores as a prior worth ``prior_weight`` pseudo-counts.
    If ``prior_weight`` is None or there are no training rows, the original scores are used unchanged.

    ``base_score`` uses the token probability (c + 1) / (N + V + 1), where c is the token's count among N training
    tokens and V is the vocabulary size. ``n_known`` counts the tokens with c > 0, and ``train_tokens`` is N.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("text").cast("string"), is_training.eqNullSafe(True).alias("is_training")
    )
    counts = texts.mapInArrow(
        _count_words, "word string, seen long, trained long"
    ).groupBy("word")
    words = materialize(
        counts.agg(F.sum("seen").alias("seen"), F.sum("trained").alias("trained")),
        "words",
    )
    is_known = F.col("trained") > 0
    train_tokens, vocab_size = words.agg(
        F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(is_known)
    ).first()

    if prior_weight is not None:
        piece_model = piece_model.reweighted(
            _expected_counts(words.where(is_known), piece_model), prior_weight
        )
    log_marginal = make_text_udf(
        spark,
        piece_model,
        lambda model, batch: pa.array(model.log_marginals(batch)),
        "double",
    )
    word_scores = words.select(
        "word",
        "seen",
        is_known.cast("long").alias("n_known"),
        F.log10((F.col("trained") + 1) / (train_tokens + vocab_size + 1)).alias(
            "base_score"
        ),
        (log_marginal("word") / math.log(10)).alias("score"),
    )
    totals = _sum_over_documents(
        select_id_and_text(docs),
        materialize(word_scores, "word-scores"),
        max_broadcast_bytes,
    )
    return totals.withColumn("train_tokens", F.lit(train_tokens).cast("long")).select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def _tokenize(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Return each text's token ids with the end token appended, and the vocabulary they index."""
    words, vocab = split_words(texts)
    token_ids = np.insert(words.values, words.offsets[1:], len(vocab))
    tokens = RaggedArray(token_ids, words.offsets + np.arange(len(words.offsets)))
    return tokens, pa.concat_arrays([vocab, pa.array([_END_TOKEN], vocab.type)])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, max_bytes=_SLICE_BYTES):
        tokens, vocab = _tokenize(batch["text"])
        train_mask = np.repeat(
            batch["is_training"].to_numpy(zero_copy_only=False), tokens.lengths
        )
        train_counts = np.bincount(tokens.values[train_mask], minlength=len(vocab))
        yield pa.record_batch(
            {"word": vocab, "seen": np.bincount(tokens.values), "trained": train_counts}
        )


def _expected_counts(words: DataFrame, piece_model: PieceModel) -> np.ndarray:
    """Return each piece's expected count over the training tokens. Collects one row per piece to the driver."""
    broadcast_model = share(words.sparkSession, piece_model)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_model.value.log_probabilities))
        for batch in batches:
            counts += broadcast_model.value.expected_counts(
                batch["word"], batch["trained"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    partial_counts = words.select("word", "trained").mapInArrow(
        count_pieces, "piece long, count double"
    )
    totals = (
        partial_counts.groupBy("piece").agg(F.sum("count").alias("count")).toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(),
        totals["count"].to_numpy(),
        len(piece_model.log_probabilities),
    )


def _sum_over_documents(
    docs: DataFrame, word_scores: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    frequent = select_most_frequent(
        word_scores, "seen", F.octet_length("word") + _ENTRY_BYTES, max_broadcast_bytes
    )
    broadcast_scores = share(
        docs.sparkSession, frequent.drop("seen").toArrow().combine_chunks()
    )
    partial_scores = docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        partial(_sum_frequent_words, broadcast_scores),
        "doc_id long, text_hash long, n_tokens long, n_known long, base_score double, score double, rare array<string>",
    )
    partial_scores = materialize(partial_scores, "partial-scores").withColumn(
        "key", F.struct("doc_id", "text_hash")
    )

    # Duplicate rows share a key and the same rare words, so the mean per key equals the mean for each of its rows.
    rare_scores = partial_scores.select(
        "doc_id", "text_hash", F.explode("rare").alias("word")
    ).join(word_scores, "word")
    means = rare_scores.groupBy("doc_id", "text_hash").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in _SCORE_COLUMNS)
    )
    means = means.withColumn("key", F.struct("doc_id", "text_hash")).drop(
        "doc_id", "text_hash"
    )
    totals = {
        name: F.col(name) + F.size("rare") * F.coalesce(f"mean_{name}", F.lit(0))
        for name in _SCORE_COLUMNS
    }
    totals["n_known"] = F.round(totals["n_known"]).cast("long")
    return partial_scores.join(means, "key", "left").withColumns(totals)


def _sum_frequent_words(
    frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the scores of each document's frequent words and list the remaining words in ``rare``."""
    word_scores = {
        name: np.append(frequent.value[name].to_numpy(), 0) for name in _SCORE_COLUMNS
    }
    for batch in split_batches(batches, max_bytes=_SLICE_BYTES):
        tokens, vocab = _tokenize(batch["text"])
        lookup_indices = (
            pc.index_in(vocab, frequent.value["word"]).fill_null(-1).to_numpy()
        )
        rare_tokens = tokens.where((lookup_indices < 0)[tokens.values])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_tokens": tokens.lengths,
                **{
                    name: tokens.sums(values[lookup_indices][tokens.values])
                    for name, values in word_scores.items()
                },
                "rare": RaggedArray(
                    vocab.take(rare_tokens.values), rare_tokens.offsets
                ).to_lists(),
            }
        )
