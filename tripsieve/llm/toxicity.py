"""Score toxicity with a logistic regression on hashed word n-grams and skip-grams, trained by FTRL-proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013. Every labelled document is used. In each
epoch, shards of bounded size train in parallel from the same state, and their updates are averaged. L1
regularization makes the fixed-size weight vector sparse, and only the nonzero weights are broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripsieve.llm.arrays import (
    RaggedArray,
    hash_texts,
    run_starts,
    mix64,
    split_batches,
    split_words,
)
from tripsieve.llm.corpus import select_id_and_text, share, make_text_udf
from tripsieve.operators.joins import broadcast_if_small
from tripsieve.sources.scratch import materialize

_OUTER_PUNCTUATION_PATTERN = r"^[^\pL\pN]+|[^\pL\pN]+$"
_BIAS_VALUE = 3.0

# A shard emits a new coordinate only if its |z| exceeds this fraction of the L1 penalty.
_REPORTED_SHARE = 0.125

# Optimizer state: the adjusted gradient sum (z) and the square root of the sum of squared gradients (root_n).
_STATE_SCHEMA = pa.schema(
    {"coordinate": pa.int64(), "z": pa.float64(), "root_n": pa.float64()}
)


@dataclass(frozen=True)
class FeatureConfig:
    """Hashed presence features for words, stems and word pairs. Distance 1 gives bigrams, and more gives skip-grams.

    Pairs far outnumber words, so they get a smaller feature value and their own ``2 ** bits`` coordinates, which
    avoids hash collisions with rare words. The last coordinate is the bias.
    """

    bits: int = 20
    distances: tuple[int, ...] = (1, 2)
    stem_lengths: tuple[int, ...] = (4, 6)
    pair_value: float = 0.25

    def values(self) -> np.ndarray:
        """Return the value each feature takes when it is present."""
        return np.repeat(
            [1.0, self.pair_value, _BIAS_VALUE], [2**self.bits, 2**self.bits, 1]
        )

    def present(self, texts: pa.Array) -> RaggedArray:
        """Return the distinct feature indices of each text, ignoring case and punctuation around words."""
        words, vocabulary = split_words(texts)
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(vocabulary, _OUTER_PUNCTUATION_PATTERN, "")
        )
        word_hashes = hash_texts(normalized)[words.values]

        def to_bucket(hashes: np.ndarray) -> np.ndarray:
            return (hashes >> np.uint64(64 - self.bits)).view(np.int64)

        rows = words.owners() << 32
        row_starts = np.arange(len(texts) + 1) << 32
        packed_keys = [
            rows | to_bucket(word_hashes),
            row_starts[:-1] | 2 ** (self.bits + 1),
        ]
        for length in self.stem_lengths:
            packed_keys.append(
                rows
                | to_bucket(hash_texts(pc.utf8_slice_codeunits(normalized, 0, length)))[
                    words.values
                ]
            )
        for distance in self.distances:
            pairs = mix64(
                word_hashes[:-distance] * np.uint64(2 * distance + 1)
                + word_hashes[distance:]
            )
            packed_keys.append(
                (rows[distance:] | 2**self.bits | to_bucket(pairs))[
                    rows[distance:] == rows[:-distance]
                ]
            )
        packed_keys = np.sort(np.concatenate(packed_keys))
        packed_keys = packed_keys[run_starts(packed_keys)]
        return RaggedArray(
            packed_keys & (2**32 - 1), np.searchsorted(packed_keys, row_starts)
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-proximal hyperparameters. The per-coordinate learning rate is ``alpha / (beta + root_n)``.

    A weight is zero until ``|z|`` exceeds its L1 threshold. Toxic examples are the minority class and are weighted
    by ``toxic_weight`` so that their rarer words exceed ``l1``. For negative (non-toxic) weights the threshold is
    multiplied by ``acquittal_factor``, because the many benign words in a long text should not offset an insult.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.1
    toxic_weight: float = 3.0
    acquittal_factor: float = 3.0
    epochs: int = 4
    examples_per_shard: int = 8192

    def weights(self, z: np.ndarray, root_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z.clip(-self.l1, self.acquittal_factor * self.l1) - z
        return soft_thresholded / ((self.beta + root_n) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model holding the coordinates with nonzero weights and their contributions to the log odds."""

    features: FeatureConfig
    coordinates: np.ndarray
    effects: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        dense_effects = np.zeros(2 ** (self.features.bits + 1) + 1)
        dense_effects[self.coordinates] = self.effects
        indices = self.features.present(texts)
        return pa.array(_sigmoid(indices.sums(dense_effects[indices.values])))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    learner: FtrlOptimizer = FtrlOptimizer(),
) -> ToxicityModel:
    """Train on the full text of every document that appears in ``labels`` (``doc_id``, ``toxic``).

    Labels containing a null are ignored, and a document is toxic if any of its labels is true. With no labels, every
    text scores 0.5. Shard assignment and example order are hash-based and independent of the input partitioning.
    """
    any_toxic = F.max(F.col("toxic").cast("boolean")).alias("toxic")
    labels = materialize(
        labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(any_toxic),
        "labels",
    )
    num_shards = max(1, math.ceil(labels.count() / learner.examples_per_shard))
    examples = select_id_and_text(docs).join(broadcast_if_small(labels), "doc_id")
    examples = examples.select(
        _valid_text().alias("text"),
        "toxic",
        F.xxhash64("doc_id", "text").alias("ticket"),
    )
    examples = examples.repartitionById(
        num_shards, F.pmod("ticket", F.lit(num_shards)).cast("int")
    )
    examples = examples.sortWithinPartitions("ticket").persist(StorageLevel.DISK_ONLY)

    state = _STATE_SCHEMA.empty_table()
    try:
        for _ in range(learner.epochs):
            train = partial(
                _train_shard, features, learner, share(docs.sparkSession, state)
            )
            shard_states = examples.mapInArrow(
                train, from_arrow_schema(_STATE_SCHEMA)
            ).groupBy("coordinate")
            state = shard_states.agg(
                *((F.sum(name) / num_shards).alias(name) for name in ("z", "root_n"))
            ).toArrow()
    finally:
        examples.unpersist()
    coordinates, z, root_n = (column.to_numpy() for column in state.columns)
    effects = learner.weights(z, root_n) * features.values()[coordinates]
    return ToxicityModel(features, coordinates[effects != 0], effects[effects != 0])


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column, the probability that the full ``text`` is toxic.

    A null text is treated as empty and scored on the bias alone. All rows are preserved, and there is no shuffle.
    """
    return docs.withColumn("score", _probability(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, max_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose toxicity score is at most ``max_score``, preserving all columns."""
    return docs.where(_probability(docs, model) <= max_score)


def _valid_text() -> Column:
    return F.make_valid_utf8(F.col("text").cast("string"))


def _probability(docs: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(
        docs.sparkSession, model, ToxicityModel.probabilities, "double"
    )(_valid_text())


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _train_shard(
    features: FeatureConfig,
    learner: FtrlOptimizer,
    state: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run online FTRL updates, then emit the state of existing coordinates and of new ones with large enough ``|z|``."""
    values = features.values()
    prior_indices = state.value["coordinate"].to_numpy()
    z, root_n = np.zeros((2, len(values)))
    z[prior_indices], root_n[prior_indices] = (
        state.value["z"].to_numpy(),
        state.value["root_n"].to_numpy(),
    )
    for batch in split_batches(batches):
        for indices, is_toxic in zip(
            features.present(batch["text"]).rows(), batch["toxic"].to_pylist()
        ):
            x = values[indices]
            old_z = z[indices]
            old_root_n = root_n[indices]
            weights = learner.weights(old_z, old_root_n)
            gradient = (
                (_sigmoid(weights @ x) - is_toxic)
                * (learner.toxic_weight if is_toxic else 1)
                * x
            )
            new_root_n = np.sqrt(old_root_n * old_root_n + gradient * gradient)
            z[indices] = (
                old_z + gradient - (new_root_n - old_root_n) / learner.alpha * weights
            )
            root_n[indices] = new_root_n
    output_indices = np.union1d(
        prior_indices, np.flatnonzero(np.abs(z) > _REPORTED_SHARE * learner.l1)
    )
    yield pa.record_batch(
        [output_indices, z[output_indices], root_n[output_indices]], _STATE_SCHEMA
    )
