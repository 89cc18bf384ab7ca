"""Word probabilities under a unigram subword model, marginalised over all segmentations.

See Kudo, "Subword Regularization", 2018. All log probabilities use the natural logarithm.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from tripsieve.llm.arrays import IntegerHashMap, RaggedArray, run_starts, text_slices

# An empty word marks the end of a text. It is encoded as a byte that never occurs in UTF-8.
END_PIECE = b"\xff"

_WORD_START = " "
_WORD_START_IN_FILES = "▁"
_BYTES_AT_ONCE = 2**17


class _Edges(NamedTuple):
    """Lattice edges, one per piece occurrence. Nodes are byte boundaries, numbered consecutively across words."""

    tails: np.ndarray
    heads: np.ndarray
    pieces: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """A trie of subword pieces and their log probabilities. A leading space marks the start of a word."""

    children: IntegerHashMap
    piece_of_node: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[bytes, float]) -> Self:
        """Build a model by normalising log weights.

        Missing single-byte pieces get the minimum weight, so that any text can be segmented.
        """
        min_score = min(scores.values())
        scores = dict(scores)
        for byte in range(256):
            scores.setdefault(bytes([byte]), min_score)
        children, terminal_nodes = {}, []
        for piece in scores:
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            terminal_nodes.append(node)
        piece_of_node = np.full(len(children) + 1, -1)
        piece_of_node[terminal_nodes] = np.arange(len(terminal_nodes))
        weights = np.array(list(scores.values()))
        trie = IntegerHashMap(
            np.array(list(children)), np.array(list(children.values())), missing=0
        )
        return cls(trie, piece_of_node, weights - np.logaddexp.reduce(weights))

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load pieces and scores from a SentencePiece model file.

        Unigram model scores are log probabilities. BPE model scores are only integer ranks, so they are
        converted to probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_file=path)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in reserved_checks)
        ]
        pieces = [
            processor.id_to_piece(i).replace(_WORD_START_IN_FILES, _WORD_START).encode()
            for i in ids
        ]
        scores = np.array([processor.get_score(i) for i in ids])
        if (scores == scores.round()).all():
            scores = -np.log1p(np.minimum(-scores, len(scores)))
        return cls.from_scores(dict(zip(pieces, scores)))

    def reweighted(self, counts: np.ndarray, prior_weight: float) -> Self:
        """Return a model re-estimated from ``counts`` plus ``prior_weight`` pseudo-counts from the current model."""
        smoothed_counts = counts + prior_weight * np.exp(self.log_probabilities)
        return replace(
            self, log_probabilities=np.log(smoothed_counts / smoothed_counts.sum())
        )

    def log_marginals(self, words: pa.Array) -> np.ndarray:
        """Return the log marginal probability of each word."""
        chunks = [
            self._forward(nodes, edges)[nodes.offsets[1:] - 1]
            for _, nodes, edges in self._lattices(words)
        ]
        return np.concatenate([np.empty(0), *chunks])

    def expected_counts(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighting segmentations by posterior probability."""
        counts = np.zeros(len(self.log_probabilities))
        for rows, nodes, edges in self._lattices(words):
            weights = self.log_probabilities[edges.pieces]
            word_index = nodes.owners()
            last_node = nodes.offsets[1:][word_index] - 1
            forward = self._forward(nodes, edges)
            backward = _log_path_sums(
                last_node - nodes.values, edges.heads, edges.tails, weights
            )
            posterior = np.exp(
                (forward - forward[last_node])[edges.tails]
                + weights
                + backward[edges.heads]
            )
            counts += np.bincount(
                edges.pieces,
                posterior * word_counts[rows][word_index][edges.tails],
                len(counts),
            )
        return counts

    def _forward(self, nodes: RaggedArray, edges: _Edges) -> np.ndarray:
        return _log_path_sums(
            nodes.positions(),
            edges.tails,
            edges.heads,
            self.log_probabilities[edges.pieces],
        )

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, RaggedArray, _Edges]]:
        """Yield a lattice for each size-limited chunk of words, traversing the trie from all positions at once."""
        for rows in text_slices(words, _BYTES_AT_ONCE):
            data = RaggedArray.of_bytes(words[rows])
            offsets = data.offsets + 2 * np.arange(len(data.offsets))
            next_byte = np.full(offsets[-1], -1)
            next_byte[offsets[:-1]] = np.where(
                data.lengths > 0, ord(_WORD_START), ord(END_PIECE)
            )
            next_byte[np.arange(len(data.values)) + 2 * data.owners() + 1] = data.values

            edges, depth = [], 0
            tails = np.flatnonzero(next_byte >= 0)
            trie_nodes = np.zeros(len(tails), np.int64)
            while len(tails):
                trie_nodes = self.children[
                    trie_nodes << 8 | next_byte[tails + depth]
                ].astype(np.int64)
                depth += 1
                pieces = self.piece_of_node[trie_nodes]
                matched = np.flatnonzero(pieces >= 0)
                edges.append((tails[matched], tails[matched] + depth, pieces[matched]))
                active = np.flatnonzero(
                    (trie_nodes > 0) & (next_byte[tails + depth] >= 0)
                )
                tails = tails[active]
                trie_nodes = trie_nodes[active]
            yield rows, RaggedArray(np.arange(offsets[-1]), offsets), _Edges(
                *map(np.concatenate, zip(*edges))
            )


def _log_path_sums(
    levels: np.ndarray, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the log of the total weight of all paths from level 0 to each node.

    Every edge must lead to a higher level. Each word has one node per level, so edges from the same level have
    distinct targets and can be processed in one vectorised step.
    """
    log_sums = np.where(levels == 0, 0.0, -np.inf)
    source_levels = levels.astype(np.min_scalar_type(levels.max()))[sources]
    sort_order = np.argsort(source_levels, kind="stable")
    sources = sources[sort_order]
    targets = targets[sort_order]
    weights = weights[sort_order]
    bounds = [
        *np.flatnonzero(run_starts(source_levels[sort_order])).tolist(),
        len(sort_order),
    ]
    for step in map(slice, bounds, bounds[1:]):
        log_sums[targets[step]] = np.logaddexp(
            log_sums[targets[step]], log_sums[sources[step]] + weights[step]
        )
    return log_sums
