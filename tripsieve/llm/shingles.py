"""Represent texts as sets of hashed word shingles. All values are non-negative longs.

A shingle is a hash with a few high bits that sort longer shingles first. Long shingles consist of rare words, so
they are the least likely to match another text by chance. A set's key is a hash with its size class in the high bits.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripsieve.llm.arrays import RaggedArray, hash_texts, run_starts, mix64, split_words

_HASH_BITS = 53
_LENGTH_BITS = 6
_SIZE_CLASSES_PER_OCTAVE = 16

SHINGLE_BITS = _HASH_BITS + _LENGTH_BITS

_ROLLING_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def shingle_sets(width: int, texts: pa.Array) -> RaggedArray:
    """Return each text's sorted distinct shingles. A text under ``width`` words yields one, or none if it has no words."""
    words, vocab = split_words(texts)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), len(vocab))
    word_hashes = np.append(hash_texts(vocab), np.uint64(0))[padded]
    word_bytes = np.append(pc.binary_length(vocab).to_numpy(), np.int32(0))[padded]
    num_shingles = len(padded) - width + 1
    hashes = np.zeros(num_shingles, np.uint64)
    length_ranks = np.full(num_shingles, 2**_LENGTH_BITS - 1)
    for offset in range(width):
        hashes *= _ROLLING_FACTOR
        hashes += word_hashes[offset : offset + num_shingles]
        length_ranks -= word_bytes[offset : offset + num_shingles]
    shingles = _pack_with_hash(np.maximum(length_ranks, 0), mix64(hashes))

    starts = words.offsets[:-1] + width * np.arange(len(texts))
    stops = starts + np.maximum(words.lengths - width + 1, words.lengths > 0)
    rows = (
        np.sort(shingles[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    return RaggedArray.of_rows([row[run_starts(row)] for row in rows], np.int64)


def shingle_set_keys(sets: RaggedArray) -> np.ndarray:
    """Return a hash key for each set. Keys sort by approximate set size."""
    size_classes = (
        _SIZE_CLASSES_PER_OCTAVE * np.log2(np.maximum(sets.lengths, 1))
    ).astype(np.int64)
    return _pack_with_hash(size_classes, sets.sums(sets.values.view(np.uint64)))


def shingle_set_checksums(sets: RaggedArray) -> np.ndarray:
    """Return a second, independent hash of each set. Sets are treated as equal when both key and checksum match."""
    return (sets.sums(mix64(sets.values.view(np.uint64))) >> np.uint64(1)).view(
        np.int64
    )


def exceeds_size_ratio(keys: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Flag each key whose set is too large to be similar to the previous key's set."""
    return np.diff(
        keys >> _HASH_BITS, prepend=0
    ) > 1 - _SIZE_CLASSES_PER_OCTAVE * math.log2(threshold)


def _pack_with_hash(high_bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return high_bits << _HASH_BITS | hashes.view(np.int64) & (2**_HASH_BITS - 1)
