"""Vectorised byte-pair encoding (BPE) of text batches using ragged arrays."""

import json
import re
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tripsieve.llm.arrays import (
    IntegerHashMap,
    RaggedArray,
    bounded_slices,
    lengths_to_offsets,
    text_slices,
)

# Each distinct word is encoded once per batch, so larger batches reuse more work.
ENCODING_BYTES = 9 * 2**20

_MERGE_BYTES = 2**18
_WORDS_PER_GATHER = 2**18
_NO_MERGE = np.iinfo(np.int32).max

_BYTES = np.arange(256)
_PLACEHOLDER_LETTER = ord("x")
_IS_ASCII_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_ASCII_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
# In UTF-8, all non-ASCII whitespace starts with one of these four bytes.
_IS_NEVER_SPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])


class BytePairEncoder:
    """A byte-level BPE encoder that produces the same ids as ``tokenizers`` without adding special tokens.

    Texts are split into words that each include the preceding whitespace character, so pre-tokens must not span
    these boundaries. The tokeniser file's normaliser and pre-tokeniser run at most once per distinct word, and
    this class applies the merges. Unsupported configurations raise ``ValueError``.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        _check_supported(config)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        # Pre-tokens use one character per byte. Extend that alphabet with one character per special token.
        ids = {
            char: (vocabulary[char], vocabulary[char + suffix])
            for char in ByteLevel.alphabet()
        }
        self._special_letters = {}
        for code, token in enumerate(config["added_tokens"], ord(max(ids)) + 1):
            self._special_letters[token["content"]], ids[chr(code)] = chr(code), (
                token["id"],
                token["id"],
            )
        self._first_ids = np.array(
            [ids.get(chr(code), (0, 0)) for code in range(ord(max(ids)) + 1)]
        ).ravel()
        longest_first = sorted(self._special_letters, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # The pre-tokeniser treats whitespace before a special token as trailing whitespace, so it must not be split.
        starts_special = np.isin(
            _BYTES, [token.encode()[0] for token in self._special_letters]
        )
        self._opens_word = _IS_NEVER_SPACE & ~starts_special
        # The plain byte-level pre-tokeniser distinguishes between ASCII letters only in contractions.
        is_plain = (
            self._normalizer is None and config["pre_tokenizer"]["type"] == "ByteLevel"
        )
        self._needs_spelling = (
            starts_special
            | (_BYTES == ord("'"))
            | (not is_plain or starts_special[_PLACEHOLDER_LETTER])
        )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        rules = np.array(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs],
            np.int64,
        ).reshape(-1, 3)
        self._ranks = IntegerHashMap(
            rules[:, 0] << 32 | rules[:, 1], np.arange(len(rules)), _NO_MERGE
        )
        self._merged_ids = rules[:, 2].copy()

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text, or 0 for nulls."""
        words, tokens = self._tokenize(texts)
        return pa.array(words.sums(tokens.lengths[words.values]))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text as little-endian unsigned 32-bit integers."""
        words, tokens = self._tokenize(texts)
        for rows in bounded_slices(words.lengths, _WORDS_PER_GATHER):
            chunk = words.take(rows)
            ids = tokens.take(chunk.values)
            yield from RaggedArray(ids.values, ids.offsets[chunk.offsets]).rows()

    def _tokenize(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return each text's word indices and each distinct word's token ids."""
        words, distinct_words = _pretokenize(texts, self._opens_word)
        chunks = [
            self._encode_words(distinct_words[rows])
            for rows in text_slices(distinct_words, _MERGE_BYTES)
        ]
        return words, RaggedArray.stacked([RaggedArray.of_rows([], "<u4"), *chunks])

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Return the token ids of each word.

        Letters that the pre-tokeniser treats alike are masked, so each word shape is pre-tokenised only once.
        """
        data = RaggedArray.of_bytes(words)
        is_maskable = data.sums(self._needs_spelling[data.values]) == 0
        masked = np.repeat(is_maskable, data.lengths) & _IS_ASCII_LETTER[data.values]
        shapes = _as_binary(
            np.where(masked, np.uint8(_PLACEHOLDER_LETTER), data.values), data.offsets
        ).dictionary_encode()

        codes, offsets = self._pre_tokenize(shapes.dictionary.to_pylist()).take(
            shapes.indices.to_numpy()
        )
        is_placeholder = np.repeat(is_maskable, np.diff(offsets)) & (
            codes >> 1 == _PLACEHOLDER_LETTER
        )
        codes[is_placeholder] += 2 * (
            data.values[masked].astype(np.int64) - _PLACEHOLDER_LETTER
        )
        symbols = self._first_ids[codes]
        keep_mask = self._merge(symbols, np.diff(np.flatnonzero(codes & 1), prepend=-1))
        return RaggedArray(symbols.astype("<u4"), offsets).where(keep_mask)

    def _pre_tokenize(self, words: list[bytes]) -> RaggedArray:
        """Pre-tokenise each word, encoding characters as ``2 * code_point``, plus 1 at the end of a pre-token."""
        normalize = self._normalizer.normalize_str if self._normalizer else str
        pre_tokenize = self._pre_tokenizer.pre_tokenize_str
        split_special = self._special.split
        pre_tokens, word_ends = [], [0]
        for word in words:
            for part in split_special(word.decode(errors="replace")):
                if part in self._special_letters:
                    pre_tokens.append(self._special_letters[part])
                else:
                    pre_tokens += [
                        pre_token for pre_token, _ in pre_tokenize(normalize(part))
                    ]
            word_ends.append(len(pre_tokens))

        codes = 2 * np.frombuffer(
            "".join(pre_tokens).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        offsets = lengths_to_offsets(np.fromiter(map(len, pre_tokens), np.int64))
        codes[offsets[1:] - 1] += 1
        return RaggedArray(codes, offsets[word_ends])

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to ``symbols`` in place and return a boolean mask of the symbols to keep.

        Each iteration merges the lowest-ranked pair of every sequence, until no mergeable pairs remain. ``active``
        indexes the symbols of unfinished sequences, and ``ranks`` holds the merge rank of each with its right
        neighbour. Only pairs adjacent to a merge are looked up again in the next iteration.
        """
        keep_mask = np.ones(len(symbols), bool)
        active = np.arange(len(symbols))
        ranks = np.full(len(symbols), _NO_MERGE)
        stale = active[:-1]
        while len(active):
            ends = np.cumsum(lengths)
            ranks[stale] = self._ranks[
                symbols[active[stale]] << 32 | symbols[active[stale + 1]]
            ]
            ranks[ends - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            target_ranks = np.repeat(
                np.where(min_ranks < _NO_MERGE, min_ranks, -1), lengths
            )
            left = _drop_overlapping_pairs(np.flatnonzero(ranks == target_ranks))

            symbols[active[left]] = self._merged_ids[ranks[left]]
            keep_mask[active[left + 1]] = False
            ranks[left] = -1
            still_active = target_ranks >= 0
            still_active[left + 1] = False
            lengths = np.add.reduceat(still_active, ends - lengths)[
                min_ranks < _NO_MERGE
            ]
            active = active[still_active]
            ranks = ranks[still_active]
            merged = np.flatnonzero(ranks < 0)
            stale = np.concatenate(
                [merged[merged > 0] - 1, merged[merged < len(active) - 1]]
            )
        return keep_mask


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting with the leftmost, in each run of overlapping pairs such as ``aaaa``."""
    is_run_start = np.diff(starts, prepend=-2) != 1
    run_start = np.maximum.accumulate(np.where(is_run_start, starts, 0))
    return starts[(starts - run_start) & 1 == 0]


def _pretokenize(
    texts: pa.Array, starts_word: np.ndarray
) -> tuple[RaggedArray, pa.Array]:
    """Split texts before each ASCII whitespace character that precedes a word in the same text.

    Returns each text's word indices and the distinct words.
    """
    data, text_offsets = RaggedArray.of_bytes(texts)
    candidates = np.flatnonzero(data[:-1] <= 0x20)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        _IS_ASCII_SPACE[data[candidates]] & starts_word[data[1:][candidates]]
    )
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = _as_binary(data, boundaries).dictionary_encode()
    return (
        RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(boundaries, text_offsets)
        ),
        encoded.dictionary,
    )


def _as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        model.get("type") != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step.get("add_prefix_space")
    ):
        raise ValueError("only byte-level BPE without a prefix space is supported")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in config["added_tokens"]:
        unsupported += [
            name for name in ("single_word", "lstrip", "rstrip") if token[name]
        ]
        if (
            re.search(r"\s", token["content"])
            or token["normalized"]
            and config.get("normalizer")
        ):
            unsupported.append(f"added token {token['content']!r}")
    if unsupported:
        raise ValueError(f"not supported: {', '.join(unsupported)}")
