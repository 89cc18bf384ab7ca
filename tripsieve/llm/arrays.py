"""NumPy building blocks for the work that a task does on one batch of texts."""

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The most text that a task expands into words at one time.
SLICE_BYTES = 2 * 2**20

# The constants of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Mark the elements that differ from their predecessor."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def find_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The index of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    index = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[index] == keys, index, -1)


def bounded_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut rows into runs that cost at most the budget. A row that costs more stands alone."""
    totals, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


class RaggedArray(NamedTuple):
    """Rows of differing lengths: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray], dtype: type) -> Self:
        return cls(
            np.concatenate([np.empty(0, dtype), *rows]),
            lengths_to_offsets([len(row) for row in rows]),
        )

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> Self:
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> Self:
        """The UTF-8 bytes of each text; a null has none."""
        texts = texts.cast(pa.large_binary())
        texts = texts.fill_null(b"") if texts.null_count else texts
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def stacked(cls, parts: Sequence[Self]) -> Self:
        """The rows of one or more parts, in order."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def positions(self) -> np.ndarray:
        """The place of each value in its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def rows(self) -> list[np.ndarray]:
        offsets = self.offsets.tolist()
        return [self.values[start:stop] for start, stop in zip(offsets, offsets[1:])]

    def take(self, rows: np.ndarray | slice) -> Self:
        """The given rows, which may repeat."""
        starts = self.offsets[:-1][rows]
        lengths = self.offsets[1:][rows] - starts
        offsets = lengths_to_offsets(lengths)
        index = np.repeat(starts - offsets[:-1], lengths)
        index += np.arange(offsets[-1])
        return type(self)(self.values[index], offsets)

    def where(self, keep: np.ndarray) -> Self:
        """The same rows with only the marked values."""
        kept = np.flatnonzero(keep)
        return type(self)(self.values[kept], np.searchsorted(kept, self.offsets))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Add up, for each row, terms that stand in the places of its values."""
        filled = self.lengths > 0
        totals = np.add.reduceat(terms, self.offsets[:-1][filled])
        result = np.zeros(len(filled), totals.dtype)
        result[filled] = totals
        return result

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


class IntegerHashMap:
    """A hash table from distinct non-negative integers to integers, probed with whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        bits = (8 * len(keys) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        self._mask = 2**bits - 1
        self._keys = np.full(2**bits, -1, np.int64)
        self._values = np.full(2**bits, missing, np.int32)
        slots = self._home(keys)
        while len(keys):
            free = self._keys[slots] < 0
            self._keys[slots[free]] = keys[free]
            placed = self._keys[slots] == keys
            self._values[slots[placed]] = values[placed]
            keys = keys[~placed]
            values = values[~placed]
            slots = (slots[~placed] + 1) & self._mask

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _INCREMENT) >> self._shift).view(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._home(keys)
        found = self._keys[slots]
        astray = np.flatnonzero((found != keys) & (found >= 0))
        while len(astray):
            slots[astray] = (slots[astray] + 1) & self._mask
            found = self._keys[slots[astray]]
            astray = astray[(found != keys[astray]) & (found >= 0)]
        return self._values[slots]


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts that hold a bounded number of bytes.

    Afterwards idle memory is given back, which a reused worker would otherwise carry from task to task.
    """
    yield from bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes
    )
    _release_idle_memory()


def _release_idle_memory() -> None:
    """Arrow keeps freed blocks in its pool, and the GNU C library keeps those that NumPy has freed."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(library := ctypes.CDLL(None), "malloc_trim"):
        library.malloc_trim(0)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold a bounded number of bytes in a text column."""
    for batch in batches:
        for rows in text_slices(batch[column], max_bytes):
            yield batch[rows]


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Lower-case A-Z and split at ASCII white space. Gives each text's word numbers, and the distinct words."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[lists.offsets.to_numpy()]
    encoded = (words if is_word.all() else words.filter(is_word)).dictionary_encode()
    return RaggedArray(encoded.indices.to_numpy(), offsets), encoded.dictionary


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit integers, in which every bit of the input affects every bit of the output."""
    values = values + _INCREMENT
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def hash_texts(texts: pa.Array) -> np.ndarray:
    """An unsigned 64-bit tabulation hash of each text, the same in every process."""
    data = RaggedArray.of_bytes(texts)
    return mix64(
        data.sums(mix64((data.positions() << 8 | data.values).view(np.uint64)))
    )
