"""Pack tokenised documents into training sequences by bounded-space best fit (Csirik and Johnson, 2001)."""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripsieve.llm.arrays import split_batches
from tripsieve.llm.bpe import ENCODING_BYTES, BytePairEncoder
from tripsieve.llm.corpus import select_id_and_text, share
from tripsieve.sources.scratch import materialize

_ID_BYTES = 4
_WINDOWS_PER_BATCH = 1024

# A sequence id is the task index followed by a counter of this many bits. Merged leftovers also set the top bit.
_COUNT_BITS = 32
_MERGED_ID_OFFSET = 2**62

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "leftover": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    A window that must close with more than ``max_padding`` free slots is first filled with a prefix of the
    piece that did not fit. Each merge task combines the leftover windows of ``partitions_per_merge`` partitions.
    """

    length: int = 1024
    open_windows: int = 64
    max_padding: int = 4
    separator_id: int = 0
    partitions_per_merge: int = 64

    def __post_init__(self) -> None:
        if (
            min(self.length, self.open_windows, self.partitions_per_merge) < 1
            or self.max_padding < 0
        ):
            raise ValueError(f"impossible sizes in {self}")


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, stop: int) -> Self:
        return self._replace(
            start=self.start + start, ids=self.ids[start * _ID_BYTES : stop * _ID_BYTES]
        )


@dataclass
class _Window:
    room: int
    pieces: list[_Piece] = field(default_factory=list)
    leftover: bool = False

    def add(self, piece: _Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenise each ``text``, append the separator, and assign every token to exactly one piece of one sequence.

    Returns one row per piece: ``doc_id``, its ``start`` within the document's ``doc_tokens``, its token ``ids`` as
    little-endian uint32 values, its ``length`` in tokens, and its ``sequence_id`` and ``offset`` (with no gaps).
    Null or empty text yields only the separator. Rows with duplicate or null ids are packed like any others, and
    empty input yields no pieces. Which pieces share a sequence depends on how the input is partitioned.

    Only the windows still open at the end of each partition are shuffled.
    """
    encoder = share(docs.sparkSession, BytePairEncoder(tokenizer_path))
    schema = from_arrow_schema(_PIECE_SCHEMA)
    packed = materialize(
        select_id_and_text(docs).mapInArrow(
            partial(_pack_partition, encoder, packing), schema
        ),
        "pieces",
    )
    merge_task = F.floor(
        F.shiftright("sequence_id", _COUNT_BITS) / packing.partitions_per_merge
    )
    leftovers = packed.where("leftover").withColumn("merge_task", merge_task)
    merged = leftovers.groupBy("merge_task").applyInArrow(
        lambda table: _merge_partial_windows(packing, table), schema
    )
    return packed.where(~F.col("leftover")).unionByName(merged).drop("leftover")


def _pack_partition(
    encoder: Broadcast, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_pieces() -> Iterator[_Piece]:
        separator = packing.separator_id.to_bytes(_ID_BYTES, "little")
        for batch in split_batches(batches, max_bytes=ENCODING_BYTES):
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder.value.encode(batch["text"])
            ):
                document = _Piece(
                    doc_id, 0, len(token_ids) + 1, token_ids.tobytes() + separator
                )
                for start in range(0, document.length, packing.length):
                    yield document.part(start, start + packing.length)

    return _as_batches(
        _pack_best_fit(iter_pieces(), packing),
        TaskContext.get().partitionId() << _COUNT_BITS,
    )


def _pack_best_fit(
    pieces: Iterable[_Piece], packing: PackingConfig
) -> Iterator[_Window]:
    """Add each piece to the fullest window it fits in. Yield windows as they close, then those still open."""

    def get_free_slots(window: _Window) -> int:
        return window.room

    windows: list[_Window] = []
    for piece in pieces:
        if len(windows) == packing.open_windows and windows[-1].room < piece.length:
            fullest = windows.pop(0)
            if (free_slots := fullest.room) > packing.max_padding:
                fullest.add(piece.part(0, free_slots))
                piece = piece.part(free_slots, piece.length)
            yield fullest
        best_idx = bisect_left(windows, piece.length, key=get_free_slots)
        window = (
            windows.pop(best_idx)
            if best_idx < len(windows)
            else _Window(packing.length)
        )
        window.add(piece)
        if window.room:
            insort(windows, window, key=get_free_slots)
        else:
            yield window
    for window in windows:
        window.leftover = True
        yield window


def _merge_partial_windows(packing: PackingConfig, table: pa.Table) -> pa.Table:
    """Move pieces from the emptiest windows to the fullest until at most one window exceeds ``max_padding``."""
    by_id: dict[int, _Window] = {}
    for row in table.sort_by(
        [("sequence_id", "ascending"), ("offset", "ascending")]
    ).to_pylist():
        by_id.setdefault(row["sequence_id"], _Window(packing.length)).add(
            _Piece(*map(row.get, _Piece._fields))
        )
    windows = sorted(by_id.values(), key=lambda window: window.room)

    target_idx = 0
    while target_idx < len(windows) - 1:
        target, source = windows[target_idx], windows[-1]
        if (free_slots := target.room) <= packing.max_padding:
            target_idx += 1
            continue
        piece = source.pieces.pop()
        source.room += piece.length
        target.add(piece.part(0, free_slots))
        if piece.length > free_slots:
            source.add(piece.part(free_slots, piece.length))
        if not source.pieces:
            windows.pop()
    first_id = _MERGED_ID_OFFSET | table["merge_task"][0].as_py() << _COUNT_BITS
    return pa.Table.from_batches(_as_batches(windows, first_id), _PIECE_SCHEMA)


def _as_batches(windows: Iterable[_Window], first_id: int) -> Iterator[pa.RecordBatch]:
    numbered_windows = enumerate(windows, first_id)
    while chunk := list(islice(numbered_windows, _WINDOWS_PER_BATCH)):
        rows = []
        for sequence_id, window in chunk:
            offset = 0
            for piece in window.pieces:
                rows.append(
                    (*piece, piece.length, sequence_id, offset, window.leftover)
                )
                offset += piece.length
        yield pa.record_batch(list(map(list, zip(*rows))), _PIECE_SCHEMA)
