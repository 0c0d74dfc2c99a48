"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

A document fills as many full windows as possible, and its remainder goes into an open or new window. ``levels[h]``
counts the open windows with ``h`` tokens, and the remainder goes to the level that minimises the sum of the squared
counts (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, "On the sum-of-squares algorithm for bin packing",
2006). This keeps gaps of all sizes available, so most documents find an exact fit.

Each input partition is packed as an independent stream, so no shuffle is needed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from copy import copy
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ticketlens.llm.support.memory import releasing
from ticketlens.llm.support.texts import Texts, chunks, encode_utf8
from ticketlens.llm.support.tokens import Encoder

_PIECE_TYPE = pa.struct(
    dict.fromkeys(("doc_id", "doc_tokens", "start", "length", "offset"), pa.int64())
)
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "input_ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
    }
)
_SEQUENCES_PER_BATCH = 500


class Piece(NamedTuple):
    """A contiguous slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    end_id: int = 0,
    pad_id: int = 0,
    top_up: bool = True,
    max_open: int = 4096,
) -> DataFrame:
    """Pack ``(doc_id, text)`` into one row per sequence; see ``SEQUENCE_SCHEMA``.

    Each document is encoded as its token ids followed by ``end_id``; null or empty text yields only ``end_id``.
    Every token belongs to exactly one of the ``pieces``, which contiguously fill the first ``n_tokens`` of
    ``input_ids``. ``input_ids`` holds little-endian 32-bit integers that a data loader can map directly, and is
    padded to ``window`` unless ``n_tokens`` is a power of two. Rows are not deduplicated, a null ``doc_id`` is
    preserved, and empty input produces no sequences.

    All open windows are flushed when a stream ends or their count exceeds ``max_open``. With ``top_up``, the
    emptiest are split to fill the others, so at most one window per flush is padded. Without it, documents shorter
    than a window are never split. Each stream is read in a deterministic order, so a retried task produces the same
    sequences and ids. ``tokenizer_path`` is a ``tokenizers`` file on the machine that submits the job.
    """
    encoder = Encoder(tokenizer_path)

    @releasing
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = first_batch["stream"][0].as_py()
        doc_ids = deque()

        def iter_texts() -> Iterator[Texts]:
            for rows, chunk in chunks(chain([first_batch], batches)):
                doc_ids.extend(rows["doc_id"].to_pylist())
                yield chunk

        # Load the tokenizer in a copy of the encoder so it is freed when the partition is done.
        encoded = (
            np.append(ids, np.int32(end_id))
            for ids in copy(encoder).encode(iter_texts())
        )
        windows = pack_stream(
            (Piece(doc_ids.popleft(), len(ids), 0, ids) for ids in encoded),
            window,
            top_up,
            max_open,
        )
        for batch_idx, batch in enumerate(batched(windows, _SEQUENCES_PER_BATCH)):
            yield _build_sequence_batch(
                batch,
                (partition_id << 32) + batch_idx * _SEQUENCES_PER_BATCH,
                window,
                pad_id,
            )

    rows = docs.select(col("doc_id").cast("long"), encode_utf8("text").alias("text"))
    sorted_docs = rows.sortWithinPartitions(xxhash64("doc_id"), "text").withColumn(
        "stream", spark_partition_id()
    )
    return sorted_docs.mapInArrow(pack_partition, from_arrow_schema(SEQUENCE_SCHEMA))


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and token ``ids``."""
    pieces = sequences.select("sequence_id", "input_ids", inline("pieces"))
    return pieces.withColumn(
        "ids", expr("substring(input_ids, 4 * offset + 1, 4 * length)")
    ).drop("input_ids")


def pack_stream(
    documents: Iterable[Piece], size: int, top_up: bool, max_open: int
) -> Iterator[Window]:
    """Pack a stream of documents, yielding each window as soon as it is full or flushed."""
    open_windows = OpenWindows(size)
    for remainder in documents:
        while len(remainder.ids) >= size:
            full_piece, remainder = remainder.cut(size)
            yield [full_piece]
        if len(remainder.ids) and (full_window := open_windows.place(remainder)):
            yield full_window
        if open_windows.levels.sum() > max_open:
            yield from open_windows.close(top_up)
    yield from open_windows.close(top_up)


class OpenWindows:
    """Partially filled windows by fill level. Levels 0 and ``size`` stay empty and do not affect the sum of squares."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.levels = np.zeros(size + 1, np.int64)
        self._windows: list[list[Window]] = [[] for _ in range(size)]

    def best_level(self, length: int) -> int:
        """Return the highest level where adding ``length`` tokens minimises the sum of squares; 0 is a new window."""
        source_counts = self.levels[: self.size - length + 1]
        source_delta = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        target_delta = 2 * self.levels[length:] + 1
        source_delta[0] = target_delta[-1] = 0
        return self.size - length - int(np.argmin((source_delta + target_delta)[::-1]))

    def place(self, piece: Piece) -> Window | None:
        """Add a piece that is shorter than a window, and return its window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            window = self._windows[level].pop()
            self.levels[level] -= 1
        window.append(piece)
        level += len(piece.ids)
        if level == self.size:
            return window
        self._windows[level].append(window)
        self.levels[level] += 1
        return None

    def close(self, top_up: bool) -> Iterator[Window]:
        """Flush all open windows, fullest first."""
        windows = [window for level in self._windows for window in level]
        self.levels[:], self._windows = 0, [[] for _ in range(self.size)]
        return _top_up_windows(windows, self.size) if top_up else reversed(windows)


def _top_up_windows(windows_by_fill: list[Window], size: int) -> Iterator[Window]:
    pending: list[Piece] = []
    while windows_by_fill or pending:
        window = windows_by_fill.pop() if windows_by_fill else []
        gap = size - sum(len(piece.ids) for piece in window)
        while gap and (pending or windows_by_fill):
            pending = pending or windows_by_fill.pop(0)
            head, remainder = pending.pop().cut(gap)
            window.append(head)
            gap -= len(head.ids)
            if len(remainder.ids):
                pending.append(remainder)
        yield window


def _build_sequence_batch(
    windows: tuple[Window, ...], first_id: int, size: int, pad_id: int
) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in enumerate(windows, first_id):
        ids = np.full(size, pad_id, "<u4")
        pieces = []
        n_tokens = 0
        for piece in window:
            pieces.append(
                (piece.doc_id, piece.doc_tokens, piece.start, len(piece.ids), n_tokens)
            )
            ids[n_tokens : n_tokens + len(piece.ids)] = piece.ids
            n_tokens += len(piece.ids)
        rows.append(
            (
                sequence_id,
                n_tokens,
                ids[: n_tokens if n_tokens.bit_count() == 1 else size].tobytes(),
                pieces,
            )
        )
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(SEQUENCE_SCHEMA)))
