"""Process a text column with NumPy in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from ticketlens.llm.support.arrays import (
    lengths_to_offsets,
    run_starts,
    span_hashes,
    mask_to_spans,
)
from ticketlens.llm.support.memory import releasing

CHUNK_BYTES = 1 << 20


class Words(NamedTuple):
    """Word hashes for a batch of texts, in reading order. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def of(self, row: int) -> np.ndarray:
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]


class Texts:
    """A batch of texts stored as one array of code points, with a newline before and after each text."""

    def __init__(self, strings: Sequence[str]) -> None:
        self.strings = strings
        self.lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        self.starts = lengths_to_offsets(self.lengths + 1)[:-1] + 1
        self.codes = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), np.int32
        )

    def __len__(self) -> int:
        return len(self.strings)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each position. A newline between two texts belongs to the second."""
        return np.searchsorted(self.starts, positions + 1, side="right") - 1

    def translate(
        self, char_map: Callable[[str], int], dtype: type = np.uint32
    ) -> np.ndarray:
        """Map every character to an integer, calling ``char_map`` at most once per distinct character."""
        code_points = np.append(
            np.arange(128), np.flatnonzero(np.bincount(self.codes[self.codes >= 128]))
        )
        lookup_table = np.zeros(code_points[-1] + 1, dtype)
        lookup_table[code_points] = [
            char_map(chr(code)) for code in code_points.tolist()
        ]
        return lookup_table.take(self.codes)

    def words(self, char_map: Callable[[str], int]) -> Words:
        """Split the texts into words on characters that ``char_map`` maps to 0. Newlines must map to 0."""
        symbols = self.translate(char_map)
        starts, ends = mask_to_spans(symbols != 0)
        offsets = np.append(np.searchsorted(starts, self.starts), len(starts))
        return Words(span_hashes(symbols, starts, ends), offsets)


def letters_and_digits(character: str) -> int:
    """Map an alphanumeric character to its lowercase code point, and any other character to 0 (a word separator)."""
    return ord(character.lower()[0]) if character.isalnum() else 0


def character_ngrams(
    symbols: np.ndarray, sizes: range, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the hash bucket of the n-gram starting at each position and whether it is within one word.

    Symbol 0 separates words. It may be the first or last symbol of an n-gram, where it marks a word boundary.
    """
    padded = np.pad(symbols, (0, sizes.stop))
    hashes = np.ones(len(symbols), np.uint32)
    in_word = symbols != 0
    for size in range(1, sizes.stop):
        last_symbols = padded[size - 1 :][: len(symbols)]
        hashes += last_symbols
        hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        if size == 2:
            in_word = in_word | (last_symbols != 0)
        elif size > 2:
            in_word = in_word & (padded[size - 2 :][: len(symbols)] != 0)
        if size in sizes:
            yield hashes >> np.uint32(32 - bucket_bits), in_word


def encode_utf8(text_col: Column | str) -> Column:
    """Encode a text column as the UTF-8 bytes that ``chunks`` expects, treating null as an empty string."""
    return coalesce(text_col, lit("")).cast("binary")


def slice_by_bytes(values: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return slices that group strings into chunks of about ``chunk_bytes``. A single string is never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(values).to_numpy() + 1)[:-1]
    boundaries = [*run_starts(byte_offsets // chunk_bytes).tolist(), len(values)]
    return map(slice, boundaries, boundaries[1:])


def decode_utf8(values: pa.Array) -> list[str]:
    """Decode UTF-8 values, substituting the replacement character for invalid bytes."""
    return [value.decode(errors="replace") for value in values.to_pylist()]


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield a partition's rows in chunks, each paired with its decoded ``text`` column (see ``encode_utf8``)."""
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], chunk_bytes):
            yield batch[chunk], Texts(decode_utf8(batch["text"][chunk]))


def map_texts(
    text_col: Column | str,
    func: Callable[[Texts], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of a text column as an Arrow UDF. It must return one value per text."""

    @releasing
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            yield pa.concat_arrays(
                [
                    func(Texts(decode_utf8(values[chunk])))
                    for chunk in slice_by_bytes(values, chunk_bytes)
                ]
            )

    # Mark the UDF nondeterministic so Spark does not copy it into inferred filters and evaluate it twice.
    return arrow_udf(apply, return_type).asNondeterministic()(encode_utf8(text_col))
