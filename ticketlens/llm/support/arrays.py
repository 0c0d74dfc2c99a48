"""Hashing and ragged array utilities in numpy. Hashes are signed 64-bit integers to match Spark's long type."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.view(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first.view(np.uint64) * _GOLDEN_GAMMA + second.view(np.uint64))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` consecutive hashes."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = hashes[:count]
    for offset in range(1, size):
        ngrams = chain(ngrams, hashes[offset : offset + count])
    return ngrams


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of an unsigned integer array. Spans must not start at index 0 or end in a zero value.

    Uses a polynomial rolling hash, computed as a difference of prefix sums and shifted back to the span's start.
    """
    prefix_sums = np.outer(*_build_power_tables(_GOLDEN_GAMMA, len(values))).ravel()[
        : len(values)
    ]
    prefix_sums *= values
    np.cumsum(prefix_sums, out=prefix_sums)
    coarse, fine = _build_power_tables(
        np.uint64(pow(int(_GOLDEN_GAMMA), -1, 2**64)), len(values)
    )
    return mix64(
        (prefix_sums[ends - 1] - prefix_sums[starts - 1])
        * coarse[starts >> 10]
        * fine[starts & 1023]
    )


def _build_power_tables(base: np.uint64, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Build two small power tables instead of a large one: ``base ** n`` is ``coarse[n // 1024] * fine[n % 1024]``."""
    return base ** np.arange(0, count, 1024, dtype=np.uint64), base ** np.arange(
        1024, dtype=np.uint64
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the index of the first row and of every row where any column differs from the previous row."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def mask_to_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def positions_by_step(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return the position of every active run at each step, for vectorized iteration over many runs.

    Runs are sorted by descending length, so each step's active runs are a prefix of the previous step's.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, active_counts = starts[order], np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    )
    return [starts[:count] + step for step, count in enumerate(active_counts.tolist())]


def build_list_array(
    values: pa.Array | np.ndarray, rows: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into ``row_count`` lists. ``rows`` holds each value's row index and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32), values
    )


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
