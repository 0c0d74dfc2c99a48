"""Train the tagger on labelled spans. Spark extracts and samples text windows; the small fit runs on the driver."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from ticketlens.llm.pii.network import BiLstmCrf, symbol_of
from ticketlens.llm.pii.rules import KINDS
from ticketlens.llm.support.texts import chunks, encode_utf8

_WINDOW_SIZE = 64
_WINDOWS_PER_STEP = 48
_PLAIN_WINDOWS_PER_TEXT = 1
_NUMBER_OR_HANDLE_PATTERN = re.compile(r"[\d@]\S*")
# Adam hyperparameters: learning rate, beta1 and beta2.
_STEP_SIZE = 0.03
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_MAX_GRADIENT_NORM = 5.0
# A margin that transition scores cannot offset lets the decoder skip the Viterbi search for most characters.
_MAX_TRANSITION, _MARGIN = 1.0, 2.0


def train_tagger(
    labelled: DataFrame,
    max_windows: int = 30_000,
    steps: int = 1600,
    units: int = 14,
    seed: int = 0,
) -> BiLstmCrf:
    """Train a tagger on ``(text, spans)`` rows, where each span has a ``kind``, a ``start`` and an exclusive ``end``.

    Windows are extracted around spans, around other numbers, and at random. At most ``max_windows`` distinct
    windows are sampled by hash, so the result does not depend on row order or partitioning.
    Null texts and spans, unknown kinds and out-of-bounds spans are ignored. If there is no text, the returned
    network is untrained and predicts no spans.
    """
    windows = labelled.select(encode_utf8("text").alias("text"), "spans").mapInArrow(
        _windows, "window array<byte>"
    )
    sample = (
        windows.distinct()
        .orderBy(xxhash64(lit(seed), "window"))
        .limit(max_windows)
        .toArrow()
    )
    examples = pc.list_flatten(sample["window"]).to_numpy().reshape(-1, 2, _WINDOW_SIZE)
    rng = np.random.default_rng(seed)
    network = BiLstmCrf.untrained(len(KINDS), units, embedding_size=7, random=rng)
    return _fit(network, examples, steps, rng) if len(examples) else network


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract training windows, each encoded as its symbols followed by their tags."""
    for rows, texts in chunks(batches):
        symbols = texts.translate(symbol_of, np.int8)
        windows = []
        for text, start, spans in zip(
            texts.strings, texts.starts, rows["spans"].to_pylist()
        ):
            if text:
                tags = _spans_to_tags(len(text), spans or [])
                padded = np.pad(
                    [symbols[start : start + len(text)], tags],
                    ((0, 0), (_WINDOW_SIZE, _WINDOW_SIZE)),
                )
                windows += (
                    padded[:, _WINDOW_SIZE + offset :][:, :_WINDOW_SIZE].ravel()
                    for offset in _sample_window_starts(text, tags)
                )
        yield pa.record_batch({"window": pa.array(windows, pa.list_(pa.int8()))})


def _spans_to_tags(length: int, spans: list[dict | None]) -> np.ndarray:
    tags = np.zeros(length, np.int8)
    for span in filter(None, spans):
        kind = span["kind"]
        start = span["start"]
        end = span["end"]
        if kind in KINDS and None not in (start, end) and 0 <= start < end <= length:
            tags[start:end] = 2 * KINDS.index(kind) + 2
            tags[start] -= 1
    return tags


def _sample_window_starts(text: str, tags: np.ndarray) -> list[int]:
    rng = np.random.default_rng(zlib.crc32(text.encode()))
    hard_negatives = [
        match.start()
        for match in _NUMBER_OR_HANDLE_PATTERN.finditer(text)
        if not tags[match.start()]
    ]
    anchors = np.append(
        np.flatnonzero(tags % 2), hard_negatives[:: 1 + len(hard_negatives) // 2]
    ).astype(int)
    random_starts = rng.integers(
        -_WINDOW_SIZE // 2, len(text) - _WINDOW_SIZE // 2, _PLAIN_WINDOWS_PER_TEXT
    )
    return [
        *(anchors - rng.integers(6, _WINDOW_SIZE // 2, len(anchors))),
        *random_starts,
    ]


def _fit(
    network: BiLstmCrf, examples: np.ndarray, steps: int, rng: np.random.Generator
) -> BiLstmCrf:
    """Train the network in place using Adam, gradient clipping and a learning rate that decays to zero."""
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        symbols, tags = np.moveaxis(
            examples[rng.integers(len(examples), size=_WINDOWS_PER_STEP)], 0, 2
        )
        _, gradients = network.gradients(symbols, tags, _MARGIN)
        norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
        scale = 1 / max(_WINDOWS_PER_STEP, norm / _MAX_GRADIENT_NORM)
        bias_correction = np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        learning_rate = _STEP_SIZE * min(1, 2 * (1 - step / steps)) * bias_correction
        for parameter, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient * scale - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (
                (gradient * scale) ** 2 - second_moment
            )
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        network.transitions.clip(
            -_MAX_TRANSITION, _MAX_TRANSITION, out=network.transitions
        )
    return network
