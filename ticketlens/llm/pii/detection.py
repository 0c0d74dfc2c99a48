"""Detect and redact PII in full texts using the rules and the tagger.

The network processes every character in overlapping windows. Each character takes its emission scores from the
window in which it has the most context on both sides. Viterbi decoding then runs once over the whole text, so a
span that crosses a window boundary is not split.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from ticketlens.llm.pii.network import BLANK, BiLstmCrf, symbol_of
from ticketlens.llm.pii.rules import KINDS, Span, rule_spans
from ticketlens.llm.support.arrays import concat_ranges, run_starts
from ticketlens.llm.support.texts import Texts, map_texts

FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long, by_rule: boolean>>"
_FINDING_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "by_rule": pa.bool_()}
)
_CORE, _MARGIN = 256, 32
_WINDOWS_PER_BATCH = 512
_MIN_SPAN_LENGTH = 7


def detect_pii(tagger: BiLstmCrf, text: Column | str = "text") -> Column:
    """Return each text's PII spans as ``FINDINGS_TYPE``, sorted by kind (in ``KINDS`` order) and then by start.

    The result contains every rule match, plus the tagger spans that do not overlap one. Offsets are in code
    points, with exclusive ends. A null or empty text yields an empty array.
    """

    def detect_batch(texts: Texts) -> pa.Array:
        rows = []
        for text, predicted in zip(texts.strings, predict_spans(tagger, texts)):
            matched = rule_spans(text)
            findings = [
                *((*span, True) for span in matched),
                *(
                    (*span, False)
                    for span in _drop_overlapping_spans(predicted, matched)
                ),
            ]
            rows.append(
                sorted(findings, key=lambda span: (KINDS.index(span[0]), span[1]))
            )
        return pa.array(rows, pa.list_(_FINDING_TYPE))

    return map_texts(text, detect_batch, FINDINGS_TYPE)


def redact_pii(tagger: BiLstmCrf, text: Column | str = "text") -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, merging overlapping spans into one.

    No rule match remains in the output, including matches created by redacting an adjacent span. Texts without
    PII are returned unchanged, and nulls are preserved.
    """
    return coalesce(map_texts(text, partial(_redact_batch, tagger), "string"), text)


def predict_spans(tagger: BiLstmCrf, texts: Texts) -> list[list[Span]]:
    """Return the spans that the tagger predicts for each text."""
    positions, emissions = _find_candidate_positions(tagger, texts)
    segment_ids = positions - np.arange(len(positions))
    tags = tagger.best_tags(emissions, run_starts(segment_ids))
    kinds = (tags + 1) // 2
    run_offsets = run_starts(segment_ids, kinds, np.cumsum(tags % 2))
    lengths = np.diff(run_offsets, append=len(tags))
    is_valid = (kinds[run_offsets] > 0) & (lengths >= _MIN_SPAN_LENGTH)
    run_offsets = run_offsets[is_valid]
    lengths = lengths[is_valid]
    spans = [[] for _ in range(len(texts))]
    rows = texts.rows_at(positions[run_offsets])
    starts = positions[run_offsets] - texts.starts[rows]
    for row, kind, start, length in zip(
        rows, kinds[run_offsets], starts.tolist(), lengths.tolist()
    ):
        spans[row].append(Span(KINDS[kind - 1], start, start + length))
    return spans


def _find_candidate_positions(
    tagger: BiLstmCrf, texts: Texts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions that the Viterbi path may tag, and their emissions. All others are "outside"."""
    symbols = texts.translate(symbol_of, np.int8)
    window_counts = -(-texts.lengths // _CORE)
    starts = np.repeat(texts.starts, window_counts)
    ends = np.repeat(texts.starts + texts.lengths, window_counts)
    core_starts = starts + concat_ranges(0, window_counts) * _CORE
    positions = [np.zeros(0, np.int64)]
    emissions = [np.zeros((0, len(tagger.transitions)), np.float32)]
    for batch_start in range(0, len(core_starts), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        core = slice(_MARGIN, _MARGIN + _CORE)
        indices = core_starts[batch] + np.arange(-_MARGIN, _CORE + _MARGIN)[:, None]
        in_bounds = (indices >= starts[batch]) & (indices < ends[batch])
        scores = tagger.emissions(
            np.where(in_bounds, symbols.take(indices, mode="clip"), BLANK)
        )[core]
        windows, steps = np.nonzero(
            (in_bounds[core] & ~tagger.surely_outside(scores)).T
        )
        positions.append(core_starts[batch][windows] + steps)
        emissions.append(scores[steps, :, windows])
    return np.concatenate(positions), np.concatenate(emissions)


def _drop_overlapping_spans(
    spans: list[Span], priority_spans: list[Span]
) -> list[Span]:
    if not spans or not priority_spans:
        return spans
    covered = np.zeros(max(span.end for span in priority_spans), bool)
    for span in priority_spans:
        covered[span.start : span.end] = True
    return [span for span in spans if not covered[span.start : span.end].any()]


def _redact_batch(tagger: BiLstmCrf, texts: Texts) -> pa.Array:
    """Redact a batch of texts, returning null for those that need no redaction."""
    results = []
    for text, predicted in zip(texts.strings, predict_spans(tagger, texts)):
        result, spans = None, rule_spans(text) + predicted
        while spans:
            result = text = _mask_spans(text, spans)
            spans = rule_spans(text)
        results.append(result)
    return pa.array(results, pa.string())


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
