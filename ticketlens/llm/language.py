"""Span-level language identification.

A word's script is determined by the Unicode range of its letters, and only languages that use that script are
candidates for the word. Each candidate is scored on the word's character n-grams. Viterbi decoding then finds the
label sequence with the highest total score, with a penalty for every language switch.
"""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ticketlens.llm.support.arrays import (
    build_list_array,
    positions_by_step,
    run_starts,
    build_struct_array,
)
from ticketlens.llm.support.texts import (
    Texts,
    character_ngrams,
    chunks,
    map_texts,
    encode_utf8,
)

UNDETERMINED = "und"
LANGUAGE_RESULT_TYPE = "lang string, score double, spans array<struct<lang: string, start: long, end: long>>"

# First code point of each script's Unicode blocks. Each range ends where the next one starts.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "Other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "Other",
    0x1780: "Khmer",
    0x1800: "Other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "Other",
    0x3040: "Kana",
    0x3100: "Other",
    0x3400: "Han",
    0xA000: "Other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Latin",
    0xFB1D: "Hebrew",
    0xFB50: "Arabic",
    0xFF00: "Other",
    0x20000: "Han",
}
_RANGE_STARTS = list(SCRIPT_RANGES)
_SCRIPTS = [None, *dict.fromkeys(SCRIPT_RANGES.values())]

_NGRAM_SIZES = range(1, 5)
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_MAX_LANGUAGES = 256
# N-grams overlap, so summing their log probabilities overcounts the evidence by about this factor.
_OVERLAP = 4
# Number of scores (one per character and language) that a task holds in memory at a time.
_SCORE_CELLS = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """``log_probabilities`` has shape (n-gram buckets, languages); ``writes`` is a (scripts, languages) usage mask."""

    languages: list[str]
    log_probabilities: np.ndarray
    writes: np.ndarray


def train_language_model(
    docs: DataFrame, smoothing: float = 0.02, min_script_share: float = 0.05
) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``. Texts without letters are ignored.

    A language uses the scripts that account for at least ``min_script_share`` of its letters. ``smoothing`` is the
    probability mass spread uniformly over all n-grams. The model takes 0.5 MB per language regardless of corpus
    size. Raises ``ValueError`` if there are more than 256 languages.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), encode_utf8("text").alias("text")
    )
    if labelled.select("lang").distinct().count() > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    partial_counts = labelled.mapInArrow(
        _count_features, "lang string, feature long, count long"
    )
    counts = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(counts["lang"].unique().to_pylist())
    count_matrix = np.zeros((_BUCKETS + len(_SCRIPTS), len(languages)))
    language_indices = pc.index_in(
        counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    count_matrix[counts["feature"].to_numpy(), language_indices] = counts[
        "count"
    ].to_numpy()
    ngram_counts = count_matrix[:_BUCKETS]
    script_counts = count_matrix[_BUCKETS:]
    probabilities = (1 - smoothing) * ngram_counts / ngram_counts.sum(
        axis=0
    ) + smoothing / _BUCKETS
    script_mask = script_counts >= min_script_share * script_counts.sum(axis=0)
    return LanguageModel(
        languages, np.log(probabilities).astype(np.float32), script_mask
    )


def identify_language(
    model: LanguageModel, text: Column | str = "text", switch_penalty: float = 12.0
) -> Column:
    """Return a struct of the text's main ``lang``, a ``score`` from 0 to 1, and its single-language ``spans``.

    The main language covers the most letters, with ties broken alphabetically. Its score is its share of the
    letters times its posterior probability given the words assigned to it. Spans are end-exclusive code point
    offsets aligned to word boundaries. ``switch_penalty`` is in natural log probability units. A word in a script
    that no language uses scores the same for all languages. If the text is null or has no letters, or the model
    has no languages, the result is ``und`` with a score of 0 and no spans.
    """
    chunk_size = _SCORE_CELLS // max(len(model.languages), 4)
    return map_texts(
        text,
        partial(_identify_batch, model, switch_penalty),
        LANGUAGE_RESULT_TYPE,
        chunk_size,
    )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the best label per row of ``scores``. ``offsets`` delimits sequences; a label switch costs ``penalty``."""
    steps = positions_by_step(offsets[:-1], np.diff(offsets))
    # Score of the best path ending in each label, relative to the best path overall.
    path_scores = scores.copy()
    previous = np.zeros((len(offsets) - 1, scores.shape[1]), scores.dtype)
    for positions in steps:
        previous = np.maximum(previous[: len(positions)], -penalty) + scores.take(
            positions, axis=0
        )
        previous -= previous.max(axis=1, keepdims=True)
        path_scores[positions] = previous
    labels = path_scores.argmax(axis=1)
    for positions in reversed(steps[1:]):
        next_labels = labels[positions]
        prev_positions = positions - 1
        same_label = path_scores[prev_positions, next_labels] >= -penalty
        labels[prev_positions[same_label]] = next_labels[same_label]
    return labels


class _ScriptWords(NamedTuple):
    """Words, defined as single-script runs of letters and marks that contain at least one letter."""

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray

    @staticmethod
    def of(texts: Texts) -> _ScriptWords:
        encoded = texts.translate(_encode_character)
        scripts = (encoded >> 1).astype(np.uint8) & 127
        starts = run_starts(scripts)
        n_letters = np.add.reduceat(encoded & 1, starts)
        words = np.flatnonzero(n_letters)
        return _ScriptWords(
            encoded >> 8,
            starts[words],
            starts[words + 1],
            scripts[starts[words]],
            n_letters[words],
        )


def _encode_character(character: str) -> int:
    """Pack a letter or mark into bit fields: lowercase code point, script and is-letter flag. Return 0 otherwise."""
    if unicodedata.category(character)[0] not in "LM":
        return 0
    script = SCRIPT_RANGES[
        _RANGE_STARTS[bisect_right(_RANGE_STARTS, ord(character)) - 1]
    ]
    return (
        ord(character.lower()[0]) << 8
        | _SCRIPTS.index(script) << 1
        | character.isalpha()
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams and per-script letters by language. Script feature ids follow the n-gram buckets."""
    totals: dict[str, np.ndarray] = {}
    for rows, texts in chunks(batches):
        by_language: dict[str, list[str]] = {}
        for language, string in zip(rows["lang"].to_pylist(), texts.strings):
            by_language.setdefault(language, []).append(string)
        for language, strings in by_language.items():
            words = _ScriptWords.of(Texts(strings))
            if len(words.starts):
                counts = totals.setdefault(
                    language, np.zeros(_BUCKETS + len(_SCRIPTS), np.int64)
                )
                counts[_BUCKETS:] += np.bincount(
                    words.scripts, words.letters, len(_SCRIPTS)
                ).astype(np.int64)
                for buckets, in_word in character_ngrams(
                    words.symbols, _NGRAM_SIZES, _BUCKET_BITS
                ):
                    counts[:_BUCKETS] += np.bincount(
                        buckets[in_word], minlength=_BUCKETS
                    )
    for language, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(seen)),
                "feature": seen,
                "count": counts[seen],
            }
        )


def _score_words(model: LanguageModel, words: _ScriptWords) -> np.ndarray:
    """Return a (words, languages) score matrix, with ``-inf`` where only other languages use the word's script."""
    log_probs = np.pad(model.log_probabilities, ((0, 1), (0, 0)))
    position_scores = np.zeros((len(words.symbols), len(model.languages)), np.float32)
    for buckets, in_word in character_ngrams(words.symbols, _NGRAM_SIZES, _BUCKET_BITS):
        position_scores += log_probs.take(
            np.where(in_word, buckets, np.uint32(_BUCKETS)), axis=0
        )
    scores = (
        np.add.reduceat(
            position_scores, words.starts - (words.symbols[words.starts - 1] == 0)
        )
        / _OVERLAP
    )
    scores[~model.writes[words.scripts]] = -np.inf
    scores[~model.writes.any(axis=1)[words.scripts]] = 0
    return scores


def _identify_batch(model: LanguageModel, penalty: float, texts: Texts) -> pa.Array:
    words = _ScriptWords.of(texts)
    names = pa.array([*model.languages, UNDETERMINED], pa.string())
    main = np.full(len(texts), len(model.languages))
    confidence = np.zeros(len(texts))
    rows = labels = np.zeros(0, np.int64)
    if model.languages and len(words.starts):
        rows = texts.rows_at(words.starts)
        scores = _score_words(model, words)
        first_idx = run_starts(rows)
        labels = viterbi_decode(scores, np.append(first_idx, len(rows)), penalty)
        main[rows[first_idx]], confidence[rows[first_idx]] = _select_main_languages(
            scores, labels, words.letters, first_idx
        )
    first_idx = run_starts(rows, labels)
    last_idx = np.append(first_idx, len(rows))[1:] - 1
    offsets = texts.starts[rows[first_idx]]
    spans = build_struct_array(
        lang=names.take(labels[first_idx]),
        start=words.starts[first_idx] - offsets,
        end=words.ends[last_idx] - offsets,
    )
    return build_struct_array(
        lang=names.take(main),
        score=confidence,
        spans=build_list_array(spans, rows[first_idx], len(texts)),
    )


def _select_main_languages(
    scores: np.ndarray, labels: np.ndarray, n_letters: np.ndarray, first_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's main language and score. ``first_idx`` holds the index of each text's first word."""
    text_idx = np.arange(len(first_idx))
    n_langs = scores.shape[1]
    word_rows = np.repeat(text_idx, np.diff(first_idx, append=len(labels)))
    letter_counts = np.bincount(
        word_rows * n_langs + labels, n_letters, len(text_idx) * n_langs
    ).reshape(-1, n_langs)
    main = letter_counts.argmax(axis=1)
    log_probs = np.add.reduceat(
        np.where((labels == main[word_rows])[:, None], scores, 0),
        first_idx,
        dtype=np.float64,
    )
    odds = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
    return main, letter_counts[text_idx, main] / letter_counts.sum(axis=1) * odds[
        text_idx, main
    ] / odds.sum(axis=1)
