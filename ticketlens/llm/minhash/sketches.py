"""Shingling, TF-IDF weighting, and improved consistent weighted sampling (Ioffe, 2010)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ticketlens.llm.support.arrays import (
    chain,
    mix64,
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from ticketlens.llm.support.texts import Texts, letters_and_digits

_TABLE_BITS = 13
_SHINGLES_PER_STEP = 512


class Shingles(NamedTuple):
    """The distinct shingles of each text as parallel arrays: text index, shingle hash, and count within the text."""

    rows: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: Texts, size: int) -> Shingles:
        """Extract shingles, ignoring case and punctuation. A text with 1 to ``size`` words yields one shingle."""
        words = texts.words(letters_and_digits)
        padding = np.where(words.counts > 0, np.maximum(size - words.counts, 0), 0)
        padded = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
        lengths = words.counts + padding
        n_shingles = np.maximum(lengths - size + 1, 0)
        keys = ngram_hashes(padded, size)[
            concat_ranges(lengths_to_offsets(lengths)[:-1], n_shingles)
        ]
        for start, end in pairwise(lengths_to_offsets(n_shingles).tolist()):
            keys[start:end].sort()
        rows = np.repeat(np.arange(len(texts)), n_shingles)
        first_idx = run_starts(rows, keys)
        return Shingles(
            rows[first_idx], keys[first_idx], np.diff(first_idx, append=len(keys))
        )


def term_frequency(counts: np.ndarray) -> np.ndarray:
    """Return sublinear TF, so that one heavily repeated line does not make different texts look similar."""
    return 1 + np.log(counts)


def inverse_document_frequency(doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
    """Return ``1 + ln(N / df) / ln N``, from 1 for a shingle in every document to 2 for one in a single document.

    Duplicates inflate the document frequency of their shared shingles. Without the constant term, those shingles
    would have almost no weight relative to the few that differ, and large near-duplicate clusters would be missed.
    """
    return 2 - np.log(doc_freqs) / np.log(max(n_docs, 2))


@dataclass(frozen=True)
class WeightedMinHashSampler:
    """Sampler whose per-sample collision probability for two texts equals their weighted Jaccard similarity.

    With the defaults, texts with a similarity of 0.8 match in at least one LSH band with probability 0.9999.
    """

    bands: int = 24
    samples_per_band: int = 5
    seed: int = 0

    @cached_property
    def _variates(self) -> np.ndarray:
        """Per-sample lookup tables of ``r``, ``ln c`` and ``beta``, each indexed by separate bits of a shingle hash."""
        rng = np.random.default_rng(self.seed)
        shape = (1 << _TABLE_BITS, self.bands * self.samples_per_band)
        return np.float32(
            [
                rng.gamma(2, size=shape),
                np.log(rng.gamma(2, size=shape)),
                rng.random(shape),
            ]
        )

    def samples(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one text's MinHash signature. Each sample hashes the selected shingle and its quantised log weight."""
        size = self.bands * self.samples_per_band
        min_log_a = np.full(size, np.inf, np.float32)
        samples = np.zeros(size, np.int64)
        columns = np.arange(size)
        for start in range(0, len(keys), _SHINGLES_PER_STEP):
            chunk = slice(start, start + _SHINGLES_PER_STEP)
            rate, log_c, beta = (
                table.take(
                    (keys[chunk] >> (field * _TABLE_BITS)) & (len(table) - 1), axis=0
                )
                for field, table in enumerate(self._variates)
            )
            quantised = np.floor(
                np.log(weights[chunk, None], dtype=np.float32) / rate + beta
            )
            log_a = log_c - rate * (quantised - beta + 1)
            min_idx = log_a.argmin(axis=0)
            is_new_min = log_a[min_idx, columns] < min_log_a
            min_log_a[is_new_min] = log_a[min_idx, columns][is_new_min]
            samples[is_new_min] = chain(
                keys[chunk][min_idx], quantised[min_idx, columns].astype(np.int64)
            )[is_new_min]
        return samples

    def buckets(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per band."""
        return reduce(
            chain,
            self.samples(keys, weights).reshape(-1, self.bands),
            mix64(np.arange(self.bands)),
        )
