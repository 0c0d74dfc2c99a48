"""Batched block-max WAND (Ding and Suel, 2011) with a fixed threshold.

Each query keeps one cursor in the posting list of each of its terms. With cursors sorted by current entry, the *pivot*
is the first entry at which the cumulative sum of the lists' maximum impacts reaches the threshold; no earlier entry
can reach it. The pivot is scored only if the sum of its block maxima also reaches the threshold; otherwise the
cursors skip to the nearest block boundary. Each step is vectorized across all queries.
"""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd

from ticketlens.llm.support.arrays import concat_ranges, run_starts

_ENTRY_BITS = 32
_SENTINEL_ENTRY = (1 << _ENTRY_BITS) - 1


class Hits(NamedTuple):
    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class PostingLists:
    """Posting lists stored in one array, sorted by term and entry. Impacts are integers, so sums are exact.

    Each list ends with a zero-impact ``_SENTINEL_ENTRY`` posting, which marks a cursor as exhausted.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 16,
    ) -> None:
        self._terms, term_ids = np.unique(terms, return_inverse=True)
        sentinel_keys = np.arange(len(self._terms)) << _ENTRY_BITS | _SENTINEL_ENTRY
        keys = np.concatenate([term_ids << _ENTRY_BITS | entries, sentinel_keys])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impacts = np.append(impacts, np.zeros_like(sentinel_keys))[order]
        list_starts = run_starts(self._keys >> _ENTRY_BITS)
        block_starts = np.flatnonzero(
            concat_ranges(0, np.diff(list_starts, append=len(keys))) % block_size == 0
        )
        self._first_entries = self._keys[list_starts] & _SENTINEL_ENTRY
        self._list_maxima = np.maximum.reduceat(self._impacts, list_starts)
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._block_ends = np.maximum.reduceat(self._keys, block_starts)

    @cached_property
    def _dictionary(self) -> pd.Index:
        return pd.Index(self._terms)

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's posting list index, or -1 for unknown terms."""
        return self._dictionary.get_indexer(terms)

    def search(self, queries: np.ndarray, terms: np.ndarray, threshold: int) -> Hits:
        """Return entries whose total impact over a query's distinct terms reaches ``threshold``, which must be positive."""
        pairs = np.sort(queries << _ENTRY_BITS | terms)
        pairs = pairs[run_starts(pairs)]
        queries = pairs >> _ENTRY_BITS
        terms = pairs & _SENTINEL_ENTRY
        cursors = self._first_entries[terms]
        hits = [(np.zeros(0, np.int64),) * 3]
        while True:
            upper_bounds = np.bincount(
                queries, self._list_maxima[terms] * (cursors < _SENTINEL_ENTRY)
            )
            active = np.flatnonzero(
                (cursors < _SENTINEL_ENTRY) & (upper_bounds[queries] >= threshold)
            )
            if not len(active):
                return Hits(*map(np.concatenate, zip(*hits)))
            active = active[
                np.argsort(queries[active] << _ENTRY_BITS | cursors[active])
            ]
            queries = queries[active]
            terms = terms[active]
            cursors = cursors[active]
            hits.append(self._step(queries, terms, cursors, threshold))

    def _step(
        self,
        queries: np.ndarray,
        terms: np.ndarray,
        cursors: np.ndarray,
        threshold: int,
    ) -> Hits:
        """Score or skip each query's pivot, then advance the cursors at or before it in place."""
        query_starts = run_starts(queries)
        query_indices = np.repeat(
            np.arange(len(query_starts)), np.diff(query_starts, append=len(queries))
        )
        bounds = np.cumsum(self._list_maxima[terms])
        pivots = cursors[
            np.searchsorted(bounds, np.append(0, bounds)[query_starts] + threshold)
        ]
        up_to_pivot = cursors <= pivots[query_indices]
        next_cursor = np.minimum.reduceat(
            np.where(up_to_pivot, _SENTINEL_ENTRY, cursors), query_starts
        )

        query_indices = query_indices[up_to_pivot]
        term_prefixes = terms[up_to_pivot] << _ENTRY_BITS
        starts = run_starts(query_indices)
        pivot_keys = term_prefixes | pivots[query_indices]
        blocks = np.searchsorted(self._block_ends, pivot_keys)
        is_candidate = np.add.reduceat(self._block_maxima[blocks], starts) >= threshold
        next_boundary = (
            np.minimum.reduceat(self._block_ends[blocks] & _SENTINEL_ENTRY, starts) + 1
        )

        to_score = np.flatnonzero(is_candidate[query_indices])
        postings = np.searchsorted(self._keys, pivot_keys[to_score])
        impacts = self._impacts[postings] * (
            self._keys[postings] == pivot_keys[to_score]
        )
        scores = np.bincount(
            query_indices[to_score], impacts, len(query_starts)
        ).astype(np.int64)

        targets = np.where(
            is_candidate, pivots + 1, np.minimum(next_boundary, next_cursor)
        )
        cursors[up_to_pivot] = (
            self._keys[
                np.searchsorted(self._keys, term_prefixes | targets[query_indices])
            ]
            & _SENTINEL_ENTRY
        )
        is_hit = scores >= threshold
        return Hits(queries[query_starts][is_hit], pivots[is_hit], scores[is_hit])
