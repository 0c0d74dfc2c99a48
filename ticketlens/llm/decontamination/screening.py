"""Query a benchmark index with every passage of a corpus, and verify the candidate matches.

Passages are sliding windows of ``2 * ENTRY_TERMS`` words with a stride of ``ENTRY_TERMS``. Documents are screened
within their input partitions, so the corpus is not shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, size, sort_array

from ticketlens.llm.decontamination.index import (
    ENTRY_TERMS,
    LONG_QUOTE,
    RUN_WORDS,
    THRESHOLD,
    BenchmarkIndex,
    IndexShard,
)
from ticketlens.llm.support.arrays import (
    ngram_hashes,
    lengths_to_offsets,
    mask_to_spans,
)
from ticketlens.llm.support.tables import materialize
from ticketlens.llm.support.texts import Texts, Words, letters_and_digits, map_texts

MATCHES_TYPE = "array<struct<item_id: long, bm25: double, question_overlap: double, answer_overlap: double>>"
_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        **dict.fromkeys(("bm25", "question_overlap", "answer_overlap"), pa.float64()),
    }
)


@dataclass(frozen=True)
class OverlapRule:
    """N-gram overlap thresholds that decide whether a candidate item is a match.

    A word of the item is *covered* if it is part of an n-gram of ``run_words`` words that also occurs in the retrieved
    passages; a shorter question or answer must occur in full. An item matches if at least ``min_words`` words are
    covered (all of them, for a shorter item) and they make up at least ``min_share`` of its question or its answer.
    It also matches if ``long_quote`` consecutive words are covered.
    """

    run_words: int = RUN_WORDS
    min_words: int = 8
    min_share: float = 0.5
    long_quote: int = LONG_QUOTE

    def overlaps(
        self, question: np.ndarray, answer: np.ndarray, passages: np.ndarray
    ) -> tuple[float, float] | None:
        """Return the question and answer overlap ratios, or ``None`` if the item does not match."""
        masks = self._covered(question, passages), self._covered(answer, passages)
        ratios = tuple(float(mask.sum() / max(len(mask), 1)) for mask in masks)
        covered = np.concatenate(masks)
        starts, ends = mask_to_spans(covered)
        has_min_overlap = (
            covered.sum() >= min(self.min_words, len(covered))
            and max(ratios) >= self.min_share
        )
        return (
            ratios
            if has_min_overlap or (ends - starts).max(initial=0) >= self.long_quote
            else None
        )

    def _covered(self, words: np.ndarray, passages: np.ndarray) -> np.ndarray:
        if not (ngram_size := min(self.run_words, len(words))):
            return np.zeros(0, bool)
        is_present = np.isin(
            ngram_hashes(words, ngram_size), ngram_hashes(passages, ngram_size)
        )
        return np.convolve(is_present, np.ones(ngram_size, bool))


def with_matches(
    docs: DataFrame,
    index: BenchmarkIndex,
    rule: OverlapRule | None = None,
    output_col: str = "matches",
) -> DataFrame:
    """Add or replace ``output_col`` with an array of all benchmark items matched anywhere in each row's ``text``.

    See ``MATCHES_TYPE``: ``bm25`` is the highest passage score, and an empty question or answer has an overlap of 0.
    The array is sorted by item id. It is empty if the text is null or empty, or if the index is empty.
    """
    for shard_id, shard in enumerate(index.shards()):
        matches = map_texts(
            "text", partial(_find_matches, shard, rule or OverlapRule()), MATCHES_TYPE
        )
        # Materialize between passes so that a task holds only one shard at a time.
        docs = (
            materialize(docs).withColumn(output_col, concat(output_col, matches))
            if shard_id
            else docs.withColumn(output_col, matches)
        )
    return docs.withColumn(output_col, sort_array(output_col))


def drop_contaminated(
    docs: DataFrame, index: BenchmarkIndex, rule: OverlapRule | None = None
) -> DataFrame:
    """Drop rows that match any benchmark item, preserving all input columns."""
    temp_col = f"matches_{uuid4().hex}"
    return (
        with_matches(docs, index, rule, temp_col)
        .filter(size(temp_col) == 0)
        .drop(temp_col)
    )


def _find_matches(shard: IndexShard, rule: OverlapRule, texts: Texts) -> pa.Array:
    words = texts.words(letters_and_digits)
    matches = [[] for _ in range(len(texts))]
    for (row, item), passages in _retrieve_candidates(shard, words).items():
        doc_words = words.of(row)
        context_mask = np.zeros(words.offsets[row + 1] - words.offsets[row], bool)
        for start, _ in passages:
            context_mask[max(start - ENTRY_TERMS, 0) : start + 3 * ENTRY_TERMS] = True
        if overlaps := rule.overlaps(
            shard.questions.of(item), shard.answers.of(item), doc_words[context_mask]
        ):
            matches[row].append(
                (shard.item_ids[item], max(score for _, score in passages), *overlaps)
            )
    return pa.array(matches, pa.list_(_MATCH_TYPE))


def _retrieve_candidates(
    shard: IndexShard, words: Words
) -> dict[tuple[int, int], list[tuple[int, float]]]:
    """Map (row, item) to the word offset and BM25 score of each passage that retrieves one of the item's entries."""
    terms, rows = shard.postings.term_numbers(ngram_hashes(words.hashes, 2)), words.rows
    positions = np.flatnonzero((terms >= 0) & (rows[:-1] == rows[1:]))
    terms, rows = terms[positions], rows[positions]
    passage_offsets = lengths_to_offsets(words.counts // ENTRY_TERMS + 1)
    stride_indices = (positions - words.offsets[rows]) // ENTRY_TERMS
    passages = np.concatenate(
        [passage_offsets[rows] + np.maximum(stride_indices - lag, 0) for lag in (0, 1)]
    )
    hits = shard.postings.search(passages, np.tile(terms, 2), THRESHOLD)

    rows = np.searchsorted(passage_offsets, hits.queries, side="right") - 1
    starts = (hits.queries - passage_offsets[rows]) * ENTRY_TERMS
    scores = hits.scores / THRESHOLD * shard.entry_thresholds[hits.entries]
    candidates = defaultdict(list)
    for row, item, start, score in zip(
        rows, shard.entry_items[hits.entries], starts, scores
    ):
        candidates[row, item].append((start, score))
    return candidates
