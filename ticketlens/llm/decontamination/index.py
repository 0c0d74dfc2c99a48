"""Build a BM25 index of benchmark items, in shards small enough to send to every task.

Terms are word bigrams, ignoring case and punctuation. Each item is chunked into *entries* of at most
``ENTRY_TERMS`` terms, so that a passage of twice that length can contain a full entry at any offset.
Consecutive entries overlap, so that a short quote is fully contained in one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    size,
    when,
    xxhash64,
)

from ticketlens.llm.decontamination.wand import PostingLists
from ticketlens.llm.support.arrays import ngram_hashes, run_starts
from ticketlens.llm.support.tables import materialize
from ticketlens.llm.support.texts import (
    Texts,
    Words,
    decode_utf8,
    letters_and_digits,
    map_texts,
    encode_utf8,
)
from ticketlens.operators.joins import lookup_join

ENTRY_TERMS = 64
# Minimum n-gram lengths, in words, to count towards overlap and to count as a match outright.
RUN_WORDS, LONG_QUOTE = 5, 13
# Impact scores are scaled per entry, so that all entries share this threshold.
THRESHOLD = 1 << 20


@dataclass(frozen=True)
class IndexShard:
    """An in-memory shard. ``entry_items`` holds each entry's item index, and ``entry_thresholds`` its BM25 threshold."""

    postings: PostingLists
    entry_items: np.ndarray
    entry_thresholds: np.ndarray
    item_ids: list[int | None]
    questions: Words
    answers: Words


@dataclass(frozen=True)
class BenchmarkIndex:
    """Materialized items and postings, each tagged with a shard id."""

    items: DataFrame
    postings: DataFrame
    shard_count: int

    def shards(self) -> Iterator[IndexShard]:
        """Collect and yield shards one at a time. There is always at least one."""
        for shard_id in range(self.shard_count):
            items, postings = (
                df.filter(col("shard") == shard_id).toArrow()
                for df in (self.items, self.postings)
            )
            yield _build_shard(
                items.sort_by("item"),
                postings.sort_by([("item", "ascending"), ("part", "ascending")]),
            )


def split_items(benchmark: DataFrame) -> DataFrame:
    """Parse items with a single ``text`` column into ``(item_id, question, answer)``.

    The answer is the text after the last "Answer:" or "A:", falling back to the text after the last question mark,
    then to the last sentence. Single-sentence items get an empty answer.
    """
    question, answer = col("text"), lit("")
    for pattern in (
        r"^(.*[.!])\s(\s*+\S.*)$",
        r"^(.*\?)(\s*+\S.*)$",
        r"^(.*)\b(?:Answer|A):(.*)$",
    ):
        is_match = col("text").rlike(f"(?s){pattern}")
        question, answer = (
            when(is_match, regexp_extract("text", f"(?s){pattern}", group)).otherwise(
                fallback
            )
            for group, fallback in ((1, question), (2, answer))
        )
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def build_index(
    items: DataFrame,
    min_terms: float = 7,
    min_item_words: int = 5,
    k1: float = 1.2,
    b: float = 0.75,
    shard_bytes: int = 8 << 20,
) -> BenchmarkIndex:
    """Index deduplicated ``(item_id, question, answer)`` rows. Null texts are treated as empty, and ids may be null.

    An entry's retrieval threshold is the lowest possible score for a quote of ``min_terms + 1`` words, capped at half
    the full entry's score. Such a quote loses one term if its question and answer are not adjacent, and it may match
    only ``RUN_WORDS`` consecutive words in each entry of a multi-entry item.

    Items shorter than ``min_item_words`` words are skipped because they occur by chance in any corpus. Statistics are
    computed over all items, so sharding does not affect the results. Each shard holds about ``shard_bytes`` of text
    and requires one pass over the corpus.
    """
    texts = items.select(
        col("item_id").cast("long"),
        *(encode_utf8(name).alias(name) for name in ("question", "answer")),
    )
    texts = materialize(
        texts.distinct().withColumn("item", monotonically_increasing_id())
    )
    full_text = concat_ws(
        " ", col("question").cast("string"), col("answer").cast("string")
    )
    parts = map_texts(
        full_text,
        lambda chunk: _entry_terms(chunk, min_item_words),
        "array<array<long>>",
    )
    entries = texts.withColumn("parts", parts)
    entries = materialize(
        entries.selectExpr(
            "item", "size(parts) > 1 AS split", "posexplode(parts) AS (part, terms)"
        )
    )
    entry_count, mean_length = entries.agg(count("*"), avg(size("terms"))).first()

    terms = entries.select(
        "item",
        "part",
        "split",
        size("terms").alias("length"),
        explode("terms").alias("term"),
    )
    terms = terms.groupBy(terms.columns).agg(count("*").alias("tf"))
    doc_frequencies = terms.groupBy("term").agg(count("*").alias("df"))
    tf = col("tf")
    doc_freq = col("df")
    length = col("length")
    saturation = tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / (mean_length or 1)))
    bm25 = log1p((entry_count - doc_freq + 0.5) / (doc_freq + 0.5)) * saturation
    scored = _with_thresholds(
        lookup_join(terms, doc_frequencies, "term").withColumn("bm25", bm25), min_terms
    )
    impact = ceil(col("bm25") / col("threshold") * THRESHOLD)
    postings = scored.select(
        "item", "part", "term", "threshold", impact.alias("impact")
    )

    total_bytes = (
        texts.agg(F.sum(F.length("question") + F.length("answer"))).first()[0] or 1
    )
    shard = pmod(xxhash64("item"), shard_count := math.ceil(total_bytes / shard_bytes))
    return BenchmarkIndex(
        texts.withColumn("shard", shard),
        materialize(postings.withColumn("shard", shard)),
        shard_count,
    )


def _with_thresholds(terms: DataFrame, min_terms: float) -> DataFrame:
    """Add each entry's ``threshold``. A repeated term is scored once, so its score is divided among its occurrences."""
    bm25 = col("bm25")
    tf = col("tf")
    entry_window = Window.partitionBy("item", "part")
    term_limit = when(col("split"), RUN_WORDS - 1).otherwise(col("length") - 1)
    required_terms = greatest(least(term_limit, lit(min_terms - 1)), lit(1))
    preceding_tf = F.sum(tf).over(entry_window.orderBy(bm25 / tf, "term")) - tf
    terms = terms.withColumn(
        "lightest",
        bm25 / tf * greatest(least(tf, required_terms - preceding_tf), lit(0)),
    )
    return terms.withColumn(
        "threshold",
        least(F.sum("lightest").over(entry_window), F.sum(bm25).over(entry_window) / 2),
    )


def _entry_terms(texts: Texts, min_words: int) -> pa.Array:
    words = texts.words(letters_and_digits)
    entries = []
    for hashes in np.split(words.hashes, words.offsets[1:-1]):
        terms = ngram_hashes(hashes, 2)
        should_index = len(hashes) >= max(min_words, 2)
        entries.append(_split_overlapping_entries(terms) if should_index else [])
    return pa.array(entries, pa.list_(pa.list_(pa.int64())))


def _split_overlapping_entries(terms: np.ndarray) -> list[np.ndarray]:
    """Split terms into chunks of roughly equal length that overlap by ``LONG_QUOTE`` words."""
    overlap = LONG_QUOTE - 1
    span = max(len(terms) - overlap, 1)
    num_chunks = math.ceil(span / (ENTRY_TERMS - overlap))
    return [
        terms[span * i // num_chunks : span * (i + 1) // num_chunks + overlap]
        for i in range(num_chunks)
    ]


def _build_shard(items: pa.Table, postings: pa.Table) -> IndexShard:
    item, part, term, threshold, impact = (
        postings[name].to_numpy()
        for name in ("item", "part", "term", "threshold", "impact")
    )
    entry_starts = run_starts(item, part)
    entries = np.repeat(
        np.arange(len(entry_starts)), np.diff(entry_starts, append=len(item))
    )
    return IndexShard(
        PostingLists(term, entries, impact),
        np.searchsorted(items["item"].to_numpy(), item[entry_starts]),
        threshold[entry_starts],
        items["item_id"].to_pylist(),
        *(
            Texts(decode_utf8(items[name])).words(letters_and_digits)
            for name in ("question", "answer")
        ),
    )
