"""Score texts for toxicity with a linear model over character n-grams.

Each n-gram is scaled by its naive Bayes log-count ratio before fitting a logistic regression, so the most
discriminative n-grams are regularized least (Wang and Manning, "Baselines and bigrams", 2012).
N-grams stay within a word, may include its boundaries, ignore case and punctuation, and are hashed into a fixed
number of buckets. The ratios are computed over all labelled rows, and the weights are fitted on a bounded sample.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    first,
    ln,
    md5,
    pmod,
    size,
    sqrt,
    xxhash64,
)

from ticketlens.llm.support.arrays import (
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from ticketlens.llm.support.logistic import SparseMatrix, fit_logistic, logistic
from ticketlens.llm.support.lookups import BloomFilter
from ticketlens.llm.support.memory import releasing
from ticketlens.llm.support.tables import collect_columns, materialize
from ticketlens.llm.support.texts import (
    Texts,
    character_ngrams,
    chunks,
    letters_and_digits,
    map_texts,
    encode_utf8,
)
from ticketlens.operators.joins import lookup_join
from ticketlens.operators.rows import union_all

_NGRAM_SIZES = range(3, 8)
_BUCKET_BITS = 22
_BUCKETS = 1 << _BUCKET_BITS
_BUCKETS_PER_BATCH = 1 << 18
# Sorting a text's n-grams takes over 100 times as much memory as the text itself.
_CHUNK_BYTES = 1 << 17


@dataclass(frozen=True)
class Features:
    """The selected n-gram buckets and their non-zero log-count ratios."""

    buckets: np.ndarray
    ratios: np.ndarray

    @cached_property
    def _wanted(self) -> np.ndarray:
        bucket_mask = np.zeros(_BUCKETS, bool)
        bucket_mask[self.buckets] = True
        return bucket_mask

    def of(self, texts: Texts, starts: np.ndarray) -> SparseMatrix:
        """Build a feature matrix with one row per passage. Each passage runs from its start offset to the next."""
        rows, buckets, counts = _count_ngrams(texts, starts, self._wanted)
        columns = np.searchsorted(self.buckets, buckets)
        return SparseMatrix(
            rows,
            columns,
            self.ratios[columns] * (1 + np.log(counts)),
            len(starts),
            len(self.buckets),
        )


@dataclass(frozen=True)
class ToxicityModel:
    features: Features
    weights: np.ndarray
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    smoothing: float = 2.0,
    shrinkage: float = 3.0,
    penalty: float = 0.5,
    max_values: int = 4_000_000,
) -> ToxicityModel:
    """Train a toxicity classifier on ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    Rows with no id or label are ignored. Texts are deduplicated, and a text is toxic if any of its labels is.
    ``smoothing`` is the class-neutral pseudocount added to each n-gram, ``shrinkage`` the number of standard errors
    by which each ratio is shrunk towards zero, and ``penalty`` the L2 regularization strength.
    The weights are fitted on a hash-based sample of labelled texts containing about ``max_values`` feature values.
    If no n-gram is discriminative, every text scores ``toxic / (labelled + 1)``, which is 0 if there are no labels.
    """
    examples = materialize(_join_labels(docs, labels))
    features = _log_count_ratios(examples, smoothing, shrinkage)
    num_labelled, num_toxic = examples.agg(count("*"), count_if("toxic")).first()
    if not len(features.buckets):
        return ToxicityModel(
            features,
            np.zeros(0),
            (
                math.log(num_toxic / (num_labelled - num_toxic + 1))
                if num_toxic
                else -math.inf
            ),
        )
    return ToxicityModel(
        features,
        *fit_logistic(*_sample_training_data(examples, features, max_values), penalty),
    )


def toxicity_score(
    model: ToxicityModel, text_col: Column | str = "text", passage_chars: int = 6000
) -> Column:
    """Return the probability that a text is toxic. Null or empty texts are scored from the intercept alone.

    A text longer than ``passage_chars`` is split into equal passages and gets the maximum passage score. Otherwise,
    weakly predictive n-grams would add up to a confident prediction over a very long document.
    """

    def score_texts(texts: Texts) -> pa.Array:
        num_passages = texts.lengths // passage_chars + 1
        starts = np.repeat(texts.starts, num_passages) + concat_ranges(
            0, num_passages
        ) * np.repeat(texts.lengths // num_passages, num_passages)
        logits = model.features.of(texts, starts).times(model.weights) + model.intercept
        return pa.array(
            logistic(np.maximum.reduceat(logits, lengths_to_offsets(num_passages)[:-1]))
        )

    return map_texts(text_col, score_texts, "double", _CHUNK_BYTES)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, preserving all columns."""
    return docs.filter(toxicity_score(model) < threshold)


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels to deduplicated texts via their digests, so only labelled texts are shuffled, and only once."""
    valid_labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("boolean"))
        .dropna()
        .distinct()
    )
    texts = docs.select(
        col("doc_id").cast("long"), encode_utf8("text").alias("text")
    ).withColumn("digest", md5("text"))
    digest_labels = materialize(
        lookup_join(texts.drop("text"), valid_labels, "doc_id").drop("doc_id")
    )
    key = xxhash64("digest")
    combined = union_all(
        [texts.filter(BloomFilter(digest_labels, key).condition(key)), digest_labels]
    )
    deduplicated = combined.groupBy("digest").agg(
        first("text", ignorenulls=True).alias("text"), F.max("toxic").alias("toxic")
    )
    return deduplicated.select("text", "toxic").dropna()


def _count_ngrams(
    texts: Texts, starts: np.ndarray, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of passage indices, buckets and n-gram counts, sorted by passage and bucket."""
    symbols = texts.translate(letters_and_digits)
    row_bits = np.repeat(
        np.arange(len(starts)) << _BUCKET_BITS, np.diff(starts - 1, append=len(symbols))
    )
    packed_keys = []
    for buckets, in_word in character_ngrams(symbols, _NGRAM_SIZES, _BUCKET_BITS):
        positions = np.flatnonzero(
            in_word if bucket_mask is None else in_word & bucket_mask.take(buckets)
        )
        packed_keys.append(row_bits[positions] | buckets[positions])
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return packed_keys >> _BUCKET_BITS, packed_keys & (_BUCKETS - 1), counts


@releasing
def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each bucket that occurs in a partition, count the clean and toxic texts that contain it."""
    counts = np.zeros(2 * _BUCKETS, np.int32)
    for batch, texts in chunks(batches, _CHUNK_BYTES):
        rows, buckets, _ = _count_ngrams(texts, texts.starts)
        np.add.at(
            counts,
            2 * buckets + batch["toxic"].to_numpy(zero_copy_only=False)[rows],
            np.int32(1),
        )
    clean_counts = counts[::2]
    toxic_counts = counts[1::2]
    for start in range(0, _BUCKETS, _BUCKETS_PER_BATCH):
        bucket_range = slice(start, start + _BUCKETS_PER_BATCH)
        seen_buckets = start + np.flatnonzero(
            clean_counts[bucket_range] | toxic_counts[bucket_range]
        )
        yield pa.record_batch(
            {
                "bucket": seen_buckets,
                "clean": clean_counts[seen_buckets],
                "toxic": toxic_counts[seen_buckets],
            }
        )


def _log_count_ratios(
    examples: DataFrame, smoothing: float, shrinkage: float
) -> Features:
    partial_counts = examples.mapInArrow(
        _count_document_frequencies, "bucket long, clean int, toxic int"
    )
    counts = materialize(
        partial_counts.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return Features(np.zeros(0, np.int64), np.zeros(0))
    clean = col("clean")
    toxic = col("toxic")
    toxic_rate = total_toxic / (total_clean + total_toxic)
    log_ratio = ln(
        (toxic / toxic_rate + smoothing) / (clean / (1 - toxic_rate) + smoothing)
    )
    z_score = F.abs(toxic - (toxic + clean) * toxic_rate) / sqrt(
        (toxic + clean + 1) * toxic_rate * (1 - toxic_rate)
    )
    # With very few labels no z-score exceeds the shrinkage, so cap it to retain the most discriminative n-grams.
    shrinkage = min(shrinkage, counts.agg(F.max(z_score)).first()[0] / 2)
    selected = counts.filter(z_score > shrinkage).select(
        "bucket", (log_ratio * (1 - shrinkage / z_score)).alias("ratio")
    )
    table = selected.toArrow().sort_by("bucket")
    return Features(table["bucket"].to_numpy(), table["ratio"].to_numpy())


def _sample_training_data(
    examples: DataFrame, features: Features, max_values: int
) -> tuple[SparseMatrix, np.ndarray]:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, _CHUNK_BYTES):
            matrix = features.of(texts, texts.starts)
            flat_arrays = np.int32(matrix.columns), np.float32(matrix.values)
            columns, values = (
                build_list_array(array, matrix.rows, len(texts))
                for array in flat_arrays
            )
            yield batch.drop_columns("text").append_column(
                "columns", columns
            ).append_column("values", values)

    ranked = examples.withColumn("rank", xxhash64("text"))
    vectors = ranked.mapInArrow(
        vectorize, "toxic boolean, rank long, columns array<int>, values array<float>"
    )
    vectors = materialize(vectors.withColumn("size", size("columns")))
    total_values = vectors.agg(F.sum(col("size") + 1)).first()[0]
    sample = collect_columns(
        vectors.filter(pmod("rank", total_values) < max_values).orderBy("rank")
    )
    num_samples = len(sample["toxic"])
    num_features = len(features.buckets)
    row_indices = np.repeat(np.arange(num_samples), sample["size"])
    return (
        SparseMatrix(
            row_indices, sample["columns"], sample["values"], num_samples, num_features
        ),
        sample["toxic"],
    )
