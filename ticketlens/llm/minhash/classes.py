"""Cluster near-duplicate texts in a corpus, or deduplicate it to one document per cluster."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    first,
    inline,
    lit,
    md5,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from ticketlens.llm.minhash.sketches import (
    WeightedMinHashSampler,
    Shingles,
    inverse_document_frequency,
    term_frequency,
)
from ticketlens.llm.minhash.verification import TILE_SHINGLES, find_similar_components
from ticketlens.llm.support.arrays import (
    build_list_array,
    lengths_to_offsets,
    run_starts,
    build_struct_array,
)
from ticketlens.llm.support.counting import KeyCounter
from ticketlens.llm.support.lookups import BloomFilter
from ticketlens.llm.support.memory import releasing
from ticketlens.llm.support.tables import materialize
from ticketlens.llm.support.texts import Texts, map_texts, encode_utf8
from ticketlens.operators.joins import lookup_join

_PROFILE_SCHEMA = "node long, keys array<long>, weights array<float>, buckets array<long>, rarity double"
# Prefilter bounds are relaxed by this much so that rounding errors never exclude a pair from exact verification.
_TOLERANCE = 1e-6
# Texts with a similarity of 0.8 still score at least 2/3 without IDF weighting. Even at 2/3, the probability that
# they match in none of these short bands is about 1 in 10**6.
_COARSE_SAMPLER = WeightedMinHashSampler(bands=40, samples_per_band=3)


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    sampler: WeightedMinHashSampler | None = None,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id, class_id, class_size, kept, digest`` for each row of ``(doc_id, text)``.

    Two texts are linked if they are identical, or share an LSH bucket and have a weighted Jaccard similarity of
    at least ``threshold``. A cluster is a connected component, and ``class_id`` is its lowest id. ``kept`` flags
    the row with that id and all exact duplicates of that row; null ids sort last, and ties on id are broken by the
    lowest ``digest``. Null text is treated as empty, and texts without words are linked only to identical ones.

    Document frequencies are exact and cover all rows. Joining them to the texts is the expensive step, so it is
    skipped for texts with too much weight on unique shingles and for texts with no coarse LSH match.
    """
    texts = docs.select("doc_id", "text", _text_digest().alias("digest"))
    counter = KeyCounter(docs)
    shared = materialize(
        counter.count(
            lambda chunk: [Shingles.of(chunk, shingle_words).keys], ["key"], at_least=2
        )
    )
    upper_bound = map_texts(
        "text",
        partial(_shared_weight_upper_bound, BloomFilter(shared), shingle_words),
        "double",
    )
    by_digest = texts.filter(upper_bound >= threshold - _TOLERANCE).groupBy("digest")
    candidates = by_digest.agg(first("text").alias("text"), count("*").alias("copies"))
    candidates = materialize(
        candidates.withColumn("node", monotonically_increasing_id())
    )

    build_profiles = partial(
        _build_profiles,
        sampler or WeightedMinHashSampler(),
        threshold,
        counter.documents,
    )
    frequencies = _with_shingle_frequencies(
        _filter_coarse_candidates(candidates, shingle_words), shared, shingle_words
    )
    profiles = materialize(
        frequencies.mapInArrow(releasing(build_profiles), _PROFILE_SCHEMA)
    )
    components = candidates.select("node", "digest").join(
        find_similar_components(profiles, threshold, tile_shingles), "node"
    )
    return _assign_clusters(texts.drop("text"), materialize(components.drop("node")))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep exactly one row per cluster found by ``cluster_near_duplicates``, preserving all columns."""
    key_col = f"key_{uuid4().hex}"
    canonical = cluster_near_duplicates(docs, threshold, shingle_words).filter("kept")
    deduped = docs.withColumn(
        key_col, concat_ws(":", _text_digest(), "doc_id")
    ).dropDuplicates([key_col])
    return deduped.join(
        canonical.select(concat_ws(":", "digest", "doc_id").alias(key_col)),
        key_col,
        "left_semi",
    ).drop(key_col)


def _text_digest() -> Column:
    return md5(encode_utf8("text"))


def _shared_weight_upper_bound(
    shared: BloomFilter, size: int, texts: Texts
) -> pa.Array:
    """Return an upper bound on the fraction of each text's weight from shingles that occur in multiple documents."""
    shingles = Shingles.of(texts, size)
    weights = term_frequency(shingles.counts)
    total = np.bincount(shingles.rows, weights, len(texts))
    return pa.array(
        np.bincount(shingles.rows, weights * shared.passes(shingles.keys), len(texts))
        / total.clip(1)
    )


def _filter_coarse_candidates(candidates: DataFrame, size: int) -> DataFrame:
    """Keep texts that share a coarse LSH bucket. Unlike the Bloom filter pass, this stays selective at any scale."""

    def compute_buckets(texts: Texts) -> pa.Array:
        shingles = Shingles.of(texts, size)
        boundaries = run_starts(shingles.rows)[1:]
        per_text = (
            np.split(column, boundaries)
            for column in (shingles.keys, term_frequency(shingles.counts))
        )
        return pa.array(map(_COARSE_SAMPLER.buckets, *per_text))

    sketches = materialize(
        candidates.select(
            "node", map_texts("text", compute_buckets, "array<long>").alias("buckets")
        )
    )
    members = sketches.select("node", explode("buckets").alias("bucket"))
    collisions = lookup_join(
        members,
        members.groupBy("bucket").count().filter("count > 1"),
        "bucket",
        "left_semi",
    )
    return candidates.join(
        materialize(collisions.select("node").distinct()), "node", "left_semi"
    )


def _with_shingle_frequencies(
    candidates: DataFrame, shared: DataFrame, size: int
) -> DataFrame:
    """Return each text's shingles sorted by hash, with their term counts and document frequencies."""

    def extract_shingles(texts: Texts) -> pa.Array:
        shingles = Shingles.of(texts, size)
        return build_list_array(
            build_struct_array(key=shingles.keys, in_text=shingles.counts),
            shingles.rows,
            len(texts),
        )

    shingles = map_texts(
        "text", extract_shingles, "array<struct<key: long, in_text: long>>"
    )
    exploded = candidates.select("node", shingles.alias("shingles")).select(
        "node", inline("shingles")
    )
    shingle_counts = struct(
        "key", "in_text", coalesce("count", lit(1)).alias("in_corpus")
    )
    # Repartition first: a map-side collect_list would not reduce the shuffle size.
    by_node = (
        lookup_join(exploded, shared, "key", "left").repartition("node").groupBy("node")
    )
    shingle_lists = by_node.agg(
        sort_array(collect_list(shingle_counts)).alias("shingles")
    )
    return shingle_lists.join(candidates.select("node", "copies"), "node").select(
        "node", "copies", "shingles.key", "shingles.in_text", "shingles.in_corpus"
    )


def _build_profiles(
    sampler: WeightedMinHashSampler,
    threshold: float,
    documents: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield TF-IDF weights and LSH buckets for texts with enough shared weight, not counting exact duplicates."""
    for batch in batches:
        keys, term_counts, doc_freqs = (
            batch[name].flatten().to_numpy() for name in ("key", "in_text", "in_corpus")
        )
        offsets = lengths_to_offsets(batch["key"].value_lengths().to_numpy())
        copies = batch["copies"].to_numpy()
        selected_rows, sketches = [], []
        for row, (start, end) in enumerate(pairwise(offsets.tolist())):
            idf = inverse_document_frequency(doc_freqs[start:end], documents)
            weights = np.float32(term_frequency(term_counts[start:end]) * idf)
            if (
                np.average(doc_freqs[start:end] > copies[row], weights=weights)
                >= threshold - _TOLERANCE
            ):
                selected_rows.append(row)
                sketches.append(
                    (weights, sampler.buckets(keys[start:end], weights), idf.mean())
                )
        if selected_rows:
            columns = [
                *batch.select(["node", "key"]).take(selected_rows).columns,
                *map(pa.array, zip(*sketches)),
            ]
            yield pa.record_batch(
                columns, ["node", "keys", "weights", "buckets", "rarity"]
            )


def _assign_clusters(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Assign cluster ids. A text not in ``components (digest, component)`` is clustered with its exact duplicates."""
    label = coalesce(col("component").cast("string"), "digest")
    members = materialize(
        lookup_join(docs, components, "digest", "left").select(
            "doc_id", "digest", label.alias("label")
        )
    )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "digest")
    clusters = members.groupBy("label").agg(
        F.min(sort_key).alias("first"), count("*").alias("class_size")
    )
    class_id = col("first.doc_id").alias("class_id")
    is_canonical = (sort_key == col("first")).alias("kept")
    return lookup_join(members, clusters, "label").select(
        "doc_id", class_id, "class_size", is_canonical, "digest"
    )
