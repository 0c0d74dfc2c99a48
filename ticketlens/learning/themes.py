"""Cluster each topic's bug reports into themes using spherical k-means over TF-IDF, for all topics at once.

A theme is represented by its word counts. Bugs are packed into blocks once. Each iteration joins the centroids to each
block's words, reassigns its bugs and recomputes the counts, so even a large topic is distributed across executors.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    row_number,
    sqrt,
    transform,
    xxhash64,
    zeroifnull,
)

from ticketlens.functions.text import content_words
from ticketlens.functions.tickets import is_bug
from ticketlens.learning.blocks import (
    TICKETS_PER_BLOCK,
    explode_block_terms,
    get_column_ddl,
    map_blocks,
    pack_blocks,
)
from ticketlens.operators.joins import lookup_join
from ticketlens.operators.ranking import top_n_per_group
from ticketlens.operators.rows import ensure_min_partitions
from ticketlens.scratch import materialize, sized

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SIMILARITY_THRESHOLD = 0.6
_THEME_KEY = ["topic_id", "theme"]
_THEME_COUNTS_SCHEMA = "theme int, word string, count long, fit double"


def cluster_bug_themes(
    tickets: DataFrame,
    max_themes: int = 24,
    tolerance: float = 0.002,
    label_words: int = 4,
    seed: int = 0,
    block_bugs: int = TICKETS_PER_BLOCK,
) -> DataFrame:
    """Return each bug with its theme within its topic and its cosine ``similarity`` to the theme's centroid.

    A topic with n bugs starts with sqrt(n) themes, capped at ``max_themes``, and similar themes are
    merged. Themes are numbered by descending size and labelled with their highest-weighted words.
    A bug that shares no word with any theme gets a null theme.

    The vocabulary is every word found in at least two of the topic's bugs. Clustering stops when an iteration
    neither merges themes nor improves the mean similarity by ``tolerance``. Each task processes about
    ``block_bugs`` bugs at a time; this does not affect the result.
    """
    bugs = ensure_min_partitions(tickets.filter(is_bug()))
    bugs = materialize(
        bugs.select(
            "ticket_id",
            "topic_id",
            array_distinct(content_words("title", "description")),
        )
    )
    bugs = bugs.toDF("ticket_id", "topic_id", "words")
    topic_sizes = sized(bugs.groupBy("topic_id").agg(count("*").alias("bugs")))
    vocabulary = sized(
        lookup_join(
            _explode_words(bugs).groupBy("topic_id", "word").count(),
            topic_sizes,
            "topic_id",
        )
        .filter("count >= 2")
        .selectExpr("topic_id", "word", "ln((bugs + 1) / count) AS rarity")
    )
    topics = topic_sizes.select(
        "topic_id", ceil(col("bugs") / block_bugs).alias("blocks")
    )
    blocks = pack_blocks(
        bugs.filter("size(words) > 0"), topics, _flatten_words, "string"
    )
    block_terms = sized(explode_block_terms(blocks, "word"))
    blocks_without_ids = blocks.withColumn(
        "has_id", transform("ticket_ids", isnotnull)
    ).drop("ticket_ids")

    # Seed themes 1 and up with random bugs; theme 0 collects the bugs that match none of them.
    seed_bugs = top_n_per_group(
        bugs, ["topic_id"], [xxhash64(lit(seed), "ticket_id")], max_themes - 1, "theme"
    )
    seed_bugs = lookup_join(seed_bugs, topic_sizes, "topic_id").filter(
        "theme * theme <= bugs"
    )
    word_counts = _explode_words(seed_bugs).withColumn("count", lit(1))
    min_theme_count, prev_similarity = math.inf, None
    while True:
        centroids = sized(_compute_centroids(word_counts, vocabulary))
        if prev_similarity is not None:
            centroids = sized(_drop_similar_themes(centroids))
        weights = lookup_join(block_terms, centroids, ["topic_id", "word"]).drop("word")
        word_counts = sized(
            map_blocks(
                blocks_without_ids, weights, _count_theme_words, _THEME_COUNTS_SCHEMA
            )
        )
        mean_similarity_expr = zeroifnull(F.sum("fit") / F.sum("count"))
        theme_count, mean_similarity = (
            word_counts.filter("word IS NULL")
            .agg(count_distinct(*_THEME_KEY), mean_similarity_expr)
            .first()
        )
        if (
            theme_count >= min_theme_count
            and mean_similarity < prev_similarity + tolerance
        ):
            break
        min_theme_count = min(theme_count, min_theme_count)
        prev_similarity = mean_similarity
    schema = f"{get_column_ddl(bugs, 'ticket_id')}, theme int, similarity double"
    nearest = sized(
        map_blocks(blocks.drop("terms"), weights, _find_nearest_themes, schema).drop(
            "topic_id"
        )
    )
    assignments = bugs.drop("words").join(nearest, "ticket_id", "left")
    assignments = materialize(
        assignments.withColumn("theme", expr("if(similarity > 0, theme, NULL)"))
    )

    size_window = Window.partitionBy("topic_id").orderBy(desc("theme_size"), "theme")
    summaries = sized(
        assignments.groupBy(*_THEME_KEY)
        .agg(count("*").alias("theme_size"))
        .join(_build_theme_labels(centroids, label_words), _THEME_KEY)
        .withColumn("theme_no", row_number().over(size_window))
    )
    labelled = lookup_join(assignments, summaries, _THEME_KEY, "left")
    return labelled.select(
        "ticket_id", "topic_id", "theme_no", "theme_label", "theme_size", "similarity"
    )


def _explode_words(bugs: DataFrame) -> DataFrame:
    return bugs.withColumn("word", explode("words")).drop("words")


def _flatten_words(bugs: pa.Table) -> tuple[np.ndarray, pa.Array]:
    words = bugs["words"].combine_chunks()
    return words.value_parent_indices().to_numpy(), words.flatten()


def _compute_centroids(word_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each theme's words with their topic IDF (``rarity``) and their ``weight`` in the L2-normalized centroid."""
    counts = (
        word_counts.groupBy(*_THEME_KEY, "word")
        .agg(F.sum("count").alias("count"))
        .join(vocabulary, ["topic_id", "word"])
    )
    tf_idf = col("count") * col("rarity")
    norms = counts.groupBy(*_THEME_KEY).agg(
        sqrt(F.sum(tf_idf * tf_idf)).alias("length")
    )
    return lookup_join(counts, norms, _THEME_KEY).select(
        *_THEME_KEY, "word", "rarity", (tf_idf / col("length")).alias("weight")
    )


def _drop_similar_themes(centroids: DataFrame) -> DataFrame:
    """Drop themes that are too similar to a lower-numbered one. The self-join compares only a topic's few themes."""
    other_centroids = centroids.selectExpr(
        "topic_id", "word", "theme AS other", "weight AS other_weight"
    )
    similar_pairs = (
        centroids.join(other_centroids, ["topic_id", "word"])
        .filter("other < theme")
        .groupBy(*_THEME_KEY, "other")
        .agg(expr("sum(weight * other_weight) AS cosine"))
        .filter(col("cosine") > _SIMILARITY_THRESHOLD)
    )
    return centroids.join(similar_pairs, _THEME_KEY, "left_anti")


def _assign_themes(
    block: Mapping[str, pa.Array], weights: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bug's nearest theme and cosine similarity, or theme 0 and NaN if it shares no word with any theme."""
    codes = block["codes"].to_numpy().astype(np.intp)
    lengths = block["lengths"].to_numpy()
    theme, code, idf, weight = (
        weights[name].to_numpy() for name in ("theme", "code", "rarity", "weight")
    )
    term_scores = np.zeros((theme.max(initial=0) + 1, codes.max() + 1))
    idf_squared = np.zeros(codes.max() + 1)
    term_scores[theme, code], idf_squared[code] = idf * weight, idf * idf
    starts = np.cumsum(lengths) - lengths
    # Round so that floating-point summation order does not affect tie-breaking.
    dot_products = np.rint(
        [1e9 * np.add.reduceat(scores[codes], starts) for scores in term_scores]
    )
    norms = 1e9 * np.sqrt(np.add.reduceat(idf_squared[codes], starts))
    return dot_products.argmax(axis=0), np.minimum(
        dot_products.max(axis=0) / np.where(norms > 0, norms, np.nan), 1
    )


def _count_theme_words(block: Mapping[str, pa.Array], weights: pa.Table) -> pa.Table:
    """Count words per theme. A row with a null word holds the theme's bug count and summed similarity (``fit``)."""
    themes, similarity = _assign_themes(block, weights)
    # Bugs with a null id belong to no theme, so their words are counted under theme 0.
    word_themes = np.repeat(
        themes * block["has_id"].to_numpy(zero_copy_only=False),
        block["lengths"].to_numpy(),
    )
    counts = np.bincount(word_themes * len(block["terms"]) + block["codes"].to_numpy())
    theme, code = np.divmod(np.flatnonzero(counts), len(block["terms"]))
    is_matched = ~np.isnan(similarity)
    active_themes, theme_indices, sizes = np.unique(
        themes[is_matched], return_inverse=True, return_counts=True
    )
    return pa.table(
        {
            "theme": np.append(theme, active_themes).astype(np.int32),
            "word": pa.concat_arrays(
                [
                    block["terms"].take(code),
                    pa.nulls(len(active_themes), block["terms"].type),
                ]
            ),
            "count": np.append(counts[counts > 0], sizes),
            "fit": np.append(
                np.zeros(len(code)), np.bincount(theme_indices, similarity[is_matched])
            ),
        }
    )


def _find_nearest_themes(block: Mapping[str, pa.Array], weights: pa.Table) -> pa.Table:
    """Return each bug's nearest theme, excluding bugs that share no word with any theme."""
    themes, similarity = _assign_themes(block, weights)
    bugs = pa.table(
        {
            "ticket_id": block["ticket_ids"],
            "theme": themes.astype(np.int32),
            "similarity": similarity,
        }
    )
    return bugs.filter(~np.isnan(similarity))


def _build_theme_labels(centroids: DataFrame, num_words: int) -> DataFrame:
    top_words = top_n_per_group(
        centroids, _THEME_KEY, [desc("weight"), "word"], num_words
    )
    return top_words.groupBy(*_THEME_KEY).agg(
        expr("listagg(word, ', ') WITHIN GROUP (ORDER BY place) AS theme_label")
    )
