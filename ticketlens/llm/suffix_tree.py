"""Score texts with a probabilistic suffix tree over words (Ron, Singer and Tishby, "The power of amnesia", 1996).

A *state* of the tree is a context of preceding tokens; its parent is that context without the oldest token, and the
root is the empty context. Each token is predicted by the state that is the longest suffix of the text before it.

- Texts are split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended to each text. The
  end token also serves as the context of the first word.
- The root assigns ``(c + 1) / (N + V + 1)`` to a token seen ``c`` times, given ``N`` tokens and vocabulary size ``V``.
- Every other state assigns each frequent successor its discounted relative frequency. The remaining probability
  mass is distributed over all other tokens by backing off to the parent.
- A context is pruned unless it diverges significantly from its parent or has a descendant that does.

The tree is stored as a table with one row per n-gram, and grows with the corpus. Each row holds the log probability
delta for an occurrence of that n-gram, as a state or as a state and its successor. Summing the rows on the path from
the root to the longest suffix gives that state's prediction. A text's rows can therefore be summed in any order, and
lookups of rare n-grams can be deferred. N-grams are keyed by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    lit,
    ln,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from ticketlens.llm.support.arrays import (
    chain,
    build_list_array,
    run_starts,
    build_struct_array,
)
from ticketlens.llm.support.counting import KeyCounter
from ticketlens.llm.support.lookups import (
    HEAD_ROWS,
    BroadcastHead,
    BloomFilter,
    split_table,
    sum_tail_lookups,
)
from ticketlens.llm.support.tables import materialize
from ticketlens.llm.support.texts import Texts, map_texts
from ticketlens.operators.joins import lookup_join
from ticketlens.operators.rows import union_all
from ticketlens.scratch import temporary_results

_END_TOKEN = 0
_SUM_COLUMNS = ["known", "root_weight", "weight"]
_TRAVERSAL_RESULT_TYPE = (
    "n_tokens long, known double, root_weight double, weight double, keys array<long>"
)


@dataclass(frozen=True)
class SuffixTree:
    """``weights`` has one row per n-gram; ``states`` one per retained context, with ``depth`` and ``divergence``."""

    weights: DataFrame
    states: DataFrame
    max_depth: int
    train_tokens: int
    vocabulary: int


def train_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_count: int = 5,
    discount: float = 0.75,
    strictness: float = 1.0,
) -> SuffixTree:
    """Train a tree on the full ``text`` of every row, including duplicates. Null is treated as empty.

    A successor is frequent if it occurs at least ``min_count`` times. A context with ``n`` occurrences and ``k``
    frequent successors is significant if ``2 n KL > strictness * k ln n``, the Schwarz criterion (BIC) for its
    Kullback-Leibler divergence ``KL`` from its parent. A tree trained on no rows assigns every text probability 1.

    Each n-gram length takes one pass, which counts only n-grams whose prefix and suffix are both frequent.
    """
    with temporary_results() as keep:
        counter = KeyCounter(docs)
        word_counts = materialize(
            counter.count(lambda texts: [_tokenize(texts)[1:]], ["key"])
        )
        vocab_size, train_tokens = word_counts.agg(
            count("*"), zeroifnull(F.sum("count"))
        ).first()
        levels = _find_frequent_ngrams(counter, word_counts, max_depth, min_count)
        successors = materialize(
            _compute_successor_probabilities(
                levels, discount, train_tokens + vocab_size + 1
            )
        )
        states = keep(
            materialize(
                _prune_contexts(
                    materialize(_compute_context_stats(successors)),
                    max_depth,
                    strictness,
                )
            )
        )
        weights = keep(materialize(_compute_weights(word_counts, successors, states)))
    return SuffixTree(weights, states, max_depth, train_tokens, vocab_size)


def score_texts(
    docs: DataFrame, tree: SuffixTree, head_rows: int = HEAD_ROWS
) -> DataFrame:
    """Score each ``(doc_id, text)`` row, returning ``doc_id, n_tokens, n_known, base_score, score``.

    ``score`` is the log10 probability of the whole text, ``base_score`` the same under the root (unigram) model, and
    ``n_known`` the number of its tokens seen in training. A null text is treated as empty and contains only the end
    token. Rows are scored independently, so ids may be null or duplicated. ``head_rows`` sets how many tree rows
    are broadcast, with the rest looked up on demand; it does not affect the result.
    """
    head, tail = split_table(tree.weights, head_rows)
    traversal = map_texts(
        "text", partial(_traverse_tree, head, tree.max_depth), _TRAVERSAL_RESULT_TYPE
    )
    with_row_ids = docs.select(
        "doc_id", traversal.alias("walk"), monotonically_increasing_id().alias("row")
    )
    head_sums = materialize(with_row_ids.select("doc_id", "row", "walk.*"))
    tail_sums = sum_tail_lookups(
        head_sums.select("row", "keys"), tail, _SUM_COLUMNS
    ).toDF("row", *(f"tail_{name}" for name in _SUM_COLUMNS))
    known, root_weight, weight = (
        col(name) + zeroifnull(f"tail_{name}") for name in _SUM_COLUMNS
    )
    oov_baseline = -col("n_tokens") * math.log10(
        tree.train_tokens + tree.vocabulary + 1
    )
    return head_sums.join(tail_sums, "row", "left").select(
        "doc_id",
        "n_tokens",
        known.cast("long").alias("n_known"),
        (oov_baseline + root_weight).alias("base_score"),
        (oov_baseline + weight).alias("score"),
    )


def _tokenize(texts: Texts) -> np.ndarray:
    """Return the token hashes of a batch. The leading end token only serves as the first text's context."""
    words = texts.words(_token_symbol)
    return np.insert(words.hashes, words.offsets, _END_TOKEN)


def _extendable_mask(
    is_valid: np.ndarray, tokens: np.ndarray, depth: int
) -> np.ndarray:
    """Given a mask of valid n-gram end positions, flag those that directly follow a valid context.

    An n-gram ending in the end token cannot be a context unless it consists of that token alone.
    """
    is_context = is_valid & (tokens != _END_TOKEN) if depth > 1 else is_valid
    return is_valid & np.append(False, is_context[:-1])


def _token_symbol(character: str) -> int:
    if character in " \t\n\v\f\r":
        return 0
    return 1 + ord(character.lower() if character.isascii() else character)


def _find_frequent_ngrams(
    counter: KeyCounter, word_counts: DataFrame, max_depth: int, min_count: int
) -> list[DataFrame]:
    """Return one DataFrame of frequent n-grams per context depth, starting with unigrams."""
    levels = [word_counts.filter(col("count") >= min_count).withColumn("depth", lit(0))]
    bloom_filters = []
    for depth in range(1, max_depth + 1):
        bloom_filters.append(BloomFilter(levels[-1]))
        frequent = counter.count(
            partial(_find_candidate_ngrams, tuple(bloom_filters)),
            ["context", "parent"],
            min_count,
        )
        levels.append(materialize(frequent.withColumn("depth", lit(depth))))
    return levels


def _find_candidate_ngrams(
    sieves: Sequence[BloomFilter], texts: Texts
) -> list[np.ndarray]:
    """Return the hashes of the (n-1)-token prefix and suffix of each n-gram that may be frequent."""
    keys = tokens = _tokenize(texts)
    is_candidate = np.ones(len(tokens), bool)
    for depth, bloom_filter in enumerate(sieves, start=1):
        if depth > 1:
            keys = chain(np.roll(keys, 1), keys)
        ends = np.flatnonzero(is_candidate)
        is_candidate[ends] = bloom_filter.passes(keys[ends])
        is_candidate = _extendable_mask(is_candidate, tokens, depth)
    ends = np.flatnonzero(is_candidate)
    return [keys[ends - 1], keys[ends]]


def _compute_successor_probabilities(
    levels: list[DataFrame], discount: float, root_total: int
) -> DataFrame:
    """Compute each frequent successor's probability given its context (``p``) and given the parent context (``q``)."""
    unigrams, *higher_orders = levels
    occurrences = union_all(levels[:-1]).select(
        col("key").alias("context"), col("count").alias("occurrences")
    )
    ngrams = materialize(lookup_join(union_all(higher_orders), occurrences, "context"))
    probability = ((col("count") - discount) / col("occurrences")).alias("p")
    root_probs = unigrams.select("key", ((col("count") + 1) / root_total).alias("p"))
    parents = union_all(
        [root_probs, ngrams.select("key", probability, "context")]
    ).toDF("parent", "q", "parent_context")
    return (
        lookup_join(ngrams, parents, "parent").select("*", probability).drop("parent")
    )


def _compute_context_stats(successors: DataFrame) -> DataFrame:
    """Compute each context's backoff weight and its KL divergence from its parent."""
    residual_mass = 1 - F.sum("p")
    parent_residual_mass = 1 - F.sum("q")
    return successors.groupBy("context", "depth", "occurrences").agg(
        count("*").alias("successors"),
        (residual_mass / parent_residual_mass).alias("backoff"),
        (
            F.sum(expr("p * ln(p / q)"))
            + residual_mass * ln(residual_mass / parent_residual_mass)
        ).alias("divergence"),
        first("parent_context").alias("parent_context"),
    )


def _prune_contexts(
    contexts: DataFrame, max_depth: int, strictness: float
) -> DataFrame:
    is_significant = expr("2 * occurrences * divergence") > strictness * expr(
        "successors * ln(occurrences)"
    )
    retained_levels = [contexts.filter(is_significant & (col("depth") == max_depth))]
    for depth in range(max_depth - 1, 0, -1):
        parents = (
            retained_levels[-1]
            .select(col("parent_context").alias("context"), lit(True).alias("needed"))
            .distinct()
        )
        level = contexts.filter(col("depth") == depth).join(parents, "context", "left")
        retained_levels.append(
            level.filter(is_significant | col("needed")).drop("needed")
        )
    return union_all(retained_levels).drop("parent_context", "successors")


def _compute_weights(
    word_counts: DataFrame, successors: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute log10 weights relative to an unknown token at the root. A state's row applies its backoff weight;
    a successor's row cancels that weight and replaces the parent's prediction."""
    unigram_weight = log10(col("count") + 1)
    contributions = union_all(
        [
            word_counts.withColumns(
                {
                    "known": lit(1),
                    "root_weight": unigram_weight,
                    "weight": unigram_weight,
                }
            ),
            states.selectExpr(
                "context AS key", "occurrences AS count", "log10(backoff) AS weight"
            ),
            lookup_join(
                successors, states.select("context", "backoff"), "context"
            ).selectExpr("key", "count", "log10(p / q / backoff) AS weight"),
        ]
    )
    sums = contributions.groupBy("key", "count").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in _SUM_COLUMNS)
    )
    return sums.withColumn("known", col("known").cast("byte"))


def _traverse_tree(head: BroadcastHead, max_depth: int, texts: Texts) -> pa.Array:
    """Traverse the tree for all tokens at once, summing head rows and collecting keys to look up in the tail."""
    keys = tokens = _tokenize(texts)
    n_tokens = np.diff(np.flatnonzero(tokens == _END_TOKEN))
    token_rows = np.append(-1, np.repeat(np.arange(len(texts)), n_tokens))
    within_text = np.ones(len(tokens), bool)
    ends = np.arange(1, len(tokens))
    sums = {name: np.zeros(len(texts)) for name in _SUM_COLUMNS}
    pending_rows = []
    pending_keys = []
    for depth in range(max_depth + 1):
        if depth:
            keys = chain(np.roll(keys, 1), keys)
            within_text = _extendable_mask(within_text, tokens, depth)
            ends = ends[within_text[ends]]
        head_indices, in_tail = head.find(keys[ends])
        hits = np.flatnonzero(head_indices >= 0)
        pending = ends[np.flatnonzero(in_tail)]
        rows = token_rows[ends[hits]]
        head_rows = head_indices[hits]
        offsets = run_starts(rows)
        for name, total in sums.items():
            total[rows[offsets]] += np.add.reduceat(
                head.columns[name].take(head_rows), offsets, dtype=np.float64
            )
        pending_rows.append(token_rows[pending])
        pending_keys.append(keys[pending])
        ends = ends[np.flatnonzero((head_indices >= 0) | in_tail)]
    rows = np.concatenate(pending_rows)
    keys = np.concatenate(pending_keys)
    order = np.argsort(rows, kind="stable")
    return build_struct_array(
        n_tokens=n_tokens,
        **sums,
        keys=build_list_array(keys[order], rows[order], len(texts)),
    )
