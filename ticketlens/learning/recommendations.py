"""Recommend engineers for unassigned tickets based on their ticket history.

An engineer's score is that of the highest-scoring *phrase* their tickets share with the unassigned
ticket: a word, an n-gram or the full text. A phrase scores higher the longer it is, the rarer it is in
the topic's pool, and the more of this engineer's tickets contain it. Because the score is a maximum,
each of a ticket's top engineers is also a top engineer for one of its phrases. Ranking engineers once per
phrase therefore gives the exact result without joining each ticket to its whole pool. Phrases are
identified by 64-bit hashes, and are counted and looked up once per block of tickets.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, ceil, col, desc, row_number

from ticketlens.allocation.pools import (
    get_distinct_links,
    get_unassigned_tickets,
    get_topic_pools,
    with_load,
)
from ticketlens.functions.text import content_words, null_if_empty
from ticketlens.learning.blocks import (
    BLOCK_KEY,
    TICKETS_PER_BLOCK,
    explode_block_terms,
    get_column_ddl,
    map_blocks,
    pack_blocks,
)
from ticketlens.model import TEAM_SIZE, Tracker
from ticketlens.operators.joins import lookup_join
from ticketlens.operators.ranking import with_position
from ticketlens.operators.rows import ensure_min_partitions
from ticketlens.scratch import sized

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NGRAM_SIZE = 3
_PHRASE_KEY = ["topic_id", "phrase"]
# Fallback phrase added to every ticket. It matches the least loaded members with a score of 0.
_EMPTY_PHRASE = 0


def recommend_engineers(
    tracker: Tracker,
    count: int = TEAM_SIZE,
    require_capacity: bool = False,
    block_tickets: int = TICKETS_PER_BLOCK,
) -> DataFrame:
    """Return the top ``count`` pool members for each unassigned ticket, with their score and current load.

    Members with no matching phrase score 0. Ties are broken by lower load, then lower id.
    Each task processes about ``block_tickets`` tickets at a time; this does not affect the result.
    """
    members = with_load(get_topic_pools(tracker), tracker.ticket_engineers)
    members = members.where("spare > 0") if require_capacity else members
    # From here on, members are identified by their position in tie-break order.
    members = sized(
        with_position(members, ["topic_id"], ["load", "engineer_id"], "member")
    )
    text = null_if_empty(
        array_join(content_words("title", "summary", "description"), " ")
    )
    texts = sized(
        ensure_min_partitions(tracker.tickets).select("ticket_id", text.alias("text"))
    )

    unassigned = sized(get_unassigned_tickets(tracker).select("ticket_id", "topic_id"))
    # Each phrase yields up to ``count`` candidates, so use smaller blocks for a larger ``count``.
    num_blocks = ceil(F.count("*") * max(count / TEAM_SIZE, 1) / block_tickets).alias(
        "blocks"
    )
    topics = sized(unassigned.groupBy("topic_id").agg(num_blocks))
    blocks = pack_blocks(
        unassigned.join(texts, "ticket_id", "left"),
        topics,
        _extract_query_phrases,
        "bigint",
    )

    least_loaded = members.where(col("member") < count)
    experts = _find_phrase_experts(
        tracker, texts, members, count, block_tickets
    ).unionByName(
        least_loaded.selectExpr(
            "topic_id", f"{_EMPTY_PHRASE}L AS phrase", "member", "0D AS score"
        )
    )
    # Force a sort-merge join: both sides have many rows per ticket, which Spark underestimates, so neither is safe to broadcast.
    matches = explode_block_terms(blocks, "phrase").join(
        experts.hint("merge"), _PHRASE_KEY
    )
    matches = matches.select(
        *(col(name).alias(name) for name in BLOCK_KEY), "code", "member", "score"
    )
    schema = f"{get_column_ddl(unassigned, 'ticket_id')}, place int, member long, score double"
    top_members = map_blocks(
        blocks.drop("terms"), matches, partial(_top_members_per_ticket, count), schema
    )
    recommendations = lookup_join(top_members, members, ["topic_id", "member"])
    return recommendations.select(
        "ticket_id", "topic_id", "place", "engineer_id", "score", "load"
    )


def _find_phrase_experts(
    tracker: Tracker,
    texts: DataFrame,
    members: DataFrame,
    count: int,
    block_tickets: int,
) -> DataFrame:
    """Score the top members per pool and phrase, ranked by how many of their tickets, in any topic, contain it.

    A block holds all of its members' tickets, so only its top members for a phrase can be among the pool's top members.
    A member with too many tickets for one block is salted across dedicated blocks, and the partial counts are summed.
    """
    links = sized(get_distinct_links(tracker, "ticket_engineers"))
    pools = sized(
        members.groupBy("topic_id").agg(
            F.count("*").alias("pool_size"), F.sum("load").alias("links")
        )
    )
    schema = f"{get_column_ddl(members, 'topic_id')}, phrase long, length int, member long, count long, mentions long"

    def count_phrases(member_subset: DataFrame, *block_exprs: str) -> DataFrame:
        history = lookup_join(
            lookup_join(links, member_subset, "engineer_id"),
            texts.dropna(),
            "ticket_id",
        )
        keys = {f"block_{i}": F.expr(expr) for i, expr in enumerate(block_exprs)}
        grouped = (
            history.withColumns(keys)
            .select("topic_id", *keys, "member", "text")
            .groupBy("topic_id", *keys)
        )
        return grouped.applyInArrow(
            lambda table: _top_members_per_phrase(count, table), schema
        )

    is_skewed = col("load") > block_tickets
    regular_counts = count_phrases(
        lookup_join(members.where(~is_skewed), pools, "topic_id"),
        f"member % (links DIV {block_tickets} + 1)",
    )
    skewed_counts = count_phrases(
        members.where(is_skewed),
        "member",
        f"pmod(xxhash64(ticket_id), load DIV {block_tickets} + 1)",
    )
    skewed_counts = skewed_counts.groupBy(*_PHRASE_KEY, "length", "member").agg(
        *(F.sum(n).alias(n) for n in ("count", "mentions"))
    )
    rank_window = Window.partitionBy(*_PHRASE_KEY).orderBy(desc("count"), "member")
    pool_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = regular_counts.unionByName(skewed_counts).withColumns(
        {
            "place": row_number().over(rank_window),
            "mentions": F.sum("mentions").over(pool_window),
        }
    )
    top_members = ranked.where(col("place") <= count)
    score = "length * ln(1 + pool_size / mentions) * count / (count + 0.5D)"
    return lookup_join(top_members, pools, "topic_id").selectExpr(
        *_PHRASE_KEY, "member", f"{score} AS score"
    )


def _extract_phrases(
    texts: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and word count of every unigram, n-gram and full text."""
    words = pc.split_pattern(texts.combine_chunks(), " ")
    rows = words.value_parent_indices().to_numpy()
    encoded = words.flatten().dictionary_encode()
    word_hashes = hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )[encoded.indices.to_numpy()]
    starts, word_counts = _find_runs(rows)
    positions = _positions_within_runs(word_counts)
    ngram_ends = np.flatnonzero(positions >= _NGRAM_SIZE - 1)
    ngram_hashes = np.zeros(len(ngram_ends), np.uint64)
    for offset in range(_NGRAM_SIZE):
        ngram_hashes = hash_array(ngram_hashes + word_hashes[ngram_ends - offset])
    text_hashes = np.add.reduceat(
        hash_array(word_hashes + positions.astype(np.uint64)), starts
    )
    is_new_phrase = ~np.isin(word_counts, (1, _NGRAM_SIZE))
    return (
        np.concatenate([rows, rows[ngram_ends], rows[starts[is_new_phrase]]]),
        np.concatenate([word_hashes, ngram_hashes, text_hashes[is_new_phrase]]).view(
            np.int64
        ),
        np.concatenate(
            [
                np.full(len(rows), 1),
                np.full(len(ngram_ends), _NGRAM_SIZE),
                word_counts[is_new_phrase],
            ],
            dtype=np.int32,
        ),
    )


def _extract_query_phrases(tickets: pa.Table) -> tuple[np.ndarray, pa.Array]:
    rows, phrases, _ = _extract_phrases(tickets["text"])
    return np.append(rows, np.arange(len(tickets))), pa.array(
        np.append(phrases, np.full(len(tickets), _EMPTY_PHRASE))
    )


def _top_members_per_phrase(count: int, history: pa.Table) -> pa.Table:
    """Return each phrase's top ``count`` members by ticket count. Only the first row holds the total ``mentions``."""
    history = history.sort_by("member")
    rows, phrases, lengths = _extract_phrases(history["text"])
    encoded = pa.array(phrases).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    length_by_code = np.zeros(len(encoded.dictionary), np.int32)
    length_by_code[codes] = lengths
    pairs = np.sort(codes * len(history) + rows)
    codes, rows = np.divmod(pairs[_find_runs(pairs)[0]], len(history))
    members = history["member"].to_numpy()[rows]
    group_starts, ticket_counts = _find_runs(codes * (members.max() + 1) + members)
    ranks = _positions_within_runs(np.bincount(codes[group_starts]))
    top_groups = np.argsort(
        codes[group_starts] * len(history) - ticket_counts, kind="stable"
    )[ranks < count]
    top_codes = codes[group_starts[top_groups]]
    return pa.table(
        {
            "topic_id": pa.repeat(history["topic_id"][0], len(top_groups)),
            "phrase": encoded.dictionary.take(top_codes),
            "length": length_by_code[top_codes],
            "member": members[group_starts[top_groups]],
            "count": ticket_counts[top_groups],
            "mentions": np.bincount(codes)[top_codes] * (ranks[ranks < count] == 0),
        }
    )


def _top_members_per_ticket(
    count: int, block: Mapping[str, pa.Array], matches: pa.Table
) -> pa.Table:
    """Select each ticket's top ``count`` members by repeatedly taking the best match and masking that member."""
    matches = matches.sort_by([("score", "descending"), ("member", "ascending")])
    codes = block["codes"].to_numpy()
    match_codes = matches["code"].to_numpy()
    members = matches["member"].to_numpy()
    match_counts = np.bincount(match_codes, minlength=codes.max() + 1)
    match_indices = np.repeat(
        (np.cumsum(match_counts) - match_counts)[codes], match_counts[codes]
    ) + _positions_within_runs(match_counts[codes])
    ranks = np.argsort(match_codes).astype(np.int32)[match_indices]
    tickets = np.arange(len(block["lengths"]), dtype=np.int32).repeat(
        block["lengths"].to_numpy()
    )
    tickets = tickets.repeat(match_counts[codes])
    selections = [np.zeros((3, 0), np.int32)]
    (starts, sizes), candidates = _find_runs(tickets), members[ranks]
    for position in range(1, count + 1):
        best_ranks = np.minimum.reduceat(ranks, starts)
        selections.append(
            np.array([tickets[starts], np.full_like(best_ranks, position), best_ranks])[
                :, best_ranks < len(matches)
            ]
        )
        ranks[candidates == members.take(best_ranks, mode="clip").repeat(sizes)] = len(
            matches
        )
    ticket, position, rank = np.hstack(selections)
    match_columns = {name: matches[name].take(rank) for name in ("member", "score")}
    return pa.table(
        {
            "ticket_id": block["ticket_ids"].take(ticket),
            "place": position,
            **match_columns,
        }
    )


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values. Values must be non-negative."""
    starts = np.flatnonzero(np.diff(values, prepend=values.dtype.type(-1)) != 0)
    return starts, np.diff(starts, append=len(values))


def _positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the sizes of consecutive runs."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
