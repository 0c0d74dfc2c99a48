"""First-fit author assignment: each ticket goes to the first user with remaining quota for its kind.

Assigning tickets sequentially is equivalent to mapping the users' remaining quotas to consecutive ranges and
assigning the ticket at position ``p`` to the user whose range contains ``p``. This takes two prefix sums and a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    greatest,
    inline,
    lit,
    zeroifnull,
)

from ticketlens.model import AUTHOR_QUOTA, KINDS, Tracker
from ticketlens.operators.joins import lookup_join
from ticketlens.operators.ranking import (
    with_range_chunks,
    with_exclusive_prefix_sums,
    with_position,
)


def count_quota_usage(tickets: DataFrame, ticket_authors: DataFrame) -> DataFrame:
    """Count each author's distinct tickets by kind, with one column named after each kind."""
    authored = lookup_join(
        ticket_authors.dropna().distinct(),
        tickets.filter(col("kind").isin(*KINDS)),
        "ticket_id",
    )
    return authored.groupBy("user_id").agg(
        *(count_if(col("kind") == kind).alias(kind) for kind in KINDS)
    )


def get_tickets_without_author(tracker: Tracker) -> DataFrame:
    """Return the bugs and features that have no author in ``users``."""
    authored = (
        lookup_join(tracker.ticket_authors, tracker.users, "user_id", "left_semi")
        .select("ticket_id")
        .distinct()
    )
    return tracker.tickets.filter(col("kind").isin(*KINDS)).join(
        authored, "ticket_id", "left_anti"
    )


def compute_quota_ranges(
    users: DataFrame,
    usage: DataFrame,
    order_by: Sequence[str] = ("user_id",),
    quota: int = AUTHOR_QUOTA,
) -> DataFrame:
    """Return the inclusive range of ticket positions, ``first`` to ``last``, for each user and kind with quota left."""
    remaining = {kind: greatest(quota - zeroifnull(kind), lit(0)) for kind in KINDS}
    user_quotas = (
        users.select(*dict.fromkeys(["user_id", *order_by]))
        .join(usage, "user_id", "left")
        .withColumns(remaining)
    )
    offsets = with_exclusive_prefix_sums(
        with_range_chunks(user_quotas, order_by),
        [],
        order_by,
        {f"{kind}_first": col(kind) for kind in KINDS},
    )
    range_structs = (
        expr(
            f"struct('{kind}' AS kind, {kind}_first AS first, {kind}_first + {kind} - 1 AS last)"
        )
        for kind in KINDS
    )
    return offsets.select("user_id", inline(array(*range_structs))).filter(
        "first <= last"
    )


def assign_first_fit(
    tickets: DataFrame,
    ranges: DataFrame,
    order_by: Sequence[str] = ("ticket_id",),
    skip: int = 0,
) -> DataFrame:
    """Return (user_id, ticket_id) pairs, assigned in ``order_by`` order. Tickets beyond the total quota are omitted.

    ``skip`` is the number of positions in the same quota ranges already consumed by earlier tickets.
    """
    eligible = tickets.filter(col("kind").isin(*KINDS)).select(
        *dict.fromkeys(["ticket_id", "kind", *order_by])
    )
    # Binning positions into quota-sized blocks turns the range join into an equi-join with few rows per key.
    ranked_tickets = with_position(eligible, ["kind"], order_by).selectExpr(
        "ticket_id",
        "kind",
        f"position + {skip} AS position",
        f"(position + {skip}) DIV {AUTHOR_QUOTA} AS block",
    )
    blocks = ranges.selectExpr(
        "*",
        f"explode(sequence(first DIV {AUTHOR_QUOTA}, last DIV {AUTHOR_QUOTA})) AS block",
    )
    # Force a sort-merge join: Spark estimates the exploded blocks at the size of the users and would broadcast them.
    matched = ranked_tickets.join(blocks.hint("merge"), ["kind", "block"])
    return matched.filter("position BETWEEN first AND last").select(
        "user_id", "ticket_id"
    )
