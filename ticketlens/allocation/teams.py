"""Assign full teams of specialists to tickets without exceeding any engineer's ticket limit.

Allocation runs on per-topic ticket counts rather than individual tickets. Each engineer is first
granted a number of *seats* (assignment slots) per topic. A topic that staffs ``tickets`` tickets gives
each engineer a contiguous range of seat numbers, and seat ``s`` maps to ticket position ``s mod tickets``.
No engineer holds more seats than there are tickets, so none is assigned to the same ticket twice.
A single equi-join then resolves positions to tickets.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from ticketlens.model import MAX_TICKETS_PER_ENGINEER, TEAM_SIZE
from ticketlens.operators.joins import lookup_join
from ticketlens.operators.ranking import (
    with_random_chunks,
    with_exclusive_prefix_sums,
    with_position,
)
from ticketlens.operators.rows import union_all
from ticketlens.scratch import materialize, sized, materialize_with_count
from ticketlens.session import run_concurrently

# State per pool member: the engineer's spare capacity and the topic's waiting and staffed ticket counts.
_MEMBER_COLUMNS = ["topic_id", "engineer_id", "spare", "waiting", "staffed"]

log = logging.getLogger(__name__)


def form_teams(
    tickets: DataFrame,
    pools: DataFrame,
    order_by: Sequence[str] = ("ticket_id",),
    seed: int = 0,
    *,
    size: int = TEAM_SIZE,
    limit: int = MAX_TICKETS_PER_ENGINEER,
    plan: DataFrame | None = None,
) -> DataFrame:
    """Return (engineer_id, ticket_id) assignments, prioritizing each topic's tickets by ``order_by``.

    ``pools`` has one row per topic and member, with the member's ``spare`` capacity (at most ``limit``).
    A ticket gets exactly ``size`` engineers or none, and stays unassigned only if fewer than ``size``
    members have capacity left at the end. Within a topic, load is balanced as evenly as capacity
    allows, with ties broken by ``seed``. An optional ``plan`` of (topic_id, engineer_id, offer) sets
    the initial capacity split for engineers who belong to several pools.
    """
    tickets = tickets.select(*dict.fromkeys(["ticket_id", "topic_id", *order_by]))
    demand = tickets.groupBy("topic_id").agg(
        count("*").alias("waiting"), lit(0).cast("bigint").alias("staffed")
    )
    members = lookup_join(
        pools.select("topic_id", "engineer_id", "spare"), demand, "topic_id"
    )
    members = _filter_staffable_topics(sized(members), size)

    def rank_tickets() -> DataFrame:
        staffable = lookup_join(
            tickets,
            sized(members.select("topic_id").distinct()),
            "topic_id",
            "left_semi",
        )
        return with_position(staffable, ["topic_id"], order_by)

    allocate_seats = partial(
        _allocate_seats_iteratively, members, plan, seed, size, limit
    )
    ranked_tickets, grants = run_concurrently(
        tickets.sparkSession, [rank_tickets, allocate_seats]
    )
    seats = grants.selectExpr(
        "*", "explode(sequence(first_seat, first_seat + seats - 1)) AS seat"
    ).selectExpr("topic_id", "engineer_id", "staffed + seat % tickets AS position")
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast all the seats.
    return (
        seats.hint("merge")
        .join(ranked_tickets, ["topic_id", "position"])
        .select("engineer_id", "ticket_id")
    )


def _allocate_seats_iteratively(
    members: DataFrame, plan: DataFrame | None, seed: int, size: int, limit: int
) -> DataFrame:
    """Allocate seats across all topics at once, iterating until no topic can form another team.

    The most oversubscribed topic gets an offer from each of its members, so every iteration staffs at least
    one ticket. In practice the first iteration does nearly all of the work, and a few small ones finish it.
    """
    if plan is None:
        offers = sized(_with_offers(members))
    else:
        offers = sized(
            members.join(plan, ["topic_id", "engineer_id"], "left").fillna(0, "offer")
        )
    grant_batches, remaining_offers = [], True
    while remaining_offers:
        grants = materialize(
            _with_seat_ranges(offers, seed + len(grant_batches), size, limit)
        )
        offers, remaining_offers = materialize_with_count(
            _with_offers(_filter_staffable_topics(_apply_grants(grants), size))
        )
        grant_batches.append(grants.filter("seats > 0"))
    log.debug("seats were granted in %d steps", len(grant_batches))
    return union_all(grant_batches)


def _filter_staffable_topics(members: DataFrame, size: int) -> DataFrame:
    """Keep members with capacity in topics that can still form a team, adding ``pressure`` (seats needed / capacity)."""
    available = members.filter("spare > 0 AND waiting > 0").select(*_MEMBER_COLUMNS)
    pressure = size * F.max("waiting") / F.sum("spare")
    topic_stats = available.groupBy("topic_id").agg(
        count("*").alias("free"), pressure.alias("pressure")
    )
    return lookup_join(
        available, topic_stats.filter(col("free") >= size).drop("free"), "topic_id"
    )


def _with_offers(members: DataFrame) -> DataFrame:
    """Split each engineer's spare capacity into an ``offer`` per open topic.

    A topic requests from each member the fraction of capacity that it needs from its whole pool. Members
    serve their most oversubscribed topics first, and scale all offers up if capacity is left over.
    Each window partition holds only one row per specialty.
    """
    engineer_window = Window.partitionBy("engineer_id")
    windows = {
        "asked": engineer_window,
        "so_far": engineer_window.orderBy(desc("pressure"), "topic_id"),
    }
    offer_sql = "if(asked <= spare, ask * spare DIV asked, greatest(least(ask, spare - so_far + ask), 0))"
    return (
        members.withColumn("ask", F.expr("ceil(spare * least(pressure, 1))"))
        .withColumns(
            {name: F.sum("ask").over(window) for name, window in windows.items()}
        )
        .selectExpr(*_MEMBER_COLUMNS, f"{offer_sql} AS offer")
    )


def _with_seat_ranges(offers: DataFrame, seed: int, size: int, limit: int) -> DataFrame:
    """Assign each engineer a contiguous seat range, staffing as many tickets per topic as the offers allow.

    ``supply[i]`` is the number of seats offered when each engineer is capped at ``i + 1``. Staffing ``n``
    tickets requires ``size * n`` seats with at most ``n`` per engineer. Offers are filled up to a
    common ``level``, and the remaining ``extra`` seats are distributed one per engineer.
    """
    supply_sql = ", ".join(
        f"sum(least(offer, {level}))" for level in range(1, limit + 1)
    )
    staffable_sql = f"""
        CASE WHEN supply[{limit - 1}] >= {size * limit} THEN supply[{limit - 1}] DIV {size}
             ELSE size(filter(supply, (seats, i) -> seats >= {size} * (i + 1))) END"""
    topic_allocations = (
        offers.groupBy("topic_id")
        .agg(
            F.expr(f"array({supply_sql}) AS supply"), F.expr("max(waiting) AS waiting")
        )
        .selectExpr("topic_id", "supply", f"least(waiting, {staffable_sql}) AS tickets")
        .selectExpr(
            "*", f"size(filter(supply, seats -> seats <= {size} * tickets)) AS level"
        )
        .selectExpr(
            "topic_id",
            "tickets",
            "level",
            f"{size} * tickets - coalesce(get(supply, level - 1), 0) AS extra",
        )
    )
    offsets = with_exclusive_prefix_sums(
        with_random_chunks(
            lookup_join(offers, topic_allocations, "topic_id"), ["engineer_id"], seed
        ),
        ["topic_id"],
        ["engineer_id"],
        {
            "level_seats_before": F.expr("least(offer, level)"),
            "willing_before": F.expr("int(offer > level)"),
        },
    )
    seat_ranges = offsets.selectExpr(
        *_MEMBER_COLUMNS,
        "tickets",
        "level_seats_before + least(willing_before, extra) AS first_seat",
        "least(offer, level) + int(offer > level AND willing_before < extra) AS seats",
    )
    return seat_ranges.withColumn(
        "used", F.sum("seats").over(Window.partitionBy("engineer_id"))
    )


def _apply_grants(grants: DataFrame) -> DataFrame:
    """Update engineer capacity and per-topic ticket counts with one iteration's grants."""
    updates = {
        "spare": "spare - used",
        "waiting": "waiting - tickets",
        "staffed": "staffed + tickets",
    }
    return grants.withColumns({name: F.expr(expr) for name, expr in updates.items()})
