"""Run the allocators against a store and persist the assignments."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ticketlens.allocation.authors import (
    assign_first_fit,
    compute_quota_ranges,
    count_quota_usage,
)
from ticketlens.allocation.pools import (
    engineer_loads,
    get_topic_pools,
    with_spare_capacity,
)
from ticketlens.allocation.rebalancing import rebalance
from ticketlens.allocation.sharing import plan_offers
from ticketlens.allocation.teams import form_teams
from ticketlens.model import MAX_TICKETS_PER_ENGINEER, TABLE_SCHEMAS
from ticketlens.operators.joins import lookup_join
from ticketlens.scratch import sized
from ticketlens.sources.store import Store

SKIPPED_TICKETS = "skipped_tickets"
_SKIPPED_FIELDS = TABLE_SCHEMAS["tickets"].fields[:2]

log = logging.getLogger(__name__)


def assign_teams(
    store: Store, tickets: DataFrame, order_by: Sequence[str], label: str, seed: int = 0
) -> None:
    """Assign teams to unassigned tickets, using the capacity left by existing assignments.

    The assignments are appended to ``ticket_engineers`` at most once per label. ``skipped_tickets`` is updated
    so that, of the input tickets, it lists only those left without a team, each once with its topic.
    """
    skipped = append_teams(
        store,
        tickets,
        order_by,
        label,
        engineer_loads(store.read("ticket_engineers")),
        seed,
    )
    previously_skipped = store.read(SKIPPED_TICKETS, _SKIPPED_FIELDS)
    if (
        store.exists(SKIPPED_TICKETS)
        and not previously_skipped.join(tickets, "ticket_id", "left_semi").isEmpty()
    ):
        store.replace(
            {
                SKIPPED_TICKETS: previously_skipped.join(
                    tickets, "ticket_id", "left_anti"
                ).union(skipped)
            }
        )
    else:
        store.append({SKIPPED_TICKETS: skipped}, label)


def append_teams(
    store: Store,
    tickets: DataFrame,
    order_by: Sequence[str],
    label: str,
    loads: DataFrame,
    seed: int = 0,
) -> DataFrame:
    """Append teams given the engineers' ``loads``, at most once per label. Return the tickets left unassigned."""
    if not store.has(label, "ticket_engineers"):
        pools = with_spare_capacity(get_topic_pools(store.tracker()), loads)
        store.append(
            {"ticket_engineers": form_teams(tickets, pools, order_by, seed)}, label
        )
    assignments = store.read("ticket_engineers", only=label)
    return tickets.select("ticket_id", "topic_id").join(
        assignments, "ticket_id", "left_anti"
    )


def reassign_for_max_coverage(store: Store, seed: int = 0) -> None:
    """Overwrite all assignments to approximately maximise the number of tickets that have a team."""
    tracker = store.tracker()
    pools = sized(
        get_topic_pools(tracker).withColumn("spare", lit(MAX_TICKETS_PER_ENGINEER))
    )
    plan = plan_offers(tracker.tickets, pools, seed)
    store.replace(
        {"ticket_engineers": form_teams(tracker.tickets, pools, seed=seed, plan=plan)}
    )
    skipped = tracker.tickets.join(
        store.read("ticket_engineers"), "ticket_id", "left_anti"
    )
    store.replace({SKIPPED_TICKETS: skipped.select("ticket_id", "topic_id")})


def rebalance_overloaded_engineers(store: Store, seed: int = 0) -> DataFrame:
    """Apply the reassignments from ``rebalance`` to ``ticket_engineers`` and return them."""
    tracker = store.tracker()
    reassignments = sized(rebalance(tracker, seed))
    removed_links = reassignments.selectExpr(
        "old_engineer_id AS engineer_id", "ticket_id"
    )
    added_links = reassignments.selectExpr(
        "new_engineer_id AS engineer_id", "ticket_id"
    ).dropna()
    retained_links = lookup_join(
        tracker.ticket_engineers,
        removed_links,
        ["engineer_id", "ticket_id"],
        "left_anti",
    )
    store.replace({"ticket_engineers": retained_links.unionByName(added_links)})
    return reassignments


def add_authors(
    store: Store,
    tickets: DataFrame,
    order_by: Sequence[str],
    users: DataFrame,
    user_order_by: Sequence[str],
    label: str,
) -> int:
    """Assign tickets without an author to users with remaining quota, at most once per label.

    Returns the number of links stored in ``ticket_authors`` under the label.
    """
    if not store.has(label, "ticket_authors"):
        usage = count_quota_usage(store.read("tickets"), store.read("ticket_authors"))
        store.append(
            {
                "ticket_authors": assign_first_fit(
                    tickets, compute_quota_ranges(users, usage, user_order_by), order_by
                )
            },
            label,
        )
    link_count = store.read("ticket_authors", only=label).count()
    log.info("%d author links are stored under %s", link_count, label)
    return link_count
