"""Assign engineers and authors to tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketlens.allocation import assignments
from ticketlens.allocation.authors import get_tickets_without_author
from ticketlens.allocation.pools import (
    get_unassigned_tickets,
    get_topic_pools,
    with_team_columns,
)
from ticketlens.allocation.sampling import sample_teams
from ticketlens.scratch import materialize
from ticketlens.sources.store import Store
from ticketlens.sources.tables import read_tracker
from ticketlens.sources.working_copy import WorkingCopy

_ASSIGNMENT_LABEL = "assigned"


def _assign_ticket_engineers(store: Store, tickets: DataFrame, seed: int) -> DataFrame:
    assignments.assign_teams(store, tickets, ["ticket_id"], _ASSIGNMENT_LABEL, seed)
    return with_team_columns(
        tickets, store.read("ticket_engineers", only=_ASSIGNMENT_LABEL)
    )


def _assign_ticket_authors(store: Store, tickets: DataFrame) -> DataFrame:
    assignments.add_authors(
        store,
        tickets,
        ["ticket_id"],
        store.read("users"),
        ["user_id"],
        _ASSIGNMENT_LABEL,
    )
    return store.read("ticket_authors", only=_ASSIGNMENT_LABEL).select(
        "ticket_id", "user_id"
    )


def assign_engineers(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Assign teams from scratch by ascending ticket ID and return each ticket with its three specialists, if any."""
    store = WorkingCopy(spark, data_dir, empty=["ticket_engineers"])
    return _assign_ticket_engineers(
        store, store.read("tickets").select("ticket_id", "topic_id"), seed
    )


def staff_backlog(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Assign teams to unassigned tickets using the engineers' remaining capacity."""
    store = WorkingCopy(spark, data_dir, copy=["ticket_engineers"])
    return _assign_ticket_engineers(
        store,
        materialize(
            get_unassigned_tickets(store.tracker()).select("ticket_id", "topic_id")
        ),
        seed,
    )


def maximize_staffing(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Reassign teams from scratch, allocating engineers across topics for near-maximum ticket coverage."""
    store = WorkingCopy(spark, data_dir)
    assignments.reassign_for_max_coverage(store, seed)
    return with_team_columns(
        store.read("tickets").select("ticket_id", "topic_id"),
        store.read("ticket_engineers"),
    )


def rebalance_engineers(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Rebalance overloaded engineers and return each removed assignment with its replacement engineer."""
    return assignments.rebalance_overloaded_engineers(
        WorkingCopy(spark, data_dir), seed
    )


def sample_engineers_per_ticket(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Randomly sample three specialists for each ticket whose topic pool has at least three."""
    tracker = read_tracker(spark, data_dir)
    return sample_teams(tracker.tickets, get_topic_pools(tracker), seed)


def sample_triage_pairs(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly sample two specialists to triage each unassigned ticket."""
    tracker = read_tracker(spark, data_dir)
    return sample_teams(
        get_unassigned_tickets(tracker), get_topic_pools(tracker), seed, size=2
    )


ASSIGN_AUTHORS_SQL = """
SELECT ticket_id, user_id
FROM (SELECT ticket_id, (row_number() OVER (PARTITION BY kind ORDER BY ticket_id) - 1) // 25 AS turn
      FROM tickets WHERE kind IN ('gestion_error', 'funcionalidad'))
JOIN (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS turn FROM users) USING (turn)"""


def assign_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign bug and feature authors from scratch, by ascending ticket and user ID, up to each user's quota."""
    store = WorkingCopy(spark, data_dir, empty=["ticket_authors"])
    return _assign_ticket_authors(store, store.read("tickets"))


ASSIGN_MISSING_AUTHORS_SQL = """
WITH filed AS (
    SELECT DISTINCT user_id, kind, ticket_id
    FROM ticket_authors JOIN users USING (user_id) JOIN tickets USING (ticket_id)),
used AS (
    SELECT user_id, kind, count(ticket_id) AS n
    FROM (SELECT user_id, unnest(['gestion_error', 'funcionalidad']) AS kind FROM users)
    LEFT JOIN filed USING (user_id, kind) GROUP BY ALL),
slots AS (
    SELECT user_id, kind, row_number() OVER (PARTITION BY kind ORDER BY user_id) AS turn
    FROM (SELECT user_id, kind, unnest(range(n, 25)) FROM used)),
waiting AS (
    SELECT ticket_id, kind, row_number() OVER (PARTITION BY kind ORDER BY ticket_id) AS turn
    FROM tickets ANTI JOIN filed USING (ticket_id) WHERE kind IN ('gestion_error', 'funcionalidad'))
SELECT ticket_id, kind, user_id FROM waiting LEFT JOIN slots USING (kind, turn)"""


def assign_missing_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each bug and feature request without an author to the first user with remaining quota, if any."""
    store = WorkingCopy(spark, data_dir, copy=["ticket_authors"])
    tickets_without_author = materialize(
        get_tickets_without_author(store.tracker()).select("ticket_id", "kind")
    )
    return tickets_without_author.join(
        _assign_ticket_authors(store, tickets_without_author), "ticket_id", "left"
    )
