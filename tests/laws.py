"""Invariants that every staffing result must satisfy, checked in plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence

from tests.support import collect_rows, run_duckdb
from ticketlens.plans.shared_sql import ENGINEER_POOL_CTES


def group_members_by_key(pairs: Iterable[tuple]) -> dict:
    members = defaultdict(set)
    for key, member in pairs:
        members[key].add(member)
    return members


def read_topic_pools(data_dir: str) -> dict[int, set[str]]:
    return group_members_by_key(
        collect_rows(
            run_duckdb(
                data_dir,
                f"WITH {ENGINEER_POOL_CTES} SELECT topic_id, engineer_id FROM pool",
            )
        )
    )


def assert_valid_teams(
    assignments: Sequence[tuple],
    pools: Mapping[int, set[str]],
    existing_load: Mapping[str, int] | None = None,
    team_size: int = 3,
    limit: int = 20,
) -> None:
    """Validate ``assignments``: one (topic_id, *members) per ticket in queue order, with null members if unstaffed."""
    added_load = Counter(
        member for _, *team in assignments for member in team if member is not None
    )
    total_load = added_load + Counter(existing_load or {})
    assert all(total_load[member] <= limit for member in added_load)
    exhausted_topics = set()
    for topic, *team in assignments:
        if team == [None] * team_size:
            exhausted_topics.add(topic)
        else:
            assert topic not in exhausted_topics
            assert (
                len(team) == team_size
                and team == sorted(set(team))
                and set(team) <= pools[topic]
            )
    for topic in exhausted_topics:
        assert sum(total_load[member] < limit for member in pools[topic]) < team_size


def assert_valid_reassignments(
    reassignments: Sequence[tuple], data_dir: str, limit: int = 20
) -> None:
    """Validate ``reassignments``: one (ticket_id, old_engineer_id, new_engineer_id) per released assignment."""
    query = f"WITH {ENGINEER_POOL_CTES} SELECT engineer_id, ticket_id, topic_id FROM seats JOIN tickets USING (ticket_id)"
    assignments = collect_rows(run_duckdb(data_dir, query))
    pools = read_topic_pools(data_dir)
    topic_by_ticket = {ticket: topic for _, ticket, topic in assignments}
    before = group_members_by_key(
        (engineer, ticket) for engineer, ticket, _ in assignments
    )
    excess_assignments = [
        (ticket, engineer)
        for engineer, tickets in before.items()
        for ticket in sorted(tickets)[limit:]
    ]
    assert sorted(
        (ticket, old_engineer) for ticket, old_engineer, _ in reassignments
    ) == sorted(excess_assignments)

    after = defaultdict(
        set,
        {
            engineer: set(sorted(tickets)[:limit])
            for engineer, tickets in before.items()
        },
    )
    for ticket, _, new_engineer in reassignments:
        if new_engineer is not None:
            assert (
                new_engineer in pools[topic_by_ticket[ticket]]
                and ticket not in before[new_engineer] | after[new_engineer]
            )
            after[new_engineer].add(ticket)
    assert all(len(tickets) <= limit for tickets in after.values())
    for ticket in {
        ticket for ticket, _, new_engineer in reassignments if new_engineer is None
    }:
        assert all(
            len(after[member]) == limit or ticket in after[member]
            for member in pools[topic_by_ticket[ticket]]
        )
