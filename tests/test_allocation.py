"""Invariant tests for the allocators. Many small offices with disjoint engineer pools are staffed in one run."""

import random
from collections import Counter
from itertools import combinations
from math import sqrt

import pytest
from pyspark.sql.functions import lit, rand

from tests.laws import (
    assert_valid_reassignments,
    assert_valid_teams,
    group_members_by_key,
    read_topic_pools,
)
from tests.support import (
    bag,
    make_df,
    collect_rows,
    run_duckdb,
    get_sample_dir,
    write_data_dir,
)
from ticketlens import read_tracker
from ticketlens.allocation import assignments
from ticketlens.allocation.authors import get_tickets_without_author
from ticketlens.allocation.pools import get_unassigned_tickets, with_team_columns
from ticketlens.allocation.rebalancing import rebalance
from ticketlens.allocation.sampling import sample_teams
from ticketlens.allocation.sharing import plan_offers
from ticketlens.allocation.teams import form_teams
from ticketlens.model import BUG, FEATURE
from ticketlens.plans import staffing
from ticketlens.plans.shared_sql import ENGINEER_POOL_CTES
from ticketlens.sources.working_copy import WorkingCopy


def make_random_tickets_and_skills(
    num_offices: int, max_per_topic: int, seed: int
) -> tuple[list[tuple], list[tuple]]:
    """Generate random tickets as (ticket_id, topic_id) and skills as (topic_id, engineer_id)."""
    rng = random.Random(seed)
    ticket_topics = []
    skills = []
    for office in range(num_offices):
        topics = range(10 * office, 10 * office + rng.randint(1, 4))
        ticket_topics += [
            topic for topic in topics for _ in range(rng.randint(0, max_per_topic))
        ]
        for member in range(rng.randint(1, 9)):
            skills += [
                (topic, f"{office}-{member}")
                for topic in rng.sample(topics, rng.randint(1, len(topics)))
            ]
    rng.shuffle(ticket_topics)
    return list(enumerate(ticket_topics)), skills


def collect_ticket_teams(staffed_df) -> list[tuple]:
    return [row[1:] for row in sorted(collect_rows(staffed_df))]


def count_staffed_tickets(teams: list[tuple]) -> int:
    return sum(row[1] is not None for row in teams)


@pytest.mark.parametrize(("size", "limit"), [(3, 20), (2, 3)])
def test_teams_are_valid_for_any_spare_capacity(spark, many_partitions, size, limit):
    tickets, skills = make_random_tickets_and_skills(150, 2 * limit, seed=size)
    rng = random.Random(0)
    workloads = {
        member: rng.choice([0, 0, limit - 1, rng.randint(0, limit)])
        for _, member in skills
    }
    members = [(topic, member, limit - workloads[member]) for topic, member in skills]
    pools = make_df(spark, members, "topic_id bigint, engineer_id string, spare bigint")
    queue = make_df(spark, tickets, "ticket_id bigint, topic_id bigint")
    pairs = form_teams(queue, pools, size=size, limit=limit)
    teams = collect_ticket_teams(with_team_columns(queue, pairs, size))
    assert_valid_teams(teams, group_members_by_key(skills), workloads, size, limit)
    assert pairs.count() == size * count_staffed_tickets(teams)


def test_assignments_are_balanced_and_deterministic_per_seed(spark):
    tickets = make_df(
        spark,
        [(ticket, 0) for ticket in range(25)],
        "ticket_id bigint, topic_id bigint",
    )
    pools = make_df(
        spark, [(0, str(member)) for member in range(10)], "engineer_topics"
    ).withColumn("spare", lit(20))
    pairs = bag(form_teams(tickets, pools, seed=1))
    assert sorted(Counter(member for member, _ in pairs).values()) == [7] * 5 + [8] * 5
    assert pairs == bag(
        form_teams(tickets.orderBy(rand(1)), pools.repartition(3), seed=1)
    )
    assert pairs != bag(form_teams(tickets, pools, seed=2))


def test_fully_overlapping_pools_staff_many_topics_per_step(spark, caplog):
    caplog.set_level("DEBUG", "ticketlens.allocation.teams")
    tickets = spark.range(300).selectExpr("id AS ticket_id", "id % 40 AS topic_id")
    pools = spark.range(40 * 90).selectExpr(
        "id % 40 AS topic_id", "string(id DIV 40) AS engineer_id", "20 AS spare"
    )
    assert form_teams(tickets, pools).count() == 900
    assert "granted in 2 steps" in caplog.text


def test_staffing_sample_data_from_scratch(spark):
    data_dir = get_sample_dir("sf0.001")
    baseline, maximized = (
        collect_ticket_teams(job(spark, data_dir))
        for job in (staffing.assign_engineers, staffing.maximize_staffing)
    )
    for teams in (baseline, maximized):
        assert len(teams) == run_duckdb(data_dir, "FROM tickets").num_rows
        assert_valid_teams(teams, read_topic_pools(data_dir))
    assert count_staffed_tickets(maximized) > count_staffed_tickets(baseline)


@pytest.mark.parametrize(("links", "copies"), [(3, 1), (3, 40), (12, 8)])
def test_sharing_staffs_tickets_that_need_chained_reassignments(
    spark, many_partitions, links, copies
):
    # Every engineer in topic 0's pool is also in topic 1's pool, and so on down the chain.
    skills = [
        (topic + n, f"{topic}-{m}")
        for topic in range(links)
        for m in range(3 * copies)
        for n in (0, 1)
    ]
    queue = make_df(
        spark,
        enumerate([*range(links)] * 20 * copies),
        "ticket_id bigint, topic_id bigint",
    )
    pools = make_df(spark, skills, "engineer_topics").withColumn("spare", lit(20))
    plan = plan_offers(queue, pools)
    teams = collect_ticket_teams(
        with_team_columns(queue, form_teams(queue, pools, plan=plan))
    )
    assert_valid_teams(teams, group_members_by_key(skills))
    assert count_staffed_tickets(teams) >= 0.999 * len(teams) - links


def test_sharing_uses_nearly_all_capacity_with_many_distinct_skill_sets(spark):
    rng = random.Random(4)
    skills = [
        (topic, str(member))
        for member in range(1500)
        for topic in rng.sample(range(10), 3)
    ]
    queue = spark.range(10_000).selectExpr("id AS ticket_id", "id % 10 AS topic_id")
    pools = make_df(spark, skills, "engineer_topics").withColumn("spare", lit(20))
    plan = plan_offers(queue, pools)
    teams = collect_ticket_teams(
        with_team_columns(queue, form_teams(queue, pools, plan=plan))
    )
    assert_valid_teams(teams, group_members_by_key(skills))
    assert count_staffed_tickets(teams) >= 0.995 * len(teams) - 10


def test_backlog_staffing_respects_existing_links_and_is_idempotent(spark):
    data_dir = get_sample_dir("sf0.001")
    store = WorkingCopy(spark, data_dir, copy=["ticket_engineers"])
    before = bag(store.read("ticket_engineers"))
    unassigned_df = get_unassigned_tickets(store.tracker()).select(
        "ticket_id", "topic_id"
    )
    for label in ("first", "second"):
        assignments.assign_teams(
            store, get_unassigned_tickets(store.tracker()), ["ticket_id"], label
        )
    added_df = store.read("ticket_engineers", only="first")
    assert bag(store.read("ticket_engineers")) == before + bag(added_df)

    teams = collect_ticket_teams(with_team_columns(unassigned_df, added_df))
    assert (
        len(teams)
        == run_duckdb(data_dir, f"WITH {ENGINEER_POOL_CTES} FROM pending").num_rows
    )
    assert_valid_teams(
        teams,
        read_topic_pools(data_dir),
        dict(
            collect_rows(run_duckdb(data_dir, f"WITH {ENGINEER_POOL_CTES} FROM loads"))
        ),
    )
    assert store.read("skipped_tickets").count() == len(teams) - count_staffed_tickets(
        teams
    )


def test_rebalancing_is_valid_in_overloaded_offices(spark, many_partitions, tmp_path):
    tickets, skills = make_random_tickets_and_skills(120, 4, seed=5)
    rng = random.Random(5)
    offices = group_members_by_key((topic // 10, member) for topic, member in skills)
    candidate_links = [
        (member, ticket)
        for ticket, topic in tickets
        for member in sorted(offices[topic // 10])
    ]
    links = [link for link in candidate_links if rng.random() < 0.45]
    # Add a skewed ticket: most of the pool is assigned to it, and half of its assignees must be removed.
    large_pool = [f"crowd-{n}" for n in range(100)]
    tickets += [(10_000 + n, -1) for n in range(3)]
    skills += [(-1, member) for member in large_pool]
    links += [(member, 10_002) for member in large_pool[:80]]
    links += [(member, 10_000 + n) for member in large_pool[:40] for n in (0, 1)]
    engineers = sorted({(member,) for _, member in skills})
    data_dir = write_data_dir(
        tmp_path,
        tickets=tickets,
        engineers=engineers,
        engineer_topics=skills,
        ticket_engineers=links,
    )
    reassignments = collect_rows(rebalance(read_tracker(spark, data_dir), limit=2))
    assert_valid_reassignments(reassignments, data_dir, limit=2)
    assert (
        sum(ticket == 10_002 and new is not None for ticket, _, new in reassignments)
        == 20
    )


def test_rebalancing_rewrites_only_reassigned_links_and_is_deterministic(
    spark, awkward_dir
):
    store = WorkingCopy(spark, awkward_dir)
    before = bag(store.read("ticket_engineers"))
    reassignments = collect_rows(assignments.rebalance_overloaded_engineers(store))
    assert_valid_reassignments(reassignments, awkward_dir)
    removed_links = {(old, ticket) for ticket, old, _ in reassignments}
    unchanged_links = bag(
        link for link in before.elements() if link not in removed_links
    )
    added_links = bag(
        (new, ticket) for ticket, _, new in reassignments if new is not None
    )
    assert (
        added_links
        and bag(store.read("ticket_engineers")) == unchanged_links + added_links
    )
    assert bag(staffing.rebalance_engineers(spark, awkward_dir)) == bag(reassignments)


def test_team_sampling_is_uniform_and_independent_of_other_tickets(spark):
    pools = make_df(
        spark,
        [(0, member) for member in "abcde"] + [(1, "a"), (1, "b")],
        "engineer_topics",
    )
    tickets = spark.range(20_000).selectExpr("id AS ticket_id", "id % 2 AS topic_id")
    samples = sorted(collect_rows(sample_teams(tickets, pools)))
    assert {row[1:3] for row in samples} == {(0, 5)}
    team_counts = Counter(row[3:] for row in samples)
    assert set(team_counts) == set(combinations("abcde", 3))
    assert all(abs(count - 1000) < 4 * sqrt(1000) for count in team_counts.values())
    assert (
        sorted(
            collect_rows(
                sample_teams(tickets.filter("ticket_id < 100"), pools.repartition(3))
            )
        )
        == samples[:50]
    )


@pytest.mark.parametrize(
    ("job", "tickets", "size"),
    [
        (staffing.sample_engineers_per_ticket, "tickets", 3),
        (staffing.sample_triage_pairs, "pending", 2),
    ],
)
def test_samples_a_team_for_every_ticket_with_a_large_enough_pool(
    spark, job, tickets, size
):
    data_dir = get_sample_dir("sf0.001")
    pools = read_topic_pools(data_dir)
    samples = collect_rows(job(spark, data_dir))
    candidates = collect_rows(
        run_duckdb(
            data_dir,
            f"WITH {ENGINEER_POOL_CTES} SELECT ticket_id, topic_id FROM {tickets}",
        )
    )
    assert bag(row[:3] for row in samples) == bag(
        (*row, n) for row in candidates if (n := len(pools[row[1]])) >= size
    )
    assert all(
        len(team) == size and team == sorted(pools[topic] & set(team))
        for _, topic, _, *team in samples
    )


def test_authors_are_assigned_first_fit_with_a_quota_per_kind(spark, store):
    tickets = [
        {"ticket_id": n, "kind": kind}
        for n, kind in enumerate([BUG] * 51 + [FEATURE, "consulta"])
    ]
    store.append(
        {
            "tickets": make_df(spark, tickets, "tickets"),
            "users": make_df(spark, [("a",), ("B",)], "users"),
        }
    )

    def assign_authors(label: str) -> int:
        authorless_df = get_tickets_without_author(store.tracker())
        return assignments.add_authors(
            store, authorless_df, ["ticket_id"], store.read("users"), ["user_id"], label
        )

    assert (assign_authors("first"), assign_authors("second")) == (51, 0)
    assert group_members_by_key(collect_rows(store.read("ticket_authors"))) == {
        "B": {*range(25), 51},
        "a": set(range(25, 50)),
    }
