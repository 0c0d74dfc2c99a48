"""Reports on workload, spare capacity and unassigned tickets. Duplicate links are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit, when

from ticketlens.allocation.authors import count_quota_usage
from ticketlens.allocation.pools import (
    get_distinct_links,
    get_unassigned_tickets,
    get_topic_pools,
    with_load,
)
from ticketlens.functions.tickets import is_open
from ticketlens.model import (
    AUTHOR_QUOTA,
    BUG,
    MAX_TICKETS_PER_ENGINEER,
    FEATURE,
    TEAM_SIZE,
    Tracker,
)
from ticketlens.operators.joins import lookup_join
from ticketlens.operators.ranking import CHUNK, with_range_chunks, with_position
from ticketlens.scratch import sized


def engineer_load(tracker: Tracker, limit: int = MAX_TICKETS_PER_ENGINEER) -> DataFrame:
    """Return each engineer's assigned and open ticket counts and spare capacity; closed tickets also use capacity."""
    open_tickets = tracker.tickets.filter(is_open()).select(
        "ticket_id", lit(True).alias("is_open")
    )
    loads = (
        lookup_join(
            get_distinct_links(tracker, "ticket_engineers"),
            open_tickets,
            "ticket_id",
            "left",
        )
        .groupBy("engineer_id")
        .agg(count("*").alias("assigned"), count("is_open").alias("open_tickets"))
    )
    all_engineers = (
        tracker.engineers.drop("email").join(loads, "engineer_id", "left").fillna(0)
    )
    return all_engineers.withColumn("spare", expr(f"greatest({limit} - assigned, 0)"))


def user_quota_usage(tracker: Tracker, quota: int = AUTHOR_QUOTA) -> DataFrame:
    """Return each user's bug and feature counts and the remaining quota for each kind."""
    usage = count_quota_usage(
        tracker.tickets, tracker.ticket_authors
    ).withColumnsRenamed({BUG: "bugs", FEATURE: "features"})
    all_users = tracker.users.select("user_id").join(usage, "user_id", "left").fillna(0)
    return all_users.selectExpr(
        "*",
        f"greatest({quota} - bugs, 0) AS bug_quota_left",
        f"greatest({quota} - features, 0) AS feature_quota_left",
    )


def unstaffed_tickets(
    tracker: Tracker, size: int = TEAM_SIZE, limit: int = MAX_TICKETS_PER_ENGINEER
) -> DataFrame:
    """Return each unassigned ticket with its pool's size and availability, and the reason derived from them."""
    supply = sized(
        with_load(get_topic_pools(tracker), tracker.ticket_engineers, limit)
        .groupBy("topic_id")
        .agg(
            count("*").alias("pool_size"),
            expr("count_if(spare > 0)").alias("available"),
        )
    )
    reason = (
        when(col("pool_size") == 0, "no_specialist")
        .when(col("pool_size") < size, "too_few_specialists")
        .when(col("available") < size, "no_capacity")
        .otherwise("waiting")
    )
    unassigned = lookup_join(
        get_unassigned_tickets(tracker).select("ticket_id", "topic_id"),
        supply,
        "topic_id",
        "left",
    ).fillna(0)
    return unassigned.select(
        "ticket_id", "topic_id", "pool_size", "available", reason.alias("reason")
    )


def ticket_candidates(
    tracker: Tracker, limit: int = MAX_TICKETS_PER_ENGINEER
) -> DataFrame:
    """For each ticket, count the available specialists not yet assigned to it and find the least loaded one.

    To avoid joining every ticket to its whole pool, each topic's available members are ranked once.
    A ticket's best candidate has the lowest rank not occupied by its current team.
    """
    tickets = tracker.tickets.select("ticket_id", "topic_id")
    available = with_load(
        get_topic_pools(tracker), tracker.ticket_engineers, limit
    ).filter("spare > 0")
    ranked = sized(
        with_position(available, ["topic_id"], ["load", "engineer_id"], "rank")
    )
    assigned = lookup_join(
        lookup_join(tracker.ticket_engineers, tickets, "ticket_id"),
        ranked,
        ["engineer_id", "topic_id"],
    )

    # The lowest unoccupied rank is either 0 or directly follows an occupied one.
    ranks = assigned.selectExpr(
        "ticket_id",
        "stack(3, rank, true, rank + 1, false, 0L, false) AS (rank, occupied)",
    )
    teams = (
        ranks.groupBy("ticket_id", "rank")
        .agg(bool_or("occupied").alias("occupied"))
        .groupBy("ticket_id")
        .agg(
            count_if("occupied").alias("seated"),
            expr("min(rank) FILTER (WHERE NOT occupied)").alias("rank"),
        )
    )
    supply = sized(ranked.groupBy("topic_id").agg(count("*").alias("free")))
    ticket_stats = lookup_join(
        tickets.join(teams, "ticket_id", "left"), supply, "topic_id", "left"
    ).fillna(0)
    return lookup_join(ticket_stats, ranked, ["topic_id", "rank"], "left").selectExpr(
        "ticket_id",
        "topic_id",
        "free - seated AS candidates",
        "engineer_id AS best_engineer_id",
        "load AS best_load",
    )


def topic_capacity(
    tracker: Tracker, size: int = TEAM_SIZE, limit: int = MAX_TICKETS_PER_ENGINEER
) -> DataFrame:
    """Compare each topic's ticket demand with its engineer capacity.

    ``staffable`` assumes the topic has exclusive use of its pool, while ``fair_seats`` splits each member's
    capacity evenly across their specialties. ``coverage`` is the ratio of ``fair_seats`` to required seats.
    """
    pools = get_topic_pools(tracker)
    shares = pools.groupBy("engineer_id").agg((limit / count("*")).alias("share"))
    supply = lookup_join(pools, shares, "engineer_id").groupBy("topic_id")
    supply = supply.agg(
        count("*").alias("pool_size"), F.sum("share").alias("fair_seats")
    )
    demand = tracker.tickets.groupBy("topic_id").agg(count("*").alias("ticket_count"))
    topics = (
        tracker.topics.join(demand, "topic_id", "full")
        .join(supply, "topic_id", "left")
        .fillna(0)
    )
    return topics.selectExpr(
        "topic_id",
        "topic_name",
        "ticket_count",
        "pool_size",
        f"if(pool_size < {size}, 0, least(ticket_count, {limit} * pool_size DIV {size})) AS staffable",
        "fair_seats",
        f"try_divide(fair_seats, {size} * ticket_count) AS coverage",
    )


def topic_rosters(tracker: Tracker) -> DataFrame:
    """Return each topic with its pool as a ``;``-separated list of engineer ids.

    Each pool is sorted and concatenated in chunks across many tasks, and only the partial results are
    merged. The full list must still fit in a single value; ``topic_roster_pages`` has no such limit.
    """
    chunks = with_range_chunks(
        get_topic_pools(tracker), ["topic_id", "engineer_id"]
    ).groupBy("topic_id", CHUNK)
    rosters = (
        chunks.agg(
            expr("count(*) AS members"),
            expr(f"{_listagg_sql('engineer_id', 'engineer_id')} AS ids"),
        )
        .groupBy("topic_id")
        .agg(
            expr("sum(members) AS pool_size"),
            expr(f"{_listagg_sql('ids', CHUNK)} AS engineer_ids"),
        )
    )
    return tracker.topics.join(rosters, "topic_id", "left").fillna(0)


def topic_roster_pages(tracker: Tracker, page_size: int = 100) -> DataFrame:
    """Return each topic's pool as numbered pages of engineer ids in ascending order."""
    ranked = with_position(get_topic_pools(tracker), ["topic_id"], ["engineer_id"])
    return ranked.groupBy(
        "topic_id", expr(f"position DIV {page_size} + 1 AS page")
    ).agg(
        expr("count(*) AS members"),
        expr(f"{_listagg_sql('engineer_id', 'engineer_id')} AS engineer_ids"),
    )


def ticket_detail(tracker: Tracker) -> DataFrame:
    """Return one denormalized row per ticket with the names of its topic and its known authors and engineers.

    Links are deduplicated and joined to names across the cluster first, so the task that
    aggregates a ticket receives only the names that appear in its row.
    """

    def aggregate_names(
        link_table: str, person_table: str, role: str, count_col: str, names_col: str
    ) -> DataFrame:
        enriched = lookup_join(
            get_distinct_links(tracker, link_table),
            tracker.table(person_table),
            f"{role}_id",
        )
        names_expr = expr(_listagg_sql(f"{role}_name", f"{role}_id", ", "))
        return enriched.groupBy("ticket_id").agg(
            count("*").alias(count_col), names_expr.alias(names_col)
        )

    authors = aggregate_names(
        "ticket_authors", "users", "user", "author_count", "authors"
    )
    teams = aggregate_names(
        "ticket_engineers", "engineers", "engineer", "engineer_count", "team"
    )
    tickets = lookup_join(tracker.tickets, tracker.topics, "topic_id", "left")
    tickets = tickets.select(
        "ticket_id", "kind", "status", "title", "published_on", "topic_name"
    )
    return (
        tickets.join(authors, "ticket_id", "left")
        .join(teams, "ticket_id", "left")
        .fillna(0)
    )


def _listagg_sql(value_col: str, order_by: str, separator: str = ";") -> str:
    return f"listagg({value_col}, '{separator}') WITHIN GROUP (ORDER BY {order_by})"
