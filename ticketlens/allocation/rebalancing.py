"""Reassign tickets from overloaded engineers to specialists with spare capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, zeroifnull

from ticketlens.allocation.pools import get_distinct_links, get_topic_pools
from ticketlens.model import MAX_TICKETS_PER_ENGINEER, Tracker
from ticketlens.operators.joins import lookup_join
from ticketlens.operators.ranking import top_n_per_group, with_random_position
from ticketlens.operators.rows import repeat, union_all
from ticketlens.scratch import materialize, sized
from ticketlens.session import run_concurrently

# Extra candidates requested per ticket, so that a single rejection does not force another iteration.
_EXTRA_REQUESTS = 3


def rebalance(
    tracker: Tracker, seed: int = 0, limit: int = MAX_TICKETS_PER_ENGINEER
) -> DataFrame:
    """Return one row per vacated seat: ticket_id, old_engineer_id and new_engineer_id (null if no replacement exists).

    Engineers keep their ``limit`` lowest ticket ids. A replacement is a member of the ticket's pool who has spare
    capacity and is not already assigned to it. Links to unknown tickets or engineers are ignored.
    """
    ticket_topics = tracker.tickets.select("ticket_id", "topic_id")
    links = sized(
        lookup_join(
            get_distinct_links(tracker, "ticket_engineers", "engineer_id"),
            ticket_topics,
            "ticket_id",
        )
    )
    retained = top_n_per_group(links, ["engineer_id"], ["ticket_id"], limit).groupBy(
        "engineer_id"
    )
    retained = materialize(
        retained.agg(count("*").alias("kept"), F.max("ticket_id").alias("last_kept"))
    )
    excess = lookup_join(
        links, retained.filter(col("kept") == limit), "engineer_id"
    ).filter("ticket_id > last_kept")
    members = lookup_join(
        get_topic_pools(tracker), retained, "engineer_id", "left"
    ).selectExpr("topic_id", "engineer_id", f"{limit} - coalesce(kept, 0) AS spare")
    vacated, available = run_concurrently(
        links.sparkSession,
        [
            lambda: sized(
                with_random_position(excess, ["ticket_id"], "engineer_id", seed, "seat")
            ),
            lambda: sized(members.filter("spare > 0")),
        ],
    )
    replacements = _fill_vacancies(
        vacated, links, available, seed, limit
    ).withColumnRenamed("engineer_id", "new_engineer_id")
    return vacated.join(replacements, ["ticket_id", "seat"], "left").select(
        "ticket_id", col("engineer_id").alias("old_engineer_id"), "new_engineer_id"
    )


def _fill_vacancies(
    vacated: DataFrame, links: DataFrame, available: DataFrame, seed: int, limit: int
) -> DataFrame:
    """Iteratively match numbered seats to available engineers until no open seat has a candidate.

    Each iteration fills at least one seat, and usually nearly all that can be filled.
    """
    vacancies = vacated.groupBy("ticket_id", "topic_id").agg(count("*").alias("open"))
    existing = lookup_join(
        lookup_join(links, vacancies, "ticket_id", "left_semi"),
        available,
        ["topic_id", "engineer_id"],
        "left_semi",
    )
    existing = sized(existing.select("ticket_id", "engineer_id"))
    match_dfs = [vacated.select("ticket_id", "engineer_id", "seat").limit(0)]
    while True:
        assigned = union_all([existing, *match_dfs]).drop("seat")
        vacancies = sized(_filter_fillable_vacancies(vacancies, available, assigned))
        if vacancies.isEmpty():
            return union_all(match_dfs)
        matches = sized(
            _match_candidates(
                vacancies, available, assigned, seed + len(match_dfs), limit
            )
        )
        match_dfs.append(matches)
        available = sized(_decrement_counts(available, "spare", matches, "engineer_id"))
        vacancies = _decrement_counts(
            vacancies.select("ticket_id", "topic_id", "open"),
            "open",
            matches,
            "ticket_id",
        )


def _filter_fillable_vacancies(
    vacancies: DataFrame, available: DataFrame, assigned: DataFrame
) -> DataFrame:
    """Keep tickets whose pool has more available engineers (``free``) than are already assigned (``barred``)."""
    supply = available.groupBy("topic_id").agg(count("*").alias("free"))
    excluded = (
        assigned.join(available, "engineer_id", "left_semi")
        .groupBy("ticket_id")
        .agg(count("*").alias("barred"))
    )
    return (
        lookup_join(vacancies, supply, "topic_id")
        .join(excluded, "ticket_id", "left")
        .fillna(0)
        .filter("free > barred")
    )


def _match_candidates(
    vacancies: DataFrame,
    available: DataFrame,
    assigned: DataFrame,
    seed: int,
    limit: int,
) -> DataFrame:
    """Run one matching iteration: generate candidate pairs, then cap them by engineer capacity and by open seats.

    A ticket's candidates are consecutive pool positions from a random offset, enough to skip those already assigned.
    """
    requests = repeat(
        vacancies, expr(f"least(free, open + barred + {_EXTRA_REQUESTS})"), "turn"
    ).selectExpr(
        "ticket_id",
        "topic_id",
        "open",
        "turn",
        f"(pmod(xxhash64({seed}, ticket_id), free) + turn) % free AS position",
    )
    indexed_pools = with_random_position(available, ["topic_id"], "engineer_id", seed)
    candidates = lookup_join(requests, indexed_pools, ["topic_id", "position"]).join(
        assigned, ["ticket_id", "engineer_id"], "left_anti"
    )
    priority_order = [expr("greatest(turn - open, -1)"), "ticket_id"]
    accepted = top_n_per_group(
        candidates, ["engineer_id"], priority_order, limit
    ).filter("place <= spare")
    accepted = materialize(accepted.select("ticket_id", "engineer_id", "open"))
    return (
        with_random_position(accepted, ["ticket_id"], "engineer_id", seed)
        .filter("position < open")
        .selectExpr("ticket_id", "engineer_id", "open - 1 - position AS seat")
    )


def _decrement_counts(
    df: DataFrame, column: str, matches: DataFrame, key: str
) -> DataFrame:
    """Subtract the number of matches per ``key`` from ``column`` and drop the rows that reach zero."""
    joined = lookup_join(df, matches.groupBy(key).count(), key, "left")
    return (
        joined.withColumn(column, col(column) - zeroifnull("count"))
        .drop("count")
        .filter(col(column) > 0)
    )
