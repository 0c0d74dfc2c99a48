"""Compute each topic's pool of eligible engineers, engineer workloads and unassigned tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    get,
    greatest,
    lit,
    sort_array,
)

from ticketlens.model import MAX_TICKETS_PER_ENGINEER, PARENT_TABLE, TEAM_SIZE, Tracker
from ticketlens.operators.joins import lookup_join


def get_distinct_links(tracker: Tracker, table: str, *foreign_keys: str) -> DataFrame:
    """Deduplicate a link table, dropping rows with a null key or an orphaned value in any of ``foreign_keys``."""
    links = tracker.table(table).dropna()
    for key in foreign_keys:
        links = lookup_join(links, tracker.table(PARENT_TABLE[key]), key, "left_semi")
    return links.distinct()


def get_topic_pools(tracker: Tracker) -> DataFrame:
    """Return each topic's pool (the known engineers who specialise in it), one row per topic and engineer."""
    return get_distinct_links(tracker, "engineer_topics", "engineer_id")


def engineer_loads(assignments: DataFrame) -> DataFrame:
    """Count each assigned engineer's distinct tickets as ``load``, regardless of ticket status."""
    per_engineer = assignments.dropna(subset="engineer_id").groupBy("engineer_id")
    return per_engineer.agg(count_distinct("ticket_id").alias("load"))


def with_spare_capacity(
    engineers: DataFrame, loads: DataFrame, limit: int = MAX_TICKETS_PER_ENGINEER
) -> DataFrame:
    """Add each engineer's current ``load`` and remaining capacity (``spare``)."""
    engineers_with_load = lookup_join(engineers, loads, "engineer_id", "left").fillna(
        0, "load"
    )
    return engineers_with_load.withColumn(
        "spare", greatest(limit - col("load"), lit(0))
    )


def with_load(
    engineers: DataFrame, assignments: DataFrame, limit: int = MAX_TICKETS_PER_ENGINEER
) -> DataFrame:
    """Apply ``with_spare_capacity`` using the loads computed from ``assignments``."""
    return with_spare_capacity(engineers, engineer_loads(assignments), limit)


def get_unassigned_tickets(tracker: Tracker) -> DataFrame:
    """Return the tickets that are not assigned to any known engineer."""
    assignments = lookup_join(
        tracker.ticket_engineers, tracker.engineers, "engineer_id", "left_semi"
    )
    return tracker.tickets.join(
        assignments.select("ticket_id").distinct(), "ticket_id", "left_anti"
    )


def with_team_columns(
    tickets: DataFrame, assignments: DataFrame, size: int = TEAM_SIZE
) -> DataFrame:
    """Add ``engineer_1``, ``engineer_2``, etc. in ascending id order. Expects at most ``size`` engineers per ticket."""
    teams = assignments.groupBy("ticket_id").agg(
        sort_array(collect_list("engineer_id")).alias("team")
    )
    engineer_cols = (get("team", i).alias(f"engineer_{i + 1}") for i in range(size))
    return tickets.join(teams, "ticket_id", "left").select(
        *tickets.columns, *engineer_cols
    )
