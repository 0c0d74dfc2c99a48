"""Graph analytics: engineer collaboration, topics that share specialists, and identity resolution."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, posexplode, translate, trim, zeroifnull

from ticketlens.allocation.pools import get_distinct_links
from ticketlens.model import Tracker
from ticketlens.operators.components import with_component
from ticketlens.operators.joins import lookup_join, tiled_join
from ticketlens.operators.rows import union_all
from ticketlens.scratch import materialize


def engineer_pairs(tracker: Tracker) -> DataFrame:
    """Return each pair of engineers who share tickets, with the shared count and Jaccard similarity."""
    links = materialize(
        get_distinct_links(tracker, "ticket_engineers").select(
            "ticket_id", "engineer_id"
        )
    )
    loads = links.groupBy("engineer_id").count()
    pairs = (
        tiled_join(
            links.toDF("ticket_id", "engineer_a"),
            links.toDF("ticket_id", "engineer_b"),
            ["ticket_id"],
        )
        .filter("engineer_a < engineer_b")
        .groupBy("engineer_a", "engineer_b")
        .agg(count("*").alias("shared_tickets"))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, loads.toDF(f"engineer_{side}", f"load_{side}"), f"engineer_{side}"
        )
    return pairs.selectExpr(
        "engineer_a",
        "engineer_b",
        "shared_tickets",
        "shared_tickets / (load_a + load_b - shared_tickets) AS overlap",
    )


def engineer_circles(tracker: Tracker) -> DataFrame:
    """Group engineers into connected components by shared tickets, each identified by its lowest engineer id."""
    links = get_distinct_links(tracker, "ticket_engineers", "engineer_id")
    components = _with_component_stats(
        tracker.engineers, links, "engineer_id", "ticket_id"
    )
    return components.toDF("engineer_id", "circle_id", "circle_size", "circle_tickets")


def topic_staffing_groups(tracker: Tracker) -> DataFrame:
    """Group topics into connected components by shared specialists, each identified by its lowest topic id."""
    links = get_distinct_links(tracker, "engineer_topics", "topic_id", "engineer_id")
    components = _with_component_stats(tracker.topics, links, "topic_id", "engineer_id")
    return components.toDF("topic_id", "group_id", "group_topics", "group_engineers")


def person_identity_groups(tracker: Tracker) -> DataFrame:
    """Assign every user and engineer account to an identity group, matching transitively on id or email.

    Ids are compared without dots, hyphens and spaces, and emails are trimmed. Both comparisons
    ignore ASCII case. Each group is identified by its lowest ``role:id`` label.
    """
    accounts = union_all(
        people.selectExpr(
            f"concat('{role}:', {role}_id) AS account",
            f"{role}_id AS person_id",
            "email",
        )
        for role, people in (("user", tracker.users), ("engineer", tracker.engineers))
    )
    match_keys = array(
        translate("person_id", f"{ascii_uppercase}.- ", ascii_lowercase),
        translate(trim("email"), ascii_uppercase, ascii_lowercase),
    )
    account_keys = accounts.select(
        "account", posexplode(match_keys).alias("source", "text")
    ).filter("text <> ''")
    account_keys = account_keys.selectExpr("account", "concat(source, text) AS clue")
    return _with_component_stats(accounts, account_keys, "account", "clue").selectExpr(
        "split(account, ':', 2)[0] AS role",
        "split(account, ':', 2)[1] AS person_id",
        "group_id",
        "group_size",
    )


def _with_component_stats(
    nodes: DataFrame, links: DataFrame, node_col: str, shared_col: str
) -> DataFrame:
    """Return each node with its component's lowest node id, node count and count of distinct shared values."""
    links = materialize(links)
    labelled = with_component(nodes.select(node_col), links, node_col, shared_col)
    # Nodes that share a value are in the same component, so attributing the value to one of them counts it once.
    value_counts = (
        links.groupBy(shared_col)
        .agg(F.min(node_col).alias(node_col))
        .groupBy(node_col)
        .count()
    )
    component_stats = (
        labelled.join(value_counts, node_col, "left")
        .groupBy("component")
        .agg(
            F.min(node_col).alias("group_id"),
            count("*").alias("group_size"),
            zeroifnull(F.sum("count")).alias("shared_values"),
        )
    )
    return lookup_join(labelled, component_stats, "component").select(
        node_col, "group_id", "group_size", "shared_values"
    )
