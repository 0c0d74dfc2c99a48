"""Connected components by randomised contraction.

Each step merges every node into the neighbour with the lowest hash and relabels the edges to connect
the merged nodes. The graph shrinks by a constant fraction in expectation, so a path of any length takes a
logarithmic number of progressively cheaper steps (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Neighbours are only aggregated, so a high-degree node's cost is linear in its edges.
Overhead would dominate the last steps, so a single task finishes the graph once it falls to a size threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from ticketlens.operators.forest import leaders_of
from ticketlens.operators.joins import lookup_join
from ticketlens.scratch import materialize, sized, materialize_with_count


def with_component(
    nodes: DataFrame, memberships: DataFrame, node: str, group_key: str
) -> DataFrame:
    """Add a ``component`` label that nodes share if and only if they are transitively connected by common keys.

    ``memberships`` pairs a non-null ``node`` with a non-null ``group_key`` value. The label is the id
    of an arbitrary member.
    """
    hubs = memberships.groupBy(group_key).agg(F.min(node).alias("hub"))
    labels = connected_components(
        lookup_join(memberships, hubs, group_key), node, "hub"
    ).toDF(node, "component")
    return materialize(
        nodes.join(labels, node, "left").withColumn(
            "component", coalesce("component", node)
        )
    )


def connected_components(
    links: DataFrame, src: str, dst: str, max_task_edges: int = 500_000
) -> DataFrame:
    """Return ``(node, component)`` for every node that is linked to another; the label is an arbitrary member."""
    edges, edge_count = materialize_with_count(_normalize_edges(links, src, dst))
    mappings = []
    while edge_count > max_task_edges:
        leaders = sized(_select_leaders(edges, step=len(mappings)))
        mappings.append(leaders)
        contracted = lookup_join(
            lookup_join(edges, leaders.toDF("a", "new_a"), "a"),
            leaders.toDF("b", "new_b"),
            "b",
        )
        edges, edge_count = materialize_with_count(
            _normalize_edges(contracted, "new_a", "new_b")
        )
    mappings.append(
        sized(
            edges.coalesce(1)
            .groupBy()
            .applyInArrow(leaders_of, edges.toDF("node", "leader").schema)
        )
    )
    return reduce(_compose_leader_mappings, reversed(mappings)).toDF(
        "node", "component"
    )


def _normalize_edges(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        pairs.select(least(src, dst).alias("a"), greatest(src, dst).alias("b"))
        .filter("a < b")
        .distinct()
    )


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the node with the lowest hash, salted by ``step``, among itself and its neighbours."""
    endpoints = (
        struct(xxhash64(lit(step), name).alias("hash"), col(name).alias("id"))
        for name in ("a", "b")
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("lowest")
    )
    return candidates.groupBy("node").agg(
        min_by("lowest.id", "lowest.hash").alias("leader")
    )


def _compose_leader_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Map the nodes of an earlier step to their final leaders."""
    joined = lookup_join(earlier, later.toDF("leader", "final"), "leader", "left")
    return joined.select("node", coalesce("final", "leader").alias("leader"))
