"""Sample random teams, ignoring engineer load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from ticketlens.model import TEAM_SIZE
from ticketlens.operators.joins import lookup_join
from ticketlens.operators.ranking import with_random_position
from ticketlens.scratch import sized


def sample_teams(
    tickets: DataFrame, pools: DataFrame, seed: int = 0, size: int = TEAM_SIZE
) -> DataFrame:
    """Sample ``size`` engineers uniformly without replacement for each ticket whose pool is large enough.

    Pool members are indexed, and each ticket's indices are derived from a hash of its id.
    This avoids joining a ticket to its entire pool and keeps the samples independent across tickets.
    """
    indexed_pools = with_random_position(pools, ["topic_id"], "engineer_id", seed)
    indexed_pools = sized(indexed_pools.select("topic_id", "position", "engineer_id"))
    sizes = sized(indexed_pools.groupBy("topic_id").agg(count("*").alias("pool_size")))
    samples = lookup_join(
        tickets.select("ticket_id", "topic_id"),
        sizes.filter(col("pool_size") >= size),
        "topic_id",
    )

    for draw in range(size):
        # Sample an index among the remaining members, then shift it past the previous draws in ascending order.
        index = pmod(
            xxhash64(lit(seed), lit(draw), "ticket_id"), col("pool_size") - draw
        )
        if draw:
            previous_indices = sort_array(array(*(f"pick_{i}" for i in range(draw))))
            index = aggregate(
                previous_indices, index, lambda acc, x: acc + (x <= acc).cast("bigint")
            )
        member_lookup = indexed_pools.toDF("topic_id", f"pick_{draw}", f"member_{draw}")
        samples = lookup_join(
            samples.withColumn(f"pick_{draw}", index),
            member_lookup,
            ["topic_id", f"pick_{draw}"],
        )

    team = sort_array(array(*(f"member_{draw}" for draw in range(size))))
    engineer_cols = (team[i].alias(f"engineer_{i + 1}") for i in range(size))
    return samples.select("ticket_id", "topic_id", "pool_size", *engineer_cols)
