"""Split engineers' capacity across their specialties to approximately maximise the number of tickets with a team.

Engineers with the same specialties are interchangeable, and topics that share no engineer are
independent. Spark therefore aggregates engineers into counts per skill *profile* and tickets into counts
per topic, and each connected component of topics is solved as a small linear program in its own task.
Program size scales with the number of distinct profiles, not with the number of engineers or tickets.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, count, lit, xxhash64

from ticketlens.allocation import seat_program
from ticketlens.model import MAX_TICKETS_PER_ENGINEER, TEAM_SIZE
from ticketlens.operators.components import with_component
from ticketlens.operators.joins import lookup_join
from ticketlens.operators.ranking import with_random_position
from ticketlens.scratch import materialize, sized

# Pickle the solver by value, so executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(seat_program)

_PROFILE = ["component", "profile"]


def plan_offers(
    tickets: DataFrame,
    pools: DataFrame,
    seed: int = 0,
    *,
    size: int = TEAM_SIZE,
    limit: int = MAX_TICKETS_PER_ENGINEER,
) -> DataFrame:
    """Build the ``plan`` for ``form_teams``: the seats each engineer offers to each topic, assuming no existing load.

    The result is within 0.1 percent, plus one ticket per topic, of the optimum.
    """
    demand = tickets.groupBy("topic_id").agg(count("*").alias("waiting"))
    supply = (
        pools.groupBy("topic_id")
        .agg(count("*").alias("pool_size"))
        .where(col("pool_size") >= size)
    )
    topics = sized(demand.join(supply, "topic_id"))
    skills = materialize(
        lookup_join(
            pools.select("topic_id", "engineer_id"), topics, "topic_id", "left_semi"
        )
    )
    components = with_component(
        topics.select("topic_id"), skills, "topic_id", "engineer_id"
    )
    engineers = sized(
        with_random_position(
            _compute_skill_profiles(skills, components), _PROFILE, "engineer_id", seed
        )
    )

    members = lookup_join(skills, engineers, "engineer_id")
    member_counts = members.groupBy(*_PROFILE, "topic_id").agg(
        count("*").alias("members")
    )
    seat_ranges = (
        lookup_join(member_counts, topics, "topic_id")
        .groupBy("component")
        .applyInPandas(
            lambda pdf: seat_program.solve_seat_allocation(pdf, size, limit),
            "component bigint, profile string, topic_id bigint, members bigint, start bigint, end bigint",
        )
    )
    # Distribute a profile's seats round-robin across its members, which keeps every member within the limit.
    offer_expr = "(end + members - 1 - position) DIV members - (start + members - 1 - position) DIV members"
    offers = lookup_join(members, seat_ranges, [*_PROFILE, "topic_id"])
    return offers.selectExpr("topic_id", "engineer_id", f"{offer_expr} AS offer").where(
        "offer > 0"
    )


def _compute_skill_profiles(skills: DataFrame, components: DataFrame) -> DataFrame:
    """Compute a 128-bit digest of each engineer's topic set by XOR-aggregating hashes, without collecting the set."""
    digest_parts = (
        F.hex(bit_xor(xxhash64(lit(salt), "topic_id"))) for salt in ("high", "low")
    )
    return (
        lookup_join(skills, components, "topic_id")
        .groupBy("engineer_id", "component")
        .agg(concat_ws("-", *digest_parts).alias("profile"), count("*").alias("skills"))
    )
