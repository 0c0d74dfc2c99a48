"""Check that allocation does not broadcast data that scales with the number of tickets."""

from ticketlens.allocation.authors import assign_first_fit
from ticketlens.allocation.teams import form_teams
from ticketlens.model import BUG
from ticketlens.scratch import sized


def test_seats_of_small_pool_are_not_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "200k"})
    tickets = spark.range(60_000).selectExpr("id AS ticket_id", "id % 2 AS topic_id")
    pools = sized(
        spark.range(3000).selectExpr(
            "id % 2 AS topic_id", "string(id) AS engineer_id", "20 AS spare"
        )
    )
    pairs = form_teams(tickets, pools)
    plan = pairs._jdf.queryExecution().executedPlan().toString().splitlines()
    assert "Broadcast" not in next(line for line in plan if "Join" in line)
    assert pairs.count() == 3000 * 20


def test_quota_blocks_of_small_user_table_are_not_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "200k"})
    tickets = spark.range(60_000).selectExpr("id AS ticket_id", f"'{BUG}' AS kind")
    users = spark.range(2000).selectExpr(
        "string(id) AS user_id", f"'{BUG}' AS kind", "24 * id AS first"
    )
    pairs = assign_first_fit(
        tickets, sized(users.selectExpr("*", "first + 23 AS last"))
    )
    plan = pairs._jdf.queryExecution().executedPlan().toString().splitlines()
    assert "Broadcast" not in next(line for line in plan if "Join" in line)
    assert (
        pairs.count()
        == pairs.filter("bigint(user_id) = ticket_id DIV 24").count()
        == 2000 * 24
    )
