"""Tests that resuming a load from a corrected feed does not broadcast the rows already stored."""

import pytest

from tests.support import collect_rows
from ticketlens.ingest import loading
from ticketlens.model import USER_FEED


@pytest.fixture
def anti_joins(spark, monkeypatch) -> list[str]:
    """Capture the physical plan node of each anti join created during the test."""
    dataframe_cls = type(spark.range(0))
    plan_nodes = []
    original_join = dataframe_cls.join

    def join_and_record_plan(df, other, on=None, how=None):
        joined = original_join(df, other, on, how)
        if how == "left_anti":
            plan_lines = (
                joined._jdf.queryExecution().sparkPlan().toString().splitlines()
            )
            plan_nodes.extend(line for line in plan_lines if "LeftAnti" in line)
        return joined

    monkeypatch.setattr(dataframe_cls, "join", join_and_record_plan)
    return plan_nodes


def test_resumed_load_does_not_broadcast_existing_records(spark, store, anti_joins):
    # These users are synthetic test data.
    users = spark.range(1000).selectExpr(
        "id AS line_no",
        "string(id) AS user_id",
        "if(id = 900, NULL, 'Ana') AS user_name",
        "'ana@mail.test' AS email",
    )
    corrected_users = users.fillna("Ana")
    assert loading.load_until_error(store, USER_FEED, users, "first") == 900
    assert loading.load_until_error(store, USER_FEED, corrected_users, "mended") is None
    assert sorted(collect_rows(store.read("users"))) == sorted(
        collect_rows(corrected_users.drop("line_no"))
    )
    assert anti_joins
    assert not [join for join in anti_joins if "Broadcast" in join]


def test_resumed_load_does_not_broadcast_existing_skills(spark, store, anti_joins):
    engineers = spark.range(1000).selectExpr(
        "id AS line_no", "string(id) AS engineer_id", "string(id % 2) AS skills"
    )
    links = engineers.selectExpr("bigint(skills) AS topic_id", "engineer_id")
    store.append(
        {
            "engineers": engineers.select("engineer_id"),
            "topics": spark.range(2).toDF("topic_id"),
        }
    )
    store.append({"engineer_topics": links.filter("engineer_id < 900")}, "first")
    loading.load_skills(store, engineers, "mended")
    assert sorted(collect_rows(store.read("engineer_topics"))) == sorted(
        collect_rows(links)
    )
    assert anti_joins
    assert not [join for join in anti_joins if "Broadcast" in join]
