"""Check that comparing trackers shuffles column values only for records that differ."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tests.metrics import measured
from tests.support import bag, make_df, collect_rows, make_tracker
from ticketlens.maintenance.comparison import compare_trackers
from ticketlens.model import Tracker


def test_equal_records_are_not_shuffled(spark, many_partitions):
    def make_users_tracker(users: DataFrame) -> Tracker:
        return Tracker(
            lambda table: users if table == "users" else make_df(spark, [], table)
        )

    old_df = spark.range(20_000).selectExpr(
        "string(id) user_id", "sha2(user_id, 512) user_name", "md5(user_id) email"
    )
    new_df = old_df.withColumn("email", expr("if(user_id = '7', NULL, email)"))
    with measured(spark) as metrics:
        differences = collect_rows(
            compare_trackers(make_users_tracker(old_df), make_users_tracker(new_df))
        )
    assert differences == [("users", "7", None, "changed", 1, 1, "email")]
    assert 0 < metrics["shuffled_bytes"] < 2 * 20_000 * 64


def test_detects_text_shifted_between_adjacent_columns(spark):
    old = [
        ("a", "xy", "z"),
        ("b", None, ""),
        ("c", "-", None),
        (None, "x", "y"),
        ("d", "x", "y"),
        ("d", "x", "y"),
    ]
    new = [
        ("a", "x", "yz"),
        ("b", "", None),
        ("c", None, "-"),
        (None, "y", "x"),
        ("d", "y", "x"),
        ("d", "y", "x"),
    ]
    differences = compare_trackers(
        make_tracker(spark, users=old), make_tracker(spark, users=new)
    )
    assert bag(differences.select("key_1", "changed_columns")) == bag(
        (k, "user_name,email") for k in [*"abcd", None]
    )
