"""Tests that the duplicate-key and existing-key checks run in separate tasks."""

from pyspark.sql.functions import col

from tests.metrics import measured
from tests.support import make_df, collect_rows
from ticketlens.operators.constraints import DUPLICATE_KEY, KEY_TAKEN, check_primary_key


def test_no_task_holds_buffers_for_both_key_checks(spark, many_partitions):
    df = spark.range(1100).selectExpr(
        "id AS line", "id % 1000 AS key", "string(NULL) AS reasons"
    )
    with measured(spark) as sort_metrics:
        df.sortWithinPartitions("key").collect()
    with measured(spark) as check_metrics:
        reasons_by_line = dict(
            collect_rows(
                check_primary_key(df, col("key"), "line", spark.range(50, 200)).drop(
                    "key"
                )
            )
        )
    conflicts = dict.fromkeys(range(50, 200), KEY_TAKEN)
    duplicates = dict.fromkeys(range(1000, 1100), DUPLICATE_KEY)
    assert reasons_by_line == dict.fromkeys(range(1000)) | conflicts | duplicates
    assert 0 < check_metrics["task_memory"] < 4 * sort_metrics["task_memory"]


def test_null_keys_never_conflict(spark, many_partitions):
    df = make_df(
        spark, [(1, None), (2, None), (3, 7)], "line int, key int, reasons string"
    )
    checked_df = check_primary_key(
        df, col("key"), "line", make_df(spark, [(None,), (7,)], "key int")
    )
    assert sorted(collect_rows(checked_df.drop("key"))) == [
        (1, None),
        (2, None),
        (3, KEY_TAKEN),
    ]
