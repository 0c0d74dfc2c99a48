"""Check that counting row occurrences scales by adding tasks rather than increasing task size."""

from tests.metrics import measured
from tests.support import bag, make_df
from ticketlens.operators.changes import diff_rows
from ticketlens.operators.rows import count_row_occurrences


def test_task_memory_does_not_scale_with_table_size(spark):
    def measure_task_memory(num_rows: int) -> float:
        with measured(spark) as metrics:
            changes = bag(
                diff_rows(
                    spark.range(0, num_rows, 1, 1), spark.range(1, num_rows + 1, 1, 1)
                )
            )
        assert changes == bag([(0, -1), (num_rows, 1)])
        return metrics["task_memory"]

    assert 0 < measure_task_memory(4_000_000) < 1.25 * measure_task_memory(1_000_000)


def test_duplicates_are_counted_across_partitions_with_null_safe_equality(spark):
    links = [("a", 1)] * 3 + [(None, 1)] * 2 + [("a", None), (None, None)]
    df = make_df(spark, links, "ticket_authors").repartition(4)
    assert bag(count_row_occurrences(df, rows_per_task=1)) == bag(
        [("a", 1, 3), (None, 1, 2), ("a", None, 1), (None, None, 1)]
    )
    assert bag(diff_rows(df, df.distinct())) == bag([("a", 1, -2), (None, 1, -1)])
    assert count_row_occurrences(df.limit(0)).isEmpty()
