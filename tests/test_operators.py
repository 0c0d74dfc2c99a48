"""Test generic operators against plain Python reference results, using skewed keys and multiple partitions."""

import random
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, length

from tests.laws import group_members_by_key
from tests.support import bag, make_df, collect_rows
from ticketlens.operators.changes import diff_rows, update_where, upsert
from ticketlens.operators.components import connected_components, with_component
from ticketlens.operators.constraints import (
    apply_rules,
    check_foreign_key,
    check_primary_key,
)
from ticketlens.operators.joins import lookup_join, build_id_range_filter, tiled_join
from ticketlens.operators.periods import build_validity_periods
from ticketlens.operators.ranking import (
    CHUNK,
    with_range_chunks,
    with_position,
    with_random_position,
)
from ticketlens.operators.rows import get_latest_per_key, repeat

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed() -> list[tuple[int, int]]:
    rng = random.Random(1)
    return [
        (rng.choice([0, 0, 0, 1, 2]), member)
        for member in rng.sample(range(-(10**12), 10**12), 600)
    ]


def test_positions_follow_sort_order_across_chunks(spark, skewed):
    df = make_df(spark, skewed, "key int, member bigint")
    groups = group_members_by_key(skewed).items()
    expected = [
        (key, member, n)
        for key, members in groups
        for n, member in enumerate(sorted(members))
    ]
    assert bag(with_position(df, ["key"], ["member"])) == bag(expected)
    assert (
        with_range_chunks(df, ["key", "member"])
        .filter("key = 0")
        .select(CHUNK)
        .distinct()
        .count()
        > 2
    )


def test_random_positions_depend_on_seed_but_not_partitioning(spark, skewed):
    df = make_df(spark, skewed, "key int, member bigint")
    numbered_rows = bag(with_random_position(df, ["key"], "member", seed=1))
    group_sizes = Counter(key for key, _ in skewed)
    assert group_members_by_key((key, n) for key, _, n in numbered_rows) == {
        key: set(range(size)) for key, size in group_sizes.items()
    }
    assert numbered_rows == bag(
        with_random_position(df.repartition(3), ["key"], "member", seed=1)
    )
    assert numbered_rows != bag(with_random_position(df, ["key"], "member", seed=2))


def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "xxhash64(id) AS value"
    )
    summary_df = df.groupBy("key").agg(F.max("value").alias("highest"))

    def uses_skew_join(joined_df) -> bool:
        result = joined_df.groupBy("key").agg(count_if(expr("value = highest")))
        assert len(result.collect()) == 2000
        return "skew=true" in result._jdf.queryExecution().executedPlan().toString()

    assert uses_skew_join(lookup_join(df, summary_df, "key"))
    assert not uses_skew_join(df.join(summary_df, "key"))


def test_lookup_join_matches_int_to_bigint_keys_but_not_nulls(spark):
    df = make_df(spark, [(1,), (None,)], "key int")
    lookup_df = make_df(spark, [(1, "a"), (None, "b")], "key bigint, name string")
    assert bag(lookup_join(df, lookup_df, "key", "left")) == bag(
        [(1, "a"), (None, None)]
    )


def test_tiled_join_finds_every_pair_once(spark):
    left = (
        [(0, n) for n in range(23)]
        + [(1, n) for n in range(9)]
        + [(2, 0), (3, 0), (3, 0)]
    )
    right = (
        [(0, n) for n in range(14)]
        + [(2, n) for n in range(9)]
        + [(1, 0), (3, 0), (4, 0)]
    )
    pairs = tiled_join(
        make_df(spark, left, "key int, a int"),
        make_df(spark, right, "key int, b int"),
        ["key"],
        tile=4,
    )
    assert bag(pairs) == bag(
        (left_key, a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key == right_key
    )


def test_repeat_indexes_copies_across_blocks(spark):
    copies = repeat(
        make_df(spark, [(1,), (4,), (9,)], "times bigint"),
        col("times"),
        "copy",
        block=4,
    )
    assert bag(copies) == bag(
        (times, copy) for times in (1, 4, 9) for copy in range(times)
    )


def test_validity_periods_are_merged_across_chunks(spark):
    rng = random.Random(2)
    values = {
        "steady": ["a"] * 3 + [None] * 260 + ["a"],
        "restless": [rng.choice(["a", "a", "A", None]) for _ in range(240)],
        "single": [None],
    }
    rows = [
        (key, value, line // 50, line)
        for key, series in values.items()
        for line, value in enumerate(series)
    ]
    expected = []
    for key in values:
        starts = [
            next(run)
            for _, run in groupby(
                (row for row in rows if row[0] == key), lambda row: row[1]
            )
        ]
        for version, (start, next_start) in enumerate(
            pairwise([*starts, None]), start=1
        ):
            expected.append(
                (key, version, start[1], start[2], next_start and next_start[2])
            )
    observations_df = make_df(
        spark,
        rng.sample(rows, len(rows)),
        "key string, value string, time int, line int",
    )
    assert bag(
        build_validity_periods(observations_df, ["key"], "value", "time", "line")
    ) == bag(expected)


def test_with_component_handles_long_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(300), 300)
    memberships = [
        (node, link) for link, pair in enumerate(pairwise(chain)) for node in pair
    ]
    memberships += [(node, -1) for node in range(300, 400)] + [(400, -2), (400, -2)]
    nodes = spark.range(402).toDF("node")
    labelled_df = with_component(
        nodes, make_df(spark, memberships, "node bigint, link int"), "node", "link"
    )
    components = group_members_by_key(
        (component, node) for node, component in collect_rows(labelled_df)
    ).values()
    assert sorted(components, key=min) == [
        set(range(300)),
        set(range(300, 400)),
        {400},
        {401},
    ]


@pytest.mark.parametrize("task_edges", [0, 40])
def test_connected_components_are_independent_of_single_task_threshold(
    spark, task_edges
):
    edges = [
        *pairwise(random.Random(3).sample(range(200), 200)),
        *((node, 200) for node in range(200, 300)),
        (7, 7),
    ]
    labelled_df = connected_components(
        make_df(spark, edges, "one bigint, other bigint"), "one", "other", task_edges
    )
    components = group_members_by_key(
        (component, node) for node, component in collect_rows(labelled_df)
    ).values()
    assert sorted(components, key=min) == [set(range(200)), set(range(200, 300))]


def test_id_range_filter_covers_all_ids_and_excludes_largest_gaps(spark):
    ids = make_df(
        spark, zip([-(2**63), None, *range(1000, 1300), 9000, 2**63 - 1]), "id bigint"
    )
    other_ids = make_df(spark, zip([-5, 999, 5000, 9001]), "id bigint")
    assert ids.filter(build_id_range_filter(ids, "id", ranges=3)).count() == 303
    assert collect_rows(
        other_ids.filter(build_id_range_filter(ids, "id", ranges=3))
    ) == [(5000,)]
    assert other_ids.filter(build_id_range_filter(ids.limit(0), "id")).isEmpty()


def test_primary_key_check_ignores_already_invalid_rows(spark):
    rows = [(1, 7, "long"), (2, 7, "a"), (3, 7, "b"), (4, 8, "c"), (5, 8, "d")]
    df = make_df(spark, rows, "line int, key int, text string")
    flagged_df = apply_rules(
        df, {"long": length("text") > 1, "first": col("line") == 1}
    )
    checked_df = check_primary_key(
        flagged_df, col("key"), "line", make_df(spark, [(8,), (9,)], "key int")
    )
    assert dict(collect_rows(checked_df.select("line", "reasons"))) == {
        1: "long,first",
        2: None,
        3: "duplicate_key",
        4: "key_taken",
        5: "duplicate_key",
    }


def test_foreign_key_check_allows_nulls(spark):
    df = make_df(
        spark,
        [(1, None), (2, None), (None, None), (3, "earlier")],
        "key int, reasons string",
    )
    checked_df = check_foreign_key(
        df, make_df(spark, [(1,)], "key int"), "key", "orphan"
    )
    assert dict(collect_rows(checked_df)) == {
        1: None,
        2: "orphan",
        None: None,
        3: "earlier",
    }


def test_updates_and_upserts_are_null_safe(spark):
    schema = "key int, text string"
    target_df = make_df(spark, [(1, "a"), (2, None), (3, "c"), (4, "d")], schema)
    updated_df = update_where(target_df, col("text") < "c", {"text": "z"})
    assert bag(diff_rows(target_df, updated_df)) == bag([(1, "a", -1), (1, "z", 1)])
    merged_df = upsert(
        target_df, make_df(spark, [(2, None), (3, None), (5, None)], schema), "key"
    )
    assert [row[1:] for row in sorted(collect_rows(merged_df))] == [
        ("a", "unchanged"),
        (None, "unchanged"),
        (None, "updated"),
        ("d", "unchanged"),
        (None, "inserted"),
    ]


def test_get_latest_per_key_ranks_nulls_lowest(spark):
    df = make_df(
        spark,
        [(1, None, 9), (1, 5, 1), (1, 5, 2), (2, None, 3)],
        "key int, time int, line int",
    )
    assert bag(get_latest_per_key(df, ["key"], ["time", "line"])) == bag(
        [(1, 5, 2), (2, None, 3)]
    )
