"""Test that lookups remain efficient for tables with many shards and keys."""

import numpy as np

from tests.metrics import measured
from tests.support import collect_rows
from ticketlens.llm.support.arrays import mix64
from ticketlens.llm.support.lookups import BloomFilter, sum_tail_lookups


def test_sharded_lookup_results_are_not_shuffled_row_by_row(spark, many_partitions):
    tail_df = spark.range(100).selectExpr("id AS key", "id AS value")
    queries_df = spark.range(-1000, 1000).selectExpr(
        "5 * id AS row", "sequence(0L, 99L) AS keys"
    )
    with measured(spark) as metrics:
        sums_df = sum_tail_lookups(queries_df, tail_df, ["value"], shard_keys=2000)
    assert sorted(collect_rows(sums_df)) == [
        (5 * row, 4950) for row in range(-1000, 1000)
    ]
    assert 0 < metrics["shuffled_rows"] < 5000


def test_bloom_filter_has_low_false_positive_rate_with_40m_keys(spark):
    keys_df = spark.range(40_000_000, numPartitions=8).selectExpr("xxhash64(id) AS key")
    bloom_filter = BloomFilter(keys_df)
    assert bloom_filter.passes(
        keys_df.filter("key % 1001 = 0").toArrow()["key"].to_numpy()
    ).all()
    assert bloom_filter.passes(mix64(np.arange(100_000))).mean() < 0.05
