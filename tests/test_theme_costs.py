"""Tests for block-wise clustering of bugs into themes. The ticket texts are synthetic."""

import random
from itertools import product

from tests.metrics import measured
from tests.support import bag, make_df
from ticketlens.learning.themes import cluster_bug_themes
from ticketlens.model import BUG

WORDS = ["".join(letters) for letters in product("bcdfg", repeat=3)]


def bugs(num_bugs: int, words_per_bug: int) -> list[tuple]:
    rng = random.Random(0)
    return [
        (n, 0, None, BUG, " ".join(rng.sample(WORDS[n % 3 :: 3], words_per_bug)))
        for n in range(num_bugs)
    ]


def test_clustering_shuffles_fewer_rows_than_total_word_count(spark, many_partitions):
    with measured(spark) as metrics:
        assert (
            cluster_bug_themes(make_df(spark, bugs(3000, 30), "tickets"))
            .dropna()
            .count()
            == 3000
        )
    assert 0 < metrics["shuffled_rows"] < 3000 * 30


def test_themes_are_independent_of_block_size(spark):
    rows = bugs(90, 12)
    edge_cases = [
        rows[0],
        (None, *rows[1][1:]),
        (90, None, *rows[2][2:]),
        (91, 0, None, BUG, "suelta"),
        (92, 0, None, BUG),
    ]
    tickets = make_df(spark, rows + edge_cases, "tickets")
    assert bag(cluster_bug_themes(tickets, block_bugs=7)) == bag(
        cluster_bug_themes(tickets)
    )
