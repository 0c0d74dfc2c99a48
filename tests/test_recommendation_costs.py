"""Tests for computing recommendations in blocks of tickets. All ticket text is synthetic."""

import random

import pytest
from pyspark.sql import SparkSession

from tests.metrics import measured
from tests.support import bag, make_tracker
from ticketlens.learning.recommendations import recommend_engineers
from ticketlens.model import BUG, Tracker


def office(spark: SparkSession, num_tickets: int, word_counts: range) -> Tracker:
    """Build a tracker with two topics sharing five engineers and assignments heavily skewed to the first engineer."""
    rng = random.Random(0)
    vocabulary = "red cola pago mapa".split()
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.choice(word_counts)))
        for _ in range(num_tickets)
    ]
    return make_tracker(
        spark,
        tickets=[
            (ticket_id, ticket_id % 2, None, BUG, text)
            for ticket_id, text in enumerate(texts)
        ],
        engineers=list(zip("abcde")),
        engineer_topics=[(topic, engineer) for topic in (0, 1) for engineer in "abcde"],
        ticket_engineers=[
            (rng.choice("aaaaabcd"), ticket_id) for ticket_id in range(num_tickets // 3)
        ],
    )


def test_shuffled_row_count_is_below_total_word_count(spark, many_partitions):
    with measured(spark) as metrics:
        assert (
            recommend_engineers(office(spark, 3000, range(30, 31))).count() == 3 * 2000
        )
    assert 0 < metrics["shuffled_rows"] < 3000 * 30


@pytest.mark.parametrize("count", [1, 7])
def test_recommendations_are_independent_of_block_size(spark, count):
    tracker = office(spark, 120, range(7))
    small_block_results = bag(recommend_engineers(tracker, count, block_tickets=8))
    assert small_block_results == bag(recommend_engineers(tracker, count))
    assert len(small_block_results) == 80 * min(count, 5)
