"""Test weighted MinHash against brute-force pairwise weighted Jaccard similarity."""

import math
import random
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    label_connected_components,
    vocabulary,
)
from tests.support import bag, make_df, collect_rows
from ticketlens.llm.minhash.classes import drop_near_duplicates, cluster_near_duplicates
from ticketlens.llm.minhash.sketches import WeightedMinHashSampler
from ticketlens.llm.minhash.verification import find_similar_components
from ticketlens.llm.support.arrays import mix64

WORDS = vocabulary(5000)


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        rng.choice(WORDS) if i in positions else word for i, word in enumerate(words)
    ]


def find_similar_pairs(texts: list[list[str]]) -> list[tuple[int, int]]:
    shingle_counts = [
        Counter(zip(*(words[offset:] for offset in range(5)))) for words in texts
    ]
    doc_freq = Counter(shingle for counts in shingle_counts for shingle in counts)
    weights = [
        Counter(
            {
                key: (1 + math.log(n)) * (2 - math.log(doc_freq[key], len(texts)))
                for key, n in counts.items()
            }
        )
        for counts in shingle_counts
    ]
    pairs = combinations(enumerate(weights), 2)
    return [
        (a, b)
        for (a, left), (b, right) in pairs
        if (left & right).total() >= 0.8 * (left | right).total()
    ]


@pytest.mark.parametrize("size", [20, 3000])
def test_sample_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedMinHashSampler(bands=200)
    keys = mix64(np.arange(size))
    left, right = rng.uniform(0.5, 4, (2, size)).astype(np.float32)
    similarity = np.minimum(left, right)[5:].sum() / (
        np.maximum(left, right)[5:].sum() + left[:5].sum()
    )
    match_rate = (
        sampler.samples(keys, left) == sampler.samples(keys[5:], right[5:])
    ).mean()
    assert match_rate == pytest.approx(similarity, abs=0.05)


def test_clusters_match_connected_components_of_similar_pairs(spark, many_partitions):
    rng = random.Random(0)
    texts = [rng.choices(WORDS, k=rng.randint(60, 200)) for _ in range(25)]
    texts += [
        replace_random_words(rng, texts[i % 20], rng.randint(1, 6)) for i in range(50)
    ]
    texts += [
        replace_random_words(rng, texts[0], rng.randint(1, 5)) for _ in range(60)
    ] + [texts[1]] * 30
    texts += [texts[2] + rng.choices(WORDS, k=60) for _ in range(10)]
    texts += [texts[3][:6] * 30 + texts[4], texts[3][:6] * 30]
    texts += accumulate(
        range(12),
        lambda words, _: replace_random_words(rng, words, 1),
        initial=texts[24],
    )
    labels = label_connected_components(len(texts), find_similar_pairs(texts))
    clusters_df = cluster_near_duplicates(
        make_corpus_df(spark, enumerate(map(" ".join, texts))), tile_shingles=3000
    )
    expected = [
        (i, labels.index(label), labels.count(label), labels.index(label) == i)
        for i, label in enumerate(labels)
    ]
    assert sorted(collect_rows(clusters_df.drop("digest"))) == expected
    assert 30 < len(set(labels)) < len(set(map(tuple, texts))) - 30


def test_links_bucket_members_when_none_is_similar_to_hub(spark):
    def make_profile(node: int, first_key: int) -> tuple:
        return (
            node,
            list(range(first_key, first_key + 20)),
            [1.0] * 20,
            [7],
            float(node),
        )

    rows = [
        make_profile(0, 900),
        *(make_profile(node, 2 * node) for node in range(1, 9)),
        make_profile(9, 500),
        make_profile(10, 501),
    ]
    schema = "node bigint, keys array<bigint>, weights array<float>, buckets array<bigint>, rarity double"
    components = dict(
        collect_rows(
            find_similar_components(
                make_df(spark, rows, schema), 0.8, tile_shingles=500
            )
        )
    )
    assert (
        sorted(Counter(components.values()).values()) == [1, 2, 8]
        and components[9] == components[10]
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_doc = random.Random(1).choices(WORDS, k=200_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "Two words"),
        (2, "two, WORDS!"),
        (3, "..."),
        (4, " ".join(long_doc)),
        (5, " ".join(long_doc[9:])),
    ]
    docs_df = make_corpus_df(spark, [*rows, (None, "two words")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert bag(deduplicated_df.select("doc_id", "text")) == bag(
        {row for row in rows if row[0] not in (-1, 2, 5)}
    )
