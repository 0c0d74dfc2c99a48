import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text, vocabulary
from tests.support import collect_rows
from ticketlens.llm.support.arrays import mix64
from ticketlens.llm.support.counting import KeyCounter
from ticketlens.llm.support.logistic import SparseMatrix, fit_logistic, logistic
from ticketlens.llm.support.lookups import split_table, sum_tail_lookups
from ticketlens.llm.support.texts import Texts, character_ngrams, letters_and_digits

fast_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def reference_tokenize(text: str) -> list[str]:
    return "".join(
        character.lower()[0] if character.isalnum() else " " for character in text
    ).split()


@fast_settings
@given(st.lists(st.text("aAb1 ,\n\N{BEETLE}ñ", max_size=12), max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(strings):
    words = Texts(strings).words(letters_and_digits)
    expected = [reference_tokenize(text) for text in strings]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    pairs = set(zip(words.hashes.tolist(), sum(expected, [])))
    assert len(pairs) == len(set(words.hashes.tolist())) == len(set(sum(expected, [])))


def test_character_ngrams_include_but_never_cross_word_boundaries():
    texts = Texts(["ab c"])
    padded = "\nab c\n"
    ngrams = [
        [padded[start : start + size] for start in np.flatnonzero(in_word)]
        for size, (_, in_word) in enumerate(
            character_ngrams(texts.translate(letters_and_digits), range(1, 5), 20), 1
        )
    ]
    assert ngrams == [
        ["a", "b", "c"],
        ["\na", "ab", "b ", " c", "c\n"],
        ["\nab", "ab ", " c\n"],
        ["\nab "],
    ]


def test_fit_logistic_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(300, 12)) * (rng.random((300, 12)) < 0.3)
    labels = rng.random(300) < logistic(dense @ rng.normal(size=12) - 1)
    weights, intercept = fit_logistic(
        SparseMatrix(*dense.nonzero(), dense[dense != 0], 300, 12), labels, penalty=2
    )
    residuals = logistic(dense @ weights + intercept) - labels
    assert np.abs([*(dense.T @ residuals + 2 * weights), residuals.sum()]).max() < 0.05


def test_key_counts_are_exact_across_chunks_and_partitions(spark, many_partitions):
    rng, words = random.Random(0), vocabulary(3000)
    rows = [
        *(
            (doc_id, generate_text(rng, words, 400_000 if doc_id == 0 else 50))
            for doc_id in range(40)
        ),
        *EDGE_CASE_ROWS,
    ]
    counts_df = KeyCounter(make_corpus_df(spark, rows)).count(
        lambda texts: [texts.words(letters_and_digits).hashes], ["key"]
    )
    expected = Counter(
        Texts([text or "" for _, text in rows])
        .words(letters_and_digits)
        .hashes.tolist()
    )
    assert sorted(collect_rows(counts_df)) == sorted(expected.items())


def test_split_table_respects_head_limit_and_preserves_all_keys(spark):
    lookup_df = spark.range(1, 5001).selectExpr(
        "xxhash64(id) AS key", "5000 DIV id AS count"
    )
    head, tail_df = split_table(lookup_df, head_rows=100)
    indices, in_tail = head.find(lookup_df.toArrow()["key"].to_numpy())
    assert 50 < (indices >= 0).sum() <= 100 and indices[0] >= 0
    assert ((indices >= 0) ^ in_tail).all() and in_tail.sum() == tail_df.count()
    assert head.find(mix64(np.arange(10_000)))[1].mean() < 0.01


def test_each_tail_lookup_is_summed_once_despite_key_skew(spark, many_partitions):
    tail_df = spark.range(-50, 50).selectExpr("id AS key", "id + 100 AS value")
    queries_df = spark.range(2000).selectExpr(
        "id AS row", "array(-7, -7, id % 100 - 50, 999) AS keys"
    )
    sums_df = sum_tail_lookups(queries_df, tail_df, ["value"], shard_keys=200)
    assert sorted(collect_rows(sums_df)) == [
        (row_id, 2 * 93 + row_id % 100 + 50) for row_id in range(2000)
    ]
