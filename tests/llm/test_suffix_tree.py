"""Test the DataFrame-based suffix tree against an in-memory reference that scores one token at a time."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text, vocabulary
from tests.support import collect_rows
from ticketlens.llm.suffix_tree import score_texts, train_tree

END = None


def tokens_of(text: str | None) -> list:
    return [
        END,
        *re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        ),
        END,
    ]


class ReferenceSuffixTree:
    def __init__(
        self, texts: list[str | None], depth: int = 3, min_count: int = 5
    ) -> None:
        self.depth = depth
        self.after = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            for i in range(1, len(tokens)):
                for length in range(min(depth, i) + 1):
                    self.after[tuple(tokens[i - length : i])][tokens[i]] += 1
        self.frequent = {
            context: {
                token: (n - 0.75) / counts.total()
                for token, n in counts.items()
                if n >= min_count
            }
            for context, counts in self.after.items()
        }
        significant = [
            context
            for context, probs in self.frequent.items()
            if context and probs and self.passes(context)
        ]
        self.states = {
            context[start:] for context in significant for start in range(len(context))
        }

    def passes(self, context: tuple) -> bool:
        pairs = (
            (self.chance(context, token), self.chance(context[1:], token))
            for token in [*self.after[()], "\n"]
        )
        count = self.after[context].total()
        return 2 * count * sum(p * math.log(p / q) for p, q in pairs) > len(
            self.frequent[context]
        ) * math.log(count)

    def chance(self, context: tuple, token) -> float:
        if not context:
            return (self.after[()][token] + 1) / (
                self.after[()].total() + len(self.after[()]) + 1
            )
        discounted_probs = self.frequent[context]
        if token in discounted_probs:
            return discounted_probs[token]
        lower_order_mass = sum(
            self.chance(context[1:], frequent_token)
            for frequent_token in discounted_probs
        )
        return (
            self.chance(context[1:], token)
            * (1 - sum(discounted_probs.values()))
            / (1 - lower_order_mass)
        )

    def row(self, doc_id: int | None, text: str | None) -> tuple:
        tokens = tokens_of(text)
        unigram_score = 0
        score = 0
        for i, token in enumerate(tokens[1:], start=1):
            suffixes = (
                tuple(tokens[start:i]) for start in range(max(i - self.depth, 0), i)
            )
            score += math.log10(
                self.chance(
                    next((suffix for suffix in suffixes if suffix in self.states), ()),
                    token,
                )
            )
            unigram_score += math.log10(self.chance((), token))
        in_vocab_count = sum(token in self.after[()] for token in tokens[1:])
        return (
            doc_id,
            len(tokens) - 1,
            in_vocab_count,
            pytest.approx(unigram_score),
            pytest.approx(score),
        )


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rng = random.Random(0)
    words = [*vocabulary(25), "if not now", "but not here", "É", "é", "Up", "up"]
    rng.shuffle(words)
    return [
        *(
            (doc_id, generate_text(rng, words, rng.randint(0, 60)))
            for doc_id in range(150)
        ),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def tree(spark, training):
    return train_tree(make_corpus_df(spark, training))


def test_states_are_significant_contexts_and_their_suffixes(tree, training):
    reference = ReferenceSuffixTree([text for _, text in training])
    assert dict(collect_rows(tree.states.groupBy("depth").count())) == Counter(
        map(len, reference.states)
    )
    assert ("if", "not") in reference.states and len(reference.states) < sum(
        map(bool, reference.frequent.values())
    ) / 2
    assert (tree.train_tokens, tree.vocabulary) == (
        reference.after[()].total(),
        len(reference.after[()]),
    )


@pytest.mark.parametrize("head_rows", [0, 20, 10_000])
def test_scores_use_longest_suffix_regardless_of_broadcast_size(
    spark, tree, training, head_rows
):
    rows = [
        *training,
        (1000, "unseen words, but not here"),
        (1001, "if not now " * 3000),
    ]
    reference = ReferenceSuffixTree([text for _, text in training])
    actual = collect_rows(score_texts(make_corpus_df(spark, rows), tree, head_rows))
    expected = [reference.row(*row) for row in rows]
    assert len(actual) == len(expected) and all(row in actual for row in expected)


def test_tree_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    tree = train_tree(make_corpus_df(spark, []))
    assert collect_rows(
        score_texts(make_corpus_df(spark, [(1, "two words")]), tree)
    ) == [(1, 3, 0, 0.0, 0.0)]
