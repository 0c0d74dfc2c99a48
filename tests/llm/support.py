"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

# Null, empty, whitespace-only and non-alphabetic texts, rare characters, a null id, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (-4, "?! 123"),
    (-5, "\x00 \N{BEETLE}\N{NO-BREAK SPACE}İß e\N{COMBINING ACUTE ACCENT} \x1c"),
    (None, "a text without any id"),
    (-6, "the very same row twice"),
    (-6, "the very same row twice"),
    (-6, "another text under that id"),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count digest key label matches node part rank row score stream toxic".split()
)


def vocabulary(
    size: int, alphabet: str = "abcdefghijklmnop", seed: int = 0
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(size)]


def generate_text(rng: random.Random, words: list[str], num_words: int) -> str:
    """Generate text with Zipf-like word frequencies, as in natural language."""
    return " ".join(
        words[int(len(words) ** rng.random()) - 1] for _ in range(num_words)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'clutter' AS {name}" for name in CONFLICTING_COLUMNS))


def make_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return add_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def label_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[Hashable]:
    """Return a component label for each node. Two nodes share a label if and only if they are connected."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        if (old_label := labels[src]) != (new_label := labels[dst]):
            labels = [new_label if label == old_label else label for label in labels]
    return labels
