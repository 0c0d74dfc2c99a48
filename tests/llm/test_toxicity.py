"""Test the toxicity classifier on held-out texts. The insults are made-up words."""

import random

import pytest

from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text, vocabulary
from tests.support import bag, make_df, collect_rows
from ticketlens.llm.toxicity import drop_toxic, toxicity_score, train_toxicity_model

WORDS = vocabulary(2000)
INSULTS = ["gobdolk", "fleemop", "knibbock"]


def make_labelled_rows(num_rows: int, seed: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(seed), []
    for doc_id in range(num_rows):
        insult = (
            rng.choice(INSULTS) + rng.choice(["", "s", "!!"]) if doc_id % 5 == 0 else ""
        )
        text = f"{generate_text(rng, WORDS, rng.randint(5, 200))} {insult} {generate_text(rng, WORDS, 10)}"
        rows.append(
            (doc_id, text.upper() if doc_id % 7 == 0 else text, int(bool(insult)))
        )
    return rows


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, toxic int")


def train_model(spark, rows, **options):
    docs_df = make_corpus_df(spark, [*(row[:2] for row in rows), *EDGE_CASE_ROWS])
    labels = [
        *(row[::2] for row in rows),
        (-1, 0),
        (-2, None),
        (None, 1),
        (-6, 0),
        (-6, 0),
        (-99, 1),
    ]
    return train_toxicity_model(docs_df, make_labels_df(spark, labels), **options)


def score_rows(spark, model, rows) -> list[float]:
    return [
        score
        for _, score in sorted(
            collect_rows(
                make_corpus_df(spark, rows).select("doc_id", toxicity_score(model))
            )
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, make_labelled_rows(400, seed=0))


def test_classifies_held_out_texts_correctly(spark, model):
    rows = make_labelled_rows(200, seed=1)
    assert [
        score >= 0.5 for score in score_rows(spark, model, (row[:2] for row in rows))
    ] == [row[2] for row in rows]


def test_model_fitted_on_sample_classifies_correctly(spark):
    model = train_model(spark, make_labelled_rows(400, seed=0), max_values=1500)
    rows = make_labelled_rows(50, seed=1)
    assert [
        score >= 0.5 for score in score_rows(spark, model, (row[:2] for row in rows))
    ] == [row[2] for row in rows]


def test_long_text_is_flagged_only_when_insults_are_appended(spark, model):
    long_text = generate_text(random.Random(2), WORDS, 250_000)
    clean_score, toxic_score = score_rows(
        spark, model, [(1, long_text), (2, f"{long_text} {' '.join(INSULTS)}")]
    )
    assert clean_score < 0.5 <= toxic_score


def test_drop_toxic_preserves_edge_case_rows(spark, model):
    docs_df = make_corpus_df(spark, [*EDGE_CASE_ROWS, (1, "you gobdolk")])
    assert bag(drop_toxic(docs_df, model)) == bag(docs_df.filter("NOT doc_id <=> 1"))


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 1)], 2 / 3)]
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, labels, score):
    rows = [(1, "some words"), (2, "other words"), (3, None)]
    model = train_toxicity_model(
        make_corpus_df(spark, rows), make_labels_df(spark, labels)
    )
    assert score_rows(spark, model, rows) == [pytest.approx(score)] * 3
