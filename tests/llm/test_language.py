"""Test language identification and span segmentation on synthetic languages."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.support import make_corpus_df, generate_text, vocabulary
from tests.support import make_df
from ticketlens.llm.language import (
    viterbi_decode,
    identify_language,
    train_language_model,
)

ALPHABETS = {
    "aa": "abcdeiklmno",
    "bb": "aeinorstuvz",
    "cy": "абвгдежзик",
    "ha": "山水火木金土日月",
}
LANGUAGES = {lang: vocabulary(500, alphabet) for lang, alphabet in ALPHABETS.items()}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, words, 80), lang)
        for lang, words in LANGUAGES.items()
        for _ in range(30)
    ]
    rows += [(None, "aa"), ("123", "no letters"), ("unlabelled", None)]
    return train_language_model(
        make_df(spark, rows, "text string, lang string").repartition(3)
    )


def predict_languages(spark, model, texts):
    rows = (
        make_corpus_df(spark, enumerate(texts))
        .select("doc_id", identify_language(model))
        .collect()
    )
    return [prediction for _, prediction in sorted(rows)]


def test_viterbi_finds_optimal_path_for_each_text():
    rng = np.random.default_rng(0)
    offsets = np.cumsum([0, *[1, 6, 3, 7, 2] * 6])
    scores = rng.normal(0, 2, (offsets[-1], 3))
    scores[rng.random(len(scores)) < 0.2, 0] = -np.inf
    labels = viterbi_decode(scores, offsets, 1.5)
    for start, end in pairwise(offsets):
        paths = np.array(list(product(range(3), repeat=end - start)))
        path_scores = scores[np.arange(start, end), paths].sum(axis=1) - 1.5 * (
            np.diff(paths) != 0
        ).sum(axis=1)
        assert labels[start:end].tolist() == paths[path_scores.argmax()].tolist()


def test_predicts_language_of_held_out_texts(spark, model):
    rng = random.Random(1)
    expected_langs = list(LANGUAGES) * 20
    predictions = predict_languages(
        spark,
        model,
        [generate_text(rng, LANGUAGES[lang], 8) for lang in expected_langs],
    )
    assert model.languages == list(LANGUAGES)
    assert [pred.lang for pred in predictions] == expected_langs and all(
        0.9 < pred.score <= 1 for pred in predictions
    )


def test_splits_mixed_text_at_language_boundaries(spark, model):
    rng = random.Random(2)
    segments = [
        (lang, generate_text(rng, LANGUAGES[lang], num_words))
        for lang, num_words in (("aa", 20), ("bb", 30_000), ("cy", 1))
    ]
    text = "\N{BEETLE} " + ". ".join(segment for _, segment in segments)
    (prediction,) = predict_languages(spark, model, [text])
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == segments
    assert prediction.lang == "bb" and 0.99 < prediction.score < 1


def test_switch_penalty_suppresses_single_loanword_but_not_script_change(spark, model):
    base_text = generate_text(random.Random(3), LANGUAGES["aa"], 20)
    loanword_pred, mixed_script_pred = predict_languages(
        spark, model, [f"{base_text} zut {base_text}", f"{base_text}山{base_text}"]
    )
    assert [span.lang for span in loanword_pred.spans] == ["aa"]
    assert [span.lang for span in mixed_script_pred.spans] == ["aa", "ha", "aa"]


def test_returns_undetermined_for_non_alphabetic_text_or_empty_model(spark, model):
    *non_alphabetic_preds, greek_pred = predict_languages(
        spark,
        model,
        [None, "", "12 ?! \N{BEETLE}", "\N{COMBINING ACUTE ACCENT}", "αβγ"],
    )
    assert non_alphabetic_preds == [("und", 0, [])] * 4 and greek_pred[:2] == (
        "aa",
        0.25,
    )
    empty_model = train_language_model(make_df(spark, [], "text string, lang string"))
    assert predict_languages(spark, empty_model, ["some words"]) == [("und", 0, [])]
