"""Test the PII rules and BiLSTM-CRF tagger, separately and combined. All addresses and numbers are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text, vocabulary
from tests.support import bag, make_df, collect_rows
from ticketlens.llm.pii.detection import detect_pii, redact_pii, predict_spans
from ticketlens.llm.pii.labelling import generate_labelled_excerpts
from ticketlens.llm.pii.network import BiLstmCrf
from ticketlens.llm.pii.rules import SPANS_TYPE, rule_spans
from ticketlens.llm.pii.training import train_tagger
from ticketlens.llm.support.texts import Texts

WORDS = vocabulary(3000, "abcdefghijklmnopqrstuvwxyzé")
PII_FRAGMENTS = [
    *"a@.+- (9\N{ARABIC-INDIC DIGIT ONE}",
    "b.c",
    "1.",
    "255",
    "256",
    "007",
    "4111",
    "1" * 12,
    "+1 555",
    "@d.e",
]


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 16 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def tagger(spark) -> BiLstmCrf:
    rng = random.Random(0)
    rows = [
        (doc_id, ". ".join(generate_text(rng, WORDS, 12) for _ in range(8)))
        for doc_id in range(200)
    ]
    return train_tagger(
        generate_labelled_excerpts(make_corpus_df(spark, [*rows, *EDGE_CASE_ROWS]))
    )


def make_random_network(seed: int, kinds: int = 1) -> BiLstmCrf:
    rng = np.random.default_rng(seed)
    return BiLstmCrf(
        *(
            rng.normal(0, 0.7, param.shape)
            for param in BiLstmCrf.untrained(kinds, 3, 2, rng)
        )
    )


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=14).map("".join))
def test_rule_spans_match_reference_rules(text):
    assert rule_spans(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rules_run_in_linear_time_on_long_repetitive_input():
    runs = ["a" * 10**6 + "@", "1" * 10**6 + ".1.1.1", "@a" * 10**5, "+1" + " " * 10**6]
    assert rule_spans(" x ".join([*runs, "0" * 5000 + ".1.1.1"]))[0].kind == "ip"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = make_random_network(0, kinds=2)
    symbols = rng.integers(6, size=(7, 4))
    tags = rng.integers(5, size=(7, 4))
    _, gradients = network.gradients(symbols, tags, margin=1.0)
    for name, param, gradient in zip(network._fields, network, gradients):
        delta = 1e-6 * rng.normal(size=param.shape)
        perturbed_models = (
            network._replace(**{name: param + step}) for step in (delta, -delta)
        )
        loss_plus, loss_minus = (
            model.gradients(symbols, tags, margin=1.0)[0] for model in perturbed_models
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        ), name


@pytest.mark.parametrize("seed", range(10))
def test_decoding_finds_best_path_and_prunes_only_outside_tags(seed):
    network = make_random_network(seed)
    emissions = np.random.default_rng(seed).normal(0, 2, (8, 3)) + [2, 0, 0]
    paths = np.pad(list(product(range(3), repeat=8)), ((0, 0), (1, 1)))
    path_scores = emissions[range(8), paths[:, 1:-1]].sum(axis=1)
    path_scores += network.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    best_path = paths[path_scores.argmax(), 1:-1]
    assert (
        network.best_tags(np.tile(emissions, (2, 1)), np.array([0, 8])).tolist()
        == best_path.tolist() * 2
    )
    assert not best_path[network.surely_outside(emissions[:, :, None])[:, 0]].any()


def test_tagger_detects_formats_missed_by_rules_as_single_spans_across_windows(tagger):
    pii_examples = [
        ("email", "maria [at] example [dot] org"),
        ("ip", "192[.]0[.]2[.]44"),
        ("card", "4111.1111.1111.1111"),
        ("phone", "(202) 555-0143"),
    ]
    rng = random.Random(1)
    cases = [(start, *pii_examples[start % 4]) for start in range(225, 265)]
    texts = [
        f"{generate_text(rng, WORDS, 99)[: start - 2]}x {value} {generate_text(rng, WORDS, 70)}"
        for start, _, value in cases
    ]
    assert not any(map(rule_spans, texts))
    assert predict_spans(tagger, Texts(texts)) == [
        [(kind, start, start + len(value))] for start, kind, value in cases
    ]


def test_tagger_ignores_prose_and_non_pii_numbers(tagger):
    rng = random.Random(2)
    non_pii_values = [
        "2024-05-17",
        "version 3.11.2",
        "$1,250.00",
        "17:45:03",
        "(1999)",
        "42%",
        "@someone",
    ]
    texts = [
        f"{generate_text(rng, WORDS, 300)} {value} {generate_text(rng, WORDS, 300)}"
        for value in non_pii_values * 5
    ]
    assert not any(predict_spans(tagger, Texts(texts)))


def test_detection_combines_rule_and_tagger_spans(spark, tagger):
    prefix = generate_text(random.Random(3), WORDS, 200_000) + " \N{BEETLE} call "
    text = f"{prefix}202-555-0143 or write to a.b@example.org"
    results = (
        make_corpus_df(spark, [*EDGE_CASE_ROWS, (1, text)])
        .select("doc_id", detect_pii(tagger))
        .collect()
    )
    assert len(results) == len(EDGE_CASE_ROWS) + 1
    assert [(doc_id, spans) for doc_id, spans in results if spans] == [
        (
            1,
            [
                ("email", len(text) - 15, len(text), True),
                ("phone", len(prefix), len(prefix) + 12, False),
            ],
        )
    ]


def test_redaction_replaces_all_matches_and_preserves_other_text(spark):
    untrained_tagger = train_tagger(
        make_df(spark, [(None, None)], f"text string, spans {SPANS_TYPE}")
    )
    redactions = {
        "to 10.0.0.1@example.org, soon": "to [EMAIL], soon",
        "192.0.2.1 4111111111111111": "[IP] [CARD]",
    }
    redacted_df = make_corpus_df(
        spark, [*EDGE_CASE_ROWS, *enumerate(redactions)]
    ).select("doc_id", redact_pii(untrained_tagger))
    assert bag(redacted_df) == bag([*EDGE_CASE_ROWS, *enumerate(redactions.values())])


def test_training_ignores_invalid_spans_and_is_independent_of_partitioning(spark):
    spans = [None, ("name", 0, 2), ("ip", None, 3), ("ip", 5, 900), ("phone", 3, 9)]
    train_df = make_df(
        spark,
        [(f"no {number:06} here", spans) for number in range(20)],
        f"text string, spans {SPANS_TYPE}",
    )
    tagger_a, tagger_b = (
        train_tagger(train_df.repartition(n), max_windows=15, steps=3) for n in (1, 4)
    )
    assert all(np.array_equal(*pair) for pair in zip(tagger_a, tagger_b))
    assert (
        collect_rows(
            generate_labelled_excerpts(make_corpus_df(spark, [(1, None), (2, "")]))
        )
        == []
    )
