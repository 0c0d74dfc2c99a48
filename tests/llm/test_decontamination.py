"""Test retrieval against exhaustive scoring, and screening on injected quotes. All benchmark items are synthetic."""

import math
import random

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text, vocabulary
from tests.support import bag, make_df, collect_rows
from ticketlens.llm.decontamination.index import build_index, split_items
from ticketlens.llm.decontamination.screening import drop_contaminated, with_matches
from ticketlens.llm.decontamination.wand import PostingLists

WORDS = vocabulary(20_000)


def make_items_df(spark, rows):
    return make_df(spark, rows, "item_id bigint, question string, answer string")


@pytest.mark.parametrize("block_size", [1, 4, 1000])
@pytest.mark.parametrize("threshold", [1, 150, 400, 10_000])
def test_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    impacts = rng.geometric(0.02, (60, 300)) * (
        rng.random((60, 300)) < rng.random((60, 1)) ** 3
    )
    query_term_mask = rng.random((200, 60)) < 0.15
    postings = PostingLists(*impacts.nonzero(), impacts[impacts > 0], block_size)
    queries, terms = np.tile(query_term_mask.nonzero(), 2)
    term_ids = postings.term_numbers(terms)
    hits = postings.search(queries[term_ids >= 0], term_ids[term_ids >= 0], threshold)
    scores = query_term_mask @ impacts
    assert sorted(zip(*hits)) == list(
        zip(*np.nonzero(scores >= threshold), scores[scores >= threshold])
    )


@pytest.mark.parametrize("shard_bytes", [3000, 1 << 20])
def test_detects_quotes_at_any_offset_and_ignores_clean_texts(spark, shard_bytes):
    rng = random.Random(0)
    items = [
        (
            item_id,
            generate_text(rng, WORDS, 300 if item_id == 9 else 30),
            generate_text(rng, WORDS, 10),
        )
        for item_id in range(10)
    ]

    def pad_text(text: str, prefix_words: int = 70) -> str:
        return f"{generate_text(rng, WORDS, prefix_words)} {text} {generate_text(rng, WORDS, 50)}"

    one_word_changed = items[4][1].split()
    one_word_changed[15] = "xyz"
    cases = [
        (pad_text(" ".join(items[n % 10][1:]), n), [(n % 10, 1.0, 1.0)])
        for n in range(140)
    ] + [
        (pad_text(items[1][1].upper().replace(" ", ",\n")), [(1, 1.0, 0.0)]),
        (pad_text(items[2][2]), [(2, 0.0, 1.0)]),
        (pad_text(" ".join(one_word_changed)), [(4, pytest.approx(29 / 30), 0.0)]),
        (
            pad_text(" ".join(items[9][1].split()[100:130])),
            [(9, pytest.approx(0.1), 0.0)],
        ),
        (
            pad_text(items[6][1], 200_000) + " " + items[5][1],
            [(5, 1.0, 0.0), (6, 1.0, 0.0)],
        ),
        (pad_text(" ".join(items[3][1].split()[:6])), []),
        (" ".join(sorted(items[3][1].split())), []),
        *((pad_text("nothing"), []) for _ in range(50)),
    ]
    index = build_index(make_items_df(spark, items), shard_bytes=shard_bytes)
    matches_df = with_matches(
        make_corpus_df(spark, enumerate(text for text, _ in cases)), index
    ).select("doc_id", "matches")
    actual = [
        [(match[0], *match[2:]) for match in row.matches]
        for row in sorted(matches_df.collect())
    ]
    assert actual == [expected for _, expected in cases]
    assert (index.shard_count > 1) == (shard_bytes == 3000)


def test_detects_minimum_length_quotes(spark):
    def make_phrase(prefix: str, start: int, end: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(start, end))

    common = make_phrase("c", 0, 8)
    repetitive = "la di la di la di la di"
    items = [(n, common, make_phrase(f"a{n}x", 0, 20)) for n in range(5)] + [
        (5, make_phrase("q", 0, 150), make_phrase("r", 0, 3)),
        (6, make_phrase("s", 0, 20), make_phrase("t", 0, 3)),
        (7, repetitive, make_phrase("u", 0, 20)),
    ]
    quotes = [
        common,
        repetitive,
        f"{make_phrase('s', 4, 9)} so {make_phrase('t', 0, 3)}",
    ]
    quotes += [make_phrase("q", start, start + 13) for start in range(138)]
    quotes += [
        f"{make_phrase('q', start, start + 5)} so {make_phrase('r', 0, 3)}"
        for start in range(146)
    ]
    clean_texts = [make_phrase("c", 0, 7), make_phrase("q", 45, 57)]
    clean_df = drop_contaminated(
        make_corpus_df(spark, enumerate(quotes + clean_texts)),
        build_index(make_items_df(spark, items)),
    )
    assert sorted(row.text for row in clean_df.collect()) == clean_texts


def test_score_is_bm25_over_word_bigrams(spark):
    index = build_index(
        make_items_df(spark, [(1, "a b c d", "e"), (2, "a b x y z", "v w")])
    )
    (match,) = (
        with_matches(make_corpus_df(spark, [(1, "a b c d e")]), index).first().matches
    )
    idf_sum = math.log(1 + 0.5 / 2.5) + 3 * math.log(1 + 1.5 / 1.5)
    assert match.bm25 == pytest.approx(
        idf_sum * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 4 / 5)), rel=1e-4
    )


def test_handles_edge_case_items_and_documents(spark):
    items = [
        (1, None, None),
        (2, "", "123"),
        *[(None, "the very same row", "twice")] * 2,
    ]
    docs = make_corpus_df(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(docs, build_index(make_items_df(spark, items)))
    assert bag(clean_df) == bag(docs.filter("NOT text <=> 'the very same row twice'"))
    assert bag(drop_contaminated(docs, build_index(make_items_df(spark, [])))) == bag(
        docs
    )


def test_splits_items_into_question_and_answer(spark):
    texts = [
        "Why? Q: so? A: thus. Yes",
        "Why not? Since. So",
        "One.\nTwo. Three.",
        "Just one. ",
        None,
    ]
    split_df = split_items(
        make_df(spark, enumerate(texts), "item_id bigint, text string")
    )
    assert [row[1:] for row in sorted(collect_rows(split_df))] == [
        ("Why? Q: so? ", " thus. Yes"),
        ("Why not?", " Since. So"),
        ("One.\nTwo.", "Three."),
        ("Just one. ", ""),
        (None, ""),
    ]
