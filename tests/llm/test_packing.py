import random
from collections import Counter, defaultdict
from itertools import batched
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_ROWS, make_corpus_df, generate_text, vocabulary
from ticketlens.llm.jobs import get_tokenizer_path
from ticketlens.llm.packing import (
    OpenWindows,
    Piece,
    pack_sequences,
    pack_stream,
    explode_pieces,
)
from ticketlens.llm.support.texts import Texts
from ticketlens.llm.support.tokens import Encoder

fast_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
EDGE_CASE_FRAGMENTS = [
    *"a Z 1  '\n\t.é\x00\x1c\x85\xa0\N{BEETLE}\N{ZERO WIDTH SPACE}",
    "'s",
    "the",
    "<|endoftext|>",
]


def documents(lengths: list[int]) -> list[Piece]:
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[Encoder, Tokenizer]:
    path = str(Path(get_tokenizer_path()).with_name(request.param))
    return Encoder(path), Tokenizer.from_file(path)


@fast_settings
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
        | st.text(),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    encoded = encoder.encode(map(Texts, batched(texts, 2)))
    assert [ids.tolist() for ids in encoded] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@fast_settings
@given(st.lists(st.integers(1, 11), max_size=60))
def test_document_placement_minimizes_sum_of_squares(lengths):
    open_windows, level_counts = OpenWindows(12), Counter()
    for piece in documents(lengths):
        length = len(piece.ids)
        outcomes = {
            level: level_counts
            - Counter([level])
            + Counter([level + length] * (level + length < 12))
            for level in (0, *level_counts)
            if level + length <= 12
        }
        best_level = min(
            outcomes,
            key=lambda level: (sum(n * n for n in outcomes[level].values()), -level),
        )
        assert open_windows.best_level(length) == best_level
        assert (open_windows.place(piece) is not None) == (best_level + length == 12)
        level_counts = outcomes[best_level]


@fast_settings
@given(
    st.lists(st.integers(1, 40), max_size=50), st.booleans(), st.sampled_from([2, 100])
)
def test_each_token_is_packed_into_exactly_one_window(lengths, top_up, max_open):
    windows = list(pack_stream(documents(lengths), 16, top_up, max_open))
    pieces = [piece for window in windows for piece in window]
    packed_tokens = sorted(
        (piece.doc_id, int(position)) for piece in pieces for position in piece.ids
    )
    assert packed_tokens == [
        (doc_id, position)
        for doc_id, length in enumerate(lengths)
        for position in range(length)
    ]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    assert all(0 < sum(len(piece.ids) for piece in window) <= 16 for window in windows)
    if not top_up:
        assert len(pieces) == sum(-(-length // 16) for length in lengths)
    elif max_open == 100:
        assert len(windows) == -(-sum(lengths) // 16)


def test_packed_documents_can_be_reconstructed(spark):
    rng, words = random.Random(0), vocabulary(500)
    rows = [
        *(
            (doc_id, generate_text(rng, words, rng.choice([3, 40, 200])))
            for doc_id in range(200)
        ),
        *EDGE_CASE_ROWS,
    ]
    rows.append((500, generate_text(rng, words, 250_000)))
    sequences_df = pack_sequences(
        make_corpus_df(spark, rows),
        get_tokenizer_path(),
        window=256,
        end_id=7,
        pad_id=9,
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    packed_tokens = Counter()
    ids_by_sequence = defaultdict(list)
    for piece in explode_pieces(sequences_df).collect():
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(unpack_token_ids(piece.ids), piece.start)
        )
        assert piece.offset == len(ids_by_sequence[piece.sequence_id])
        ids_by_sequence[piece.sequence_id] += unpack_token_ids(piece.ids)
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7])
        for doc_id, text in rows
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    for sequence in sequences_df.collect():
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 256 - sequence.n_tokens
        assert (
            unpack_token_ids(sequence.input_ids)
            == ids_by_sequence[sequence.sequence_id] + [9] * padding
        )
    assert sum(len(ids) < 256 for ids in ids_by_sequence.values()) <= 3


def test_packing_is_independent_of_row_order_within_partition(spark):
    docs_df = make_corpus_df(
        spark, [(doc_id, "word " * doc_id) for doc_id in range(60)]
    )
    asc_df, desc_df = (
        docs_df.repartition(1).sortWithinPartitions("doc_id", ascending=asc)
        for asc in (True, False)
    )
    assert (
        pack_sequences(asc_df, get_tokenizer_path(), 64).collect()
        == pack_sequences(desc_df, get_tokenizer_path(), 64).collect()
    )
