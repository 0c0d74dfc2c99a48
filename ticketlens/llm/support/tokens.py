"""Tokenize texts using a ``tokenizers`` file, encoding each distinct word only once per block.

A byte-level BPE token never spans the boundary between a non-whitespace character and a following space. A text can
therefore be split at those boundaries, and its token ids are the concatenated ids of its words, most of which repeat.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ticketlens.llm.support.arrays import lengths_to_offsets, concat_ranges
from ticketlens.llm.support.texts import Texts

_CHUNKS_PER_BLOCK = 40
_WORDS_PER_CALL = 200


class Encoder:
    """Reads the tokenizer file on construction and builds the tokenizer lazily in the process that uses it."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = _splits_before_spaces(json.loads(self._definition))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token. A byte-level vocabulary represents each byte as one character."""
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return lengths

    def encode(self, chunks: Iterable[Texts]) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, without adding special tokens."""
        if self._by_word:
            for block in batched(map(_split_on_spaces, chunks), _CHUNKS_PER_BLOCK):
                yield from self._encode_by_word(*zip(*block))
        else:
            yield from (self._ids(text) for texts in chunks for text in texts.strings)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def _encode_by_word(
        self, chunks: Sequence[pa.Array], word_offsets: Sequence[np.ndarray]
    ) -> Iterator[np.ndarray]:
        dict_encoded = pc.dictionary_encode(
            pa.chunked_array([chunk.dictionary for chunk in chunks])
        )
        pa.default_memory_pool().release_unused()
        token_ids, starts, lengths = self._encode_words(
            dict_encoded.chunks[-1].dictionary
        )
        for chunk_to_block, chunk_words, offsets in zip(
            dict_encoded.chunks, chunks, word_offsets, strict=True
        ):
            word_ids = chunk_to_block.indices.take(chunk_words.indices).to_numpy()
            chunk_token_ids = token_ids[
                concat_ranges(starts[word_ids], lengths[word_ids])
            ]
            for start, end in pairwise(
                lengths_to_offsets(lengths[word_ids])[offsets].tolist()
            ):
                yield chunk_token_ids[start:end]

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all token ids and each word's offset and length. Words whose tokens cannot merge share one string."""
        batchable = pc.match_substring_regex(
            words, r"(?s)^ .*[\pL\pN\pP\pS]$"
        ).to_numpy(zero_copy_only=False)
        order = np.argsort(~batchable, kind="stable")
        batch_boundaries = [
            *range(0, batchable.sum(), _WORDS_PER_CALL),
            *range(batchable.sum(), len(words) + 1),
        ]
        words = words.take(order)
        token_ids = []
        lengths = []
        byte_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        for start, end in pairwise(batch_boundaries):
            token_ids.append(self._ids("".join(words[start:end].to_pylist())))
            token_byte_offsets = (
                lengths_to_offsets(self._token_bytes[token_ids[-1]])
                + byte_offsets[start]
            )
            lengths.append(
                np.diff(
                    np.searchsorted(token_byte_offsets, byte_offsets[start : end + 1])
                )
            )
        lengths = np.concatenate(lengths)
        inverse_order = np.argsort(order)
        return (
            np.concatenate(token_ids),
            lengths_to_offsets(lengths)[inverse_order],
            lengths[inverse_order],
        )


def _split_on_spaces(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words (at least one per text) and per-text word offsets, ending with the total."""
    is_non_whitespace = texts.translate(lambda character: not character.isspace(), bool)
    is_space = texts.codes[1:] == ord(" ")
    strings = pa.array(texts.strings, pa.large_string())
    _, offsets_buffer, data = strings.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    split_points = np.flatnonzero(
        np.frombuffer(data, np.uint8, text_offsets[-1]) == ord(" ")
    )[is_non_whitespace[:-1][is_space]]
    splits_before = np.searchsorted(split_points, text_offsets)
    boundaries = np.insert(split_points, splits_before, text_offsets).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return words.dictionary_encode(), splits_before + np.arange(len(text_offsets))


def _splits_before_spaces(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens_are_safe = all(
        token["content"].isascii()
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"])
        for token in definition.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and added_tokens_are_safe
    )
