"""Batch tokenization with a word-level cache, so the tokenizer only runs on cache misses."""

from __future__ import annotations

import json
import os
import string
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidevault.llm.arrays import sizes_to_offsets, from_binary_array, to_binary_array

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 200
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}
_SPACE, _ORDINARY, _LETTER, _MARK = 1, 2, 4, 8


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a byte-level BPE tokenizer definition to send to tasks, by default from TOKENIZER_DIR."""
    definition = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    added_tokens = config["added_tokens"]
    consumes_whitespace = any(
        token["lstrip"] or token["rstrip"] or set(token["content"]) & {" ", "\n"}
        for token in added_tokens
    )
    if (
        not uses_byte_level_regex
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or consumes_whitespace
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE that neither adds nor drops bytes"
        )
    return definition


class WordwiseTokenizer:
    """A caching wrapper that produces the same ids as the underlying tokenizer, several times faster.

    A byte-level tokenizer always starts a token at whitespace that precedes an ordinary character, and at
    punctuation that follows a letter. Texts are split into words at these boundaries, and each distinct word is
    encoded once.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        ordinary = set(range(ord("!"), 256)) - _UNICODE_SPACE_LEAD_BYTES
        punctuation = set(string.punctuation.encode())
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            content = added_token.content.encode()
            self._token_bytes[token_id] = len(content)
            ordinary = ordinary - {content[0]}
            punctuation = punctuation - set(content)
        byte_classes = {
            _SPACE: b" \n",
            _ORDINARY: ordinary,
            _LETTER: string.ascii_letters.encode(),
            _MARK: punctuation,
        }
        self._kinds = bytes(
            sum(flag for flag, members in byte_classes.items() if byte in members)
            for byte in range(256)
        )
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offsets into them. Texts must be valid UTF-8."""
        data, offsets = from_binary_array(texts, np.uint8)
        byte_flags = self._kinds_of(data)
        is_boundary = _find_word_starts(byte_flags, offsets)
        is_boundary[1:] |= np.logical_and(
            byte_flags[:-2] & _LETTER, byte_flags[1:-1] & _MARK
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = from_binary_array(
            self._look_up(words.dictionary).take(words.indices), np.uint32
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        """Return each byte's character class bitmask, followed by two zeros of padding."""
        return np.frombuffer(data.tobytes().translate(self._kinds) + bytes(2), np.uint8)

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        word_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(self._words))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(words.take(misses))]
            )
        return self._ids.take(cache_indices[:-1])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then use token byte lengths to map the ids back to each word."""
        data, offsets = from_binary_array(words, np.uint8)
        is_batch_start = ~_find_word_starts(self._kinds_of(data), offsets)[offsets]
        is_batch_start[::_WORDS_PER_CALL] = True
        id_batches = []
        for start, end in pairwise(offsets[is_batch_start].tolist()):
            (encoded,) = self._tokenizer.encode_batch_fast(
                [str(data[start:end], "utf-8")], add_special_tokens=False
            )
            id_batches.append(np.array(encoded.ids, np.uint32))
        ids = np.concatenate(id_batches)
        return to_binary_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


def _find_word_starts(byte_flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag whitespace that precedes an ordinary character in the same string, where a token always starts."""
    is_word_start = np.logical_and(byte_flags[:-1] & _SPACE, byte_flags[1:] & _ORDINARY)
    is_word_start[offsets[1:] - 1] = False
    return is_word_start
