"""Two separate views of a document as bags of hashed features: its content, and its page layout and metadata."""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from xxhash import xxh32_intdigest

from tidevault.llm.arrays import changes, mix_hashes
from tidevault.llm.linear_models import NUM_HASHED_FEATURES

VIEWS = ("content", "page")

_PUNCTUATION = string.punctuation.encode()
_WORD_TRANSLATION_TABLE = bytes(
    ord(" ") if byte in _PUNCTUATION else byte for byte in range(256)
).lower()
_PUNCTUATION_TRANSLATION_TABLE = bytes(
    byte if byte in _PUNCTUATION else ord(" ") for byte in range(256)
)
# Bitmasks that extract prefix stems from a word's first eight bytes, read as an integer. A short word is its own stem.
_STEM_MASKS = np.array([256**length - 1 for length in (4, 6)], np.uint64)
# Character classes whose ratios are page features: uppercase, digits, periods and commas, other punctuation,
# spaces and newlines.
_CHARACTER_CLASSES = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in (
            string.ascii_uppercase,
            string.digits,
            ".,",
            set(string.punctuation) - set(".,"),
            " ",
            "\n",
        )
    ],
    float,
)
# Thermometer encoding: a metric from 0 to 1 activates one feature for each bin edge it exceeds.
_BIN_EDGES = np.linspace(0, 1, 21)[1:]


def bags_of(texts: pa.Array, facts: pa.Array) -> pa.Array:
    """Return a struct with both `VIEWS` of each UTF-8 text. `facts` lists each text's metadata, such as its source."""
    content_features, page_features = [], []
    for text, metadata in zip(texts, facts.to_pylist(), strict=True):
        text = text.as_py()
        content_features.append(_encode_feature_set(_extract_content_features(text)))
        page_features.append(
            _encode_feature_set(
                np.concatenate(
                    [
                        _hash_tokens(value.encode() for value in metadata),
                        _extract_layout_features(text),
                    ]
                )
            )
        )
    return pa.StructArray.from_arrays(
        [pa.array(content_features, pa.binary()), pa.array(page_features, pa.binary())],
        VIEWS,
    )


def _extract_content_features(text: bytes) -> np.ndarray:
    """Hash words, word prefixes (as approximate stems) and punctuation sequences into features."""
    words = list(set(text.translate(_WORD_TRANSLATION_TABLE).split()))
    prefixes = np.array(words, "S8").view("<u8")
    stems = (
        mix_hashes((prefixes & _STEM_MASKS[:, None]).ravel()).astype(np.uint32)
        % NUM_HASHED_FEATURES
    )
    long_word_hashes = _hash_tokens(words)[prefixes > _STEM_MASKS[-1]]
    return np.concatenate(
        [
            stems,
            long_word_hashes,
            _hash_tokens(set(text.translate(_PUNCTUATION_TRANSLATION_TABLE).split())),
        ]
    )


def _extract_layout_features(text: bytes) -> np.ndarray:
    """Encode the page's size, compression ratio and character class ratios. Uses no word-level features."""
    size = len(text) + 1
    class_ratios = (
        _CHARACTER_CLASSES
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / size
    )
    metrics = np.array(
        [
            math.log2(size) / 20,
            len(zlib.compress(text, 1)) / size,
            *np.sqrt(class_ratios),
        ]
    )
    return np.flatnonzero(metrics[:, None] > _BIN_EDGES)


def _hash_tokens(tokens: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh32_intdigest, tokens), np.uint32) % NUM_HASHED_FEATURES


def _encode_feature_set(features: np.ndarray) -> bytes:
    features = np.sort(features).astype(np.uint32, copy=False)
    return features[changes(features)].tobytes()
