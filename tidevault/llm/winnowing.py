"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tidevault.llm.corpus import WHITESPACE_CHARS, read_corpus

# CJK scripts have no word separators, so each character is a token.
_CJK_RANGE = r"\x{2E80}-\x{9FFF}"
TOKEN_PATTERN = f"[^{WHITESPACE_CHARS}{_CJK_RANGE}]+|[{_CJK_RANGE}]"


def winnow(text: Column | str, gram_tokens: int = 4, window: int = 8) -> Column:
    """Compute a text's fingerprint as an array of (`position`, `hash`) structs, sorted by position.

    Every n-gram of `gram_tokens` lowercased tokens is hashed, and the minimum of every `window` consecutive hashes
    is kept, taking the rightmost on ties. `position` is the n-gram's zero-based token offset. Texts that share
    `gram_tokens + window - 1` consecutive tokens therefore share a hash whose position lies in that passage.

    A text shorter than one n-gram or window has one entry, and a null or blank text has none. Runtime is linear
    in the text length.
    """
    if gram_tokens < 1 or window < 1:
        raise ValueError("gram_tokens and window must be at least 1")
    tokens = regexp_extract_all(lower(coalesce(text, lit(""))), lit(TOKEN_PATTERN), 0)
    token_hashes = transform(tokens, lambda token: xxhash64(token))

    def select_minima(ngram_hashes: Column) -> Column:
        positions = array_distinct(
            _drop_partial_windows(
                _rightmost_minima(ngram_hashes, window), size(ngram_hashes), window
            )
        )
        return transform(
            positions,
            lambda position: struct(
                position.alias("position"), ngram_hashes[position].alias("hash")
            ),
        )

    def hash_ngrams(hashes: Column) -> Column:
        return _drop_partial_windows(
            _rolling_hashes(hashes, gram_tokens), size(hashes), gram_tokens
        )

    return _evaluate_once(_evaluate_once(token_hashes, hash_ngrams), select_minima)


def fingerprint_documents(
    docs: DataFrame, gram_tokens: int = 4, window: int = 8
) -> DataFrame:
    """Add a `fingerprint` by applying `winnow` to each row's full text. Needs no other columns and no shuffle."""
    return docs.withColumn("fingerprint", winnow("text", gram_tokens, window))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    left, right = left["hash"], right["hash"]
    jaccard = try_divide(
        size(array_intersect(left, right)), size(array_union(left, right))
    )
    return coalesce(jaccard, lit(1.0))


def shared_positions(fingerprint: Column, other: Column) -> Column:
    """Return the ascending positions in `fingerprint` whose hash is also in `other`, to help locate shared passages."""

    def find_positions(shared_hashes: Column) -> Column:
        return F.filter(
            fingerprint, lambda entry: array_contains(shared_hashes, entry["hash"])
        )["position"]

    return _evaluate_once(
        array_intersect(fingerprint["hash"], other["hash"]), find_positions
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated `position:hash` entries, with hashes in hexadecimal."""
    entries = transform(
        fingerprint,
        lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return array_join(entries, " ")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), func)[0]


def _drop_partial_windows(values: Column, count: Column, window: int) -> Column:
    """Drop windows that extend past the end of the input, always keeping the first."""
    return F.slice(values, 1, greatest(count - window + 1, lit(1)))


def _rolling_hashes(token_hashes: Column, n: int) -> Column:
    """Compute the cyclic polynomial hash of the n-gram at each position, padding the input with zeros.

    SQL array transforms can't carry state between elements, so the hashes of overlapping shorter n-grams are
    combined instead. This gives the same values as a rolling update in about log2(n) passes.
    """

    def combine_hashes(
        left: Column, left_length: int, right: Column, right_length: int
    ) -> Column:
        def rotate_xor(left_hash: Column, right_hash: Column) -> Column:
            rotated = shiftleft(left_hash, right_length % 64).bitwiseOR(
                shiftrightunsigned(left_hash, -right_length % 64)
            )
            return rotated.bitwiseXOR(coalesce(right_hash, lit(0)))

        return zip_with(
            left, F.slice(right, left_length + 1, size(token_hashes)), rotate_xor
        )

    if n == 1:
        return token_hashes
    if n % 2:
        return combine_hashes(
            _rolling_hashes(token_hashes, n - 1), n - 1, token_hashes, 1
        )
    return _evaluate_once(
        _rolling_hashes(token_hashes, n // 2),
        lambda half_hashes: combine_hashes(half_hashes, n // 2, half_hashes, n // 2),
    )


def _rightmost_minima(hashes: Column, window: int) -> Column:
    """Return the position of the rightmost minimum hash in each sliding window, computed by recursive doubling."""
    if window == 1:
        return transform(hashes, lambda _, position: position)

    def argmin(left: Column, right: Column) -> Column:
        return when(hashes[right] <= hashes[left], right).otherwise(left)

    def merge_minima(half_minima: Column) -> Column:
        return zip_with(
            half_minima, F.slice(half_minima, window // 2 + 1, size(hashes)), argmin
        )

    return _evaluate_once(_rightmost_minima(hashes, window - window // 2), merge_minima)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint. Texts with 11 consecutive tokens in common share at least one hash."""
    return fingerprint_documents(read_corpus(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )
