"""Compare winnowing fingerprints with a rolling-hash reference implementation that scans every window."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, lower, regexp_extract_all, transform, xxhash64

from tests.llm.corpora import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)
from tidevault.llm.winnowing import (
    TOKEN_PATTERN,
    fingerprint_documents,
    format_fingerprint,
    fingerprint_similarity,
    shared_positions,
    winnow,
)

UINT64_MASK = 2**64 - 1


def rotate_left(value, bits):
    return (value << bits % 64 | value >> -bits % 64) & UINT64_MASK


def expected_fingerprint(token_hashes, ngram_size, window_size):
    tokens = [value & UINT64_MASK for value in token_hashes] + [0] * (
        ngram_size - len(token_hashes)
    )
    rolling_hash, ngram_hashes = 0, []
    for end, token in enumerate(tokens):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ token
            ^ (
                rotate_left(tokens[end - ngram_size], ngram_size)
                if end >= ngram_size
                else 0
            )
        )
        if end >= ngram_size - 1:
            ngram_hashes.append(rolling_hash - (rolling_hash >> 63 << 64))
    windows = (
        range(start, min(start + window_size, len(ngram_hashes)))
        for start in range(max(len(ngram_hashes) - window_size + 1, 1))
    )
    min_positions = (
        {
            min(reversed(positions), key=ngram_hashes.__getitem__)
            for positions in windows
        }
        if token_hashes
        else ()
    )
    return [
        {"position": position, "hash": ngram_hashes[position]}
        for position in sorted(min_positions)
    ]


def compare_pairs(spark, pairs):
    pairs_df = spark.createDataFrame(
        pa.table([list(column) for column in zip(*pairs, strict=True)], ["a", "b"])
    )
    fingerprints = pairs_df.select(winnow("a").alias("a"), winnow("b").alias("b"))
    is_identical = format_fingerprint(fingerprints.a) == format_fingerprint(
        fingerprints.b
    )
    return fingerprints.select(
        fingerprint_similarity(fingerprints.a, fingerprints.b),
        shared_positions(fingerprints.a, fingerprints.b),
        is_identical,
    ).collect()


@pytest.mark.parametrize(("run", "window"), [(4, 8), (1, 1), (5, 3), (7, 13)])
def test_fingerprints_match_rolling_hash_reference(spark, run, window):
    rows = [
        *make_edge_case_documents(),
        make_document(None, "a b"),
        make_document(None, "a b"),
    ]
    hashes = transform(
        regexp_extract_all(lower("text"), lit(TOKEN_PATTERN), 0),
        lambda token: xxhash64(token),
    )
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "hashes", hashes
    )
    results = collect_rows(fingerprint_documents(docs_df, run, window))
    assert len(results) == len(rows)
    for row in results:
        assert row["fingerprint"] == expected_fingerprint(
            row["hashes"] or [], run, window
        )


def test_detects_shared_eleven_word_passages_at_correct_positions(spark):
    starts = random.Random(0).choices(range(60), k=300)
    pairs = [
        (
            f"{generate_text(('a', n), start)} {generate_text(n, 11)} {generate_text(('b', n), 20)}",
            f"{generate_text(('c', n), 9)} {generate_text(n, 11)}",
        )
        for n, start in enumerate(starts)
    ]
    for start, (_, positions, _) in zip(
        starts, compare_pairs(spark, pairs), strict=True
    ):
        assert positions and all(
            start <= position <= start + 7 for position in positions
        )


def test_similarity_reflects_overlap_and_ignores_case_and_whitespace(spark):
    first, second, third = (generate_text(seed, 1500) for seed in range(3))
    pairs = [
        ("A  b\nC", "a b c"),
        (None, " "),
        (f"{first} {second}", f"{first} {third}"),
        (first, second),
        (first, ""),
    ]
    results = compare_pairs(spark, pairs)
    assert [row[0] for row in results] == [1, 1, pytest.approx(1 / 3, abs=0.03), 0, 0]
    assert [row[2] for row in results] == [True, True, False, False, False]


def test_empty_input_returns_no_rows(spark):
    assert (
        fingerprint_documents(create_documents_df(spark, []))
        .select("fingerprint")
        .collect()
        == []
    )
