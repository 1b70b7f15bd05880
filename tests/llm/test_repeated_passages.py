"""Tests for repeated-passage removal against brute-force window matching, and suffix sorting against a string sort."""

import hashlib
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import expected_passage_removals
from tests.llm.corpora import (
    collect_by_id,
    make_document,
    create_documents_df,
    make_documents,
    make_edge_case_documents,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)
from tidevault.llm.repeated_passages import (
    find_repeated_passages,
    passage_removals,
    remove_repeated_passages,
)
from tidevault.llm.suffix_sorting import sort_suffixes


def test_removals_match_brute_force(spark, corpus):
    results = collect_by_id(passage_removals(spark, corpus.folder))
    assert len(results) == len(corpus.rows)
    for doc_id, (spans, kept_bytes) in expected_passage_removals(corpus.rows).items():
        n_removed_bytes = sum(end - start for start, end in spans)
        expected = [
            doc_id,
            len(kept_bytes) + n_removed_bytes,
            n_removed_bytes,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        ]
        assert list(results[doc_id].values()) == expected


@pytest.mark.parametrize(
    ("width", "hot_pieces"), [(50, 10**6), (50, 3), (8, 50), (23, 0), (200, 15)]
)
def test_removals_match_brute_force_with_small_blocks_and_skewed_anchors(
    spark, width, hot_pieces
):
    rng = random.Random(width)
    phrases = [generate_text(seed, 3 + seed) for seed in range(12)] + [
        "ab" * 30,
        "\x00" * 30,
    ]
    rows = [
        make_document(1000 + n, "".join(rng.choices(phrases, k=rng.randint(0, 8))))
        for n in range(150)
    ]
    rows += make_edge_case_documents()
    results = collect_by_id(
        find_repeated_passages(
            create_documents_df(spark, rows),
            width,
            block_bytes=20_000,
            hot_pieces=hot_pieces,
        )
    )
    removals = {
        doc_id: ([(s["start"], s["end"]) for s in row["spans"]], row["kept_bytes"])
        for doc_id, row in results.items()
    }
    assert removals == expected_passage_removals(rows, width)


def test_match_requires_50_bytes_within_single_earlier_document(spark):
    text = generate_text(1, 40).encode("ascii", "ignore").decode()
    texts = [text[:30], text[30:60], text[:60] * 2, f"#{text[:49]}#", f"!{text[:50]}!"]
    results = collect_by_id(
        find_repeated_passages(create_documents_df(spark, make_documents(texts)))
    )
    assert [results[doc_id]["kept_bytes"].decode() for doc_id in range(5)] == [
        *texts[:4],
        "!!",
    ]


def test_removal_preserves_valid_utf8_and_drops_only_emptied_documents(spark):
    passage = "ü" * 30
    duplicate_text = generate_text(1, 30)
    rows = [
        *make_documents([f"é{passage}é", f"aĩ{passage}èb", passage, None, ""]),
        make_document(5, duplicate_text),
        make_document(5, duplicate_text),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [*rows, make_document(None, f"{duplicate_text}!")])
    )
    cleaned_df = remove_repeated_passages(docs)
    assert cleaned_df.dtypes == docs.dtypes
    assert [
        (row["doc_id"], row["text"], row["n_chars"])
        for row in collect_rows(cleaned_df.orderBy("doc_id"))
    ] == [
        *(
            (None, "!", 1),
            (0, f"é{passage}é", 32),
            (1, "ab", 2),
            (3, None, 0),
            (4, "", 0),
        ),
        *[(5, duplicate_text, len(duplicate_text))] * 2,
    ]


def assert_sorted(text, suffix_mask, depth):
    suffixes, is_new_prefix = sort_suffixes(
        np.frombuffer(text, np.uint8), suffix_mask, depth
    )
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == np.flatnonzero(
        suffix_mask
    ).tolist() and prefixes == sorted(prefixes)
    assert is_new_prefix.tolist() == [
        previous != current for previous, current in pairwise([None, *prefixes])
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"\xff", b"ab", b"a" * 9, b"\x00" * 7]), min_size=1
    ),
    st.integers(8, 30),
)
def test_suffixes_are_sorted_by_prefix(fragments, depth):
    text = b"".join(fragments)
    assert_sorted(text, np.arange(len(text)) <= len(text) - depth, depth)


def test_pointers_refined_by_earlier_buckets_preserve_sort_order():
    rng = np.random.default_rng(0)
    text = b"".join(rng.choice([b"abababab", b"abababac", b"b"], 20_000))
    assert_sorted(
        text,
        (np.arange(len(text)) <= len(text) - 50) & (rng.random(len(text)) < 0.5),
        50,
    )
