"""Tests for source mixing: word count targets, scheduling and output documents."""

from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_by_id,
    make_document,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support.dataset import group_by_key
from tidevault.llm.mixing import mixed_word_counts, plan_mix, build_default_mix


def expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        if not (
            capped_sources := [
                source
                for source, weight in weights.items()
                if weight * words_per_weight > 2 * source_sizes[source]
            ]
        ):
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets |= {source: 2 * source_sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }
    return targets


def test_source_word_counts_are_within_one_word_of_targets(spark, corpus):
    mixed = collect_by_id(mixed_word_counts(spark, corpus.folder))
    rows_by_source = group_by_key(corpus.rows, lambda row: row["source"])
    source_sizes = {
        source: sum(len(split_words(row["text"])) for row in rows)
        for source, rows in rows_by_source.items()
    }
    assert len(mixed) == len(corpus.rows)
    for source, target in expected_targets(source_sizes).items():
        assert (
            abs(
                sum(mixed[row["doc_id"]]["taken"] for row in rows_by_source[source])
                - target
            )
            < 1
        )
        for row in rows_by_source[source]:
            actual = mixed[row["doc_id"]]
            n_words = len(split_words(row["text"]))
            assert (actual["size"], actual["source_size"], actual["target"]) == (
                n_words,
                source_sizes[source],
                pytest.approx(target),
            )
            assert (
                n_words <= actual["taken"] <= 2 * n_words
                if target >= source_sizes[source]
                else 0 <= actual["taken"] <= n_words
            )


def test_schedule_tracks_weights_at_every_prefix_and_fills_blocks(spark):
    weights = {"a": 0.6, "b": 0.3, None: 0.1}
    rows = [
        make_document(
            n, generate_text(n, 5 + n % 40), ["a", "b", None, "unlisted"][n % 4]
        )
        for n in range(400)
    ]
    weights_df = spark.createDataFrame(
        pa.table({"source": list(weights), "weight": list(weights.values())})
    )
    segments = collect_rows(
        plan_mix(
            create_documents_df(spark, rows), weights_df, 0.7, block_words=10
        ).segments.orderBy("slot", "offset")
    )
    blocks_per_source, n_partial_blocks = Counter(), 0
    for n_blocks, block in enumerate(
        group_by_key(segments, lambda segment: segment["slot"]).values(), 1
    ):
        *offsets, end = accumulate((segment["n_words"] for segment in block), initial=0)
        assert offsets == [segment["offset"] for segment in block] and end <= 10
        (source,) = {segment["source"] for segment in block}
        blocks_per_source[source] += 1
        n_partial_blocks += end < 10
        assert all(
            abs(blocks_per_source[name] - weight * n_blocks) < 4
            for name, weight in weights.items()
        )
    assert blocks_per_source.keys() == weights.keys() and n_partial_blocks <= len(
        weights
    )


def test_mix_is_independent_of_shuffle_partition_count(spark, datasets):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "13")
    data_dir = datasets("sf0.001").folder
    assert collect_by_id(mixed_word_counts(session, data_dir)) == collect_by_id(
        mixed_word_counts(spark, data_dir)
    )


def test_mixed_documents_match_sampled_word_counts(spark):
    rows = [
        *make_edge_case_documents(),
        *[make_document(3, generate_text(3, 30))] * 3,
        make_document(None, generate_text(4, 30)),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    mix = build_default_mix(docs)
    texts = {row["doc_id"]: row["text"] for row in rows}
    mixed_df, word_counts = mix.documents(), Counter()
    assert mixed_df.dtypes == docs.dtypes
    for row in collect_rows(mixed_df):
        assert texts[row["doc_id"]].startswith(row["text"]) and row["n_chars"] == len(
            row["text"]
        )
        word_counts[row["doc_id"]] += len(split_words(row["text"]))
    sampled_counts = collect_rows(mix.takes())
    assert len(sampled_counts) == len(rows) and all(
        word_counts[row["doc_id"]] == row["taken"] <= 2 * row["size"]
        for row in sampled_counts
    )
