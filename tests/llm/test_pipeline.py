"""Integration tests for the corpus pipeline, validating each stage's output against its input."""

from collections import Counter

from corpus_pipeline import STAGES, run
from tests.llm.brute_force import find_connected_components, expected_passage_removals
from tests.llm.corpora import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    collect_rows,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_packing import token_ids
from tidevault.llm.corpus import read_corpus
from tidevault.llm.steps import materialize_step


def run_stages(spark, docs, data_dir):
    input_dtypes = docs.dtypes
    for _, stage in STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_step(stage(spark, docs, data_dir))
        yield collect_rows(docs)


def test_each_stage_produces_expected_output(spark, corpus):
    filtered, deduplicated, cleaned, mixed, packed = run_stages(
        spark, read_corpus(spark, corpus.folder), corpus.folder
    )
    assert all(row in corpus.rows for row in filtered) and len(filtered) >= 0.7 * len(
        corpus.rows
    )
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(
        set(find_connected_components(filtered).values())
    )

    texts = {row["doc_id"]: (row["text"] or "").encode() for row in cleaned}
    for doc_id, (spans, kept_bytes) in expected_passage_removals(deduplicated).items():
        assert 0 <= len(kept_bytes) - len(texts.get(doc_id, b"")) <= 6 * len(spans)

    n_words_before, n_words_after = (
        sum(len(split_words(row["text"])) for row in rows) for rows in (cleaned, mixed)
    )
    assert (
        0
        <= 1.5 * n_words_before - n_words_after
        <= len({row["source"] for row in cleaned})
    )

    expected_token_counts = Counter()
    actual_token_counts = Counter()
    for row in mixed:
        expected_token_counts[row["doc_id"]] += len(token_ids(row["text"]))
    for sequence in packed:
        for doc_id, length in zip(
            sequence["doc_ids"], sequence["lengths"], strict=True
        ):
            actual_token_counts[doc_id] += length
    assert actual_token_counts == expected_token_counts


def test_stages_handle_duplicate_rows_null_ids_and_conflicting_columns(spark, datasets):
    rows = [
        *make_edge_case_documents() * 2,
        make_document(None, generate_text("no id", 80), None),
        make_document(None, None, None),
    ]
    *_, packed = run_stages(
        spark,
        with_conflicting_columns(create_documents_df(spark, rows)),
        datasets("sf0.001").folder,
    )
    assert None in {doc_id for sequence in packed for doc_id in sequence["doc_ids"]}


def test_end_to_end_run_produces_nearly_full_sequences(spark, datasets):
    sequences = collect_rows(run(spark, datasets("sf0.001").folder))
    assert {len(sequence["token_ids"]) for sequence in sequences} == {4 * 2048}
    assert sum(sequence["n_tokens"] for sequence in sequences) > 0.96 * 2048 * len(
        sequences
    )
