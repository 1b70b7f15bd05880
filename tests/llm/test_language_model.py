"""Tests for Stupid Backoff scoring against a pure-Python n-gram reference implementation."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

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
from tidevault.llm.language_model import document_perplexities, stupid_backoff_scores


def expected_scores(rows, order=3, backoff=0.4):
    tokenized_docs = [(row["text"] or "").encode().lower().split() for row in rows]
    counts_per_doc = [
        Counter(
            tuple(w[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(w) - n + 1)
        )
        for w in tokenized_docs
    ]
    corpus_counts = Counter()
    total_words = sum(map(len, tokenized_docs))
    for doc_counts in counts_per_doc:
        corpus_counts.update(doc_counts)

    def score_ngram(ngram, doc_counts, n_other_words):
        if not ngram:
            return 1 / (n_other_words + 1)
        if leave_one_out_count := corpus_counts[ngram] - doc_counts[ngram]:
            return leave_one_out_count / (
                corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
                if ngram[1:]
                else n_other_words
            )
        return backoff * score_ngram(ngram[1:], doc_counts, n_other_words)

    for row, words, doc_counts in zip(
        rows, tokenized_docs, counts_per_doc, strict=True
    ):
        ngrams = (
            tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
        )
        log10_score = sum(
            math.log10(score_ngram(ngram, doc_counts, total_words - len(words)))
            for ngram in ngrams
        )
        yield {
            "doc_id": row["doc_id"],
            "n_words": len(words),
            "n_unknown": sum(
                corpus_counts[word,] == doc_counts[word,] for word in words
            ),
            "log10_score": pytest.approx(log10_score),
            "perplexity": (
                pytest.approx(10 ** (-log10_score / len(words))) if words else None
            ),
        }


def test_scores_match_reference(spark, corpus):
    expected = {row["doc_id"]: row for row in expected_scores(corpus.rows)}
    assert collect_by_id(document_perplexities(spark, corpus.folder)) == expected


@pytest.mark.parametrize("order", [1, 5])
def test_custom_ngram_orders_match_reference_with_small_blocks(spark, order):
    docs = create_documents_df(spark, make_edge_case_documents()).select(
        "doc_id", "text"
    )
    expected = {
        row["doc_id"]: row
        for row in expected_scores(make_edge_case_documents(), order, 0.25)
    }
    assert (
        collect_by_id(
            stupid_backoff_scores(docs, order, 0.25, block_bytes=9000, passes=3)
        )
        == expected
    )


def test_perplexity_increases_from_common_to_reordered_to_unseen_text(spark):
    common_text = generate_text(1, 50)
    texts = [
        common_text,
        common_text,
        common_text,
        " ".join(sorted(common_text.split())),
        generate_text(2, 50),
    ]
    scored = collect_by_id(
        stupid_backoff_scores(create_documents_df(spark, make_documents(texts)))
    )
    assert scored[0]["perplexity"] < scored[3]["perplexity"] < scored[4]["perplexity"]


def test_rows_excluded_from_training_are_scored_independently(spark):
    train_rows = [
        make_document(
            doc_id, f"{generate_text(0, 20)} {generate_text(doc_id, 20)}", "books"
        )
        for doc_id in range(1, 4)
    ]
    held_out_rows = [
        make_document(
            doc_id, f"{generate_text(0, 10)} {generate_text('spam', 20)}", None
        )
        for doc_id in range(4, 7)
    ]
    docs = create_documents_df(spark, train_rows + held_out_rows).select(
        "doc_id", "text", "source"
    )
    scored = collect_by_id(
        stupid_backoff_scores(docs, learn_from=col("source") == "books").drop("source")
    )
    expected = [
        *expected_scores(train_rows),
        *([*expected_scores([*train_rows, row])][-1] for row in held_out_rows),
    ]
    assert scored == {row["doc_id"]: row for row in expected}


def test_scores_rows_with_null_or_duplicate_ids_and_preserves_columns(spark):
    rows = [make_document(1, "a b"), make_document(1, "a b"), make_document(None, "c")]
    scored = collect_rows(
        stupid_backoff_scores(
            with_conflicting_columns(create_documents_df(spark, rows))
        ).orderBy("doc_id")
    )
    assert [(row["doc_id"], row["n_words"], row["n_unknown"]) for row in scored] == [
        (None, 1, 1),
        (1, 2, 0),
        (1, 2, 0),
    ]
    assert {(row["block"], row["given"], row["dotted.name"]) for row in scored} == {
        ("mine",) * 3
    }
