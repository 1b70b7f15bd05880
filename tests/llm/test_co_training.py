"""Tests for the co-trained quality classifier on held-out data."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_by_id,
    make_document,
    create_documents_df,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)
from tidevault.llm.co_training import co_train, document_quality
from tidevault.llm.corpus import read_corpus
from tidevault.llm.linear_models import fit_logistic, sigmoid

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
JUNK_DEFECT = {"junk": "quality = 0"}


def test_held_out_accuracy_and_calibration(spark, datasets):
    docs, labels = (
        read_corpus(spark, datasets("sf0.1").folder, name)
        for name in ("documents", "labels")
    )
    scored = co_train(docs, labels.where("doc_id % 3 > 0")).score(docs).drop("text")
    held_out = scored.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    is_clean = (held_out.quality == 1) & (held_out.toxic == 0)
    assert held_out.kept[is_clean].mean() > 0.98
    assert held_out.kept[held_out.quality == 0].mean() < 0.03
    assert held_out.kept[held_out.toxic == 1].mean() < 0.15
    assert held_out.score.mean() == pytest.approx(is_clean.mean(), abs=0.02)
    assert ((held_out.score - is_clean) ** 2).mean() < 0.03


def test_content_view_learns_unlabelled_vocabulary_from_page_view(spark):
    """Use a synthetic spam source with two vocabularies, only the first of which appears in labelled documents."""
    rng = random.Random(0)
    clean_vocab, labelled_spam_vocab, unlabelled_spam_vocab = (
        generate_text(seed, 12).split() for seed in ("good", "first", "second")
    )
    doc_specs = (
        [(clean_vocab, "news")] * 400
        + [(labelled_spam_vocab, "farm")] * 400
        + [(unlabelled_spam_vocab, "farm")] * 200
        + [(clean_vocab, "news")] * 200
    )
    rows = [
        make_document(n, " ".join(rng.choices(vocab, k=20)), source)
        for n, (vocab, source) in enumerate(doc_specs)
    ]
    labels = spark.createDataFrame(
        pa.table([range(800), [1] * 400 + [0] * 400], LABEL_SCHEMA)
    )
    eval_docs = create_documents_df(
        spark,
        [
            make_document(0, " ".join(unlabelled_spam_vocab * 2), "new"),
            make_document(1, " ".join(clean_vocab * 2), "new"),
        ],
    )
    baseline, co_trained = (
        collect_by_id(
            co_train(
                create_documents_df(spark, rows), labels, JUNK_DEFECT, rounds=n
            ).score(eval_docs)
        )
        for n in (0, 2)
    )
    assert co_trained[0]["p_junk"] > max(baseline[0]["p_junk"], 0.95)
    assert co_trained[1]["kept"]


def test_generalizes_to_unseen_words_with_known_prefix(spark):
    """Each synthetic document has one unique word, and only that word's prefix indicates the label."""
    rng = random.Random(0)
    common_vocab = generate_text("common", 30).split()

    def make_text(prefix):
        return " ".join(
            [
                *rng.choices(common_vocab, k=20),
                prefix + "".join(rng.choices(string.ascii_lowercase, k=5)),
            ]
        )

    rows = [
        make_document(n, make_text("good" if n % 2 else "junk")) for n in range(140)
    ]
    labels = spark.createDataFrame(pa.table([range(100), [0, 1] * 50], LABEL_SCHEMA))
    scored = collect_by_id(
        co_train(
            create_documents_df(spark, rows[:100]), labels, JUNK_DEFECT, rounds=0
        ).score(create_documents_df(spark, rows[100:]))
    )
    assert {doc_id for doc_id, row in scored.items() if row["kept"]} == set(
        range(101, 140, 2)
    )


def test_scores_every_document_deterministically(spark, corpus):
    scored = collect_by_id(document_quality(spark, corpus.folder))
    assert scored.keys() == {row["doc_id"] for row in corpus.rows}
    assert all(0 <= row["score"] <= 1 for row in scored.values())
    assert collect_by_id(document_quality(spark, corpus.folder)) == scored


def test_no_usable_labels_keeps_all_rows_including_null_and_duplicate_ids(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                make_document(1, "a"),
                make_document(1, "a"),
                make_document(None, None, None),
            ],
        )
    )
    model = co_train(
        docs,
        spark.createDataFrame(pa.table([[1, None, 9], [None, 0, 0]], LABEL_SCHEMA)),
        JUNK_DEFECT,
    )
    scored = collect_rows(model.score(docs))
    assert [(row["score"], row["kept"], row["chances"]) for row in scored] == [
        (0.5, True, "mine")
    ] * 3
    assert collect_rows(model.filter(docs)) == collect_rows(docs)


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights, bias = fit_logistic(
        features, rng.random(20_000) < sigmoid(features @ [2, -1, 0] + 0.5)
    )
    assert [*weights, bias] == pytest.approx([2, -1, 0, 0.5], abs=0.08)
