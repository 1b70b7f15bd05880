"""Tests for block sizing."""

import pytest

from tests.llm.corpora import make_document, create_documents_df
from tidevault.llm.blocks import Blocks, choose_block_size


@pytest.mark.parametrize("corpus_bytes", [0, 10**6, 10**9, 10**11, 10**12, 10**14])
def test_block_size_keeps_shuffled_rows_linear_in_corpus_size(corpus_bytes):
    block_size = choose_block_size(corpus_bytes)
    assert 2 << 20 <= block_size <= 64 << 20
    assert (corpus_bytes // block_size) ** 2 <= corpus_bytes / 39


def test_explicit_block_size_overrides_default(spark):
    docs = create_documents_df(spark, [make_document(n, "x" * 936) for n in range(100)])
    assert [Blocks.of_texts(docs, block_size).count for block_size in (None, 1000)] == [
        2,
        102,
    ]
