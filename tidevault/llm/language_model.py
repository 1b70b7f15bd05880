"""Document perplexity scoring with an n-gram language model of the whole corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide

from tidevault.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    changes,
    scatter_run_values,
    mix_hashes,
    argsort_with_runs,
    hash_words,
)
from tidevault.llm.blocks import Blocks, Columns, count_keys, distinct_key_counts
from tidevault.llm.corpus import read_corpus, unnest_input_columns


def stupid_backoff_scores(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    learn_from: Column | None = None,
    *,
    block_bytes: int | None = None,
    passes: int = 2,
) -> DataFrame:
    """Replace `text` with `n_words`, `n_unknown`, `log10_score` and `perplexity` under Stupid Backoff.

    A word scores count(n-gram) / count(context) for the longest seen n-gram ending at that word, times `backoff`
    for each longer unseen one (Brants et al., 2007). An out-of-vocabulary word backs off once more, to
    1 / (words + 1). Counts are leave-one-out: with its own n-grams included, a document would never back off.
    If a `learn_from` predicate is given, such as a trusted source, only matching rows are counted.
    The count tables are hash-partitioned and joined to each block's n-grams; scores are summed per document.
    Building the tables in multiple `passes` takes longer but uses less disk.

    Words are split on ASCII whitespace, A to Z are lowercased, and n-grams never span documents. Each row is
    scored in full regardless of its id, and a duplicate row counts as a separate document. Null or blank text has no
    words, a score of 0 and a null perplexity.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")

    def extract_ngrams(block: pa.Table) -> tuple[np.ndarray, np.ndarray | None]:
        ngrams, doc_lengths = _hash_ngrams(block, order)
        is_counted = block["is_counted"].to_numpy()
        return ngrams.ravel(), (
            None
            if is_counted.all()
            else np.tile(np.repeat(is_counted, doc_lengths), order + 1)
        )

    def score_block(block: pa.Table, responses: pa.ChunkedArray) -> Columns:
        ngrams, doc_lengths = _hash_ngrams(block, order)
        return _sum_scores(
            _leave_one_out_counts(
                ngrams, doc_lengths, block["is_counted"].to_numpy(), responses
            ),
            doc_lengths,
            backoff,
        )

    is_counted = lit(True) if learn_from is None else learn_from.eqNullSafe(True)
    blocks = Blocks.of_texts(docs, block_bytes, is_counted=is_counted)
    counts_df = count_keys(blocks, extract_ngrams, passes)
    scored_df = blocks.extend(
        score_block, "n_words bigint, n_unknown bigint, log10_score double", counts_df
    )
    perplexity = F.pow(10.0, -try_divide("log10_score", "n_words"))
    return unnest_input_columns(
        scored_df, "n_words", "n_unknown", "log10_score", perplexity=perplexity
    )


def _word_positions(doc_lengths: np.ndarray) -> np.ndarray:
    """Return each word's zero-based position within its document."""
    return np.arange(doc_lengths.sum()) - np.repeat(
        sizes_to_offsets(doc_lengths)[:-1], doc_lengths
    )


def _hash_ngrams(block: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of n-gram hashes and the document lengths in words.

    Row n holds the hash of the n-gram ending at each word, or 0 if there is none. The empty n-gram occurs at every
    word, so its count is the corpus size.
    """
    word_hashes, offsets = hash_words(block["content"])
    doc_lengths = np.diff(offsets)
    positions = _word_positions(doc_lengths)
    ngrams = np.full((order + 1, len(word_hashes)), GOLDEN_GAMMA)
    for n in range(1, order + 1):
        ngrams[n] = mix_hashes(np.roll(ngrams[n - 1], 1) + word_hashes)
        ngrams[n, positions < n - 1] = 0
    return ngrams, doc_lengths


def _leave_one_out_counts(
    ngrams: np.ndarray,
    doc_lengths: np.ndarray,
    is_counted: np.ndarray,
    responses: pa.ChunkedArray,
) -> np.ndarray:
    """Return each n-gram's corpus count, excluding occurrences in its own document."""
    sort_order, runs = argsort_with_runs(ngrams.ravel())
    doc_indices = np.tile(
        np.repeat(np.arange(len(doc_lengths), dtype=np.int32), doc_lengths), len(ngrams)
    )[sort_order]
    is_run_start = np.zeros(len(sort_order) + 1, bool)
    is_run_start[runs] = True
    doc_runs = np.flatnonzero(is_run_start | np.append(changes(doc_indices), True))
    starts = doc_runs[:-1]
    totals = distinct_key_counts(responses)[np.cumsum(is_run_start[starts]) - 1]
    return scatter_run_values(
        totals - np.diff(doc_runs) * is_counted[doc_indices[starts]],
        sort_order,
        doc_runs,
    ).reshape(ngrams.shape)


def _sum_scores(counts: np.ndarray, doc_lengths: np.ndarray, backoff: float) -> Columns:
    positions = _word_positions(doc_lengths)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
    scores = np.where(
        counts[1] > 0, counts[1] / np.maximum(counts[0], 1), backoff / (counts[0] + 1)
    )
    for n in range(2, len(counts)):
        context_counts = np.maximum(np.roll(counts[n - 1], 1), 1)
        higher_order_scores = np.where(
            counts[n] > 0, counts[n] / context_counts, backoff * scores
        )
        scores = np.where(positions >= n - 1, higher_order_scores, scores)
    return {
        "n_words": doc_lengths,
        "n_unknown": np.bincount(
            doc_indices[counts[1] == 0], minlength=len(doc_lengths)
        ),
        "log10_score": np.bincount(
            doc_indices, np.log10(scores), len(doc_lengths)
        ).astype(np.float64),
    }


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a trigram model of all the other documents."""
    return stupid_backoff_scores(read_corpus(spark, data_dir).select("doc_id", "text"))
