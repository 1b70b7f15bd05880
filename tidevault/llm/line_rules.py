"""Quality rules that remove boilerplate lines repeated across a host and reject documents with too little text left."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    greatest,
    least,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from tidevault.llm.corpus import (
    ROW_KEY_COLUMNS,
    read_corpus,
    build_row_key,
    text_bytes,
    unnest_input_columns,
    word_count,
    nest_input_columns,
)
from tidevault.llm.steps import in_steps, materialize_step

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


def apply_line_rules(
    docs: DataFrame,
    host_column: str = "source",
    *,
    max_documents: int = 20,
    max_host_share: float = 0.05,
    tolerated_documents: int = 2,
    min_kept_share: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the `STATISTIC_COLUMNS`, `base_failed`, `kept`, `n_removed_lines`, `n_removed_words` and `clean_text`.

    A line is removed if it occurs in more than `max_documents` distinct documents of its host, or in more than
    `max_host_share` of them and more than `tolerated_documents`. For comparison, lines are lowercased and reduced to
    letters and numbers, with all numbers treated as equal. Lines with no letters or numbers are never removed.
    A document is kept unless it loses more than 1 - `min_kept_share` of its words or fails the base rules: it has
    fewer than `min_words` words, or more than `max_repeat_percent` of them are in repeated trigrams.

    Each row is evaluated in full. Null text has no words, fails, and stays null. Null hosts are grouped as one host.
    Rows with the same id, host and text count as one document and get the same result; the id may be null.
    """
    row_key = build_row_key("doc_id", host_column, "text")
    keyed_df = nest_input_columns(
        docs, **row_key, host=xxhash64(host_column), text=col("text")
    ).drop("given")
    removals_df = _find_lines_to_remove(
        keyed_df, max_documents, max_host_share, tolerated_documents
    )
    stats_udf = arrow_udf(
        _compute_batch_statistics,
        ", ".join(f"{name} bigint" for name in STATISTIC_COLUMNS),
    )
    stats_df = nest_input_columns(
        docs, **row_key, measured=stats_udf(text_bytes())
    ).select("given", *ROW_KEY_COLUMNS, "measured.*")
    n_words = col("n_words")
    n_removed_words = coalesce("removed_words", lit(0))
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    return unnest_input_columns(
        stats_df.join(removals_df, ROW_KEY_COLUMNS, "left"),
        *STATISTIC_COLUMNS,
        base_failed=base_failed,
        kept=~base_failed & (n_words - n_removed_words >= min_kept_share * n_words),
        n_removed_lines=coalesce(array_size("removed"), lit(0)).cast("bigint"),
        n_removed_words=n_removed_words,
        clean_text=_remove_lines(col("given.text"), col("removed")),
    )


@in_steps
def _find_lines_to_remove(
    docs: DataFrame, max_documents: int, max_host_share: float, tolerated: int
) -> DataFrame:
    """Return the `removed` line numbers and their total word count for each document that has boilerplate."""
    lines_df = docs.select(
        *ROW_KEY_COLUMNS,
        "host",
        posexplode(split("text", "\n")).alias("number", "line"),
    )
    normalised = trim(
        regexp_replace(
            regexp_replace(lower("line"), r"[^\p{L}\p{N}]+", " "), "[0-9]+", "0"
        )
    )
    lines_df = lines_df.where(col("line").rlike(r"[\p{L}\p{N}]"))
    lines_df = materialize_step(
        lines_df.withColumns(
            {"line": xxhash64("host", normalised), "words": word_count("line")}
        )
    )

    doc_count = count_distinct("key_hash")
    host_counts_df = materialize_step(
        docs.groupBy("host").agg(doc_count.alias("host_documents"))
    )
    line_counts_df = lines_df.groupBy("host", "line").agg(doc_count.alias("documents"))
    threshold = least(
        lit(max_documents),
        greatest(lit(tolerated), max_host_share * col("host_documents")),
    )
    repeated_df = materialize_step(
        line_counts_df.where(col("documents") > min(tolerated, max_documents))
    )
    boilerplate_df = materialize_step(
        repeated_df.join(host_counts_df, "host")
        .where(col("documents") > threshold)
        .select("line")
    )

    removed_df = (
        lines_df.join(boilerplate_df, "line", "left_semi")
        .select(*ROW_KEY_COLUMNS, "number", "words")
        .distinct()
    )
    return removed_df.groupBy(ROW_KEY_COLUMNS).agg(
        collect_list("number").alias("removed"), F.sum("words").alias("removed_words")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines in time linear in the text length, regardless of how many are removed."""
    lines = split(text, "\n")
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
    retained_lines = transform(
        array(lines),
        lambda all_lines: transform(retained_indices, lambda i: all_lines[i]),
    )
    return when(line_numbers.isNull(), text).otherwise(
        array_join(retained_lines[0], "\n")
    )


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    stats = np.array(
        [_compute_text_statistics(text.as_py()) for text in texts], np.int64
    ).reshape(-1, len(STATISTIC_COLUMNS))
    return pa.StructArray.from_arrays(list(stats.T), STATISTIC_COLUMNS)


def _compute_text_statistics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).translate(None, _UTF8_CONTINUATIONS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_words_in_repeated_trigrams(words),
    )


def _count_words_in_repeated_trigrams(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, counts of removed per-source boilerplate, and whether it is kept."""
    results_df = apply_line_rules(read_corpus(spark, data_dir))
    return results_df.select(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )
