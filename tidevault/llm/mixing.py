"""Mixes sources to target weights with a low-discrepancy schedule, using only built-in Spark functions.

Sizes are word counts. Null sources are treated as one source, and null or blank text has size 0 and is never
sampled. Rows with the same id, source and text are deduplicated into one document; the id may be null.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tidevault.llm.corpus import (
    ROW_KEY_COLUMNS,
    WHITESPACE_CHARS,
    read_corpus,
    build_row_key,
    unnest_input_columns,
    with_text,
    word_count,
    nest_input_columns,
)
from tidevault.llm.steps import materialize_step
from tidevault.operators.groups import (
    bucket_count,
    hash_range_bucket,
    with_running_total,
)
from tidevault.operators.ranking import dense_ids

# Bin size, in points, for the range join between schedule points and source intervals.
_CELL_POINTS = 64


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix.

    `targets` holds each source's `source_size`, `weight` and `target`. `segments` defines the training order: each
    row places `n_words` words of a document, starting at `first_word`, at word `offset` of the block in `slot`.
    """

    docs: DataFrame
    sizes: DataFrame
    targets: DataFrame
    segments: DataFrame

    def takes(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, `target` and words `taken`, including repeats."""
        sampled_words = self.segments.groupBy(ROW_KEY_COLUMNS).agg(
            F.sum("n_words").alias("taken")
        )
        rows = self.sizes.join(self.targets.drop("source"), "source_key").join(
            sampled_words, ROW_KEY_COLUMNS, "left"
        )
        return rows.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return one input row per sampled copy, truncating each source's last document to meet its target."""
        copies = self.segments.groupBy(*ROW_KEY_COLUMNS, "size", "epoch").agg(
            F.sum("n_words").alias("n_words")
        )
        copies = materialize_step(
            copies.groupBy(*ROW_KEY_COLUMNS, "size").agg(
                collect_list("n_words").alias("copies")
            )
        )
        rows = nest_input_columns(self.docs, **_document_key()).join(
            copies, ROW_KEY_COLUMNS
        )
        is_first = (
            row_number().over(
                Window.partitionBy(ROW_KEY_COLUMNS).orderBy(ROW_KEY_COLUMNS)
            )
            == 1
        )
        rows = rows.withColumn("copies", when(is_first, col("copies"))).withColumn(
            "n_words", explode("copies")
        )
        text = col("given.text")
        is_complete = col("n_words") == col("size")
        words = split(text, f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])")
        truncated_text = array_join(F.slice(words, 1, col("n_words").cast("int")), "")
        return unnest_input_columns(
            with_text(rows, when(is_complete, text).otherwise(truncated_text))
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Callable[[DataFrame], DataFrame],
    budget: float = 1.0,
    max_epochs: float = 2.0,
    *,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the corpus size, using each source at most `max_epochs` times.

    `weights` is a DataFrame of `source` and `weight`, or a function that builds one from the sources DataFrame.
    Unlisted sources get weight 0. Each source's documents are reshuffled per epoch, concatenated up to its target,
    and split into blocks of `block_words`. Slot i of the schedule goes to the source whose interval of the
    cumulative targets contains the i-th van der Corput point, and a source's k-th slot gets its k-th block. Any
    contiguous range of slots therefore matches the target proportions to within a few blocks, and the full
    schedule matches them to the word.
    """
    if budget < 0 or max_epochs <= 0 or block_words < 1:
        raise ValueError(
            "budget must not be negative, and max_epochs and block_words must be positive"
        )
    sized_docs = nest_input_columns(
        docs, **_document_key(), source_key=_source_key(), size=word_count("text")
    )
    sizes = materialize_step(
        sized_docs.select("given.doc_id", "given.source", *sized_docs.columns[1:])
    )
    unique_docs = materialize_step(sizes.distinct())
    sources = materialize_step(
        unique_docs.groupBy("source", "source_key").agg(
            F.sum("size").alias("source_size")
        )
    )
    weights = weights if isinstance(weights, DataFrame) else weights(sources)
    weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weighted = sources.join(weights, "source_key", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    targets = _with_targets(materialize_step(weighted), budget, max_epochs)

    blocks = _assign_blocks(unique_docs, math.ceil(max_epochs), block_words, seed)
    scheduled = blocks.join(
        _schedule_blocks(targets, block_words), ["source_key", "block"]
    ).where("start < block_end")
    segment_start = f"greatest(start, block * {block_words})"
    segments = scheduled.selectExpr(
        "slot",
        f"{segment_start} - block * {block_words} AS offset",
        *("source", "doc_id", *ROW_KEY_COLUMNS, "size", "epoch"),
        f"{segment_start} - start AS first_word",
        f"least(start + size, block_end) - {segment_start} AS n_words",
    )
    return MixPlan(docs, sizes, targets, segments)


def repeating_weights(
    sources: DataFrame, cycle: Sequence[float] = (5.0, 2.0, 1.0)
) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""
    numbered = dense_ids(
        sources.select(struct(isnull("source"), "source").alias("name")),
        "name",
        "number",
    )
    weight = lit(list(cycle))[((col("number") - 1) % len(cycle)).cast("int")]
    return numbered.select("name.source", weight.alias("weight"))


def _document_key() -> dict[str, Column]:
    return build_row_key("doc_id", "source", "text")


def _source_key() -> Column:
    return coalesce(concat(lit("="), "source"), lit(""))


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by weight, repeatedly redistributing any excess over the source caps (water-filling)."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining_words = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def _assign_blocks(
    docs: DataFrame, epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Return each document's `start` word in its source's shuffled stream, per `epoch` and overlapping `block`."""
    copies = docs.where("size > 0").withColumn(
        "epoch", explode(sequence(lit(0), lit(epochs - 1)))
    )
    shuffle_key = xxhash64(lit(seed), "epoch", *ROW_KEY_COLUMNS)
    bucket = col("epoch") * bucket_count(docs) + hash_range_bucket(docs, shuffle_key)
    doc_offsets = with_running_total(
        copies,
        "start",
        "source_key",
        bucket,
        [shuffle_key, *ROW_KEY_COLUMNS],
        col("size"),
    )
    block_range = expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    return doc_offsets.withColumn("block", explode(block_range))


def _schedule_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign a `slot` to each `block` of each source, and compute the block's end offset in the source's stream.

    The first 2^n van der Corput points are the multiples of 2^-n in bit-reversed order. A source's interval
    contains one point per block. Slots whose point falls outside every interval stay empty.
    """
    quotas = targets.selectExpr(
        "source_key", "bigint(floor(target + 1e-6)) AS words", "0 AS whole"
    ).where("words > 0")
    quotas = quotas.withColumn(
        "blocks", expr(f"(words + {block_words - 1}) div {block_words}")
    )
    bits = max(((quotas.agg(F.sum("blocks")).first()[0] or 1) - 1).bit_length(), 1)
    sort_key = xxhash64("source_key")
    intervals = with_running_total(
        quotas,
        "low",
        "whole",
        hash_range_bucket(quotas, sort_key),
        [sort_key, "source_key"],
        col("blocks"),
    )
    cells = expr(
        f"sequence(low div {_CELL_POINTS}, (low + blocks - 1) div {_CELL_POINTS})"
    )
    intervals = materialize_step(intervals.withColumn("cell", explode(cells)))

    reversed_bits = (
        shiftleft(shiftright("slot", bit).bitwiseAND(1), bits - 1 - bit)
        for bit in range(bits)
    )
    points = (
        targets.sparkSession.range(1 << bits)
        .toDF("slot")
        .withColumn("point", reduce(operator.add, reversed_bits))
    )
    points = points.withColumn("cell", expr(f"point div {_CELL_POINTS}"))
    slots = points.join(intervals, "cell").where(
        "point >= low AND point < low + blocks"
    )
    bucket = shiftright(col("slot") * bucket_count(slots), bits)
    ranked = with_running_total(
        slots.select("slot", "source_key", "words"),
        "block",
        "source_key",
        bucket,
        ["slot"],
    )
    return ranked.selectExpr(
        "source_key",
        "block",
        "slot",
        f"least((block + 1) * {block_words}, words) AS block_end",
    )


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return plan_mix(docs, repeating_weights, budget=1.5, max_epochs=2)


def mixed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the default mix, with its source's size and target."""
    return build_default_mix(read_corpus(spark, data_dir)).takes()
