"""Packs tokenized documents into fixed-length training sequences with few splits and little padding."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tidevault.llm.arrays import iter_batch_slices, concat_ranges, to_binary_array
from tidevault.llm.corpus import read_corpus
from tidevault.llm.cutting_stock import solve_cutting_stock
from tidevault.llm.steps import in_steps, materialize_step
from tidevault.llm.tokenizing import WordwiseTokenizer, read_tokenizer
from tidevault.operators.groups import hash_range_bucket, sum_before, with_running_total

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
    "token_ids",
)
_ID_BYTES = 4
_TEXT_BATCH_BYTES = 4 << 20
# Lengths are rounded up to this many significant bits to bound the number of constraints in the linear program.
_SIZE_DIGITS = 7
_SLOT_COLUMNS = ("size", "first_rank", "end_rank", "per_sequence", "first_sequence")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = 2048,
    *,
    end_id: int = 1,
    max_padding: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Pack documents and return one row of `PIECE_COLUMNS` per piece. `token_ids` are little-endian uint32 values.

    Each document is tokenized, terminated with `end_id`, and split into full sequences plus a remainder. A
    cutting-stock plan over the histogram of piece lengths sets how many sequences use each pattern of lengths.
    Pieces of each length are shuffled with `seed` and assigned to slots by rank. Remainders are split once more
    only if they can't be packed within `max_padding`, for example when all are just over half a sequence.

    Every row is packed in full, even with a null or duplicate id, and other columns are ignored. Null or empty
    text yields only `end_id`. Invalid UTF-8 bytes are decoded as replacement characters.
    """
    tokenized = _tokenize_documents(
        docs, read_tokenizer(tokenizer_path), sequence_length, end_id
    )
    chunks = materialize_step(
        tokenized.withColumn("chunk", monotonically_increasing_id())
    )
    placements = _plan_placements(
        chunks.select("chunk", "doc_id", "start", "length"),
        sequence_length,
        max_padding,
        seed,
    )
    pieces = chunks.drop("length").join(placements.hint("shuffle_hash"), "chunk")
    piece_tokens = substring(
        "token_ids", col("skip") * _ID_BYTES + 1, col("length") * _ID_BYTES
    )
    return pieces.withColumns(
        {"start": col("start") + col("skip"), "token_ids": piece_tokens}
    ).select(*PIECE_COLUMNS)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with `n_tokens`, the ordered `doc_ids`, `starts` and `lengths` of its
    pieces, and `token_ids` padded to `sequence_length`."""
    parts = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "token_ids"))
    )
    sequences = pieces.repartition("sequence_id").groupBy("sequence_id")
    sequences = sequences.agg(parts.alias("parts"), F.sum("length").alias("n_tokens"))
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, part: concat(acc, part)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        *(
            col(f"parts.{name}").alias(f"{name}s")
            for name in ("doc_id", "start", "length")
        ),
        rpad(
            token_ids,
            sequence_length * _ID_BYTES,
            lit(pad_id.to_bytes(_ID_BYTES, "little")),
        ).alias("token_ids"),
    )


def _tokenize_documents(
    docs: DataFrame, tokenizer_definition: str, capacity: int, end_id: int
) -> DataFrame:
    # Workers reuse their copy of a broadcast value across tasks, which preserves the tokenizer and its word cache.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "tokenizer" not in (worker_state := broadcast_state.value):
            worker_state["tokenizer"] = WordwiseTokenizer(worker_state["definition"])
        for batch in batches:
            for row_slice in iter_batch_slices(
                pc.binary_length(batch["text"]).to_numpy(), _TEXT_BATCH_BYTES
            ):
                token_ids, offsets = worker_state["tokenizer"].encode(
                    batch["text"][row_slice]
                )
                token_ids = np.insert(token_ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                yield _split_into_chunks(
                    batch["doc_id"][row_slice], token_ids, offsets, capacity
                )

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "binary(make_valid_utf8(coalesce(text, ''))) AS text",
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary",
    )


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_tokens = np.diff(offsets)
    n_chunks = -(-n_tokens // capacity)
    doc_idx = np.repeat(np.arange(len(n_chunks)), n_chunks)
    starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * capacity
    chunk_offsets = np.append(offsets[doc_idx] + starts, len(token_ids))
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "start": starts,
        "length": np.diff(chunk_offsets),
        "doc_tokens": n_tokens[doc_idx],
    }
    return pa.record_batch(
        columns
        | {
            "token_ids": to_binary_array(
                token_ids.astype("<u4", copy=False), chunk_offsets
            )
        }
    )


@in_steps
def _plan_placements(
    chunks: DataFrame, capacity: int, max_padding: float, seed: int
) -> DataFrame:
    """Place each piece (`length` tokens at offset `skip` of a `chunk`) in a sequence, without moving token ids."""
    histogram = dict(chunks.groupBy("length").count().collect())
    step, slots = _choose_plan(histogram, capacity, max_padding)
    head_length = f"IF(length = {capacity}, length, length - length % {step})"
    split_expr = f"inline(array((0L AS skip, {head_length} AS length), ({head_length} AS skip, length - {head_length} AS length)))"
    pieces = chunks.selectExpr("chunk", "doc_id", "start", split_expr).where(
        "length > 0"
    )
    rounding_unit = f"shiftleft(1L, greatest(length(bin(length)) - {_SIZE_DIGITS}, 0))"
    pieces = pieces.withColumn(
        "size", expr(f"least(length + pmod(-length, {rounding_unit}), {capacity})")
    )

    shuffle_key = xxhash64(lit(seed), "doc_id", "start", "skip", "length")
    ranked = with_running_total(
        pieces,
        "rank",
        "size",
        hash_range_bucket(pieces, shuffle_key),
        [shuffle_key, "doc_id", "chunk"],
    )
    # The plan is safe to broadcast: its row count depends on the number of distinct sizes, not the corpus size.
    assigned = ranked.join(
        broadcast(chunks.sparkSession.createDataFrame(slots)), "size"
    )
    assigned = assigned.where("rank >= first_rank AND rank < end_rank")
    assigned = assigned.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    offset = sum_before(col("length"), ["sequence_id"], [desc("size"), "rank"])
    return assigned.select(
        "chunk", "skip", "length", "sequence_id", offset.alias("offset")
    )


def _choose_plan(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> tuple[int, pa.Table]:
    """Return the split step and slots of the chosen packing plan.

    Each remainder is split at the last multiple of the step, so a step of `capacity` splits none.
    """
    max_sequences = math.ceil(
        sum(length * count for length, count in histogram.items())
        / capacity
        / (1 - max_padding)
    )
    plans = []
    for shift in range(capacity.bit_length()):
        step, demand = capacity >> shift, Counter()
        for length, count in histogram.items():
            tail_length = 0 if length == capacity else length % step
            for piece_length in filter(None, (length - tail_length, tail_length)):
                rounding_unit = 1 << max(piece_length.bit_length() - _SIZE_DIGITS, 0)
                demand[
                    min(piece_length + -piece_length % rounding_unit, capacity)
                ] += count
        n_sequences, slots = _plan_slots(demand, capacity)
        plans.append((n_sequences, step, slots))
        if n_sequences <= max_sequences:
            break
    return min(plans, key=lambda plan: plan[0])[1:]


def _plan_slots(demand: Mapping[int, int], capacity: int) -> tuple[int, pa.Table]:
    """Return the plan's sequence count and the range of ranks assigned to each pattern for each of its sizes."""
    sizes, counts = np.array(sorted(demand.items()), np.int64).reshape(-1, 2).T
    slots, first_ranks, n_sequences = [], np.zeros_like(counts), 0
    for pattern, n_bins in solve_cutting_stock(sizes, counts, capacity):
        end_ranks = first_ranks + n_bins * pattern
        slots += [
            (sizes[i], first_ranks[i], end_ranks[i], pattern[i], n_sequences)
            for i in np.flatnonzero(pattern)
        ]
        first_ranks, n_sequences = end_ranks, n_sequences + n_bins
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return n_sequences, pa.table(list(columns), names=_SLOT_COLUMNS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in 2048-token sequences, with a CRC32 checksum of its token ids."""
    pieces = pack_documents(read_corpus(spark, data_dir)).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
