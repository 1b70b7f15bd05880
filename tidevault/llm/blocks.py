"""Joins between documents and corpus-wide tables, for operators with hundreds of keys per document.

Shuffling one row per key would need many times the corpus size in disk space. Instead, documents are grouped into
blocks, and the table is split into the same number of hash partitions. A block sends each partition one request row
with its distinct keys and receives one response row with the values in the same order. Even a hot key is shuffled
only once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from tidevault.llm.arrays import (
    sizes_to_offsets,
    changes,
    from_binary_array,
    scatter_run_values,
    argsort_with_runs,
    to_binary_array,
)
from tidevault.llm.corpus import text_bytes, nest_input_columns
from tidevault.llm.steps import materialize_step
from tidevault.operators.rows import union_all

Columns = dict[str, pa.Array | np.ndarray]

# Per-row overhead added to the content size, so that empty rows also count towards the block size.
_ROW_BYTES = 64
_MIN_BLOCK_BYTES = 2 << 20
# Content bytes a block needs per partition, so that each request row carries several keys.
_BYTES_PER_PARTITION = 40
# Within a partition, the low 48 bits distinguish a key from the millions of others.
_SHORT_KEY_DTYPE = np.dtype([("low", "<u4"), ("high", "<u2")])


def choose_block_size(corpus_bytes: int, least_bytes: int = _MIN_BLOCK_BYTES) -> int:
    """Return the block size in bytes for a corpus of the given size.

    The shuffle has blocks * partitions rows. Scaling the block size with the square root of the corpus size keeps
    that row count linear in the corpus size: blocks are 2 MB up to about 100 GB, and 63 MB at 100 TB.
    """
    return max(least_bytes, math.isqrt(_BYTES_PER_PARTITION * corpus_bytes))


class Blocks:
    """Rows with `doc_id` and a binary `content`, hash-partitioned into blocks of about `block_bytes`.

    The default size comes from `choose_block_size`. Every operation rereads the input and produces the same blocks,
    each sorted by id with nulls last.
    """

    def __init__(
        self,
        df: DataFrame,
        block_bytes: int | None = None,
        least_bytes: int = _MIN_BLOCK_BYTES,
    ):
        total_bytes = (
            df.agg(F.sum(octet_length("content").cast("bigint") + _ROW_BYTES)).first()[
                0
            ]
            or 0
        )
        self.count = (
            total_bytes // (block_bytes or choose_block_size(total_bytes, least_bytes))
            + 2
        )
        self._rows = df.withColumn(
            "block", pmod(xxhash64("doc_id", "content"), lit(self.count))
        )

    @classmethod
    def of_texts(
        cls, docs: DataFrame, block_bytes: int | None, **columns: Column
    ) -> Blocks:
        """Build blocks with the text as content, plus `columns`. The other input columns are kept for `extend`."""
        nested_df = nest_input_columns(
            docs, doc_id=col("doc_id").cast("bigint"), content=text_bytes(), **columns
        )
        return cls(
            nested_df.withColumn("given", col("given").dropFields("text")), block_bytes
        )

    def ask(
        self,
        request_fn: Callable[..., Columns],
        schema: str,
        response_fn: Callable[[pa.Table], pa.Array],
        *response_dfs: DataFrame,
    ) -> DataFrame:
        """Shuffle each block's requests to their partitions and return the responses, for later use in `response_dfs`.

        `request_fn(block, *responses)` returns a `part` column and the columns of `schema`. `response_fn` returns one
        binary value for each request to a partition.
        """

        def build_requests(block: pa.Table, *responses: pa.ChunkedArray) -> pa.Table:
            requests = request_fn(block, *responses)
            return pa.table(
                {
                    "block": np.full(len(requests["part"]), block["block"][0].as_py()),
                    **requests,
                }
            )

        def build_responses(requests: pa.Table) -> pa.Table:
            return requests.select(["block", "part"]).append_column(
                "answer", response_fn(requests)
            )

        requests_df = _apply_per_block(
            self._rows.drop("given"),
            build_requests,
            f"block bigint, part bigint, {schema}",
            response_dfs,
        )
        return materialize_step(
            requests_df.groupBy("part").applyInArrow(
                build_responses, "block bigint, part bigint, answer binary"
            )
        )

    def extend(
        self, result_fn: Callable[..., Columns], schema: str, *response_dfs: DataFrame
    ) -> DataFrame:
        """Return the `given` column plus the columns of `schema`, computed by `result_fn(block, *responses)`."""

        def add_result_columns(
            block: pa.Table, *responses: pa.ChunkedArray
        ) -> pa.Table:
            return pa.table({"given": block["given"], **result_fn(block, *responses)})

        return _apply_per_block(
            self._rows,
            add_result_columns,
            StructType([self._rows.schema["given"], *StructType.fromDDL(schema)]),
            response_dfs,
        )


def _apply_per_block(
    df: DataFrame,
    block_fn: Callable[..., pa.Table],
    schema: StructType | str,
    response_dfs: tuple[DataFrame, ...],
) -> DataFrame:
    num_rounds = len(response_dfs)

    def sort_and_apply(block: pa.Table, *responses: pa.ChunkedArray) -> pa.Table:
        return block_fn(
            block.sort_by([("doc_id", "ascending"), ("content", "ascending")]),
            *responses,
        )

    def apply_grouped(block: pa.Table) -> pa.Table:
        return sort_and_apply(block)

    def apply_cogrouped(block: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("part")
        return sort_and_apply(
            block,
            *(
                responses["answer"].filter(pc.equal(responses["round"], i))
                for i in range(num_rounds)
            ),
        )

    if not response_dfs:
        return df.groupBy("block").applyInArrow(apply_grouped, schema)
    all_responses_df = union_all(
        response_df.withColumn("round", lit(i))
        for i, response_df in enumerate(response_dfs)
    )
    return (
        df.groupBy("block")
        .cogroup(all_responses_df.groupBy("block"))
        .applyInArrow(apply_cogrouped, schema)
    )


def _partition_width(num_partitions: int) -> int:
    return 2**64 // num_partitions + 1


def split_into_partitions(
    sorted_keys: np.ndarray, num_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the partitions that ascending 64-bit hashes fall into, and the offsets of their slices."""
    partition_ids = (sorted_keys // np.uint64(_partition_width(num_partitions))).view(
        np.int64
    )
    starts = np.flatnonzero(changes(partition_ids))
    return partition_ids[starts], np.append(starts, len(partition_ids))


def count_keys(
    blocks: Blocks,
    key_fn: Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]],
    passes: int = 1,
) -> DataFrame:
    """Build the corpus-wide count table by partition and join it to each block's keys; see `lookup_corpus_counts`.

    `key_fn` returns a block's 64-bit hashes, including duplicates, and their weights or None. With multiple `passes`,
    each handles a range of the partitions, which takes longer but uses less disk.
    """
    num_partitions = blocks.count

    def count_block_keys(
        start_partition: int, end_partition: int, block: pa.Table
    ) -> Columns:
        (keys, weights), width = key_fn(block), _partition_width(num_partitions)
        selected = np.flatnonzero(
            (keys >= start_partition * width) & (keys < end_partition * width)
        )
        if weights is None:
            keys, counts = np.unique(keys[selected], return_counts=True)
        else:
            order, runs = argsort_with_runs(keys[selected])
            keys = keys[selected[order[runs[:-1]]]]
            counts = np.diff(sizes_to_offsets(weights[selected[order]])[runs])
        partition_ids, offsets = split_into_partitions(keys, num_partitions)
        short_keys = np.empty(len(keys), _SHORT_KEY_DTYPE)
        short_keys["low"], short_keys["high"] = keys, keys >> 32
        return {
            "part": partition_ids,
            "keys": to_binary_array(short_keys, offsets),
            "counts": to_binary_array(counts.astype(np.uint32), offsets),
        }

    def sum_partial_counts(requests: pa.Table) -> pa.Array:
        short_keys, offsets = from_binary_array(requests["keys"], _SHORT_KEY_DTYPE)
        order, runs = argsort_with_runs(
            (short_keys["low"] | (short_keys["high"].astype(np.uint64) << 32)) << 16
        )
        totals = np.diff(
            sizes_to_offsets(
                from_binary_array(requests["counts"], np.uint32)[0][order]
            )[runs]
        )
        return to_binary_array(scatter_run_values(totals, order, runs), offsets)

    partition_ranges = pairwise(num_partitions * i // passes for i in range(passes + 1))
    return union_all(
        blocks.ask(
            partial(count_block_keys, *bounds),
            "keys binary, counts binary",
            sum_partial_counts,
        )
        for bounds in partition_ranges
    )


def lookup_corpus_counts(keys: np.ndarray, responses: pa.ChunkedArray) -> np.ndarray:
    """Return the corpus-wide count of each key that a block passed to `count_keys`."""
    return scatter_run_values(distinct_key_counts(responses), *argsort_with_runs(keys))


def distinct_key_counts(responses: pa.ChunkedArray) -> np.ndarray:
    """Return the corpus-wide counts of a block's distinct keys, in ascending key order."""
    return from_binary_array(responses, np.int64)[0]
