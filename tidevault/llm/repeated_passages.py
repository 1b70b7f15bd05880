"""Exact substring deduplication across documents, using a suffix array partitioned by content.

A *window* is a `min_bytes`-byte substring of a document, and its *anchor* (minimizer) is the minimum hash of the
shorter substrings in it. Equal windows have equal anchors, and adjacent windows usually do. A run of windows
with the same anchor, a *piece*, can therefore be shuffled as one string to the task that sorts all suffixes with
that anchor:

1. Count anchors across the corpus. A piece with a unique anchor has no duplicates and is not shuffled.
2. Suffix-sort the remaining pieces to group equal windows and find the earliest document containing each.
3. In each block, remove the windows that occur in an earlier document.

Hashes are used only for partitioning. Windows are compared byte for byte, so the result is exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from tidevault.llm.arrays import (
    GOLDEN_GAMMA,
    iter_batch_slices,
    sizes_to_offsets,
    changes,
    from_binary_array,
    concat_ranges,
    mix_hashes,
    to_binary_array,
)
from tidevault.llm.blocks import (
    Blocks,
    Columns,
    lookup_corpus_counts,
    count_keys,
    split_into_partitions,
)
from tidevault.llm.corpus import (
    quoted_columns,
    read_corpus,
    unnest_input_columns,
    with_text,
)
from tidevault.llm.suffix_sorting import GRAM_BYTES, view_as_qgrams, sort_suffixes

_RESULT_SCHEMA = (
    "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept_bytes binary"
)
_PIECE_DTYPE = np.dtype([("doc_id", "<i8"), ("size", "<u4"), ("route", "<u2")])
_TYPICAL_WINDOW_COUNT = 32
_NO_ID = np.iinfo(np.int64).max
# Hash and sort in batches that fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15
_SORT_BATCH_SIZE = 1 << 16


def find_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    block_bytes: int | None = None,
    hot_pieces: int = 1 << 15,
) -> DataFrame:
    """Replace `text` with its UTF-8 length `n_bytes`, the removed byte `spans`, and the remaining `kept_bytes`.

    A byte is removed if it is part of a `min_bytes`-byte substring that also occurs in a document with a smaller
    `doc_id`. Matching uses the original input and ignores repeats within a document. Spans are maximal and `end`
    is exclusive. To limit skew, the windows of an anchor with more than `hot_pieces` pieces are partitioned by
    their own hash.

    Each row's full text is searched, and null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and null ids sort last.
    """
    return unnest_input_columns(
        _deduplicate_passages(docs, min_bytes, False, block_bytes, hot_pieces),
        "n_bytes",
        "spans",
        "kept_bytes",
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    block_bytes: int | None = None,
    hot_pieces: int = 1 << 15,
) -> DataFrame:
    """Remove the passages found by `find_repeated_passages` and drop documents that become empty.

    A partially matched character is removed entirely. Texts that were already null or empty are unchanged.
    """
    deduped_df = _deduplicate_passages(
        docs.where("text IS NOT NULL"), min_bytes, True, block_bytes, hot_pieces
    )
    deduped_df = with_text(
        deduped_df.where("n_bytes = 0 OR length(kept_bytes) > 0"),
        col("kept_bytes").cast("string"),
    )
    return (
        unnest_input_columns(deduped_df)
        .select(quoted_columns(docs))
        .union(docs.where("text IS NULL"))
    )


def _deduplicate_passages(
    docs: DataFrame,
    width: int,
    whole_characters: bool,
    block_bytes: int | None,
    hot_pieces: int,
) -> DataFrame:
    if width < GRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {GRAM_BYTES}")
    blocks = Blocks.of_texts(docs, block_bytes)
    num_partitions = blocks.count

    def extract_anchors(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        pieces = _TextBuffer(block, width).pieces()
        return pieces.routes, pieces.weights

    def build_requests(block: pa.Table, anchor_totals: pa.ChunkedArray) -> Columns:
        return _Candidates(
            _TextBuffer(block, width), anchor_totals, hot_pieces
        ).questions(num_partitions)

    def build_results(
        block: pa.Table, anchor_totals: pa.ChunkedArray, responses: pa.ChunkedArray
    ) -> Columns:
        texts = _TextBuffer(block, width)
        return texts.without(
            _Candidates(texts, anchor_totals, hot_pieces).repeated_windows(responses),
            whole_characters,
        )

    anchor_counts = count_keys(blocks, extract_anchors)
    duplicate_flags = blocks.ask(
        build_requests,
        "pieces binary, data binary",
        lambda requests: _flag_duplicate_windows(requests, width),
        anchor_counts,
    )
    return blocks.extend(build_results, _RESULT_SCHEMA, anchor_counts, duplicate_flags)


@dataclass(frozen=True)
class _Pieces:
    """Runs of windows, each with a start offset in the block, a window count and a partitioning hash (route)."""

    starts: np.ndarray
    windows: np.ndarray
    routes: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """Each piece's contribution to its anchor's count. Almost always 1, so the counts compress well."""
        return -(-self.windows // _TYPICAL_WINDOW_COUNT)

    def __getitem__(self, index: np.ndarray) -> _Pieces:
        return _Pieces(self.starts[index], self.windows[index], self.routes[index])


class _TextBuffer:
    """A block's texts stored in one contiguous byte buffer."""

    def __init__(self, block: pa.Table, width: int):
        self.width = width
        self._data, self._bounds = from_binary_array(block["content"], np.uint8)
        self._ids = block["doc_id"].fill_null(_NO_ID).to_numpy()

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._bounds, positions, "right") - 1

    def ids_of(self, pieces: _Pieces) -> np.ndarray:
        return self._ids[self.rows_at(pieces.starts)]

    def bytes_of(self, pieces: _Pieces) -> Iterator[bytes]:
        ends = pieces.starts + pieces.windows + self.width - 1
        return map(
            self._data.tobytes().__getitem__,
            map(slice, memoryview(pieces.starts), memoryview(ends)),
        )

    def pieces(self) -> _Pieces:
        """Group consecutive windows by anchor, excluding windows that cross a document boundary."""
        anchors = np.empty(max(len(self._data) - self.width + 1, 0), np.uint64)
        for start in range(0, len(anchors), _HASH_BATCH_SIZE):
            stop = start + _HASH_BATCH_SIZE
            anchors[start:stop] = _compute_anchors(
                self._data[start : stop + self.width - 1], self.width
            )
        window_ends = np.maximum(self._bounds[1:] - self.width + 1, self._bounds[:-1])
        is_boundary = np.append(changes(anchors), True)
        is_boundary[np.minimum([self._bounds[:-1], window_ends], len(anchors))] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = _Pieces(
            boundaries[:-1], np.diff(boundaries), mix_hashes(anchors[boundaries[:-1]])
        )
        return pieces[pieces.starts < window_ends[self.rows_at(pieces.starts)]]

    def without(self, window_starts: np.ndarray, whole_characters: bool) -> Columns:
        """Return each text's result columns after removing the windows at `window_starts`, which must be ascending."""
        starts, ends, rows = _merge_spans(
            window_starts, window_starts + self.width, self.rows_at(window_starts)
        )
        if whole_characters:
            is_continuation = np.append(self._data >> 6 == 0b10, False)
            is_continuation[self._bounds] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
            starts, ends, rows = _merge_spans(starts, ends, rows)
        keep_mask = np.ones(len(self._data), bool)
        keep_mask[concat_ranges(starts, ends - starts)] = False
        span_offsets = np.searchsorted(rows, np.arange(len(self._bounds)))
        spans = pa.StructArray.from_arrays(
            [starts - self._bounds[rows], ends - self._bounds[rows]], ["start", "end"]
        )
        return {
            "n_bytes": np.diff(self._bounds),
            "spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept_bytes": to_binary_array(
                self._data[keep_mask],
                self._bounds - sizes_to_offsets(ends - starts)[span_offsets],
            ),
        }


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum substring hash. Substrings are about half a window, so chance matches are rare."""
    grams = view_as_qgrams(data, "<") * GOLDEN_GAMMA
    grams ^= grams >> 32
    hashes, length = grams, GRAM_BYTES
    while length + GRAM_BYTES <= width // 2:
        hashes = hashes[:-GRAM_BYTES] * GOLDEN_GAMMA + grams[length:]
        length = length + GRAM_BYTES
    covered, num_substrings = 1, width - length + 1
    while covered < num_substrings:
        step = min(covered, num_substrings - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each row. Spans must be in ascending order."""
    is_span_start = changes(rows)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)], rows[is_span_start]


class _Candidates:
    """A block's pieces with a non-unique anchor. Among identical pieces, only the first (smallest id) is shuffled."""

    def __init__(
        self, texts: _TextBuffer, anchor_totals: pa.ChunkedArray, hot_pieces: int
    ):
        pieces = texts.pieces()
        totals = lookup_corpus_counts(pieces.routes, anchor_totals)
        is_candidate = totals > pieces.weights
        self._texts = texts
        self._pieces = _split_hot_pieces(
            texts, pieces[is_candidate], totals[is_candidate] > hot_pieces
        )
        code_by_content = defaultdict(count().__next__)
        codes = np.fromiter(
            map(code_by_content.__getitem__, texts.bytes_of(self._pieces)), np.int64
        )
        distinct = self._pieces[changes(np.maximum.accumulate(codes))]
        order = np.argsort(distinct.routes, kind="stable")
        self._sent = distinct[order]
        self._sent_as = np.argsort(order)[codes]

    def questions(self, num_partitions: int) -> Columns:
        sent, texts = self._sent, self._texts
        pieces = np.empty(len(sent.starts), _PIECE_DTYPE)
        pieces["doc_id"], pieces["route"] = texts.ids_of(sent), sent.routes
        pieces["size"] = sent.windows + texts.width - 1
        partition_ids, offsets = split_into_partitions(sent.routes, num_partitions)
        data = to_binary_array(
            np.frombuffer(b"".join(texts.bytes_of(sent)), np.uint8),
            sizes_to_offsets(pieces["size"])[offsets],
        )
        return {
            "part": partition_ids,
            "pieces": to_binary_array(pieces, offsets),
            "data": data,
        }

    def repeated_windows(self, responses: pa.ChunkedArray) -> np.ndarray:
        """Return the start positions of windows that also occur in a document with a smaller id."""
        pieces, texts = self._pieces, self._texts
        response_starts = sizes_to_offsets(self._sent.windows)[self._sent_as]
        is_duplicate = from_binary_array(responses, bool)[0][
            concat_ranges(response_starts, pieces.windows)
        ]
        is_duplicate |= np.repeat(
            texts.ids_of(pieces) > texts.ids_of(self._sent)[self._sent_as],
            pieces.windows,
        )
        return concat_ranges(pieces.starts, pieces.windows)[is_duplicate]


def _split_hot_pieces(
    texts: _TextBuffer, pieces: _Pieces, is_hot: np.ndarray
) -> _Pieces:
    """Split pieces with hot anchors into single windows, each partitioned by its own hash."""
    counts = np.where(is_hot, pieces.windows, 1)
    is_hot, window_counts, routes = (
        np.repeat(values, counts) for values in (is_hot, pieces.windows, pieces.routes)
    )
    split_pieces = _Pieces(
        concat_ranges(pieces.starts, counts), np.where(is_hot, 1, window_counts), routes
    )
    routes[is_hot] = np.fromiter(
        map(xxh3_64_intdigest, texts.bytes_of(split_pieces[is_hot])), np.uint64
    )
    return split_pieces


def _flag_duplicate_windows(requests: pa.Table, width: int) -> pa.Array:
    """For each piece in a partition, flag the windows that also occur in a document with a smaller id."""
    pieces, request_offsets = from_binary_array(requests["pieces"], _PIECE_DTYPE)
    window_counts = pieces["size"].astype(np.int64) - width + 1
    encoded = to_binary_array(
        from_binary_array(requests["data"], np.uint8)[0],
        sizes_to_offsets(pieces["size"]),
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct = encoded.dictionary
    piece_min_ids = np.full(len(distinct), _NO_ID)
    routes = np.empty(len(distinct), np.uint16)
    np.minimum.at(piece_min_ids, codes, pieces["doc_id"].copy())
    routes[codes] = pieces["route"]
    window_min_ids, window_offsets = _min_id_per_window(
        distinct, piece_min_ids, routes, width
    )
    is_duplicate = window_min_ids[
        concat_ranges(window_offsets[codes], window_counts)
    ] < np.repeat(pieces["doc_id"], window_counts)
    return to_binary_array(
        is_duplicate, sizes_to_offsets(window_counts)[request_offsets]
    )


def _min_id_per_window(
    pieces: pa.Array, doc_ids: np.ndarray, routes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum document id for each window, and the offsets of each piece's windows.

    Pieces with different routes never share a window, so routes are sorted in small batches.
    """
    sizes = np.diff(from_binary_array(pieces, np.uint8)[1])
    window_counts = sizes - width + 1
    order = np.argsort(routes, kind="stable")
    window_offsets = sizes_to_offsets(window_counts)
    route_offsets = np.flatnonzero(np.append(changes(routes[order]), True))
    min_ids = np.empty(window_offsets[-1], np.int64)
    for batch in iter_batch_slices(
        np.add.reduceat(sizes[order], route_offsets[:-1]), _SORT_BATCH_SIZE
    ):
        indices = order[route_offsets[batch.start] : route_offsets[batch.stop]]
        data, offsets = from_binary_array(pieces.take(indices), np.uint8)
        starts = concat_ranges(offsets[:-1], window_counts[indices])
        is_window_start = np.zeros(len(data), bool)
        is_window_start[starts] = True
        suffixes, is_new_prefix = sort_suffixes(data, is_window_start, width)
        id_by_position = np.repeat(doc_ids[indices], sizes[indices])
        id_by_position[suffixes] = np.minimum.reduceat(
            id_by_position[suffixes], np.flatnonzero(is_new_prefix)
        )[np.cumsum(is_new_prefix) - 1]
        min_ids[concat_ranges(window_offsets[indices], window_counts[indices])] = (
            id_by_position[starts]
        )
    return min_ids, window_offsets


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removal counts for repeated passages of 50+ bytes, with a digest of the remaining bytes."""
    return find_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
