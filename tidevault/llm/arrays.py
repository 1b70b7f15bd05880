"""NumPy helpers for executor-side code. Ragged arrays are stored as one flat array of values plus `offsets`."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    hashes = (hashes ^ (hashes >> 30)) * _MIX_MULTIPLIER_1
    hashes = (hashes ^ (hashes >> 27)) * _MIX_MULTIPLIER_2
    return hashes ^ (hashes >> 31)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def argsort_with_runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of 64-bit hashes and the offsets of the runs of equal hashes in sorted order.

    Sorting values is several times faster than an argsort, so the low bits of each hash are replaced with its index.
    A second sort, if needed, reorders the few hashes that differ only in those bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    return order, np.append(np.flatnonzero(changes(sorted_hashes)), len(hashes))


def scatter_run_values(
    values: np.ndarray, order: np.ndarray, run_offsets: np.ndarray
) -> np.ndarray:
    """Scatter one value per run from `argsort_with_runs` to the original positions of that run's elements."""
    scattered = np.empty(len(order), values.dtype)
    scattered[order] = np.repeat(values, np.diff(run_offsets))
    return scattered


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into batch slices. A batch's total size exceeds `limit` by at most the size of its last item."""
    starts = np.flatnonzero(changes(sizes_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into an Arrow binary array with one element per segment defined by `offsets`."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an Arrow binary array into a flat array of `dtype` values and per-element offsets."""
    array = array.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, byte_offsets, data = array.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(array) + 1, 8 * array.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word in the UTF-8 `texts`, and per-text offsets into those hashes.

    ASCII letters are lowercased first. A word's hash is the sum of the hashes of its 8-byte chunks, each mixed with
    its distance from the end of the word.
    """
    data, offsets = from_binary_array(texts, np.uint8)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])[
        : len(data) + 1
    ]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = sizes_to_offsets(chunk_counts)
    chunk_starts = np.repeat(starts - 8 * chunk_offsets[:-1], chunk_counts) + np.arange(
        0, 8 * chunk_offsets[-1], 8
    )
    remaining = np.repeat(ends, chunk_counts) - chunk_starts
    chunks = np.ndarray(
        len(data), "<u8", data.tobytes().lower() + bytes(8), strides=(1,)
    )[chunk_starts]
    hashes = mix_hashes(
        (chunks & _LOW_BYTE_MASKS.take(remaining, mode="clip"))
        + remaining.view(np.uint64) * GOLDEN_GAMMA
    )
    return np.diff(
        np.cumsum(hashes)[chunk_offsets[1:] - 1], prepend=np.uint64(0)
    ), np.searchsorted(starts, offsets)
