"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), up to a given prefix length."""

from __future__ import annotations

import numpy as np

from tidevault.llm.arrays import iter_batch_slices, changes, concat_ranges

# The q-gram length: one machine word, so q-grams can be compared in a single operation.
GRAM_BYTES = 8
_SUFFIX_BATCH_SIZE = 1 << 14


def view_as_qgrams(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a view of the bytes as overlapping integers, one per position that starts a complete q-gram."""
    return np.ndarray(len(data) - GRAM_BYTES + 1, f"{byte_order}u8", data, strides=(1,))


def sort_suffixes(
    data: np.ndarray, mask: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions selected by `mask`, sorted by their first `depth` bytes, and flags marking each new prefix.

    Each selected suffix must have at least `depth` bytes, and `depth` must be at least `GRAM_BYTES`.
    """
    padded = np.concatenate([data, np.zeros(GRAM_BYTES - 1, np.uint8)])
    grams = view_as_qgrams(padded, ">").astype(np.uint64)
    suffixes = _SuffixBuckets(grams, mask, depth).suffixes
    suffixes = suffixes[mask[suffixes]]
    # Reused pointers also distinguish suffixes beyond `depth`, so compare adjacent suffixes to find equal prefixes.
    match_indices = np.arange(1, len(suffixes))
    for offset in [*range(0, depth - GRAM_BYTES, GRAM_BYTES), depth - GRAM_BYTES]:
        match_indices = match_indices[
            grams[suffixes[match_indices] + offset]
            == grams[suffixes[match_indices - 1] + offset]
        ]
    is_new_prefix = np.ones(len(suffixes), bool)
    is_new_prefix[match_indices] = False
    return suffixes, is_new_prefix


class _SuffixBuckets:
    """A suffix array in which each suffix points to the first slot of its bucket.

    Suffixes are initially bucketed by their first q-gram. A bucket is refined by sorting its suffixes on the
    pointers of the suffixes `offset` bytes later, then recursively refining the sub-buckets at the next offset.
    Pointers are updated in place, so later buckets reuse the refinements of earlier ones.
    """

    def __init__(self, grams: np.ndarray, mask: np.ndarray, depth: int):
        self.suffixes = np.argsort(grams)
        self._pointers = np.empty(len(grams), np.int64)
        self._wanted, self._depth = mask, depth
        starts, sizes = self._split(np.arange(len(grams)), grams[self.suffixes])
        for batch in iter_batch_slices(sizes, _SUFFIX_BATCH_SIZE):
            self._refine(starts[batch], sizes[batch], GRAM_BYTES)

    def _refine(self, starts: np.ndarray, sizes: np.ndarray, offset: int) -> None:
        if offset >= self._depth or not len(starts):
            return
        slots = concat_ranges(starts, sizes)
        suffixes = self.suffixes[slots]
        num_suffixes = len(self.suffixes)
        next_ranks = np.where(
            suffixes + offset < num_suffixes,
            self._pointers.take(suffixes + offset, mode="clip") + 1,
            0,
        )
        keys = np.repeat(starts, sizes) * (num_suffixes + 1) + next_ranks
        order = np.argsort(keys)
        self.suffixes[slots] = suffixes[order]
        self._refine(*self._split(slots, keys[order]), offset + GRAM_BYTES)

    def _split(
        self, slots: np.ndarray, sorted_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Create a bucket for each run of equal keys, and return those with more than one selected suffix."""
        run_starts = np.flatnonzero(changes(sorted_keys))
        suffixes = self.suffixes[slots]
        starts = slots[run_starts]
        sizes = np.diff(run_starts, append=len(slots))
        self._pointers[suffixes] = np.repeat(starts, sizes)
        cumulative_selected = np.cumsum(self._wanted[suffixes])[run_starts + sizes - 1]
        needs_refinement = np.diff(cumulative_selected, prepend=0) > 1
        return starts[needs_refinement], sizes[needs_refinement]
