"""Bottom-k sketches of shingle sets: task-local operations on one document or one bounded tile of documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidevault.llm.arrays import (
    GOLDEN_GAMMA,
    iter_batch_slices,
    sizes_to_offsets,
    changes,
    concat_ranges,
    mix_hashes,
    hash_words,
)

# A Jaccard estimate may fall this many standard deviations below the threshold. A pair exactly at the threshold is
# missed about once in 10^8 times, and more similar pairs far less often.
_NUM_STD_DEVIATIONS = 6
_HASH_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: the documents' shingle sets have a Jaccard similarity of at least `threshold`.

    A set is stored as 64-bit hashes in ascending order, so its sketch is its first `sketch_size` values.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    sketch_size: int = 256

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.shingle_words < 1
            or self.sketch_size < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the sizes at least 1"
            )

    def shingle_sets(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield each text's shingle set. If a text has fewer than `shingle_words` words, they form one shingle."""
        for batch_slice in iter_batch_slices(
            pc.binary_length(texts).to_numpy(), _HASH_BATCH_SIZE
        ):
            batch_word_hashes, offsets = hash_words(texts[batch_slice])
            for start, end in pairwise(offsets.tolist()):
                hashes = word_hashes = batch_word_hashes[start:end]
                for shift in range(1, min(self.shingle_words, len(word_hashes))):
                    hashes = hashes[:-1] * GOLDEN_GAMMA + word_hashes[shift:]
                hashes = np.sort(mix_hashes(hashes))
                yield hashes[changes(hashes)]

    def least_estimate(self, set_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum Jaccard estimate with a near duplicate, per set size. Small unions are sketched in full."""
        unsampled_fraction = np.maximum(
            1 - self.sketch_size * self.threshold / np.maximum(set_sizes, 1), 0
        )
        variance = (
            self.threshold
            * (1 - self.threshold)
            / self.sketch_size
            * unsampled_fraction
        )
        return (
            self.threshold
            - _NUM_STD_DEVIATIONS * np.sqrt(variance)
            - (unsampled_fraction > 0) / self.sketch_size
            - 1e-9
        )

    def least_overlap(self, set_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of sketch values shared with a near duplicate, per set size."""
        sketch_sizes = np.minimum(set_sizes, self.sketch_size)
        return np.maximum(
            np.ceil(self.least_estimate(set_sizes) * sketch_sizes), 1
        ).astype(np.int64)

    def largest_partner(
        self, set_sizes: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        """Return the maximum near-duplicate size for a sketch overlap; unbounded unless both sets are sketched in full."""
        max_sizes = np.floor(
            overlaps * (1 + self.threshold) / self.threshold - set_sizes + 1e-6
        ).astype(np.int64)
        return np.where(
            set_sizes <= self.sketch_size * self.threshold,
            max_sizes,
            np.iinfo(np.int64).max,
        )


class SketchIndex:
    """An inverted index from each sketch value to the sets whose sketches contain it."""

    def __init__(self, sets: Sequence[np.ndarray], similarity: SimilarityConfig):
        self._sets, self._similarity = sets, similarity
        self._threshold = Fraction(str(similarity.threshold))
        self._sizes = np.array([len(values) for values in sets])
        sketch_sizes = np.minimum(self._sizes, similarity.sketch_size)
        values = np.concatenate([values[: similarity.sketch_size] for values in sets])
        order = np.argsort(values)
        self._values = values[order]
        self._holders = np.repeat(np.arange(len(sets)), sketch_sizes)[order]
        self._ranks = order - sizes_to_offsets(sketch_sizes)[self._holders]
        self._least_estimates = similarity.least_estimate(self._sizes)
        self._least_overlaps = similarity.least_overlap(self._sizes)

    def connect(self, components: np.ndarray, sides: np.ndarray) -> np.ndarray:
        """Map each set to the first set in its connected component, using verified edges between different `sides`.

        Sets with the same label in `components` are already connected. Sets in the largest component never query the
        index, since the other sets find them, so a near-duplicate cluster of any size needs only a few queries.
        """
        components, pending = np.unique(components, return_inverse=True)[1], np.ones(
            len(components), bool
        )
        while (
            needs_query := pending & (components != np.bincount(components).argmax())
        ).any():
            query = needs_query.argmax()
            pending[query] = False
            for candidate in self._candidates(
                query,
                pending & (components != components[query]) & (sides != sides[query]),
            ):
                if components[candidate] != components[query] and self._is_linked(
                    query, candidate
                ):
                    components[components == components[candidate]] = components[query]
        _, first_indices, components = np.unique(
            components, return_index=True, return_inverse=True
        )
        return first_indices[components]

    def _candidates(self, query: int, eligible: np.ndarray) -> np.ndarray:
        """Return the eligible sets that pass the overlap and Jaccard estimate filters, highest estimate first.

        The union's sketch is the smallest values of the two sketches, and the estimate is the fraction found in both.
        """
        sketch_size = self._similarity.sketch_size
        set_sizes = self._sizes
        sketch = self._sets[query][:sketch_size]
        starts = np.searchsorted(self._values, sketch)
        lengths = np.searchsorted(self._values, sketch, "right") - starts
        postings = concat_ranges(starts, lengths)
        set_ids = self._holders[postings]
        overlaps = np.bincount(set_ids, minlength=len(set_sizes))
        eligible = eligible & (
            overlaps >= np.maximum(self._least_overlaps, self._least_overlaps[query])
        )
        candidates = np.flatnonzero(eligible)
        posting_mask = eligible[set_ids]

        candidate_ranks = np.full((len(candidates), len(sketch)), -1)
        query_ranks = np.repeat(np.arange(len(sketch)), lengths)[posting_mask]
        candidate_ranks[
            (np.cumsum(eligible) - 1)[set_ids[posting_mask]], query_ranks
        ] = self._ranks[postings[posting_mask]]
        in_both = candidate_ranks >= 0
        union_ranks = (
            np.arange(len(sketch)) + candidate_ranks - np.cumsum(in_both, axis=1) + 1
        )
        union_sizes = np.minimum(
            len(sketch)
            + np.minimum(set_sizes[candidates], sketch_size)
            - overlaps[candidates],
            sketch_size,
        )
        estimates = (in_both & (union_ranks < sketch_size)).sum(axis=1) / union_sizes
        passes = estimates >= np.maximum(
            self._least_estimates[candidates], self._least_estimates[query]
        )
        return candidates[passes][np.argsort(-estimates[passes], kind="stable")]

    def _is_linked(self, query: int, candidate: int) -> bool:
        left = self._sets[query]
        right = self._sets[candidate]
        overlap = int(
            np.count_nonzero(
                left.take(np.searchsorted(left, right), mode="clip") == right
            )
        )
        return (
            overlap * self._threshold.denominator
            >= (len(left) + len(right) - overlap) * self._threshold.numerator
        )
