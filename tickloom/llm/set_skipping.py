"""Exact Jaccard similarity self-join within a single task, using set-relation skipping.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017). Each inverted list is split into blocks by set size and sorted by the token's position in
its set, so the first entry that fails the position filter prunes the rest of its block. A set that
is highly similar to one already probed reuses those results, adjusting the overlaps for the few
tokens in which the two sets differ.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tickloom.llm.words import counts_to_offsets, concat_ranges, reduce_segments

# Rounding tolerance so filters never drop a true match; final verification uses exact integers.
_EPSILON = 1e-6


def _ceil_with_tolerance(values: np.ndarray) -> np.ndarray:
    return np.ceil(values - _EPSILON).astype(np.int64)


class SetIndex:
    """Inverted index over sets, where set ``i`` has ``counts[i]`` ``tokens`` in ascending order.

    ``sizes[i]`` may exceed ``counts[i]``: tokens unique to a set are omitted and treated as
    occupying its first positions.
    """

    def __init__(
        self, tokens: np.ndarray, counts: np.ndarray, sizes: np.ndarray
    ) -> None:
        self.vocabulary, self._tokens = np.unique(tokens, return_inverse=True)
        self._counts = counts
        self._sizes = sizes
        self._bounds = counts_to_offsets(counts)
        self._span = int(sizes.max()) + 1
        self._marked = np.zeros(len(self.vocabulary), np.int32)

        set_indices = np.repeat(np.arange(len(counts)), counts)
        positions = concat_ranges(sizes - counts, counts)
        block_keys = self._tokens * self._span + sizes[set_indices]
        order = np.lexsort((positions, block_keys))
        is_block_start = np.diff(block_keys[order], prepend=-1) > 0
        self._members = set_indices[order]
        self._list_bounds = counts_to_offsets(np.bincount(self._tokens))
        self._block_keys = block_keys[order][is_block_start]
        self._block_starts = np.flatnonzero(is_block_start)
        self._entry_keys = (np.cumsum(is_block_start) - 1) * self._span + positions[
            order
        ]

    def answers(self, threshold: Fraction) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's index with the other sets that meet the Jaccard similarity threshold."""
        reuse_threshold = max((1 + threshold) / 2, 1 - threshold / 2)
        processed = np.zeros(len(self._sizes), bool)
        for pivot in range(len(self._sizes)):
            if processed[pivot]:
                continue
            processed[pivot] = True
            neighbors, overlaps = self._probe(pivot, threshold)
            yield pivot, neighbors[neighbors != pivot]

            near_duplicates = neighbors[
                self._reaches(pivot, neighbors, overlaps, reuse_threshold)
                & ~processed[neighbors]
            ]
            processed[near_duplicates] = True
            if len(near_duplicates) and len(neighbors) < len(processed):
                # Jaccard distance is a metric, so this wider probe covers all near-duplicates' matches.
                neighbors, overlaps = self._probe(
                    pivot, threshold - (1 - reuse_threshold)
                )
            for set_idx in near_duplicates:
                adjusted_overlaps = (
                    overlaps + self._overlap_changes(pivot, set_idx)[neighbors]
                )
                matches = neighbors[
                    self._reaches(set_idx, neighbors, adjusted_overlaps, threshold)
                ]
                yield set_idx, matches[matches != set_idx]

    def first_common(
        self, set_idx: int, matches: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the vocabulary index of the smallest token the set shares with each match."""
        prefix_lengths = (
            self._counts[matches]
            - _ceil_with_tolerance(float(threshold) * self._sizes[matches])
            + 1
        )
        tokens = self._tokens[concat_ranges(self._bounds[matches], prefix_lengths)]
        shared_tokens = np.where(
            self._held_by(set_idx, tokens), tokens, len(self.vocabulary)
        )
        return reduce_segments(
            np.minimum, shared_tokens, counts_to_offsets(prefix_lengths)
        )

    def candidates(self, set_idx: int, threshold: float) -> np.ndarray:
        """Return the sets that pass the prefix, size and position filters, skipping other entries."""
        size, stride = self._sizes[set_idx], self._span
        min_size = _ceil_with_tolerance(threshold * size)
        remaining_counts = np.arange(self._counts[set_idx], min_size - 1, -1)
        list_keys = self._tokens_of(set_idx)[: len(remaining_counts)] * stride
        max_sizes = (
            remaining_counts * (1 + threshold) / threshold - size + _EPSILON
        ).astype(np.int64)
        first_blocks = self._block_keys.searchsorted(list_keys + min_size)
        stop_blocks = self._block_keys.searchsorted(
            list_keys + np.minimum(max_sizes, stride - 1), "right"
        )
        blocks = concat_ranges(first_blocks, np.maximum(stop_blocks - first_blocks, 0))

        candidate_sizes = self._block_keys[blocks] % stride
        max_positions = candidate_sizes - _ceil_with_tolerance(
            threshold / (1 + threshold) * (size + candidate_sizes)
        )
        starts = self._block_starts[blocks]
        stops = self._entry_keys.searchsorted(blocks * stride + max_positions, "right")
        return np.flatnonzero(
            np.bincount(
                self._members[concat_ranges(starts, np.maximum(stops - starts, 0))]
            )
        )

    def _tokens_of(self, set_idx: int) -> np.ndarray:
        return self._tokens[self._bounds[set_idx] : self._bounds[set_idx + 1]]

    def _held_by(self, set_idx: int, tokens: np.ndarray) -> np.ndarray:
        self._marked[self._tokens_of(set_idx)] = 1
        in_set = self._marked[tokens]
        self._marked[self._tokens_of(set_idx)] = 0
        return in_set

    def _reaches(
        self,
        set_idx: int,
        candidates: np.ndarray,
        overlaps: np.ndarray,
        threshold: Fraction,
    ) -> np.ndarray:
        union_sizes = self._sizes[set_idx] + self._sizes[candidates] - overlaps
        return overlaps * threshold.denominator >= union_sizes * threshold.numerator

    def _probe(
        self, set_idx: int, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set itself and its matches, with their overlaps counted over indexed tokens."""
        candidates = np.union1d(self.candidates(set_idx, float(threshold)), [set_idx])
        in_set = self._held_by(
            set_idx,
            self._tokens[
                concat_ranges(self._bounds[candidates], self._counts[candidates])
            ],
        )
        overlaps = reduce_segments(
            np.add, in_set, counts_to_offsets(self._counts[candidates])
        ).astype(np.int64)
        is_match = self._reaches(set_idx, candidates, overlaps, threshold) | (
            candidates == set_idx
        )
        return candidates[is_match], overlaps[is_match]

    def _overlap_changes(self, old_idx: int, new_idx: int) -> np.ndarray:
        """Return every set's overlap with ``new_idx`` minus its overlap with ``old_idx``."""

        def count_overlaps(set_idx: int, exclude_idx: int) -> np.ndarray:
            tokens = self._tokens_of(set_idx)[
                self._held_by(exclude_idx, self._tokens_of(set_idx)) == 0
            ]
            starts = self._list_bounds[tokens]
            entries = concat_ranges(starts, self._list_bounds[tokens + 1] - starts)
            return np.bincount(self._members[entries], minlength=len(self._sizes))

        return count_overlaps(new_idx, exclude_idx=old_idx) - count_overlaps(
            old_idx, exclude_idx=new_idx
        )
