"""Task-local size-aware set similarity join with a Jaccard threshold (Deng, Tao and Li, 2018)."""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property

import numpy as np

from salesmill.llm.common.arrays import (
    expand_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_runs,
    slice_by_weight,
)
from salesmill.llm.common.components import UnionFind

# Left set ids, right set ids and their intersection sizes.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]

# Costs of generating and sorting a subset and of starting a scan, measured in inverted-list entry reads.
_SUBSET_COST = 40
_SCAN_COST = 4000
_ELEMENTS_PER_STEP = 1 << 20
# An inverted list is stored as a bitmap if its length exceeds both this value and the number of sets divided by it.
_BITMAP_SHARE = 16


def prefix_lengths(
    sizes: np.ndarray, n_listed: np.ndarray, threshold: Fraction, overlap: int = 1
) -> np.ndarray:
    """Return the prefix length each set needs to share ``overlap`` elements with any similar set.

    Lengths count listed elements, rarest first. Unlisted elements occur in no other set, so they are the rarest and
    fill the start of the prefix.
    """
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    return np.clip(n_listed - min_overlap + overlap, 0, n_listed)


class SizeAwareJoin:
    """Set similarity self-join over sets sorted in ascending order of ``sizes``.

    ``elements`` contains ``n_listed`` elements per set, all in the same frequency order. Two small sets are candidates
    if their prefixes share a two-element subset. Large sets have too many such subsets, so their overlaps with all
    smaller sets are counted by scanning the inverted index instead. ``boundary`` is the number of small sets.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        elements: np.ndarray,
        n_listed: np.ndarray,
        threshold: Fraction,
    ):
        self._sizes = sizes
        self._n_listed = n_listed
        self._threshold = threshold
        self._offsets = lengths_to_offsets(n_listed)
        element_order = np.argsort(elements, kind="stable")
        starts, lengths = find_runs(elements[element_order])
        self._lists = lengths_to_segment_ids(n_listed)[element_order]
        # Per listed element: its inverted list's offset (also used as its id) and the number of earlier sets in it.
        self._list_starts, self._n_earlier = np.empty((2, len(elements)), np.int64)
        self._list_starts[element_order] = np.repeat(starts, lengths)
        self._n_earlier[element_order] = expand_ranges(0, lengths)

        is_long = lengths > max(_BITMAP_SHARE, len(sizes) / _BITMAP_SHARE)
        in_long_list = np.repeat(is_long, lengths)
        membership = np.zeros((len(sizes), -(-is_long.sum() // 64) * 64), bool)
        membership[
            self._lists[in_long_list], lengths_to_segment_ids(lengths[is_long])
        ] = True
        self._bitmaps, self._n_to_read = (
            np.packbits(membership, axis=1).view(np.uint64),
            self._n_earlier.copy(),
        )
        self._n_to_read[element_order[in_long_list]] = 0
        self._prefixes = prefix_lengths(sizes, n_listed, threshold, overlap=2)
        self.boundary = self._cheapest_boundary()

    def _cheapest_boundary(self) -> int:
        cumulative_reads = lengths_to_offsets(self._n_earlier)
        bitmap_reads = np.arange(len(self._sizes)) * self._bitmaps.shape[1]
        large_set_cost = (
            _SCAN_COST
            + np.diff(lengths_to_offsets(self._n_to_read)[self._offsets])
            + bitmap_reads
        )
        # Assuming independent elements, a subset's selectivity is the product of its elements' selectivities.
        prefix_reads = (
            cumulative_reads[self._offsets[:-1] + self._prefixes]
            - cumulative_reads[self._offsets[:-1]]
        )
        small_set_cost = _SUBSET_COST * self._prefixes**2 / 2 + prefix_reads.astype(
            float
        ) ** 2 / (2 * len(self._sizes))
        return int(np.argmin(np.append(0, np.cumsum(small_set_cost - large_set_cost))))

    def _similar(
        self, left: np.ndarray | int, right: np.ndarray | slice, overlaps: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._sizes[left] + self._sizes[right] - overlaps
        return (
            overlaps * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )

    def _subset_lists(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted keys of subsets shared by multiple small sets, and the corresponding set ids."""
        prefixes = self._prefixes[: self.boundary]
        set_ids = lengths_to_segment_ids(prefixes)
        first_pos = expand_ranges(self._offsets[: self.boundary], prefixes)
        # Very small sets can be similar with just one common element, so also pair each of their elements with itself.
        skip_self_pair = (
            self._sizes * self._threshold.numerator > self._threshold.denominator
        )[set_ids]
        n_pairs = (
            self._offsets[set_ids] + prefixes[set_ids] - first_pos - skip_self_pair
        )
        second_pos = expand_ranges(first_pos + skip_self_pair, n_pairs)
        subsets = (
            np.repeat(self._list_starts[first_pos], n_pairs) * len(self._lists)
            + self._list_starts[second_pos]
        )
        order = np.argsort(subsets, kind="stable")
        _, lengths = find_runs(subsets[order])
        order = order[np.repeat(lengths > 1, lengths)]
        return subsets[order], np.repeat(set_ids, n_pairs)[order]

    @cached_property
    def _held(self) -> np.ndarray:
        """Sorted integer keys encoding each (set, element) pair of the small sets."""
        n_listed = self._n_listed[: self.boundary]
        return np.sort(
            lengths_to_segment_ids(n_listed) * len(self._lists)
            + self._list_starts[: self._offsets[self.boundary]]
        )

    def _overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of small sets."""
        overlaps = np.zeros(len(left), np.int64)
        for batch in slice_by_weight(self._n_listed[left], _ELEMENTS_PER_STEP):
            lengths = self._n_listed[left[batch]]
            elements = self._list_starts[
                expand_ranges(self._offsets[left[batch]], lengths)
            ]
            lookup_keys = np.repeat(right[batch], lengths) * len(self._lists) + elements
            is_match = (
                self._held.take(np.searchsorted(self._held, lookup_keys), mode="clip")
                == lookup_keys
            )
            overlaps[batch] = np.add.reduceat(
                is_match, lengths_to_offsets(lengths)[:-1], dtype=np.int64
            )
        return overlaps

    def _scans(self) -> Iterator[Pairs]:
        """Yield each large set paired with the smaller sets that are similar to it."""
        for set_id in range(self.boundary, len(self._sizes)):
            element_slice = slice(self._offsets[set_id], self._offsets[set_id + 1])
            postings = self._lists[
                expand_ranges(
                    self._list_starts[element_slice], self._n_to_read[element_slice]
                )
            ]
            overlaps = np.bitwise_count(
                self._bitmaps[:set_id] & self._bitmaps[set_id]
            ).sum(axis=1, dtype=np.int64)
            overlaps += np.bincount(postings, minlength=set_id)
            matches = np.flatnonzero(self._similar(set_id, slice(set_id), overlaps))
            yield matches, np.full(len(matches), set_id), overlaps[matches]

    def pairs(self) -> Iterator[Pairs]:
        """Yield each similar pair exactly once, with its intersection size."""
        subsets, set_ids = self._subset_lists()
        starts, lengths = find_runs(subsets)
        list_starts = np.repeat(starts, lengths)
        set_order = np.argsort(set_ids, kind="stable")
        for entries in np.split(set_order, find_runs(set_ids[set_order])[0])[1:]:
            left = np.unique(
                set_ids[
                    expand_ranges(list_starts[entries], entries - list_starts[entries])
                ]
            )
            right = np.full(len(left), set_ids[entries[0]])
            is_similar = self._similar(
                left, right, overlaps := self._overlaps(left, right)
            )
            yield left[is_similar], right[is_similar], overlaps[is_similar]
        yield from self._scans()

    def connect(self) -> UnionFind:
        """Return the connected components of :meth:`pairs`, without comparing small sets that are already connected."""
        union_find = UnionFind(len(self._sizes))
        union_find.join_within(
            *self._subset_lists(),
            lambda *pair: self._similar(*pair, self._overlaps(*pair)),
        )
        for left, right, _ in self._scans():
            union_find.join(left, right)
        return union_find
