"""Suffix array construction for a single shard, and merging of sorted windows across shards."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from salesmill.llm.common.arrays import flag_run_starts, read_words_at_each_byte

# Two ranks and a position must fit in one 64-bit sort key.
_BITS = 21
MAX_BYTES = (1 << _BITS) - 1

_INITIAL_PREFIX_BYTES = 5


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data``, sorted by at least their first ``depth`` bytes, then by position.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes with the same prefix form a group, ranked by its
    position in the array. Each round sorts only the groups that still have ties, by the rank of the suffix that starts
    after the shared prefix, which doubles the sorted prefix length.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"A shard holds at most {MAX_BYTES} bytes")
    slots = np.arange(size)
    order = np.empty(size, np.int64)
    ranks = np.zeros(size + depth, np.int32)
    prefixes = read_words_at_each_byte(data, ">u8")[:size] >> (
        64 - 8 * _INITIAL_PREFIX_BYTES
    )
    keys = (
        prefixes << 3 | np.minimum(size - slots, _INITIAL_PREFIX_BYTES).view(np.uint64)
    ) << _BITS | slots.view(np.uint64)
    keys = np.sort(keys).view(np.int64)
    prefix_length = _INITIAL_PREFIX_BYTES
    while True:
        suffixes = order[slots] = keys & MAX_BYTES
        is_group_start = flag_run_starts(keys >> _BITS)
        if prefix_length >= depth or is_group_start.all():
            return order
        current_ranks = ranks[suffixes] = (
            np.maximum.accumulate(slots * is_group_start) + 1
        )
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots = slots[tied]
        suffixes = suffixes[tied]
        step = min(prefix_length, depth - prefix_length)
        keys = np.sort(
            (current_ranks[tied] << _BITS | ranks[suffixes + step]) << _BITS | suffixes
        )
        prefix_length += step


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix pair's common prefix length, exact up to ``limit``, comparing eight bytes at a time."""
    words = read_words_at_each_byte(data)
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    for offset in range(0, limit, 8):
        active_pairs = active_pairs[max_lengths[active_pairs] > offset]
        diff_bits = (
            words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
        )
        lengths[active_pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        active_pairs = active_pairs[diff_bits == 0]
    return np.minimum(lengths, max_lengths)


def lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in ``order``, up to ``limit``; 0 for the first.

    As in Kasai et al. (2001), suffixes are processed in text order so that lengths can be reused: while the position
    and its predecessor both advance by one, the common prefix shrinks by one. Prefixes are compared only at the end of
    each such run.
    """
    positions = np.arange(len(data))
    predecessors = np.empty(len(data), np.int64)
    predecessors[order] = np.append(len(data), order)[:-1]
    in_run = (predecessors[:-1] + 1 == predecessors[1:]) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )
    run_ends = np.flatnonzero(~np.append(in_run, False)[: len(data)])
    match_ends = run_ends + _common_prefix_lengths(
        data, run_ends, predecessors[run_ends], limit
    )
    return np.minimum(
        np.repeat(match_ends, np.diff(run_ends, prepend=-1)) - positions, limit
    )[order]


class SortedRun(NamedTuple):
    """Distinct ``windows`` in ascending order, each with the smallest id of a document containing it and a label."""

    windows: np.ndarray
    doc_ids: np.ndarray
    labels: np.ndarray


def _is_duplicate(run: SortedRun, other: SortedRun) -> np.ndarray:
    """Flag the windows of ``run`` that also occur in ``other`` with a smaller document id, using binary search."""
    indices = np.minimum(
        np.searchsorted(other.windows, run.windows), len(other.windows) - 1
    )
    return (other.windows[indices] == run.windows) & (
        other.doc_ids[indices] < run.doc_ids
    )


def _merge_two(first: SortedRun, second: SortedRun) -> tuple[SortedRun, np.ndarray]:
    duplicate_masks = _is_duplicate(first, second), _is_duplicate(second, first)
    labels = np.concatenate(
        [first.labels[duplicate_masks[0]], second.labels[duplicate_masks[1]]]
    )
    first, second = (
        SortedRun(*(col[~mask] for col in run))
        for run, mask in zip((first, second), duplicate_masks)
    )
    insert_indices = np.searchsorted(first.windows, second.windows)
    return (
        SortedRun(
            *(np.insert(old, insert_indices, new) for old, new in zip(first, second))
        ),
        labels,
    )


def merge_runs(sorted_runs: Iterable[SortedRun]) -> Iterator[np.ndarray]:
    """Merge non-empty runs and yield the labels of windows that occur in another run with a smaller document id.

    Runs of similar size are merged as they arrive and duplicates are dropped immediately, so memory usage scales with
    the number of distinct windows rather than the number of runs.
    """
    stack: list[SortedRun] = []
    for run in sorted_runs:
        while stack and len(stack[-1].windows) <= 2 * len(run.windows):
            run, labels = _merge_two(stack.pop(), run)
            yield labels
        stack.append(run)
    while len(stack) > 1:
        run, labels = _merge_two(stack.pop(-2), stack.pop())
        stack.append(run)
        yield labels
