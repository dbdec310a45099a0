"""Exact, batched edit distance checks for pairs of lines.

Each pair only needs the band of diagonals reachable within its edit limit, stored as one bit per diagonal
(Hyyrö, 2003). The bands of all pairs are packed as *lanes* of a single integer, so one step advances them all.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from salesmill.llm.common.arrays import lengths_to_offsets
from salesmill.llm.simhash import within_edits

_STRIP_CHARS = 48
_MAX_LANE_BITS = 1 << 10
_BITS_PER_BATCH = 1 << 17


def _pack_bits(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _unpack_bits(bits: int, shape: tuple[int, int]) -> np.ndarray:
    data = np.frombuffer(bits.to_bytes(shape[0] * shape[1] // 8, "little"), np.uint8)
    return np.unpackbits(data, bitorder="little").reshape(shape)


def _compute_common_prefix_lengths(
    chars: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of ``starts`` offsets into ``chars``, capped at ``max_lengths``."""
    strips = sliding_window_view(chars, _STRIP_CHARS)
    prefix_lengths = np.zeros(len(max_lengths), np.int64)
    pairs = np.flatnonzero(max_lengths)
    while len(pairs):
        mismatches = np.not_equal(*strips[starts[:, pairs] + prefix_lengths[pairs]])
        has_mismatch = mismatches.any(axis=1)
        prefix_lengths[pairs] += np.where(
            has_mismatch, mismatches.argmax(axis=1), _STRIP_CHARS
        )
        pairs = pairs[~has_mismatch & (prefix_lengths[pairs] < max_lengths[pairs])]
    return np.minimum(prefix_lengths, max_lengths)


def _advance_lanes(
    matches: np.ndarray, pos_deltas: np.ndarray, neg_deltas: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Advance all bands across one strip, given character ``matches`` indexed by (column, lane, diagonal).

    Returns a packed bitmask of the cells whose diagonal delta is zero, and the updated vertical deltas.
    """
    # Keep the top bit of each lane clear so that carries and shifts cannot overflow into an adjacent lane.
    lane_mask = _pack_bits(
        np.broadcast_to(np.arange(pos_deltas.shape[1], 0, -1) > 1, pos_deltas.shape)
    )
    vert_pos = _pack_bits(pos_deltas) & lane_mask
    vert_neg = _pack_bits(neg_deltas)
    diag_zero_columns = []
    match_bytes = np.packbits(matches, bitorder="little").tobytes()
    n_bytes = pos_deltas.size // 8
    for start in range(0, len(match_bytes), n_bytes):
        match_or_neg = (
            int.from_bytes(match_bytes[start : start + n_bytes], "little") | vert_neg
        )
        diag_zero = (
            ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos | match_or_neg
        ) & lane_mask
        horiz_pos = vert_neg | (diag_zero | vert_pos) ^ lane_mask
        diag_shifted = diag_zero >> 1 & lane_mask
        vert_pos = diag_zero & vert_pos | (diag_shifted | horiz_pos) ^ lane_mask
        vert_neg = diag_shifted & horiz_pos
        diag_zero_columns.append(diag_zero.to_bytes(n_bytes, "little"))
    diag_zero_bits = np.frombuffer(b"".join(diag_zero_columns), np.uint8).reshape(
        len(matches), len(pos_deltas), -1
    )
    return (
        diag_zero_bits,
        _unpack_bits(vert_pos, pos_deltas.shape),
        _unpack_bits(vert_neg, pos_deltas.shape),
    )


class LineBatch:
    """The ``lines`` of one task, encoded for pairwise comparison by index."""

    def __init__(self, lines: Sequence[str]):
        self.lines = lines
        self.lengths = np.array([len(line) for line in lines], np.int64)
        chars = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
        padding = _MAX_LANE_BITS + _STRIP_CHARS
        self._chars = np.pad(
            chars.astype(np.min_scalar_type(chars.max(initial=0))), padding
        )
        self._starts = padding + lengths_to_offsets(self.lengths)

    def within_edits(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return, for each i, whether lines ``left[i]`` and ``right[i]`` are within edit distance ``limits[i]``."""
        line_indices = np.where(
            self.lengths[left] <= self.lengths[right], (left, right), (right, left)
        )
        starts = self._starts[line_indices]
        lengths = self.lengths[line_indices]
        prefix_lengths = _compute_common_prefix_lengths(self._chars, starts, lengths[0])
        suffix_lengths = _compute_common_prefix_lengths(
            self._chars[::-1],
            len(self._chars) - starts - lengths,
            lengths[0] - prefix_lengths,
        )
        starts = starts + prefix_lengths
        lengths = lengths - prefix_lengths - suffix_lengths
        within_limit = lengths[1] <= limits
        unresolved = ~within_limit & (lengths[1] - lengths[0] <= limits)
        widths = 1 << np.frexp(np.maximum(limits + 1, 15))[1]
        for width in np.unique(widths[unresolved]).tolist():
            pairs = np.flatnonzero(unresolved & (widths == width))
            if width > _MAX_LANE_BITS:
                for pair in pairs:
                    within_limit[pair] = within_edits(
                        self.lines[left[pair]],
                        self.lines[right[pair]],
                        int(limits[pair]),
                    )
                continue
            for batch in np.array_split(
                pairs, -(-len(pairs) * width // _BITS_PER_BATCH)
            ):
                within_limit[batch] = self._within_lanes(
                    starts[:, batch], lengths[:, batch], limits[batch], width
                )
        return within_limit

    def _within_lanes(
        self, starts: np.ndarray, lengths: np.ndarray, limits: np.ndarray, width: int
    ) -> np.ndarray:
        """Check each pair against its edit limit along its target diagonal, stopping once the result is known.

        The target diagonal ends in the last cell of the distance matrix. The shorter text of a pair comes first and
        indexes the columns. Along that diagonal the distance never decreases and increases by at most one per column.
        Characters that a band reads beyond the bounds of its text cannot affect it.
        """
        remaining = lengths[0]
        length_diff = lengths[1] - lengths[0]
        edit_budget = limits - length_diff
        target_diags = length_diff + edit_budget // 2
        columns = starts[0]
        rows = starts[1] - edit_budget // 2
        neg_deltas = np.arange(width) < (edit_budget // 2)[:, None]
        pos_deltas = ~neg_deltas
        pairs = np.arange(len(limits))
        within_limit = np.zeros(len(limits), bool)
        strips = sliding_window_view(self._chars, _STRIP_CHARS)
        bands = sliding_window_view(self._chars, _STRIP_CHARS + width - 1)
        while len(pairs):
            band_chars = sliding_window_view(bands[rows], width, axis=1).swapaxes(0, 1)
            matches = np.equal(band_chars, strips[columns].T[:, :, None], order="C")
            diag_zero_bits, pos_deltas, neg_deltas = _advance_lanes(
                matches, pos_deltas, neg_deltas
            )
            is_edit = (
                diag_zero_bits[:, np.arange(len(pairs)), target_diags >> 3]
                & (1 << (target_diags & 7)).astype(np.uint8)
                == 0
            )
            edit_budget = edit_budget - (
                is_edit & (np.arange(_STRIP_CHARS)[:, None] < remaining)
            ).sum(axis=0)
            remaining = np.maximum(remaining - _STRIP_CHARS, 0)
            within_limit[pairs] = edit_budget >= remaining
            unresolved = np.flatnonzero((edit_budget >= 0) & (edit_budget < remaining))
            state = (
                pairs,
                target_diags,
                edit_budget,
                remaining,
                pos_deltas,
                neg_deltas,
                columns + _STRIP_CHARS,
                rows + _STRIP_CHARS,
            )
            (
                pairs,
                target_diags,
                edit_budget,
                remaining,
                pos_deltas,
                neg_deltas,
                columns,
                rows,
            ) = (values[unresolved] for values in state)
        return within_limit
