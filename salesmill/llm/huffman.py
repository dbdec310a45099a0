"""Canonical length-limited Huffman codes for token ids."""

from functools import cached_property

import numpy as np

from salesmill.llm.common.arrays import (
    lengths_to_offsets,
    find_runs,
    read_words_at_each_byte,
)

# Each code must fit in a byte-aligned 32-bit window, where it can start at a bit offset of up to seven.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the optimal code length for each token id, limited to ``max_bits``. Unused ids get length 0.

    Uses package-merge (Larmore and Hirschberg, 1990). If only one id occurs, it gets one bit. Ties are broken by id.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS} and leave room for {len(used_ids)} ids"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    packages = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code: shorter codes come first, and ids with equal code lengths get consecutive codes."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        self._ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self._spans = 1 << (self._width - lengths[self._ids])

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each token id, left-aligned in a 64-bit word."""
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[self._ids] = lengths_to_offsets(self._spans)[:-1].astype(np.uint64) << (
            64 - self._width
        )
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, mapping each maximum-length bit pattern to ``id << 5 | length`` for its leading code."""
        return np.repeat(
            (self._ids << 5 | self.lengths[self._ids]).astype(np.uint32), self._spans
        )

    def encode(
        self, token_ids: np.ndarray, message_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode consecutive, non-empty messages of ``message_sizes`` tokens, each byte-aligned and MSB first.

        Returns the encoded bytes, the byte length of each message and the bit offset of each token.
        """
        unpadded_offsets = lengths_to_offsets(self.lengths[token_ids])
        message_offsets = lengths_to_offsets(message_sizes)
        n_bytes = (np.diff(unpadded_offsets[message_offsets]) + 7) >> 3
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            8 * lengths_to_offsets(n_bytes)[:-1]
            - unpadded_offsets[message_offsets[:-1]],
            message_sizes,
        )
        word_indices = bit_offsets >> 5
        run_starts, _ = find_runs(word_indices)
        packed_codes = np.bitwise_or.reduceat(
            self._codes[token_ids] >> (bit_offsets & 31).view(np.uint64), run_starts
        )
        stream = np.zeros(word_indices[-1] + 2, np.uint32)
        stream[word_indices[run_starts]] = packed_codes >> 32
        stream[word_indices[run_starts] + 1] |= packed_codes.astype(np.uint32)
        return (
            stream.astype(">u4").view(np.uint8)[: n_bytes.sum()],
            n_bytes,
            bit_offsets,
        )

    def decode(
        self, data: np.ndarray, bit_offsets: np.ndarray, block_sizes: np.ndarray
    ) -> np.ndarray:
        """Decode the blocks of ``data`` that start at ``bit_offsets`` and contain ``block_sizes`` token ids.

        Blocks are independent, so decoding is vectorized across them, with one table lookup per token.
        """
        n_steps = int(block_sizes.max(initial=0))
        padding = np.zeros(n_steps * MAX_CODE_BITS // 8, np.uint8)
        windows = read_words_at_each_byte(
            np.concatenate([data, padding]), ">u4"
        ).astype(np.uint32)
        entries = np.empty((n_steps, len(bit_offsets)), np.uint32)
        for step in range(n_steps):
            lookahead = windows[bit_offsets >> 3] << (bit_offsets & 7).astype(np.uint32)
            entries[step] = self._table.take(lookahead >> (32 - self._width))
            bit_offsets = bit_offsets + (entries[step] & 31)
        return entries.T[np.arange(n_steps) < block_sizes[:, None]] >> 5
