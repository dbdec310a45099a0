"""Task-local line similarity helpers: normalisation, SimHash signatures, pigeonhole blocking and edit distance."""

import string
from collections.abc import Iterator
from itertools import accumulate, combinations, starmap
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmill.llm.common.arrays import (
    expand_ranges,
    flatten_bytes,
    map_slices,
    lengths_to_offsets,
    pack_numbers,
    mix64,
    read_words_at_each_byte,
)

ALL_BITS = (1 << 64) - 1
# Each input byte expands to an n-gram stored in eight bytes, and a few such arrays should fit in the CPU cache.
GRAM_SLICE_BYTES = 1 << 16
NO_BYTES = pa.scalar(b"")

_RING_BLOCKS = 3
_SECTION_CHARS = 4096
_MARK_CHARS = 24
_STRIP_CHARS = 256
_GRAM_BYTES = 5
_GRAM_MASK = (1 << 8 * _GRAM_BYTES) - 1
_COLUMN_GRAMS = 15
_STRETCH_COLUMNS = 255 // _COLUMN_GRAMS
_SPACE = ord(" ")
_SEPARATORS = (string.punctuation + string.whitespace).encode()
_FOLDED = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS)).lower()


def normalise(lines: pa.Array) -> pa.Array:
    """Return lowercased lines as bytes, with ASCII punctuation treated as whitespace and one space after each word."""
    data, offsets = flatten_bytes(lines)
    if data.max(initial=0) > 0x7F:
        data, offsets = flatten_bytes(pc.utf8_lower(lines))
    data = np.insert(
        np.frombuffer(data.tobytes().translate(_FOLDED), np.uint8), offsets[1:], _SPACE
    )
    is_non_space = data != _SPACE
    keep_mask = is_non_space | np.roll(is_non_space, 1)
    offsets = offsets + np.arange(len(offsets))
    return pack_numbers(
        data[keep_mask],
        np.diff(offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)),
    )


def simhashes(lines: pa.Array) -> np.ndarray:
    """Compute each non-empty line's SimHash: a per-bit majority vote over the hashes of its distinct byte 5-grams."""
    return map_slices(_majority_vote, lines, GRAM_SLICE_BYTES)


def _find_duplicate_indices(hashes: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Return the flat indices of all but one occurrence of each hash in a line. Lines span ``widths`` columns each.

    Each line has its own hash table. Values that collide with a different value are rehashed using other bits.
    """
    n_slots = np.int64(4) << np.frexp(widths * len(hashes))[1]
    masks = np.repeat(n_slots - 1, widths)
    table_offsets = np.repeat(lengths_to_offsets(n_slots)[:-1], widths)
    slots = hashes.view(np.int64) & masks
    values = hashes.view(np.int64).ravel()
    slots += table_offsets
    slots = slots.ravel()
    indices = np.arange(hashes.size, dtype=np.min_scalar_type(hashes.size))
    table = np.empty(n_slots.sum(), indices.dtype)
    duplicates = []
    while len(indices):
        table[slots] = indices
        stored_indices = table.take(slots)
        collisions = np.flatnonzero(stored_indices != indices)
        indices = indices.take(collisions)
        is_duplicate = values.take(indices) == values.take(
            stored_indices.take(collisions)
        )
        duplicates.append(indices.compress(is_duplicate))
        indices = indices.compress(~is_duplicate)
        columns = indices % np.uint32(len(masks))
        slots = (
            values.take(indices) >> 13 * len(duplicates) % 40 & masks.take(columns)
        ) + table_offsets.take(columns)
    return np.concatenate(duplicates, dtype=np.intp)


def _count_bits(words: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Count how often each bit is set in each line's ``words``. Lines span ``widths`` columns each.

    Multiple counters are packed into one integer (SWAR): a 2-bit counter covers 3 words, 4-bit 15 and 8-bit 255.
    """

    def widen_counters(counters: np.ndarray, bits: int) -> np.ndarray:
        halves = np.empty((2, *counters.shape), np.uint64)
        mask = ALL_BITS // ((1 << bits) + 1)
        np.bitwise_and(counters, mask, out=halves[0])
        np.bitwise_and(
            np.right_shift(counters, bits, out=halves[1]), mask, out=halves[1]
        )
        return halves

    counts_2bit = widen_counters(words.reshape(3, 5, -1), 1).sum(axis=1)
    counts_8bit = widen_counters(widen_counters(counts_2bit, 2).sum(axis=2), 4).reshape(
        8, -1
    )
    n_chunks = -(-widths // _STRETCH_COLUMNS)
    chunk_starts = np.repeat(
        lengths_to_offsets(widths)[:-1], n_chunks
    ) + _STRETCH_COLUMNS * expand_ranges(0, n_chunks)
    sums = np.ascontiguousarray(np.add.reduceat(counts_8bit, chunk_starts, axis=1).T)
    return np.add.reduceat(
        sums.view(np.uint8), lengths_to_offsets(n_chunks)[:-1], dtype=np.int32
    )


def _majority_vote(lines: pa.Array) -> np.ndarray:
    if not len(lines):
        return np.empty(0, np.int64)
    # Zero-pad each line to a whole number of n-gram columns, so that sums operate on full rows.
    sizes = np.diff(flatten_bytes(lines)[1])
    widths = -(-(sizes + _GRAM_BYTES - 1) // _COLUMN_GRAMS)
    starts = lengths_to_offsets(widths)[:-1]
    padding = widths * _COLUMN_GRAMS - sizes
    padded, _ = flatten_bytes(
        pc.binary_join_element_wise(
            lines, pack_numbers(np.zeros(padding.sum(), np.uint8), padding), NO_BYTES
        )
    )
    ngrams = np.bitwise_and(
        read_words_at_each_byte(padded)[:-1].reshape(-1, _COLUMN_GRAMS).T,
        _GRAM_MASK,
        order="C",
    )
    # Replace n-grams that start in the padding with the line's first n-gram, so they are dropped as duplicates.
    columns, rows = np.divmod(
        expand_ranges(starts * _COLUMN_GRAMS + sizes, padding), _COLUMN_GRAMS
    )
    ngrams[rows, columns] = np.repeat(ngrams[0, starts], padding)
    # Zero is a safe sentinel because no five-byte n-gram hashes to it.
    hashes = mix64(ngrams)
    hashes.ravel()[_find_duplicate_indices(hashes, widths)] = 0
    n_distinct = np.add.reduceat(
        (hashes != 0).view(np.uint8).sum(axis=0, dtype=np.uint8), starts, dtype=np.int32
    )

    # Break ties with the hash of the smallest n-gram.
    min_ngram_hashes = mix64(np.minimum.reduceat(ngrams.min(axis=0), starts))
    tie_bits = (
        min_ngram_hashes[:, None] >> np.arange(8, dtype=np.uint64) & 0x0101010101010101
    ).view(np.uint8)
    return (
        np.packbits(
            2 * _count_bits(hashes, widths) + tie_bits > n_distinct[:, None], axis=1
        )
        .view(np.int64)
        .ravel()
    )


def pigeonhole_masks(bits: int, max_distance: int, n_matching: int) -> list[int]:
    """Return masks such that two signatures within Hamming distance ``max_distance`` on ``bits`` match under one.

    The bits are split round-robin into ``max_distance + n_matching`` blocks, so at least ``n_matching`` blocks match.
    """
    bit_masks = [1 << bit for bit in range(64) if bits >> bit & 1]
    n_blocks = max_distance + n_matching
    blocks = [sum(bit_masks[block::n_blocks]) for block in range(n_blocks)]
    return [sum(subset) for subset in combinations(blocks, n_matching)]


def inner_masks(outer: list[int], max_distance: int) -> list[list[int]]:
    """Return second-level masks for each ``outer`` mask from :func:`pigeonhole_masks`.

    Signatures within ``max_distance`` match under at least one outer mask and one of its inner masks. By the pigeonring
    principle (Qin and Xiao, 2018), a ring of ``max_distance + 1`` blocks has a matching block whose next n blocks
    differ in at most n bits, for every n. So when the outer masks are single blocks, only the next few are searched.
    """
    if len(outer) != max_distance + 1 or max_distance <= _RING_BLOCKS:
        return [pigeonhole_masks(ALL_BITS ^ mask, max_distance, 2) for mask in outer]
    next_block_masks = (
        sum((2 * outer)[block + 1 : block + 1 + _RING_BLOCKS])
        for block in range(len(outer))
    )
    return [pigeonhole_masks(bits, _RING_BLOCKS, 2) for bits in next_block_masks]


def max_edit_distance(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the largest edit distance that satisfies ``min_similarity``, given the ``lengths`` of the longer lines."""
    return ((1 - min_similarity) * lengths + 1e-9).astype(np.int64)


def _advance_dp_column(
    text: str, char_masks: dict[str, int], mask: int, v_pos: int, v_neg: int
) -> tuple[int, int]:
    """Advance a DP column across ``text``. The column is encoded as bit vectors of its +1 and -1 vertical deltas."""
    for char in text:
        matches = char_masks.get(char, 0) | v_neg
        diag_zero = (((matches & v_pos) + v_pos) ^ v_pos | matches) & mask
        h_pos = (v_neg | (diag_zero | v_pos) ^ mask) << 1 | 1
        h_neg = (diag_zero & v_pos) << 1
        v_pos = (h_neg | (diag_zero | h_pos) ^ mask) & mask
        v_neg = diag_zero & h_pos
    return v_pos, v_neg


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance using the bit-parallel algorithm of Myers (1999)."""
    if left == right:
        return 0
    for _ in ("start", "end"):
        prefix_length = len(commonprefix([left, right]))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    text, pattern = sorted([left, right], key=len)
    char_masks: dict[str, int] = {}
    for pos, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << pos
    mask = (1 << len(pattern)) - 1
    v_pos, v_neg = _advance_dp_column(text, char_masks, mask, mask, 0)
    return len(text) + v_pos.bit_count() - v_neg.bit_count()


def _aligned_sections(left: str, right: str) -> Iterator[tuple[str, str]]:
    """Yield section pairs, split at a common substring near the expected offset, or at that offset if none is found."""
    left_start = right_start = 0
    while min(len(left) - left_start, len(right) - right_start) > _SECTION_CHARS:
        left_end, expected = left_start + _SECTION_CHARS, right_start + _SECTION_CHARS
        marker = left[left_end : left_end + _MARK_CHARS]
        prev_match = right.rfind(marker, right_start, expected + _MARK_CHARS)
        matches = [
            pos
            for pos in (
                prev_match,
                right.find(marker, expected, expected + 8 * _SECTION_CHARS),
            )
            if pos >= 0
        ]
        right_end = min(matches, key=lambda pos: abs(pos - expected), default=expected)
        yield left[left_start:left_end], right[right_start:right_end]
        left_start, right_start = left_end, right_end
    yield left[left_start:], right[right_start:]


def _pack_bits(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def _unpack_bits(bits: int, count: int) -> np.ndarray:
    data = np.frombuffer(bits.to_bytes(count // 8 + 1, "little"), np.uint8)
    return np.unpackbits(data, count=count, bitorder="little").view(np.int8)


def _within_edit_distance(text: str, pattern: str, limit: int) -> bool:
    """Return whether the exact edit distance is at most ``limit``, using banded dynamic programming (Ukkonen, 1985).

    The DP matrix has one column per character of ``text`` and is filled in chunks. Between chunks, rows that cannot
    reach the final cell within the limit are pruned, so the check exits early for unrelated texts.
    """
    chars = np.frombuffer(pattern.encode("utf-32-le"), np.uint32)
    top_row, column = 0, np.zeros(1, np.int64)
    for start in [*range(0, len(text), _STRIP_CHARS), len(text)]:
        chunk = text[start : start + _STRIP_CHARS]
        target_row = len(pattern) - len(text) + start - top_row
        rows = np.arange(len(column))
        active_rows = rows[column + np.abs(target_row - rows) <= limit]
        if not len(active_rows) or not chunk:
            break
        max_row = int(
            (limit - column[active_rows] + active_rows + target_row).max()
        ) // 2 + len(chunk)
        band, column = (
            chars[top_row + active_rows[0] : top_row + max_row],
            column[active_rows[0] : active_rows[-1] + 1],
        )
        mask = (1 << len(band)) - 1
        deltas = np.diff(column)
        char_masks = {char: _pack_bits(band == ord(char)) for char in set(chunk)}
        v_pos, v_neg = _advance_dp_column(
            chunk,
            char_masks,
            mask,
            mask ^ _pack_bits(deltas <= 0),
            _pack_bits(deltas < 0),
        )
        deltas = _unpack_bits(v_pos, len(band)) - _unpack_bits(v_neg, len(band))
        top_row = top_row + active_rows[0]
        column = column[0] + len(chunk) + lengths_to_offsets(deltas)
    return len(active_rows) > 0


def within_edits(left: str, right: str, limit: int) -> bool:
    """Return whether the edit distance is at most ``limit``. The result is exact for texts of any length.

    Texts over 4,096 characters are first aligned section by section in linear time. This gives an upper bound on the
    distance, so pairs that exceed the limit are rechecked with banded dynamic programming in O(length * limit) time.
    """
    shorter, longer = sorted([left, right], key=lambda x: (len(x), x))
    if len(longer) - len(shorter) > limit:
        return False
    if all(
        total <= limit
        for total in accumulate(
            starmap(edit_distance, _aligned_sections(shorter, longer))
        )
    ):
        return True
    return len(shorter) > _SECTION_CHARS and _within_edit_distance(
        shorter, longer, limit
    )
