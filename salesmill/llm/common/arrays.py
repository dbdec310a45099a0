"""Helpers that represent ragged data as flat numpy arrays, so a task can vectorise across many documents."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that the temporary arrays for one slice fit in the CPU cache.
SLICE_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment ``lengths`` to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the ``lengths`` of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any of ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(flag_run_starts(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort ``keys``. Keys of up to 16 bits use a linear-time radix sort."""
    return keys.argsort(kind="stable")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    mixed = np.add(
        values, np.uint64(0x9E3779B97F4A7C15), dtype=np.uint64, casting="unsafe"
    )
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def read_words_at_each_byte(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Read an integer at every byte offset from 0 to ``len(data)`` inclusive, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=1)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range of ``data``. Ranges must be non-empty."""
    n_words = (lengths + 7) >> 3
    byte_offsets = expand_ranges(0, n_words) << 3
    bytes_left = np.repeat(lengths, n_words) - byte_offsets
    words = (
        read_words_at_each_byte(data)[np.repeat(starts, n_words) + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    words ^= bytes_left.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return np.add.reduceat(mix64(words), lengths_to_offsets(n_words)[:-1])


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of string or binary ``values`` and their offsets. Nulls are treated as empty."""
    use_int32_offsets = isinstance(values, pa.BinaryArray) and not values.null_count
    if not use_int32_offsets:
        values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = values.buffers()
    width = 4 if use_int32_offsets else 8
    offsets = np.frombuffer(
        offset_buffer, f"i{width}", len(values) + 1, width * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_numbers(
    values: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary ``values`` into a flat ``dtype`` array and return it with the element count of each value."""
    data, offsets = flatten_bytes(values)
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def pack_numbers(numbers: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack ``numbers`` into one binary value per segment in ``lengths``. Inverse of :func:`unpack_numbers`."""
    offsets = pa.array(lengths_to_offsets(lengths) * numbers.itemsize).cast(pa.int32())
    data_buffer = pa.py_buffer(np.ascontiguousarray(numbers).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data_buffer]
    )


def build_record_array(dtype: np.dtype, fields: dict[str, np.ndarray]) -> np.ndarray:
    """Build a structured array of ``dtype`` from ``fields``, zero-filling any omitted fields."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices whose weights sum to at most ``max_weight``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_runs(keys: np.ndarray, max_rows: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_rows`` rows without splitting a run of equal ``keys``.

    A run longer than ``max_rows`` gets its own slice.
    """
    _, lengths = find_runs(keys)
    offsets = lengths_to_offsets(lengths)
    return (
        slice(offsets[chunk.start], offsets[chunk.stop])
        for chunk in slice_by_weight(lengths, max_rows)
    )


def slice_by_bytes(
    values: pa.Array | pa.ChunkedArray,
    max_bytes: int = SLICE_BYTES,
    row_bytes: int = 16,
) -> Iterator[slice]:
    """Slice string or binary ``values`` with :func:`slice_by_weight`, weighted by byte length plus ``row_bytes``."""
    sizes = pc.binary_length(values)
    return slice_by_weight(
        (sizes.fill_null(0) if sizes.null_count else sizes).to_numpy() + row_bytes,
        max_bytes,
    )


def map_slices(
    func: Callable[[pa.Array], np.ndarray],
    values: pa.Array,
    max_bytes: int = SLICE_BYTES,
) -> np.ndarray:
    """Split ``values`` with :func:`slice_by_bytes`, apply ``func`` to each slice and concatenate the results."""
    return np.concatenate(
        [func(values[chunk]) for chunk in slice_by_bytes(values, max_bytes)]
        or [func(values)]
    )
