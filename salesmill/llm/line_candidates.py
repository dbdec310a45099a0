"""Generate groups of near-duplicate line candidates with MinHash LSH banding.

Editing 15% of a line can change its SimHash by 20 bits or more, a Hamming radius that includes many unrelated lines.
The n-gram sets still overlap by about a quarter. Each band has three MinHash values: a *route* (the shuffle key) and
two *probes* (compared within a task). A line is shuffled once per route, and the receiving task tries many probe pairs.
Lines that collide in a band are candidates if they pass the length and character-count filters and their MinHash
sketches match in enough bins.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, length, lit, xxhash64, zeroifnull

from salesmill.llm.common.arrays import (
    slice_by_bytes,
    flatten_bytes,
    unpack_numbers,
    map_slices,
    pack_numbers,
    slice_by_runs,
    find_runs,
    mix64,
    stable_argsort,
    read_words_at_each_byte,
)
from salesmill.llm.common.components import UnionFind
from salesmill.llm.common.storage import store, stores_result
from salesmill.llm.common.tasks import Batches, map_batches
from salesmill.llm.common.tiles import map_tiles, assign_block_pairs
from salesmill.llm.simhash import (
    GRAM_SLICE_BYTES,
    NO_BYTES,
    max_edit_distance,
    normalise,
)
from salesmill.session import temporary_settings

ENTRIES_PER_BLOCK = 1 << 18
BUNDLES = "profiles binary, keys binary, probes binary"

_GRAM_BYTES = 5
_MARGIN = pa.scalar(bytes(_GRAM_BYTES - 1))
_ZONES = 4
_BIN_BITS = 7
_BINS = 1 << _BIN_BITS
_ROUTES = 24
_PROBES = 16
_SKETCH_BITS = 4
_CLASSES = 32
_ENTRIES_PER_PASS = 1 << 21
_ENTRIES_PER_TASK = 1 << 18
_ENTRIES_PER_SLICE = 1 << 14
_MIN_ROUTES_PER_PASS = 3
_EMPTY = np.iinfo(np.uint32).max
_PROFILE = np.dtype(
    [
        ("id", "<i8"),
        ("length", "<u4"),
        ("sketch", "<u8", 2 * _SKETCH_BITS),
        ("counts", "u1", _CLASSES // 2),
    ]
)
_HASHES = np.dtype(
    [*_PROFILE.descr, ("keys", "<u2", _ROUTES), ("probes", "u1", _BINS - _ROUTES)]
)
FORM_HASHES = np.dtype(f"V{_HASHES.itemsize}")
_ENTRY = np.dtype([*_PROFILE.descr, ("key", "<u2"), ("probes", "u1", _PROBES)])
_DONORS = mix64(np.arange(_BINS * _BINS)).reshape(_BINS, _BINS).argsort(axis=0)
# The first bins are routes. Each route selects its probes from the remaining bins and pairs them within sets of four.
_PROBED_BINS = (
    mix64(np.arange(_ROUTES * (_BINS - _ROUTES)))
    .reshape(_ROUTES, -1)
    .argsort()[:, :_PROBES]
)
_PROBE_PAIRS = [
    pair
    for start in range(0, _PROBES, 4)
    for pair in combinations(range(start, start + 4), 2)
]
# Packed rows are large, and each batch is held off-heap twice: in the executor and in the Python worker.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def _min_hash_per_bin(lines: pa.Array) -> np.ndarray:
    padded, offsets = flatten_bytes(
        pc.binary_join_element_wise(NO_BYTES, lines, _MARGIN)
    )
    sizes = np.diff(offsets)
    ngrams = read_words_at_each_byte(padded)[:-1] & (1 << 8 * _GRAM_BYTES) - 1
    zone_tags = (
        np.arange(len(lines) * _ZONES, dtype=np.uint64) % _ZONES << 8 * _GRAM_BYTES
    )
    ngrams |= np.repeat(
        zone_tags, np.diff(sizes[:, None] * np.arange(_ZONES + 1) // _ZONES).ravel()
    )
    bins = mix64(ngrams)
    hashes = bins.astype(np.uint32)
    bins >>= 64 - _BIN_BITS
    bins |= np.repeat(np.arange(len(lines), dtype=np.uint64) * _BINS, sizes)
    bin_minima = np.full(len(lines) * _BINS, _EMPTY, np.uint32)
    np.minimum.at(bin_minima, bins.view(np.int64), hashes)
    return bin_minima


def min_hashes(lines: pa.Array) -> np.ndarray:
    """Compute a 16-bit MinHash value per bin from the n-grams of each non-empty line.

    Each n-gram is hashed with the quarter of the line it occurs in. Near-duplicates mostly preserve this position,
    while chance matches do not. Empty bins are densified by copying the first non-empty bin in a bin-specific order
    (Shrivastava, 2017).
    """
    sparse = map_slices(_min_hash_per_bin, lines, GRAM_SLICE_BYTES)
    dense = sparse.copy()
    empty_bins = np.flatnonzero(sparse == _EMPTY)
    for offsets in _DONORS - np.arange(_BINS):
        dense[empty_bins] = fill_values = sparse.take(
            empty_bins + offsets.take(empty_bins & _BINS - 1)
        )
        if not len(empty_bins := empty_bins.compress(fill_values == _EMPTY)):
            break
    return mix64(
        dense.reshape(-1, _BINS) | np.arange(_BINS, dtype=np.uint64) << 32
    ).astype(np.uint16)


def min_matching_bins(lengths: np.ndarray) -> np.ndarray:
    """Return the minimum number of matching bins required to compare a line with a shorter one.

    Lines with 15% of their characters randomly edited match in over 40 bins on average. Unrelated lines match in
    10 to 20, increasing with length.
    """
    return 26 + np.minimum(lengths // 150, 6)


def build_sketches(minhash_values: np.ndarray) -> np.ndarray:
    """Pack the low bits of each line's MinHash values into a sketch, with one word per bit position and 64 bins."""
    low_bytes = minhash_values.astype(np.uint8)
    return np.hstack(
        [
            np.packbits(low_bytes & 1 << bit).view(np.uint64).reshape(-1, 2)
            for bit in range(_SKETCH_BITS)
        ]
    )


def count_matching_bins(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the matching bins of lines ``left[i]`` and ``right[..., i]`` in the output of :func:`build_sketches`."""
    halves = sketches.reshape(-1, _SKETCH_BITS)
    left = left << 1
    right = right << 1
    diff = halves.take(right, 0)
    upper_diff = halves[1:].take(right, 0)
    diff ^= halves.take(left, 0)
    upper_diff ^= halves[1:].take(left, 0)
    diff |= upper_diff
    words = diff.reshape(-1, _SKETCH_BITS).T
    return (
        _BINS
        - np.bitwise_count(words[0] | words[2])
        - np.bitwise_count(words[1] | words[3])
    ).reshape(right.shape)


def _count_char_classes(lines: pa.Array) -> np.ndarray:
    """Count each line's characters by class, defined as the low bits of a character's last byte."""
    data, offsets = flatten_bytes(lines)
    flat_indices = np.repeat(np.arange(len(lines)) * _CLASSES, np.diff(offsets))
    flat_indices |= data & _CLASSES - 1
    counts = np.bincount(flat_indices, minlength=len(lines) * _CLASSES)
    np.subtract.at(counts, flat_indices[:-1][data[1:] & 0xC0 == 0x80], 1)
    return counts.reshape(-1, _CLASSES)


def _pack_counts(counts: np.ndarray) -> np.ndarray:
    """Pack ``counts`` modulo 16, two per byte."""
    return (counts[:, ::2] & 15 | counts[:, 1::2] << 4).astype(np.uint8)


def hash_normalised_lines(ids: np.ndarray, forms: pa.Array) -> np.ndarray:
    """Build one :data:`FORM_HASHES` record per normalised line, holding its id and candidate search features."""
    minhash_values = min_hashes(forms)
    counts = map_slices(_count_char_classes, forms, GRAM_SLICE_BYTES)
    hashes = np.empty(len(forms), _HASHES)
    hashes["id"], hashes["length"], hashes["sketch"] = (
        ids,
        counts.sum(axis=1) - 1,
        build_sketches(minhash_values),
    )
    hashes["counts"] = _pack_counts(counts)
    hashes["keys"], hashes["probes"] = (
        minhash_values[:, :_ROUTES],
        minhash_values[:, _ROUTES:] >> 8,
    )
    return hashes.view(FORM_HASHES)


def pack_hashes(hashes: np.ndarray, sizes: np.ndarray) -> dict[str, pa.Array]:
    """Pack :func:`hash_normalised_lines` records into the :data:`BUNDLES` columns, with ``sizes[i]`` records in row i.

    The search scans the lines several times, and with one row per line the row overhead would far exceed the payload.
    """
    records = hashes.view(np.uint8).reshape(-1, _HASHES.itemsize)
    fields = zip(
        ("profiles", "keys", "probes"),
        np.hsplit(records, [_PROFILE.itemsize, _HASHES.fields["probes"][1]]),
    )
    return {
        name: pack_numbers(field.ravel(), sizes * field.shape[1])
        for name, field in fields
    }


def _hash_lines(batches: Batches) -> Iterator[dict]:
    for rows in (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["line"], row_bytes=_HASHES.itemsize)
    ):
        yield pack_hashes(
            hash_normalised_lines(rows["id"].to_numpy(), normalise(rows["line"])),
            np.array([len(rows)]),
        )


def _count_entries(batches: Batches, n_buckets: int) -> Iterator[dict]:
    """Count each batch's entries per ``group``, which identifies a route and a key bucket."""
    for batch in filter(len, batches):
        keys = unpack_numbers(batch["keys"], np.uint16)[0].reshape(-1, _ROUTES)
        weights = np.bincount(
            ((keys % n_buckets).astype(np.int64) * _ROUTES + np.arange(_ROUTES)).ravel()
        )
        yield {"group": np.flatnonzero(weights), "weight": weights[weights > 0]}


def _emit_bucket_entries(
    batches: Batches, routes: range, n_buckets: int
) -> Iterator[dict]:
    """Emit one entry per line and route, packed into one row per batch and group."""
    for batch in filter(len, batches):
        keys = unpack_numbers(batch["keys"], np.uint16)[0].reshape(-1, _ROUTES)
        probes = flatten_bytes(batch["probes"])[0].reshape(-1, _BINS - _ROUTES)
        profiles = flatten_bytes(batch["profiles"])[0].reshape(-1, _PROFILE.itemsize)
        entries = np.empty(len(keys), _ENTRY)
        entries.view(np.uint8).reshape(-1, _ENTRY.itemsize)[
            :, : _PROFILE.itemsize
        ] = profiles
        ids = entries["id"].copy()
        for route in routes:
            entries["key"], entries["probes"] = keys[:, route], probes.take(
                _PROBED_BINS[route], 1
            )
            buckets = keys[:, route] % n_buckets
            order = stable_argsort(buckets)
            starts, sizes = find_runs(buckets.take(order))
            yield {
                "group": buckets[order[starts]].astype(np.int64) * _ROUTES + route,
                "id": np.minimum.reduceat(ids.take(order), starts),
                "weight": sizes,
                "entries": pack_numbers(entries.take(order), sizes),
            }


def _count_distance_lower_bound(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a lower bound on the L1 distance between each pair of count vectors packed by :func:`_pack_counts`."""
    deltas = np.hstack([(left - right) * 16, (left & 0xF0) - (right & 0xF0)])
    return np.abs(deltas.view(np.int8), dtype=np.int16).sum(axis=1) >> 4


def _link_candidates(entries: np.ndarray, min_similarity: float) -> UnionFind:
    """Union candidate pairs, one probe pair at a time. ``entries`` must be sorted by key and length."""
    lengths = entries["length"].astype(np.int64)
    sketches, counts = (
        np.ascontiguousarray(entries[name]) for name in ("sketch", "counts")
    )
    max_edits = max_edit_distance(lengths, min_similarity)
    min_matches = min_matching_bins(lengths).astype(np.uint8)
    sort_keys = entries["key"].astype(np.int64) << 33 | lengths
    union_find = UnionFind(len(entries))
    window_starts = np.searchsorted(sort_keys, sort_keys - max_edits)

    def is_candidate_pair(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        is_match = count_matching_bins(sketches, longer, shorter) >= min_matches.take(
            longer
        )
        match_indices = np.flatnonzero(is_match)
        longer = longer.take(match_indices % len(longer))
        shorter = shorter.take(match_indices)
        should_link = union_find.root.take(longer) != union_find.root.take(shorter)
        if should_link.any():
            longer = longer[should_link]
            shorter = shorter[should_link]
            # An edit changes two counts by one, or one count and the length.
            count_distance = _count_distance_lower_bound(
                counts.take(longer, 0), counts.take(shorter, 0)
            )
            should_link[should_link] = (
                count_distance + lengths[longer] - lengths[shorter]
                <= 2 * max_edits[longer]
            )
        is_match.put(match_indices, should_link)
        return is_match

    probes = np.ascontiguousarray(entries["probes"]).T.astype(np.uint16, order="C")
    union_find.join_in_bands(
        (probes[i] << 8 | probes[j] for i, j in _PROBE_PAIRS),
        window_starts,
        is_candidate_pair,
    )
    return union_find


def _group_candidates(parcels: pa.Table, min_similarity: float) -> Iterator[dict]:
    """Yield each tile's candidate components, labelled by minimum id so that groups from most routes merge."""
    for start, size in zip(*find_runs(parcels["tile"].to_numpy())):
        tile = unpack_numbers(parcels["entries"].slice(start, size), _ENTRY)[0]
        keys = tile["key"].copy()
        lengths = tile["length"].copy()
        order = np.lexsort((lengths.astype(np.min_scalar_type(lengths.max())), keys))
        for part in slice_by_runs(keys.take(order), _ENTRIES_PER_SLICE):
            entries = tile.take(order[part])
            union_find = _link_candidates(entries, min_similarity)
            linked_rows = np.flatnonzero(
                np.bincount(union_find.root)[union_find.root] > 1
            )
            ids = entries["id"][linked_rows]
            roots = union_find.root[linked_rows]
            group_ids = entries["id"].copy()
            np.minimum.at(group_ids, roots, ids)
            yield {"group": group_ids[roots], "id": ids}


@stores_result
def candidate_groups(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``group`` and ``id`` of near-duplicate candidates in ``lines`` (``id``, ``line``).

    A line may belong to several groups. Pre-hashed lines can be passed instead, as a materialised table with the
    columns of :func:`pack_hashes`. For large tables, routes are shuffled in several passes to limit disk usage,
    which produces the same candidates.
    """
    if "line" in lines.columns:
        lines = store(map_batches(lines, _hash_lines, BUNDLES))
    hashed = lines.select("profiles", "keys", "probes").filter("length(keys) > 0")
    (key_bytes,) = hashed.select(zeroifnull(F.sum(length("keys")))).first()
    n_lines = max(1, key_bytes // _HASHES["keys"].itemsize)
    # Keys are 16-bit, so any additional buckets would be empty.
    n_buckets = min(math.ceil(4 * n_lines / ENTRIES_PER_BLOCK), np.iinfo(np.uint16).max)
    count_fn = partial(_count_entries, n_buckets=n_buckets)
    weights = store(
        map_batches(hashed.select("keys"), count_fn, "group bigint, weight bigint")
    )
    group_sizes = weights.groupBy("group").agg(F.sum("weight").alias("weight"))
    skewed_groups = group_sizes.filter(col("weight") > ENTRIES_PER_BLOCK)
    (skewed_routes,) = skewed_groups.select(collect_set(col("group") % _ROUTES)).first()

    group_fn = partial(_group_candidates, min_similarity=min_similarity)
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    routes_per_pass = max(_MIN_ROUTES_PER_PASS, _ENTRIES_PER_PASS // n_lines)
    pass_results = []
    for first_route in range(0, _ROUTES, routes_per_pass):
        routes = range(_ROUTES)[first_route : first_route + routes_per_pass]
        emit_fn = partial(_emit_bucket_entries, routes=routes, n_buckets=n_buckets)
        packed = map_batches(
            hashed, emit_fn, "group bigint, id bigint, weight bigint, entries binary"
        )
        tile_cols = ["group"]
        if any(route in routes for route in skewed_routes):
            kind_col = {"kind": lit(0)}
            packed = assign_block_pairs(
                packed.withColumns(kind_col),
                ENTRIES_PER_BLOCK,
                weights.withColumns(kind_col),
            )
            tile_cols += ["low_block", "high_block"]
        n_tasks = max(n_cores, math.ceil(len(routes) * n_lines / _ENTRIES_PER_TASK))
        groups = map_tiles(
            packed,
            xxhash64(*tile_cols),
            group_fn,
            "group bigint, id bigint",
            _ENTRIES_PER_SLICE,
            n_tasks,
        )
        with temporary_settings(lines.sparkSession, SMALL_BATCHES):
            pass_results.append(store(groups))
    return reduce(DataFrame.union, pass_results).distinct()
