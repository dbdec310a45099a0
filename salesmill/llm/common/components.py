"""Connected components, using union-find within a task and graph contraction across tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from salesmill.llm.common.arrays import (
    expand_ranges,
    flag_run_starts,
    find_runs,
    stable_argsort,
    slice_by_weight,
)
from salesmill.llm.common.storage import store, stores_result
from salesmill.llm.common.tasks import Batches, map_batches
from salesmill.operators.joins import join_lookup

EDGE_SCHEMA = "a bigint, b bigint"
EDGES_PER_TASK = 500_000

_PAIRS_PER_STEP = 1 << 13
_BAND_KEYS_PER_STEP = 3 << 17
_BAND_PAIRS_PER_STEP = 1 << 14
_BAND_STRIDE = 63
_FIRST_STRIDE = 8

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _get_run_start_indices(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal ``values``."""
    return np.maximum.accumulate(np.arange(len(values)) * flag_run_starts(values))


def _compute_band_windows(
    keys: np.ndarray, window_starts: np.ndarray, min_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes that may be in a candidate pair, sorted by key, and the number of candidates preceding each.

    The candidates of node m are the nodes in ``[window_starts[m], m)`` with the same key. ``min_starts[m]`` is the
    suffix minimum ``min(window_starts[m:])``.
    """
    order = stable_argsort(keys)
    keys, may_pair_with_prev = keys.take(order), np.zeros(len(keys) + 1, bool)
    np.logical_and(
        keys[:-1] == keys[1:],
        order[:-1] >= min_starts.take(order[1:]),
        out=may_pair_with_prev[1:-1],
    )
    candidate_idx = (may_pair_with_prev[:-1] | may_pair_with_prev[1:]).nonzero()[0]
    order = order.take(candidate_idx)
    sort_keys = keys.take(candidate_idx).astype(np.int64) << 32
    lower_bounds = sort_keys | window_starts.take(order)
    sort_keys |= order
    counts = np.zeros(len(order), np.int64)
    counts[1:] = sort_keys[:-1] >= lower_bounds[1:]
    multi_candidate_idx = (sort_keys[:-2] >= lower_bounds[2:]).nonzero()[0] + 2
    counts[multi_candidate_idx] = multi_candidate_idx - sort_keys.searchsorted(
        lower_bounds.take(multi_candidate_idx)
    )
    return order, counts


def _find_linked_pairs(
    left: np.ndarray, right: np.ndarray, is_linked: PairPredicate
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each ``left[i]`` with the nodes in column i of ``right`` and return the pairs that satisfy ``is_linked``."""
    match_idx = np.flatnonzero(is_linked(left, right))
    return left.take(match_idx % len(left)), right.take(match_idx)


class UnionFind:
    """Union-find over the nodes ``range(size)``. ``root`` always maps each node to the smallest in its component."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union ``left[i]`` with ``right[i]`` for every i."""
        left, right = self.root[left], self.root[right]
        is_reparented = np.zeros(len(self.root), bool)
        while (disjoint := left != right).any():
            left, right = (
                np.maximum(left, right)[disjoint],
                np.minimum(left, right)[disjoint],
            )
            np.minimum.at(self.root, left, right)
            # Only compress the paths of former roots here. Their descendants are updated in one pass at the end.
            is_reparented[left] = True
            old_roots = np.flatnonzero(is_reparented)
            while (
                (grandparents := self.root[self.root[old_roots]])
                != self.root[old_roots]
            ).any():
                self.root[old_roots] = grandparents
            left, right = self.root[left], self.root[right]
        if is_reparented.any():
            self.root = self.root.take(self.root)

    def join_within(
        self, buckets: np.ndarray, nodes: np.ndarray, is_linked: PairPredicate
    ) -> None:
        """Connect all pairs of ``nodes`` that share a bucket and satisfy ``is_linked``.

        ``buckets`` must be sorted. Each round compares the first node of every bucket with the nodes outside its
        component and drops fully connected buckets, so a bucket of similar nodes costs one comparison per node.
        """
        size = len(self.root)
        while len(nodes):
            starts, lengths = find_runs(buckets)
            pivots = np.repeat(nodes[starts], lengths)
            disjoint = self.root[pivots] != self.root[nodes]
            left, right = np.divmod(
                np.unique(pivots[disjoint] * size + nodes[disjoint]), size
            )
            matches = is_linked(left, right)
            self.join(left[matches], right[matches])
            is_pending = np.repeat(np.logical_or.reduceat(disjoint, starts), lengths)
            is_pending[starts] = False
            buckets = buckets[is_pending]
            nodes = nodes[is_pending]

    def join_in_windows(
        self,
        keys: np.ndarray,
        order: np.ndarray,
        window_starts: np.ndarray,
        is_linked: PairPredicate,
        skip: int = 0,
        pairs_per_step: int = _PAIRS_PER_STEP,
    ) -> None:
        """Union each node m with the nodes in ``[window_starts[m], m)`` that share its key and satisfy ``is_linked``.

        ``order`` is the stable argsort of ``keys``. The caller must handle pairs at most ``skip`` positions apart in
        that order. Windows are scanned backwards in growing strides, skipping runs already in the same component, so
        a large cluster of similar nodes costs only a few comparisons per node.
        """
        keys, gap = keys.take(order), skip + 1
        positions = np.flatnonzero(keys[:-gap] == keys[gap:]) + gap
        positions = positions[
            order.take(positions - gap) >= window_starts.take(order.take(positions))
        ]
        sort_keys = keys.astype(np.int64)
        sort_keys <<= 32
        lower_bounds = sort_keys[positions] | window_starts[order[positions]]
        sort_keys |= order
        self._join_ranges(
            order,
            positions,
            np.searchsorted(sort_keys, lower_bounds),
            positions - skip,
            is_linked,
            pairs_per_step,
        )

    def join_in_bands(
        self,
        bands: Iterable[np.ndarray],
        window_starts: np.ndarray,
        is_linked: PairPredicate,
    ) -> None:
        """Union nodes as in :meth:`join_in_windows` for each of ``bands``, which hold one 16-bit key per node.

        ``is_linked`` receives an array of nodes and a matrix with one column of candidates per node. It must be cheap,
        because it is also evaluated on some pairs that are already connected.
        """
        min_starts = np.minimum.accumulate(window_starts[::-1])[::-1].copy()
        windows = (
            _compute_band_windows(keys, window_starts, min_starts) for keys in bands
        )
        while window_batch := list(
            islice(windows, 1 + _BAND_KEYS_PER_STEP // max(1, len(window_starts)))
        ):
            self._join_preceding(*map(np.concatenate, zip(*window_batch)), is_linked)

    def _join_preceding(
        self, order: np.ndarray, counts: np.ndarray, is_linked: PairPredicate
    ) -> None:
        """Union each ``order[i]`` with the nodes in ``order[i - counts[i] : i]`` that satisfy ``is_linked``."""
        highs = np.flatnonzero(counts > 0)
        nodes, lows, stride = (
            order.take(highs),
            highs - counts.take(highs),
            _BAND_STRIDE,
        )
        # Try the nearest candidate first, which connects a cluster of similar nodes with one comparison per node.
        highs -= 1
        for start in range(0, len(nodes), _BAND_PAIRS_PER_STEP):
            chunk = slice(start, start + _BAND_PAIRS_PER_STEP)
            left = nodes[chunk]
            right = order.take(highs[chunk])
            disjoint_idx = np.flatnonzero(self.root.take(left) != self.root.take(right))
            self.join(
                *_find_linked_pairs(
                    left.take(disjoint_idx), right.take(disjoint_idx)[None], is_linked
                )
            )
        while len(pending_idx := np.flatnonzero(highs > lows)):
            nodes, lows, highs = (
                values.take(pending_idx) for values in (nodes, lows, highs)
            )
            roots = self.root.take(order)
            connected_idx = np.flatnonzero(
                roots.take(highs - 1) == self.root.take(nodes)
            )
            highs[connected_idx] = _get_run_start_indices(roots)[
                highs[connected_idx] - 1
            ]
            counts = np.clip(highs - lows, 0, stride)
            for bit in range(int(counts.max()).bit_length()):
                selected_idx = np.flatnonzero(counts & 1 << bit != 0)
                highs[selected_idx] = starts = highs.take(selected_idx) - (1 << bit)
                self._join_columns(
                    order, nodes.take(selected_idx), starts, 1 << bit, is_linked
                )
            stride = 8 * stride + 7

    def _join_columns(
        self,
        order: np.ndarray,
        nodes: np.ndarray,
        starts: np.ndarray,
        n_candidates: int,
        is_linked: PairPredicate,
    ) -> None:
        """Union each ``nodes[i]`` with its ``is_linked`` matches in ``order[starts[i] : starts[i] + n_candidates]``."""
        chunk_size = max(1, _BAND_PAIRS_PER_STEP // n_candidates)
        offsets = np.arange(n_candidates)[:, None]
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(nodes), chunk_size)
        ):
            self.join(
                *_find_linked_pairs(
                    nodes[chunk], order.take(starts[chunk] + offsets), is_linked
                )
            )

    def _join_ranges(
        self,
        order: np.ndarray,
        positions: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        is_linked: PairPredicate,
        pairs_per_step: int,
    ) -> None:
        """Union each ``order[positions[i]]`` with its ``is_linked`` matches in ``order[lows[i] : highs[i]]``."""
        stride = _FIRST_STRIDE
        while len(positions):
            counts = highs - lows
            # Skipping connected runs takes a pass over all nodes, which is only worthwhile while many pairs remain.
            if 2 * counts.sum() > len(order):
                counts = np.minimum(counts, stride)
            highs = highs - counts
            for chunk in slice_by_weight(counts, pairs_per_step):
                left = np.repeat(order.take(positions[chunk]), counts[chunk])
                right = order.take(expand_ranges(highs[chunk], counts[chunk]))
                disjoint = self.root.take(left) != self.root.take(right)
                left, right = left[disjoint], right[disjoint]
                if (matches := is_linked(left, right)).any():
                    self.join(left[matches], right[matches])
            if not (highs > lows).any():
                return
            roots = self.root.take(order)
            highs = np.where(
                roots[highs - 1] == roots[positions],
                _get_run_start_indices(roots)[highs - 1],
                highs,
            )
            pending_idx = np.flatnonzero(highs > lows)
            positions = positions[pending_idx]
            lows = lows[pending_idx]
            highs = highs[pending_idx]
            stride = 8 * stride

    def edges(self, ids: np.ndarray) -> dict[str, np.ndarray]:
        """Return an edge from each node to its root, with both mapped through ``ids`` and self-loops omitted."""
        has_edge = ids != ids[self.root]
        return {"a": ids[has_edge], "b": ids[self.root[has_edge]]}


def _label_partition(batches: Batches) -> Iterator[dict]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        ids, endpoints = np.unique(
            np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
            return_inverse=True,
        )
        union_find = UnionFind(len(ids))
        union_find.join(*endpoints.reshape(2, -1))
        yield {"id": ids, "component": ids[union_find.root]}


def _label_components(edges: DataFrame, edges_per_task: int, level: int) -> DataFrame:
    edges = store(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.count() <= edges_per_task:
        return map_batches(
            edges.coalesce(1), _label_partition, "id bigint, component bigint"
        )

    # A node's leader is the lowest-hashed node among itself and its neighbours. Nodes with the same leader are
    # contracted into a supernode, identified by their minimum id.
    neighbours = edges.selectExpr("explode(array(a, b)) AS id", "a", "b").selectExpr(
        "id", "explode(array(a, b)) AS near"
    )
    leaders = store(
        neighbours.groupBy("id").agg(
            min_by("near", xxhash64(lit(level), "near")).alias("leader")
        )
    )
    supernodes = leaders.groupBy("leader").agg(F.min("id").alias("merged"))
    node_mapping = store(
        join_lookup(
            leaders, supernodes, "leader", spread_by="id", distinct_keys=True
        ).drop("leader")
    )
    for endpoint, other_endpoint in ("ab", "ba"):
        endpoint_mapping = node_mapping.withColumnRenamed("id", endpoint)
        edges = join_lookup(
            edges,
            endpoint_mapping,
            endpoint,
            spread_by=other_endpoint,
            distinct_keys=True,
        )
        edges = edges.selectExpr(f"merged AS {endpoint}", other_endpoint)
    supernode_labels = store(
        _label_components(edges, edges_per_task, level + 1)
    ).withColumnRenamed("id", "merged")
    labelled_df = join_lookup(
        node_mapping, supernode_labels, "merged", spread_by="id", distinct_keys=True
    )
    return labelled_df.select("id", coalesce("component", "merged").alias("component"))


@stores_result
def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each node's ``id`` and ``component``, the minimum id in its connected component.

    Only nodes with an edge (``a``, ``b``) to a different node are included.

    Each round of local contraction (Łącki, Mirrokni and Włodarczyk, 2018) shrinks the graph by a constant factor,
    until at most ``edges_per_task`` edges remain for a single union-find. This threshold does not affect the result.
    """
    return _label_components(edges, edges_per_task, level=0)
