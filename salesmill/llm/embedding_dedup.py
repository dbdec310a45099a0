"""Find near-duplicate embeddings by collision counting on sorted projections (based on Huang et al., QALSH, 2015).

Vectors are projected onto many random directions and sorted along each. Two vectors *collide* on a projection if one
falls in a window centred on the other. Similar vectors collide on most projections and dissimilar ones on few, so
cosine similarity is only computed for pairs that reach a collision count calibrated to the target recall.

Counting collisions requires both vectors in the same task. Large labels are therefore partitioned into cells by the
signs of additional projections, in several independent rounds (*cuts*). Each pair is processed in the first cut that
assigns both vectors to the same cell.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    first,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
)

from salesmill.llm.common.arrays import lengths_to_offsets, find_runs, slice_by_weight
from salesmill.llm.common.components import UnionFind, connected_components
from salesmill.llm.common.storage import store, stores_result
from salesmill.llm.common.tasks import Batches, map_batches
from salesmill.llm.common.tiles import assign_block_pairs
from salesmill.operators.joins import join_lookup

# Window half-width, in standard deviations of the projected difference between two vectors exactly at the threshold.
_WINDOW_SIGMAS = 2.0
_QUERIES_PER_STRIP = 128
_NUMBERS_PER_STEP = 1 << 20


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class CollisionSearch:
    """Parameters and candidate generation for the collision-counting similarity search.

    Attributes:
        threshold: minimum cosine similarity for a link, between 0 and 1. Pairs below it are never linked.
        recall: probability of finding a pair exactly at the threshold, for any label size. Higher for closer pairs.
        n_projections: number of projections on which collisions are counted, at most 255.
        cell_rows: average rows per cell. Trades shuffle replication against collision-counting work.
    """

    threshold: float = 0.93
    recall: float = 0.999
    n_projections: int = 48
    cell_rows: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 < self.n_projections < 256
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and n_projections from 1 to 255"
            )

    @property
    def min_collisions(self) -> int:
        """The highest collision threshold with a false negative rate of at most ``(1 - recall) / 2``."""
        collision_prob = math.erf(_WINDOW_SIGMAS / math.sqrt(2))
        n = self.n_projections
        pmf = [
            math.comb(n, count)
            * collision_prob**count
            * (1 - collision_prob) ** (n - count)
            for count in range(n)
        ]
        return int(np.searchsorted(np.cumsum(pmf), (1 - self.recall) / 2, "right"))

    def n_cuts(self, n_signs: int) -> int:
        """Return the number of independent ``n_signs``-bit cuts needed to miss at most ``(1 - recall) / 2`` of pairs."""
        same_cell_prob = (1 - math.acos(self.threshold) / math.pi) ** n_signs
        return (
            math.ceil(math.log((1 - self.recall) / 2, 1 - same_cell_prob))
            if n_signs
            else 1
        )

    def _lines(self, dimension: int, count: int, purpose: int) -> np.ndarray:
        return np.random.default_rng([self.seed, purpose]).standard_normal(
            (dimension, count)
        )

    def cells(self, unit_vectors: np.ndarray, n_signs: int) -> np.ndarray:
        """Return the cell id of each vector in each cut."""
        n_cuts = self.n_cuts(n_signs)
        signs = (
            unit_vectors
            @ self._lines(unit_vectors.shape[1], n_cuts * n_signs, purpose=0)
            > 0
        )
        return signs.reshape(len(unit_vectors), n_cuts, n_signs) @ (
            1 << np.arange(n_signs)
        )

    def candidates(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of unit vector pairs that reach ``min_collisions``, one batch of queries at a time."""
        directions = self._lines(queries.shape[1], self.n_projections, purpose=1)
        half_width = _WINDOW_SIGMAS * math.sqrt(2 - 2 * self.threshold)
        min_collisions = self.min_collisions
        rank_dtype = np.min_scalar_type(2 * len(targets))
        windows = []
        for centres, points in zip((queries @ directions).T, (targets @ directions).T):
            order = np.argsort(points)
            first_rank = np.searchsorted(points[order], centres - half_width, "left")
            width = (
                np.searchsorted(points[order], centres + half_width, "right")
                - first_rank
            )
            windows.append(
                [
                    values.astype(rank_dtype)
                    for values in (
                        np.argsort(order),
                        first_rank[:, None],
                        width[:, None],
                    )
                ]
            )
        for start in range(0, len(queries), _QUERIES_PER_STRIP):
            query_slice = slice(start, start + _QUERIES_PER_STRIP)
            collisions = np.zeros((len(queries[query_slice]), len(targets)), np.uint8)
            for ranks, first_rank, width in windows:
                # Ranks before the window wrap around to large unsigned numbers.
                collisions += (
                    ranks - first_rank[query_slice] < width[query_slice]
                ).view(np.uint8)
            rows, columns = np.nonzero(collisions >= min_collisions)
            yield rows + start, columns


def _assign_cells(distinct_vectors: DataFrame, search: CollisionSearch) -> DataFrame:
    """Return one row per vector and cut, with its cell as ``group`` and its cells in prior cuts as ``earlier_cells``."""
    n_signs = greatest(lit(0), ceil(log2(F.count("*") / search.cell_rows)))
    spaces = store(distinct_vectors.groupBy("space").agg(n_signs.alias("n_signs")))
    with_sign_counts = join_lookup(
        distinct_vectors, spaces, "space", spread_by="id", distinct_keys=True
    )
    with_sign_counts = with_sign_counts.select(
        "space", "id", "n_copies", "embedding", "n_signs"
    )

    def add_cells(batches: Batches) -> Batches:
        for batch in batches:
            dimensions = batch["embedding"].value_lengths().to_numpy()
            sign_counts = batch["n_signs"].to_numpy()
            order = np.lexsort([dimensions, sign_counts])
            for start, length in zip(*find_runs(dimensions[order], sign_counts[order])):
                sub_batch = batch.take(order[start : start + length])
                cells = search.cells(
                    _normalize_rows(sub_batch["embedding"]),
                    int(sign_counts[order[start]]),
                )
                cell_lists = pa.ListArray.from_arrays(
                    lengths_to_offsets(np.full(length, cells.shape[1])), cells.ravel()
                )
                yield sub_batch.append_column("cells", cell_lists)

    with_cells = map_batches(
        with_sign_counts,
        add_cells,
        f"{with_sign_counts.schema.toNullable().toDDL()}, cells array<bigint>",
    )
    return with_cells.selectExpr("*", "posexplode(cells) AS (cut, cell)").selectExpr(
        "struct(space, cut, cell) AS group",
        "id",
        "n_copies",
        "embedding",
        "slice(cells, 1, cut) AS earlier_cells",
    )


def _search_tile(tile: pa.Table, search: CollisionSearch) -> pa.Table:
    """Return each linked vector in a tile with its ``n_links`` in that tile and its union-find ``root``."""
    unit_vectors = _normalize_rows(tile["embedding"])
    ids = tile["id"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    earlier_cells = (
        pc.list_flatten(tile["earlier_cells"]).to_numpy().reshape(len(tile), -1)
    )
    blocks = tile["block"].to_numpy()
    queries, targets = (
        np.flatnonzero(blocks == tile[side].to_numpy())
        for side in ("low_block", "high_block")
    )
    union_find = UnionFind(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for rows, columns in search.candidates(
        unit_vectors[queries], unit_vectors[targets]
    ):
        for batch in slice_by_weight(
            np.full(len(rows), unit_vectors.shape[1] + earlier_cells.shape[1]),
            _NUMBERS_PER_STEP,
        ):
            left = queries[rows[batch]]
            right = targets[columns[batch]]
            is_new = ((left < right) | (blocks[left] != blocks[right])) & (
                earlier_cells[left] != earlier_cells[right]
            ).all(axis=1)
            left, right = left[is_new], right[is_new]
            is_similar = (
                np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                >= search.threshold
            )
            left, right = left[is_similar], right[is_similar]
            np.add.at(n_links, left, n_copies[right])
            np.add.at(n_links, right, n_copies[left])
            union_find.join(left, right)
    return pa.table(
        {"id": ids, "n_links": n_links, "root": ids[union_find.root]}
    ).filter(n_links > 0)


@stores_result
def deduplicate_embeddings(
    vectors: DataFrame, search: CollisionSearch = CollisionSearch()
) -> DataFrame:
    """Link same-label ``vectors`` (``vec_id``, ``embedding``, ``label``) whose cosine similarity meets the threshold.

    Returns for each row: ``vec_id``, ``n_links`` (the number of other rows directly linked to it), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether that id is its own). Exact duplicates are
    searched once, oversized cells are split into tiles, and tasks emit counts and a spanning forest instead of pairs.

    A row is never linked if its id, label or vector is null, or its vector is empty, zero or contains a null or
    non-finite value. A row with a null id has no component and is kept. Vectors of different lengths never link.
    Repeated rows count as additional copies, and the threshold is inclusive. Other columns are ignored, and empty
    input returns an empty result.
    """
    is_valid_sql = """
        vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x - x))
    """
    hashed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        "concat(size(embedding), ':', string(label)) AS space",
        f"if({is_valid_sql}, unhex(sha2(to_json(struct(label, embedding)), 256)), NULL) AS digest",
    )
    digest_groups = hashed.filter("digest IS NOT NULL").groupBy("digest", "space")
    digest_groups = digest_groups.agg(F.min("vec_id"), F.count("*"), first("embedding"))
    digest_groups = digest_groups.toDF(
        "digest", "space", "first_id", "n_copies", "embedding"
    )
    distinct_vectors = store(
        digest_groups.withColumn("id", monotonically_increasing_id())
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, search)

    members = _assign_cells(distinct_vectors, search).withColumns(
        {"weight": lit(1), "kind": lit(0)}
    )
    tiles = assign_block_pairs(members, 2 * search.cell_rows).groupBy(
        "group", "low_block", "high_block"
    )
    matches = store(
        tiles.applyInArrow(search_tile, "id bigint, n_links bigint, root bigint")
    )

    labelled = distinct_vectors.drop("embedding").join(
        connected_components(matches.selectExpr("id a", "root b")), "id", "left"
    )
    labelled = labelled.join(
        matches.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
    )
    labelled = store(labelled.withColumn("component", coalesce("component", "id")))
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    digest_results = join_lookup(
        labelled, component_ids, "component", spread_by="id", distinct_keys=True
    )
    digest_results = digest_results.selectExpr(
        "digest", "component_id", "zeroifnull(n_links) + n_copies - 1 AS n_links"
    )
    digests = store(hashed.select("vec_id", "digest"))
    return join_lookup(
        digests, digest_results, "digest", spread_by="vec_id", distinct_keys=True
    ).selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "vec_id <=> coalesce(component_id, vec_id) AS kept",
    )
