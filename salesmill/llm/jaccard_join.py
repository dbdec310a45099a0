"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

The join uses prefix filtering, with shingles ordered by document frequency across the corpus. Two similar sets must
overlap in their rarest shingles, their *prefixes*, so a document with enough unique shingles is pruned immediately.
Every other distinct set is replicated to the blocking keys (``routes``) of its prefix and compared with the candidates
there in a size-aware join. A copied passage maps to one key, so each set has only a few. Shingles are compared by
64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    monotonically_increasing_id,
    xxhash64,
)

from salesmill.llm.common.arrays import (
    expand_ranges,
    flatten_bytes,
    unpack_numbers,
    hash_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
    pack_numbers,
    flag_run_starts,
    mix64,
)
from salesmill.llm.common.components import UnionFind, connected_components
from salesmill.llm.common.fingerprints import (
    SharedFingerprints,
    map_with_shared_fingerprints,
)
from salesmill.llm.common.storage import store, stores_result
from salesmill.llm.common.tiles import (
    PASSIVE,
    link_groups,
    map_tiles,
    assign_block_pairs,
)
from salesmill.llm.size_aware import SizeAwareJoin, prefix_lengths
from salesmill.operators.joins import join_lookup

SHINGLES_PER_BLOCK = 1 << 16

_SET_OVERHEAD = 256
_SETS = "doc_id bigint, n_shingles bigint, shared binary, routes array<bigint>"


def _hash_shingles(
    texts: pa.ChunkedArray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of ``texts`` in order, including duplicates, and the shingle count per text."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], ord(" "))
    is_word_byte = (data != ord(" ")) & (
        data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    starts, ends = np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T
    word_counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))

    # Zero-pad each text's word hashes so that a text shorter than n_words still produces one shingle.
    padded_offsets = lengths_to_offsets(word_counts + n_words)
    word_hashes = np.zeros(padded_offsets[-1], np.uint64)
    word_hashes[expand_ranges(padded_offsets[:-1], word_counts)] = hash_ranges(
        data, starts, ends - starts
    )
    multipliers = mix64(np.arange(n_words)) | 1
    hashes = sum(
        word_hashes[i : len(word_hashes) - n_words + i] * multiplier
        for i, multiplier in enumerate(multipliers)
    )
    shingle_counts = np.maximum(word_counts - n_words + 1, word_counts > 0)
    return hashes[expand_ranges(padded_offsets[:-1], shingle_counts)], shingle_counts


def _describe_sets(
    docs: pa.Table, shared: SharedFingerprints, n_words: int, threshold: Fraction
) -> dict:
    """Return each document's set size and, for match candidates, the shared shingles and prefix blocking keys."""
    hashes, shingle_counts = _hash_shingles(docs["text"], n_words)
    for doc_hashes in np.split(hashes, lengths_to_offsets(shingle_counts)[1:-1]):
        doc_hashes.sort()
    rows = lengths_to_segment_ids(shingle_counts)
    is_first_occurrence = flag_run_starts(rows, hashes)
    rows = rows[is_first_occurrence]
    hashes = hashes[is_first_occurrence]
    set_sizes = np.bincount(rows, minlength=len(docs))

    shared_indices, frequency_levels, blocking_keys = shared.look_up(hashes)
    n_shared = np.bincount(rows[shared_indices], minlength=len(docs))
    prefix_sizes = (
        prefix_lengths(set_sizes, n_shared, threshold)
        * docs["doc_id"].is_valid().to_numpy()
    )
    n_shared *= prefix_sizes > 0
    candidate_indices = np.flatnonzero(prefix_sizes[rows[shared_indices]])
    candidate_indices = candidate_indices[
        np.argsort(
            rows[shared_indices[candidate_indices]] << 8
            | frequency_levels[candidate_indices],
            kind="stable",
        )
    ]
    prefix_indices = candidate_indices[
        expand_ranges(lengths_to_offsets(n_shared)[:-1], prefix_sizes)
    ]
    key_rows, blocking_keys = np.divmod(
        np.unique(
            rows[shared_indices[prefix_indices]] << 32 | blocking_keys[prefix_indices]
        ),
        1 << 32,
    )
    return {
        "doc_id": docs["doc_id"],
        "n_shingles": set_sizes,
        "shared": pack_numbers(hashes[shared_indices[candidate_indices]], n_shared),
        "routes": pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(key_rows, minlength=len(docs))),
            blocking_keys,
        ),
    }


def _build_local_join(
    members: pa.Table, threshold: Fraction
) -> tuple[SizeAwareJoin, np.ndarray]:
    """Return a local join over ``members`` and each set's row index, deduplicating sets across blocking keys."""
    _, rows = np.unique(members["id"].to_numpy(), return_index=True)
    set_sizes = members["n_shingles"].to_numpy()
    rows = rows[np.argsort(set_sizes[rows], kind="stable")]
    return (
        SizeAwareJoin(
            set_sizes[rows],
            *unpack_numbers(members["shared"].take(rows), np.uint64),
            threshold,
        ),
        rows,
    )


def _cluster_similar_sets(members: pa.Table, threshold: Fraction) -> UnionFind:
    (local_join, rows), union_find = _build_local_join(members, threshold), UnionFind(
        len(members)
    )
    union_find.join(rows, rows[local_join.connect().root])
    return union_find


def _list_pairs(members: pa.Table, threshold: Fraction) -> Iterator[dict]:
    local_join, rows = _build_local_join(members, threshold)
    class_ids, set_sizes = (
        members[name].to_numpy()[rows] for name in ("id", "n_shingles")
    )
    if pair_batches := list(local_join.pairs()):
        left, right, overlaps = map(np.concatenate, zip(*pair_batches))
        min_ids, max_ids = np.sort([class_ids[left], class_ids[right]], axis=0)
        yield {
            "class_a": min_ids,
            "class_b": max_ids,
            "jaccard": overlaps / (set_sizes[left] + set_sizes[right] - overlaps),
        }


class JaccardJoin:
    """A self-join of ``docs`` (``doc_id``, ``text``) matching documents with Jaccard similarity >= ``threshold``.

    Text is ASCII-lowercased and split on ASCII whitespace. Each text becomes the set of its shingles of ``n_words``
    words, or a single shingle if it has fewer words. Sets of equal size that share the same shingles with the rest of
    the corpus have the same matches, so they are joined once as an *equivalence class*. No matches are lost to capping
    or sampling.

    A text that is null or has no words has an empty set and no matches; texts may be of any length. Rows with the same
    id, including duplicate rows, are treated as one document with several texts. A row with a null id has no matches
    and a null component. Other columns are ignored, and empty input produces empty results.
    """

    def __init__(self, docs: DataFrame, threshold: float = 0.75, n_words: int = 5):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        numerator, denominator = self._threshold.as_integer_ratio()

        def compute_fingerprints(
            texts: pa.ChunkedArray,
        ) -> tuple[np.ndarray, np.ndarray, int]:
            hashes, shingle_counts = _hash_shingles(texts, n_words)
            return lengths_to_segment_ids(shingle_counts), hashes, 0

        describe_sets = partial(
            _describe_sets, n_words=n_words, threshold=self._threshold
        )
        shingle_sets = map_with_shared_fingerprints(
            docs.select(col("doc_id").cast("bigint"), "text"),
            compute_fingerprints,
            describe_sets,
            _SETS,
        )
        # A set with too few shared shingles to match within its own class can only match a set that has more.
        kind_expr = f"if(length(shared) DIV 8 * {numerator + denominator} >= 2 * n_shingles * {numerator}, 0, {PASSIVE})"
        profile_expr = "if(size(routes) > 0, unhex(sha2(concat(shared, binary(lpad(n_shingles, 20, '0'))), 256)), NULL)"
        self._sets = store(
            shingle_sets.withColumns(
                {"kind": expr(kind_expr), "profile": expr(profile_expr)}
            )
        )
        classes = (
            self._sets.filter("profile IS NOT NULL")
            .drop("doc_id")
            .dropDuplicates(["profile"])
        )
        self._classes = store(classes.withColumn("id", monotonically_increasing_id()))

    def _members(self) -> DataFrame:
        weight_expr = f"length(shared) DIV 8 + {_SET_OVERHEAD} AS weight"
        return self._classes.selectExpr(
            "explode(routes) AS group",
            "id",
            "n_shingles",
            "shared",
            "kind",
            weight_expr,
        )

    def _per_document(self, class_values: DataFrame, how: str = "inner") -> DataFrame:
        doc_profiles = self._sets.select("doc_id", "profile").filter(
            isnotnull("profile") | (how == "left")
        )
        return join_lookup(
            doc_profiles,
            class_values,
            "profile",
            spread_by="doc_id",
            how=how,
            distinct_keys=True,
        ).drop("profile")

    def membership(self) -> DataFrame:
        """Return the ``class_id`` of each ``doc_id`` that is a match candidate. Exact duplicates share a class."""
        return self._per_document(self._classes.selectExpr("profile", "id AS class_id"))

    def pairs(self) -> DataFrame:
        """Return matches as (``class_a``, ``class_b``, ``jaccard``), with self-pairs for classes whose members match."""
        tiled_members = assign_block_pairs(self._members(), SHINGLES_PER_BLOCK)
        list_pairs = partial(_list_pairs, threshold=self._threshold)
        schema = "class_a long, class_b long, jaccard double"
        cross_class_pairs = map_tiles(
            tiled_members,
            xxhash64("group", "low_block", "high_block"),
            list_pairs,
            schema,
            SHINGLES_PER_BLOCK,
        )
        within_class_jaccard = "length(shared) / (16 * n_shingles - length(shared))"
        return cross_class_pairs.distinct().union(
            self._classes.filter("kind = 0").selectExpr(
                "id", "id", within_class_jaccard
            )
        )

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows it matches directly."""
        directed_edges = self.pairs().selectExpr(
            "explode(array_distinct(array(class_a, class_b))) AS id", "*"
        )
        directed_edges = directed_edges.selectExpr(
            "id", "if(id = class_a, class_b, class_a) AS class_id"
        )
        class_sizes = self.membership().groupBy("class_id").count()
        neighbors = join_lookup(
            store(directed_edges),
            class_sizes,
            "class_id",
            spread_by="id",
            distinct_keys=True,
        )
        counts = neighbors.groupBy("id").agg(
            expr("sum(count - int(id = class_id)) AS n_links")
        )
        counts = self._classes.select("id", "profile").join(counts, "id").drop("id")
        return self._per_document(counts, "left").fillna({"n_links": 0})

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        Unlike :meth:`pairs`, this does not enumerate every pair within a cluster of near-duplicates.
        """
        labels = link_groups(
            self._members(),
            partial(_cluster_similar_sets, threshold=self._threshold),
            SHINGLES_PER_BLOCK,
        )
        matched_classes = self._classes.join(labels, "id", "left").filter(
            "component IS NOT NULL OR kind = 0"
        )
        doc_labels = store(
            self._per_document(
                matched_classes.selectExpr(
                    "profile", "coalesce(component, id) AS label"
                )
            )
        )
        min_doc_ids = doc_labels.groupBy("label").agg(F.min("doc_id").alias("first_id"))
        edges = join_lookup(
            doc_labels, min_doc_ids, "label", spread_by="doc_id", distinct_keys=True
        )
        components = connected_components(
            edges.selectExpr("doc_id AS a", "first_id AS b")
        ).toDF("doc_id", "component")
        doc_components = self._sets.select("doc_id", "n_shingles").join(
            components, "doc_id", "left"
        )
        return doc_components.select(
            "doc_id",
            "n_shingles",
            coalesce("component", "doc_id").alias("component_id"),
        )


@stores_result
def jaccard_components(
    docs: DataFrame, threshold: float = 0.75, n_words: int = 5
) -> DataFrame:
    """Materialize :meth:`JaccardJoin.components` for ``docs`` and clean up the join's intermediate tables."""
    return JaccardJoin(docs, threshold, n_words).components()


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, n_words: int = 5
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full rows with the smallest id in each :func:`jaccard_components` cluster."""
    duplicate_ids = (
        jaccard_components(docs, threshold, n_words)
        .filter("doc_id <> component_id")
        .select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
