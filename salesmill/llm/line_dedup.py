"""Remove exact and near-duplicate lines across a corpus.

Two lines are linked if they have high edit similarity after normalisation. The closest candidates come from SimHash
signatures, joined on pigeonhole blocks (Manku, Jain and Das Sarma, 2007), and the rest from MinHash bands. Only
lines with a candidate match are then fetched and verified, one candidate group at a time.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    split,
    struct,
    xxhash64,
)

from salesmill.llm.common.arrays import (
    slice_by_bytes,
    expand_ranges,
    flatten_bytes,
    hash_ranges,
    lengths_to_segment_ids,
    build_record_array,
    flag_run_starts,
    slice_by_runs,
    find_runs,
    mix64,
    stable_argsort,
)
from salesmill.llm.common.columns import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_texts,
)
from salesmill.llm.common.components import UnionFind
from salesmill.llm.common.storage import HASHED_PARQUET_OPTIONS, store, stores_result
from salesmill.llm.common.tasks import Batches
from salesmill.llm.common.tiles import link_groups, map_packed_tiles
from salesmill.llm.edit_batches import LineBatch
from salesmill.llm.line_candidates import (
    BUNDLES,
    FORM_HASHES,
    SMALL_BATCHES,
    count_matching_bins,
    pack_hashes,
    candidate_groups,
    hash_normalised_lines,
    min_matching_bins,
    min_hashes,
    build_sketches,
)
from salesmill.llm.simhash import (
    ALL_BITS,
    max_edit_distance,
    inner_masks,
    normalise,
    pigeonhole_masks,
    simhashes,
)
from salesmill.operators.joins import join_lookup
from salesmill.operators.sketches import bloom_prefilter
from salesmill.session import temporary_settings

SIGNATURES_PER_BLOCK = 1 << 19
LINE_BYTES_PER_BLOCK = 1 << 20
MEMBERS_PER_MERGE = 1 << 14

_SIGNATURES_PER_SLICE = 1 << 15
_LINE_BLOCKS_PER_STEP = 8
_LINE_PAIRS_PER_STEP = 1 << 16
_LINE_OVERHEAD_BYTES = 512
_TEXT_BYTES_PER_STEP = 1 << 21
_FORM_BYTES_PER_STEP = 1 << 20
_LINES_PER_STEP = 1 << 13
_LINES_PER_BUNDLE = 1 << 8
_PLACE = [*DOCUMENT_KEY, "line_no"]
_PLACES = "doc_id bigint, text_hash bigint, line_no int"
_FORMS = f"{_PLACES}, signature bigint, digest bigint"
_LINE = np.dtype(
    [
        *zip(_PLACE, ("<i8", "<i8", "<i4")),
        ("copy", "?"),
        ("tile", "<i8"),
        ("signature", "<i8"),
        ("hashes", FORM_HASHES),
    ]
)
_KEYED_SIGNATURE = np.dtype([("id", "<i8"), ("table", "<i4")])
# Any lower limit triggers a batch size check after every row, which costs more than copying a narrow numeric row.
_UNWEIGHED_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str((1 << 31) - 1)}


def _split_first_and_duplicates(
    lines: np.ndarray | dict[str, np.ndarray], *dedup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index of each key's first occurrence, in key order, and one row index per duplicate location."""
    columns = [
        np.ascontiguousarray(column)
        for column in (*dedup_keys, *(lines[name] for name in _PLACE))
    ]
    keys = pa.record_batch(columns, names=list(map(str, range(len(columns)))))
    order = (
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
        .to_numpy()
        .astype(np.intp)
    )
    columns = [column.take(order) for column in columns]
    is_first = flag_run_starts(*columns[: len(dedup_keys)])
    return order[is_first], order[flag_run_starts(*columns) & ~is_first]


def _compute_line_signatures(batches: Batches) -> Iterator[np.ndarray]:
    """Yield the location, ``signature``, ``hashes`` and digest (as ``tile``) of each non-empty normalised line.

    Duplicates within a slice of documents are flagged as ``copy`` and carry only their location and an arbitrary tile.
    """
    for docs in (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["text"], _TEXT_BYTES_PER_STEP)
    ):
        doc_lines = pc.split_pattern(docs["text"].fill_null(""), "\n")
        n_lines, lines = doc_lines.value_lengths().to_numpy(), doc_lines.flatten()
        lines = pa.concat_arrays(
            [normalise(lines[part]) for part in slice_by_bytes(lines)]
        )
        non_empty = pc.binary_length(lines).to_numpy() > 0
        encoded, doc_indices = (
            lines.filter(non_empty).dictionary_encode(),
            lengths_to_segment_ids(n_lines)[non_empty],
        )
        locations = {name: docs[name].to_numpy()[doc_indices] for name in DOCUMENT_KEY}
        locations["line_no"] = expand_ranges(0, n_lines)[non_empty].astype(np.int32)
        first_rows, duplicate_rows = _split_first_and_duplicates(
            locations, encoded.indices.to_numpy()
        )
        for part in slice_by_bytes(
            encoded.dictionary, _FORM_BYTES_PER_STEP, _LINE.itemsize
        ):
            normalised = encoded.dictionary[part]
            data, offsets = flatten_bytes(normalised)
            digests = hash_ranges(data, offsets[:-1], np.diff(offsets)).view(np.int64)
            hash_cols = {
                "tile": digests,
                "signature": simhashes(normalised),
                "hashes": hash_normalised_lines(digests, normalised),
            }
            yield build_record_array(
                _LINE,
                {name: values[first_rows[part]] for name, values in locations.items()}
                | hash_cols,
            )
        for part in (
            duplicate_rows[start : start + _LINES_PER_STEP]
            for start in range(0, len(duplicate_rows), _LINES_PER_STEP)
        ):
            duplicates = build_record_array(
                _LINE, {name: values[part] for name, values in locations.items()}
            )
            duplicates["copy"] = True
            duplicates["tile"] = (
                mix64(duplicates["doc_id"] ^ duplicates["text_hash"]).view(np.int64)
                + duplicates["line_no"]
            )
            yield duplicates


def _pack_distinct_lines(lines: np.ndarray) -> Iterator[dict]:
    """Deduplicate hashed ``lines`` into distinct lines (``forms``), packed hashes and duplicate locations (``copies``)."""
    columns = {name: lines[name] for name in (*_PLACE, "signature")} | {
        "digest": lines["tile"]
    }
    hashed_rows = np.flatnonzero(~lines["copy"])
    n_bundles = math.ceil(len(lines) / _LINES_PER_BUNDLE)
    hashed = {name: values[hashed_rows] for name, values in columns.items()}
    first_rows, later_rows = map(
        hashed_rows.take,
        _split_first_and_duplicates(hashed, hashed["digest"], hashed["signature"]),
    )

    def pack_structs(rows: np.ndarray, names: list[str]) -> pa.ListArray:
        structs = pa.StructArray.from_arrays(
            [columns[name][rows] for name in names], names
        )
        return pa.ListArray.from_arrays(
            np.arange(n_bundles + 1) * len(rows) // n_bundles, structs
        )

    duplicate_rows = np.append(later_rows, np.flatnonzero(lines["copy"]))
    list_cols = {
        "forms": pack_structs(first_rows, list(columns)),
        "copies": pack_structs(duplicate_rows, _PLACE),
    }
    yield list_cols | pack_hashes(
        lines["hashes"][first_rows], list_cols["forms"].value_lengths().to_numpy()
    )


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Deduplicate normalised lines with :func:`_pack_distinct_lines` and materialise the result.

    However frequent a line is, its task receives it only once per slice of text.
    """
    schema = (
        f"forms array<struct<{_FORMS}>>, copies array<struct<{_PLACES}>>, {BUNDLES}"
    )
    packed = map_packed_tiles(
        texts,
        _compute_line_signatures,
        _LINE,
        _pack_distinct_lines,
        schema,
        _LINES_PER_STEP,
    )
    with temporary_settings(texts.sparkSession, SMALL_BATCHES):
        return store(packed, HASHED_PARQUET_OPTIONS)


def _find_component_roots(
    signatures: np.ndarray,
    tiles: np.ndarray,
    masks: Iterator[np.ndarray],
    max_distance: int,
) -> np.ndarray:
    """Return the first row of each signature's connected component, linking signatures by Hamming distance.

    All pairs in a tile that match under a mask are compared.
    """
    tile_starts, tile_sizes = find_runs(tiles)
    union_find = UnionFind(len(signatures))
    window_starts = np.repeat(tile_starts, tile_sizes)

    def is_within_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count(signatures[left] ^ signatures[right]) <= max_distance

    for mask in masks:
        # Comparing whole shifted arrays is cheapest, so use it to cover twice the expected random key collisions.
        n_shifts = 2 + min(
            2 * int(tile_sizes.max()) >> min(int(mask[0]).bit_count(), 16), 62
        )
        keys = ((signatures & mask) * np.uint64(0x9E3779B97F4A7C15) >> 48).astype(
            np.uint16
        )
        order = stable_argsort(keys)
        ordered = signatures.take(order)
        for shift in range(1, n_shifts + 1):
            match_indices = np.flatnonzero(
                np.bitwise_count(ordered[:-shift] ^ ordered[shift:]) <= max_distance
            )
            union_find.join(order[match_indices], order[match_indices + shift])
        union_find.join_in_windows(
            keys, order, window_starts, is_within_distance, skip=n_shifts
        )
    return union_find.root


def _link_signatures(
    members: pa.Table, inner: np.ndarray, max_distance: int
) -> UnionFind:
    """Union signatures within ``max_distance`` bits in each tile, using the ``inner`` masks of the tile's table."""
    signatures = members["id"].to_numpy().view(np.uint64)
    tables = members["table"].to_numpy().astype(np.intp)
    tiles = members["tile"].to_numpy()
    union_find = UnionFind(len(members))
    for part in slice_by_runs(tiles, _SIGNATURES_PER_SLICE):
        masks = (mask_by_table[tables[part]] for mask_by_table in inner.T)
        union_find.root[part] = part.start + _find_component_roots(
            signatures[part], tiles[part], masks, max_distance
        )
    return union_find


def _cluster_signatures(signatures: DataFrame, max_distance: int) -> DataFrame:
    """Return the ``component`` of each signature ``id`` that is within ``max_distance`` bits of another.

    The number of blocks per join key grows with the signature count to keep groups small. This does not affect
    which pairs are found.
    """
    key_bits = math.log2(max(2, 4 * signatures.count() / SIGNATURES_PER_BLOCK))
    masks = pigeonhole_masks(
        ALL_BITS,
        max_distance,
        max(1, math.ceil(max_distance * key_bits / (64 - key_bits))),
    )
    inner = np.array(inner_masks(masks, max_distance), np.uint64)
    tables = posexplode(lit(np.array(masks, np.uint64).view(np.int64)))
    keyed = signatures.select("id", tables.alias("table", "mask"))
    members = keyed.selectExpr(
        "xxhash64(`table`, id & mask) AS group",
        "id",
        "`table`",
        "1 AS weight",
        "0 AS kind",
    )
    link_fn = partial(_link_signatures, inner=inner, max_distance=max_distance)
    with temporary_settings(signatures.sparkSession, _UNWEIGHED_BATCHES):
        return link_groups(members, link_fn, SIGNATURES_PER_BLOCK, _KEYED_SIGNATURE)


def _verify_lines(
    members: pa.Table, max_distance: int, min_similarity: float
) -> UnionFind:
    """Union the lines in each tile that pass the SimHash or MinHash filter and the edit distance check."""
    normalised = normalise(members["line"])
    tiles = members["tile"].to_numpy()
    lines = LineBatch([line.decode()[:-1] for line in normalised.to_pylist()])
    order = np.lexsort((lines.lengths, tiles))
    ranks = np.arange(len(members))
    signatures = members["signature"].to_numpy().view(np.uint64)[order]
    sketches = build_sketches(min_hashes(normalised))[order]
    lengths = lines.lengths[order]
    tile_ids = lengths_to_segment_ids(find_runs(tiles)[1])
    max_edits = max_edit_distance(lengths, min_similarity)
    min_matches = min_matching_bins(lengths)
    sort_keys = tile_ids << 33 | lengths
    window_starts = np.searchsorted(sort_keys, sort_keys - max_edits)

    def is_similar(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        is_match = (
            np.bitwise_count(signatures[longer] ^ signatures[shorter]) <= max_distance
        )
        is_match |= (
            count_matching_bins(sketches, longer, shorter) >= min_matches[longer]
        )
        longer = longer[is_match]
        shorter = shorter[is_match]
        is_match[is_match] = lines.within_edits(
            order[longer], order[shorter], max_edits[longer]
        )
        return is_match

    # Compare adjacent lines in length order first, so a large near-duplicate cluster needs only one check per line.
    sorted_union_find = UnionFind(len(members))
    adjacent = np.flatnonzero(window_starts < ranks)
    adjacent = adjacent[is_similar(adjacent, adjacent - 1)]
    sorted_union_find.join(adjacent, adjacent - 1)
    sorted_union_find.join_in_windows(
        tile_ids,
        ranks,
        window_starts,
        is_similar,
        skip=1,
        pairs_per_step=_LINE_PAIRS_PER_STEP,
    )
    union_find = UnionFind(len(members))
    union_find.join(order, order[sorted_union_find.root])
    return union_find


def _merge_overlapping(members: DataFrame) -> DataFrame:
    """Relabel each group in materialised ``members`` (``digest``, ``group``) with the lowest overlapping group id.

    Each search finds a different subset of a near-duplicate cluster, so pairs would otherwise be verified once per
    subset. Merges that would exceed :data:`MEMBERS_PER_MERGE` members are skipped. Groups are never split.
    """
    labelled = members.withColumn(
        "least", F.min("group").over(Window.partitionBy("digest"))
    )
    targets = store(
        labelled.groupBy("group").agg(
            F.min("least").alias("target"), count("*").alias("size")
        )
    )
    eligible_targets = (
        targets.groupBy("target")
        .agg(F.sum("size").alias("size"))
        .filter(col("size") <= MEMBERS_PER_MERGE)
    )
    group_mapping = store(
        targets.filter("group <> target")
        .join(eligible_targets, "target", "left_semi")
        .drop("size")
    )
    remapped = join_lookup(
        members, group_mapping, "group", spread_by="digest", distinct_keys=True
    )
    return remapped.withColumn("group", coalesce("target", "group")).drop("target")


def _fetch_lines(texts: DataFrame, forms: DataFrame) -> DataFrame:
    """Join each row of ``forms`` to the ``line`` at its ``first`` location.

    Bloom filters drop most other lines before the shuffle.
    """
    targets = forms.select("*", "first.*")
    location_hash = {"place": xxhash64(*_PLACE)}
    texts = bloom_prefilter(texts, targets, "doc_id")
    lines = texts.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = bloom_prefilter(
        lines.withColumns(location_hash), targets.withColumns(location_hash), "place"
    )
    return lines.join(targets, _PLACE).select(*forms.columns, "line")


@stores_result
def find_repeated_lines(
    docs: DataFrame, max_distance: int = 6, min_similarity: float = 0.85
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the zero-based ``line_numbers`` that :func:`remove_repeated_lines` removes."""
    texts = select_keyed_texts(docs)
    packed = _distinct_lines(texts)
    unique_lines = packed.select(inline("forms")).select(
        "signature", "digest", struct(*_PLACE).alias("first")
    )
    signatures = store(
        unique_lines.groupBy(col("signature").alias("id")).count(),
        HASHED_PARQUET_OPTIONS,
    )

    shared_signatures = signatures.filter("count > 1").selectExpr(
        "id", "id AS component"
    )
    simhash_groups = _cluster_signatures(signatures.select("id"), max_distance).union(
        shared_signatures
    )
    simhash_groups = store(
        simhash_groups.groupBy(col("id").alias("signature")).agg(
            F.min("component").alias("group")
        )
    )
    minhash_groups = candidate_groups(packed, min_similarity).withColumnRenamed(
        "id", "digest"
    )
    by_signature = bloom_prefilter(unique_lines, simhash_groups, "signature").join(
        simhash_groups, "signature"
    )
    by_digest = bloom_prefilter(unique_lines, minhash_groups, "digest").join(
        minhash_groups, "digest"
    )
    merged = _merge_overlapping(store(by_signature.unionByName(by_digest)))
    grouped = merged.groupBy("signature", "first").agg(
        collect_set("group").alias("groups")
    )
    candidates = store(
        _fetch_lines(texts, store(grouped)).withColumn(
            "id", monotonically_increasing_id()
        )
    )
    weight = octet_length("line") + _LINE_OVERHEAD_BYTES
    members = candidates.withColumn("group", explode("groups"))
    members = members.select(
        "group", "id", "signature", "line", weight.alias("weight"), lit(0).alias("kind")
    )
    verify_fn = partial(
        _verify_lines, max_distance=max_distance, min_similarity=min_similarity
    )
    components = link_groups(
        members, verify_fn, LINE_BYTES_PER_BLOCK, blocks_per_step=_LINE_BLOCKS_PER_STEP
    )
    linked = store(candidates.select("id", "first").join(components, "id"))

    canonical = linked.groupBy("component").agg(F.min("first").alias("keeper"))
    near_duplicates = join_lookup(
        linked, canonical, "component", spread_by="id", distinct_keys=True
    ).filter("first <> keeper")
    removed = near_duplicates.select("first.*").union(packed.select(inline("copies")))
    return removed.groupBy(DOCUMENT_KEY).agg(
        sort_array(collect_set("line_no")).alias("line_numbers")
    )


def remove_repeated_lines(
    docs: DataFrame, max_distance: int = 6, min_similarity: float = 0.85
) -> DataFrame:
    """Deduplicate lines in ``docs`` (``doc_id``, ``text``), keeping one per connected component of similar lines.

    Lines are compared in lower case and without ASCII punctuation. They are linked when their edit similarity,
    relative to the longer line, is at least ``min_similarity`` (see :func:`within_edits`). Lines whose 64-bit
    signatures differ in at most ``max_distance`` bits are always compared; :func:`candidate_groups` finds other
    matches probabilistically, with recall calibrated for a similarity of 0.85. The first occurrence by ``doc_id`` and
    line number is kept, including within a document; a text hash breaks ties between rows with the same id. Every row
    is returned with its ``text`` rebuilt and zero-based ``removed_lines``, which overwrites any column of that name.

    Null and empty texts, rows without an id, and lines containing only whitespace and punctuation are left unchanged.
    Lines and texts may be of any length. Duplicate rows are treated as one document, but all are returned. Empty input
    produces an empty result.
    """
    joined, result_col = join_document_results(
        docs, find_repeated_lines(docs, max_distance, min_similarity)
    )
    rebuild_text_sql = r"""
        if(size(removed_lines) = 0, text, transform(array(split(text, '\n')), lines ->
            array_join(transform(array_except(sequence(0, size(lines) - 1), removed_lines), no -> lines[no]), '\n'))[0])
    """
    annotated = joined.withColumn(
        "removed_lines", coalesce(col(result_col)["line_numbers"], array())
    )
    return annotated.withColumn("text", expr(rebuild_text_sql)).drop(result_col)
