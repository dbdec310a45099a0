"""Exact passage-level deduplication across documents using suffix arrays (Lee et al., 2022).

1. Each text window has an *anchor*: the minimum hash of its fixed-length substrings (a minimizer). Equal windows have
   the same anchor, so a window whose anchor appears in no other document cannot be a duplicate. The remaining windows
   form candidate *regions*, each keyed by the *route* (partition key) of its anchors.
2. Regions are sorted by route and split into shards. Each shard's suffix array and longest common prefix (LCP) array
   group its equal windows, and only the occurrences with the smallest document id are kept.
3. A skewed route, such as that of a frequently copied text, may span many shards. Each of these emits its distinct
   windows in suffix order, and the sorted runs are merged by binary search to find cross-shard duplicates.
"""

import math
from collections.abc import Iterator
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    length,
    sort_array,
    struct,
)

from salesmill.llm.common.arrays import (
    expand_ranges,
    flatten_bytes,
    hash_ranges,
    lengths_to_segment_ids,
    pack_numbers,
    flag_run_starts,
    find_runs,
    mix64,
    read_words_at_each_byte,
)
from salesmill.llm.common.columns import (
    DOCUMENT_KEY,
    join_document_results,
    select_keyed_texts,
)
from salesmill.llm.common.fingerprints import (
    SharedFingerprints,
    map_with_shared_fingerprints,
)
from salesmill.llm.common.storage import store, stores_result
from salesmill.llm.common.tasks import Batches, map_batches, rebatch_by_key
from salesmill.llm.suffix_arrays import (
    MAX_BYTES,
    SortedRun,
    lcp_array,
    merge_runs,
    suffix_array,
)

SHARD_BYTES = 1 << 18

_SECTION_BYTES = 4096
_WINDOWS_PER_MERGE = 1 << 18

_REGIONS = "route bigint, doc_id bigint, text_hash bigint, start bigint, bytes binary"
_SPANS = "doc_id bigint, text_hash bigint, start bigint, end bigint"
# Rows with a null label are spans to remove. Labeled rows are windows that are kept unless the cross-shard merge marks
# their label as a duplicate; the first row of each label also includes the window's bytes.
_SHARD_RESULTS = f"{_SPANS}, label bigint, window binary"


def _find_anchors(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, ...]:
    """Return the row index, start offset, window count and anchor of each run of windows that share an anchor."""
    data, offsets = flatten_bytes(texts)
    if len(data) < width:
        return *np.empty((3, 0), np.int64), np.empty(0, np.uint64)
    # Long enough to make chance matches rare, and short enough for many windows to share an anchor.
    ngram_size = min(width, width // 2 + 4)
    words = read_words_at_each_byte(data).copy()
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in [*range(0, ngram_size - 8, 8), ngram_size - 8]:
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    covered = 1
    while step := min(covered, width - ngram_size + 1 - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step

    is_run_start = flag_run_starts(hashes)
    is_run_start[offsets[offsets < len(is_run_start)]] = True
    starts, n_windows = find_runs(np.cumsum(is_run_start, dtype=np.int32))
    rows = np.searchsorted(offsets, starts, "right") - 1
    n_windows = np.minimum(n_windows, offsets[rows + 1] - width + 1 - starts)
    is_valid = n_windows > 0
    return (
        rows[is_valid],
        (starts - offsets[rows])[is_valid],
        n_windows[is_valid],
        mix64(hashes[starts[is_valid]]),
    )


def _extract_candidate_regions(
    docs: pa.Table, shared: SharedFingerprints, width: int
) -> dict:
    """Extract the text of each run of windows with shared anchors and the same route, in bounded-size chunks."""
    rows, starts, n_windows, anchors = _find_anchors(docs["text"], width)
    matches, _, routes = shared.look_up(anchors)
    run_starts, _ = find_runs(rows[matches], routes, matches - np.arange(len(matches)))
    n_windows = np.add.reduceat(n_windows[matches], run_starts)
    n_chunks = -(-n_windows // _SECTION_BYTES)
    region_ids = lengths_to_segment_ids(n_chunks)
    chunk_offsets = expand_ranges(0, n_chunks) * _SECTION_BYTES
    rows, starts = (
        rows[matches[run_starts]][region_ids],
        starts[matches[run_starts]][region_ids] + chunk_offsets,
    )
    lengths = (
        np.minimum(n_windows[region_ids] - chunk_offsets, _SECTION_BYTES) + width - 1
    )
    data, offsets = flatten_bytes(docs["text"])
    return {
        "route": routes[run_starts][region_ids],
        **{name: docs[name].to_numpy()[rows] for name in DOCUMENT_KEY},
        "start": starts,
        "bytes": pack_numbers(
            data[expand_ranges(offsets[rows] + starts, lengths)], lengths
        ),
    }


def _search_shard(
    regions: pa.Table, boundary_routes: list[int], label_offset: int, width: int
) -> Iterator[dict]:
    """Yield a shard's duplicate spans, then its remaining windows whose routes may continue in other shards."""
    data, offsets = flatten_bytes(regions["bytes"])
    doc_ids = regions["doc_id"].to_numpy()
    byte_to_region = lengths_to_segment_ids(np.diff(offsets))
    order = suffix_array(data, width)
    group_ids = np.cumsum(lcp_array(data, order, width) < width)
    in_bounds = (np.arange(len(data)) + width <= offsets[1:][byte_to_region])[order]
    windows = order[in_bounds]
    group_ids = group_ids[in_bounds]
    window_doc_ids = doc_ids[byte_to_region[windows]]
    group_starts, group_sizes = find_runs(group_ids)
    is_duplicate = window_doc_ids > np.repeat(
        np.minimum.reduceat(window_doc_ids, group_starts), group_sizes
    )

    def to_document_spans(starts: np.ndarray, lengths: np.ndarray | int) -> dict:
        region_ids = byte_to_region[starts]
        starts = starts - offsets[region_ids] + regions["start"].to_numpy()[region_ids]
        keys = {name: regions[name].to_numpy()[region_ids] for name in DOCUMENT_KEY}
        return {**keys, "start": starts, "end": starts + lengths}

    duplicate_mask = np.zeros(len(data), bool)
    duplicate_mask[windows[is_duplicate]] = True
    starts, ends = (
        np.flatnonzero(np.diff(duplicate_mask, prepend=False)).reshape(-1, 2).T
    )
    null_columns = {
        "label": pa.nulls(len(starts), pa.int64()),
        "window": pa.nulls(len(starts), pa.binary()),
    }
    yield to_document_spans(starts, ends - starts + width - 1) | null_columns

    if boundary_routes:
        pending = (
            ~is_duplicate
            & np.isin(regions["route"].to_numpy(), boundary_routes)[
                byte_to_region[windows]
            ]
        )
        windows = windows[pending]
        group_ids = group_ids[pending]
        is_first = flag_run_starts(group_ids)
        window_bytes = pack_numbers(
            sliding_window_view(data, width)[windows[is_first]].ravel(),
            is_first * width,
        )
        yield to_document_spans(windows, width) | {
            "label": label_offset + group_ids,
            "window": window_bytes,
        }


def _search_shards(batches: Batches, width: int, shard_bytes: int) -> Iterator[dict]:
    """Shard and search a sorted partition of regions. Its first and last routes may continue in other partitions."""
    label_offsets = count(TaskContext.get().partitionId() << 40, MAX_BYTES + 1)
    shards = chain(
        [None], rebatch_by_key(batches, "route", shard_bytes, split_heavy=True), [None]
    )
    for (prev_shard, shard), (_, next_shard) in pairwise(pairwise(shards)):
        first_route = shard["route"][0]
        last_route = shard["route"][-1]
        boundary_routes = (
            [first_route.as_py()]
            if prev_shard is None or prev_shard["route"][-1] == first_route
            else []
        )
        boundary_routes += (
            [last_route.as_py()]
            if next_shard is None or next_shard["route"][0] == last_route
            else []
        )
        yield from _search_shard(shard, boundary_routes, next(label_offsets), width)


def _find_duplicate_labels(windows: DataFrame, width: int) -> DataFrame:
    """Merge the shards' sorted runs to find duplicate labels, using more hash buckets as the window count grows."""
    n_buckets = max(
        math.ceil(windows.count() / _WINDOWS_PER_MERGE),
        windows.sparkSession.sparkContext.defaultParallelism,
    )

    def bucket_by_hash(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["window"])
            bucket_ids = (
                hash_ranges(data, offsets[:-1], np.diff(offsets)) % np.uint64(n_buckets)
            ).view(np.int64)
            # Within a shard, labels increase in suffix order.
            order = np.lexsort([batch["label"].to_numpy(), bucket_ids])
            labels = batch["label"].to_numpy()[order]
            starts, sizes = find_runs(bucket_ids[order], labels // (MAX_BYTES + 1))
            yield {
                "merge": bucket_ids[order][starts],
                "windows": pack_numbers(data.view(f"S{width}")[order], sizes),
                "doc_ids": pack_numbers(batch["doc_id"].to_numpy()[order], sizes),
                "labels": pack_numbers(labels, sizes),
            }

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtypes = {"windows": f"S{width}", "doc_ids": np.int64, "labels": np.int64}
        rows = (row for batch in batches for row in batch.to_pylist())
        sorted_runs = (
            SortedRun(
                *(np.frombuffer(row[name], dtype) for name, dtype in dtypes.items())
            )
            for row in rows
        )
        return (
            pa.record_batch({"label": labels})
            for labels in merge_runs(sorted_runs)
            if len(labels)
        )

    bucketed = map_batches(
        windows,
        bucket_by_hash,
        "merge bigint, windows binary, doc_ids binary, labels binary",
    )
    return bucketed.groupBy("merge").applyInArrow(merge_bucket, "label bigint")


def _build_duplicate_spans(pending: pa.Table, beaten: pa.Table) -> pa.Table:
    """Return one span per run of a shard's ``pending`` windows that match the duplicate labels in ``beaten``."""
    matched = pending.filter(
        np.isin(pending["label"].to_numpy(), beaten["label"].to_numpy())
    )
    matched = matched.sort_by(
        [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
    )
    keys = [matched[name].to_numpy() for name in DOCUMENT_KEY]
    starts, sizes = find_runs(
        *keys, matched["start"].to_numpy() - np.arange(len(matched))
    )
    return (
        matched.select([*DOCUMENT_KEY, "start"])
        .take(starts)
        .append_column("end", matched["end"].take(starts + sizes - 1))
    )


def _join_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    islands = spans.withColumn("after_gap", col("start") > prev_max_end)
    islands = islands.withColumn("island", count_if("after_gap").over(window_spec))
    merged = islands.groupBy(*DOCUMENT_KEY, "island").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy(DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


@stores_result
def find_repeated_spans(
    docs: DataFrame, width: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``spans`` for documents that :func:`remove_repeated_passages` modifies."""
    if not 8 <= width <= _SECTION_BYTES:
        raise ValueError(f"width must be from 8 to {_SECTION_BYTES} bytes")

    def fingerprint(texts: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
        rows, starts, _, anchors = _find_anchors(texts, width)
        return rows, anchors, starts // _SECTION_BYTES

    regions = store(
        map_with_shared_fingerprints(
            select_keyed_texts(docs),
            fingerprint,
            lambda *args: _extract_candidate_regions(*args, width),
            _REGIONS,
        )
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = ["route", "doc_id", "start"]
    partitioned = regions.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(sort_keys)
    partitioned = partitioned.withColumn("weight", length("bytes"))
    results = store(
        map_batches(
            partitioned,
            lambda batches: _search_shards(batches, width, shard_bytes),
            _SHARD_RESULTS,
        )
    )

    duplicate_labels = _find_duplicate_labels(
        results.filter("length(window) > 0").select("window", "doc_id", "label"), width
    )
    shard_id = expr(f"label DIV {MAX_BYTES + 1}")
    pending = results.filter("label IS NOT NULL").drop("window")
    pending, duplicate_labels = (
        df.withColumn("shard", shard_id).groupBy("shard")
        for df in (pending, duplicate_labels)
    )
    cross_shard_spans = pending.cogroup(duplicate_labels).applyInArrow(
        _build_duplicate_spans, _SPANS
    )
    return _join_spans(
        results.filter("label IS NULL")
        .select(cross_shard_spans.columns)
        .union(cross_shard_spans)
    )


def remove_repeated_passages(
    docs: DataFrame, width: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every ``width``-byte substring of ``text`` that also occurs in a document with a smaller ``doc_id``.

    Adds ``removed_spans`` (the maximal removed UTF-8 byte ranges, ``start`` inclusive and ``end`` exclusive) and
    ``kept_bytes``, replacing columns with those names. A span may split a character, so decode the bytes leniently.
    Matches are found in the original input and never cross document boundaries. The result does not depend on
    ``shard_bytes``.

    Null text is treated as empty, and texts may be of any length. Rows with the same id, including duplicate rows, are
    not deduplicated against each other. Rows with a null id are excluded from matching. Empty input returns an empty
    result.
    """
    joined, result_col = join_document_results(
        docs, find_repeated_spans(docs, width, shard_bytes)
    )
    kept_bytes_expr = """
        transform(array(binary(coalesce(text, ''))), bytes -> binary(array_join(zip_with(
            array_prepend(removed_spans.end, 0L), array_append(removed_spans.start, bigint(length(bytes))),
            (low, high) -> string(substring(bytes, int(low) + 1, int(high - low)))), '')))[0]
    """
    with_spans = joined.withColumn(
        "removed_spans", coalesce(col(result_col)["spans"], array())
    ).drop(result_col)
    return with_spans.withColumn("kept_bytes", expr(kept_bytes_expr))
