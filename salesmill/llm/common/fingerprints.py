"""Find the fingerprints that each document shares with other documents.

A corpus has about as many fingerprints as words, far too many to shuffle as rows. Instead, documents are
hash-partitioned into *groups*, and each group sends its distinct fingerprints, packed into six bytes each, to hash
*buckets*. A bucket responds only for fingerprints that occur more than once. Each fingerprint is shuffled once per
group, regardless of its frequency.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64, zeroifnull

from salesmill.llm.common.arrays import (
    slice_by_bytes,
    unpack_numbers,
    pack_numbers,
    find_runs,
    mix64,
)
from salesmill.llm.common.tasks import ship_library

GROUP_BYTES = 4 << 20

_ROW_BYTES = 16
_MAX_GROUP_COUNT = 255

# Maps texts to each fingerprint's row index, 64-bit hash and section within that row's text.
Fingerprinter = Callable[
    [pa.ChunkedArray], tuple[np.ndarray, np.ndarray, np.ndarray | int]
]


def _keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Build a 64-bit key per hash, with its bucket in the high half and its low 32 bits in the low half."""
    return (
        (hashes >> 32) * np.uint64(n_buckets) >> 32 << 32 | hashes & 0xFFFFFFFF
    ).view(np.int64)


def _pack_messages(
    dest_ids: np.ndarray,
    dest_col: str,
    sender: dict[str, int],
    fields: dict[str, np.ndarray],
) -> pa.Table:
    """Build one row per destination, packing each field into a binary value. ``dest_ids`` must be sorted."""
    starts, lengths = find_runs(dest_ids)
    senders = {name: np.full(len(starts), value) for name, value in sender.items()}
    return pa.table(
        {
            dest_col: dest_ids[starts],
            **senders,
            **{name: pack_numbers(x, lengths) for name, x in fields.items()},
        }
    )


@dataclass(frozen=True)
class SharedFingerprints:
    """Lookup table of shared fingerprints, built from the responses to one document group."""

    n_buckets: int
    keys: np.ndarray
    commonness: np.ndarray
    routes: np.ndarray

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of the shared fingerprints in ``hashes``, with the commonness and route of each.

        Fingerprints in two or more documents are always found, and the false positive rate is about 1 in 5,000.
        Commonness is a log-scaled document frequency. A route is a routing key derived from one section of one
        containing document, so most fingerprints of a duplicated passage share it. Both depend only on the hash.
        """
        keys = _keys(hashes, self.n_buckets)
        slots = np.searchsorted(self.keys[:-1], keys)
        match_idx = np.flatnonzero(self.keys[slots] == keys)
        return (
            match_idx,
            self.commonness[slots[match_idx]],
            self.routes[slots[match_idx]].astype(np.int64),
        )


def _build_requests(
    docs: pa.Table, fingerprinter: Fingerprinter, n_buckets: int
) -> pa.Table:
    doc_ids = docs["doc_id"].fill_null(0).to_numpy()
    chunk_results = []
    for chunk in slice_by_bytes(docs["text"]):
        row_idx, hashes, sections = fingerprinter(docs["text"][chunk])
        row_idx = row_idx + chunk.start
        tags = mix64(mix64(doc_ids[row_idx]).view(np.int64) + sections).astype(np.uint8)
        chunk_results.append((_keys(hashes, n_buckets), row_idx.astype(np.int32), tags))
    keys, row_idx, tags = map(np.concatenate, zip(*chunk_results))
    order = np.argsort(keys)
    keys, row_idx = keys[order], row_idx[order]
    starts, lengths = find_runs(keys)
    in_single_doc = np.minimum.reduceat(row_idx, starts) == np.maximum.reduceat(
        row_idx, starts
    )
    fields = {
        "checks": keys[starts].astype(np.uint32),
        "counts": np.where(
            in_single_doc, 1, np.minimum(lengths, _MAX_GROUP_COUNT)
        ).astype(np.uint8),
        "tags": np.minimum.reduceat(tags[order], starts),
    }
    return _pack_messages(
        keys[starts] >> 32, "bucket", {"asker": docs["group"][0].as_py()}, fields
    )


def _build_responses(questions: pa.Table) -> pa.Table:
    short_hashes, sizes = unpack_numbers(questions["checks"], np.uint32)
    group_ids = np.repeat(questions["asker"].to_numpy(), sizes)
    source_ids = group_ids << 8 | unpack_numbers(questions["tags"], np.uint8)[0]
    order = np.argsort(short_hashes)
    starts, lengths = find_runs(short_hashes[order])
    total_counts, min_source_ids = np.empty((2, len(order)), np.int64)
    counts = unpack_numbers(questions["counts"], np.uint8)[0]
    total_counts[order] = np.repeat(
        np.add.reduceat(counts[order], starts, dtype=np.int64), lengths
    )
    min_source_ids[order] = np.repeat(
        np.minimum.reduceat(source_ids[order], starts), lengths
    )
    is_shared = total_counts > 1
    fields = {
        "checks": short_hashes[is_shared],
        "commonness": np.ceil(4 * np.log2(total_counts[is_shared])).astype(np.uint8),
        "routes": mix64(min_source_ids[is_shared]).astype(np.uint32),
    }
    return _pack_messages(
        group_ids[is_shared],
        "asker",
        {"bucket": questions["bucket"][0].as_py()},
        fields,
    )


def _decode_responses(responses: pa.Table, n_buckets: int) -> SharedFingerprints:
    responses = responses.sort_by("bucket")
    short_hashes, sizes = unpack_numbers(responses["checks"], np.uint32)
    keys = np.append(
        np.repeat(responses["bucket"].to_numpy(), sizes) << 32 | short_hashes, -1
    )
    commonness = unpack_numbers(responses["commonness"], np.uint8)[0]
    routes = unpack_numbers(responses["routes"], np.uint32)[0]
    return SharedFingerprints(n_buckets, keys, commonness, routes)


def map_with_shared_fingerprints(
    docs: DataFrame,
    fingerprinter: Fingerprinter,
    func: Callable[[pa.Table, SharedFingerprints], dict],
    schema: str,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``docs`` and its shared fingerprints, and return the resulting columns.

    ``docs`` must have ``doc_id`` and ``text`` columns. Each task holds about ``group_bytes`` of text at a time.
    """
    spark = docs.sparkSession
    ship_library(spark)
    (total_bytes,) = docs.select(
        zeroifnull(F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES))
    ).first()
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_groups = max(
        math.ceil(total_bytes / group_bytes), spark.sparkContext.defaultParallelism
    )

    def build_group_requests(group: pa.Table) -> pa.Table:
        return _build_requests(group, fingerprinter, n_groups)

    def process_group(group: pa.Table, responses: pa.Table) -> pa.Table:
        shared = _decode_responses(responses, n_groups)
        return pa.concat_tables(
            pa.table(func(group[chunk], shared))
            for chunk in slice_by_bytes(group["text"])
        )

    grouped = docs.withColumn("group", pmod(xxhash64("doc_id", "text"), lit(n_groups)))
    grouped = grouped.repartition(n_partitions, "group").groupBy("group")
    requests = grouped.applyInArrow(
        build_group_requests,
        "bucket bigint, asker bigint, checks binary, counts binary, tags binary",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _build_responses,
        "asker bigint, bucket bigint, checks binary, commonness binary, routes binary",
    )
    return grouped.cogroup(responses.groupBy("asker")).applyInArrow(
        process_group, schema
    )
