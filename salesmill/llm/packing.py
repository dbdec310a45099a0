"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

A document is split into chunks only if it exceeds the sequence length. The packing plan is computed from the histogram
of chunk lengths, whose size depends on the sequence length rather than the corpus size. Spark then assigns the chunks
of each length to the planned slots.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
)

from salesmill.llm.common.arrays import slice_by_bytes, unpack_numbers, pack_numbers
from salesmill.llm.common.columns import assign_group_row_numbers
from salesmill.llm.common.storage import store
from salesmill.llm.common.tasks import Batches, map_batches
from salesmill.llm.tokens import Vocabulary, tokenize
from salesmill.sources.scratch import create_literal_table

_SLOTS_SCHEMA = dict.fromkeys(
    [
        "length",
        "first_rank",
        "end_rank",
        "first_sequence",
        "per_sequence",
        "first_offset",
    ],
    "bigint",
)


def solve_subset_sum(histogram: Mapping[int, int], capacity: int) -> Counter:
    """Select chunk counts per length from ``histogram`` that maximise the total length without exceeding ``capacity``.

    Uses a bitset in which bit s is set if some subset sums to s. Lengths are tried in ``histogram`` order, in groups
    of 1, 2, 4, ... chunks, until an exact fit is reachable. Backtracking through the groups recovers the counts.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, available in histogram.items():
        if length > capacity:
            continue
        remaining = min(available, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            history.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, reachable_before in reversed(history):
        if not reachable_before >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (chunk length pattern, sequence count) pairs that cover every chunk in ``histogram``.

    Each pattern starts with the longest remaining chunk and prefers long chunks, leaving short ones to fill gaps.
    It is repeated as often as possible, which at least halves the remaining count of one of its lengths.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = solve_subset_sum(remaining, capacity - longest) + Counter([longest])
        remaining[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _assign_slots(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length, mapping a range of chunk ranks to sequences and offsets."""
    assigned, first_sequence = Counter(), 0
    for pattern, repeats in plan_sequences(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, assigned[length], assigned[
                length
            ] + count * repeats, first_sequence, count, offset
            assigned[length] += count * repeats
            offset += count * length
        first_sequence += repeats


def _split_into_chunks(tokens: DataFrame, capacity: int, id_bytes: int) -> DataFrame:
    chunk_sql = f"named_struct('start', start, 'ids', substring(ids, int(start * {id_bytes}) + 1, {capacity * id_bytes}))"
    explode_sql = f"inline(transform(sequence(0L, n_tokens - 1, {capacity}), start -> {chunk_sql}))"
    chunks = tokens.selectExpr("doc_id", "n_tokens AS doc_tokens", explode_sql)
    return chunks.selectExpr(
        "*", f"length(ids) DIV {id_bytes} AS length", "xxhash64(ids) AS ids_hash"
    )


def _widen_ids(chunks: DataFrame, dtype: str) -> DataFrame:
    def cast_to_uint32(batches: Batches) -> Batches:
        for rows in (
            batch[part]
            for batch in batches
            for part in slice_by_bytes(batch["ids"], 2 << 20)
        ):
            ids, lengths = unpack_numbers(rows["ids"], dtype)
            yield rows.drop_columns(["ids"]).append_column(
                "ids", pack_numbers(ids.astype("<u4"), lengths)
            )

    return map_batches(chunks, cast_to_uint32, chunks.schema.toNullable().toDDL())


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 4096
) -> DataFrame:
    """Split ``docs`` (``doc_id``, ``text``) into chunks and assign each to a sequence of at most ``capacity`` tokens.

    Columns: ``doc_id``, ``start`` (in the document), ``length``, ``sequence_id``, ``offset`` (in the sequence,
    contiguous from 0), ``doc_tokens`` and ``ids`` (little-endian 32-bit integers).

    Every row is packed, including duplicates and rows without an id. A null or empty text yields only the end token.
    A text longer than ``capacity`` fills whole sequences before its remainder is packed. Chunks of equal length are
    assigned to slots by hash. Other columns are ignored, and empty input produces an empty result.
    """
    tokens = tokenize(docs.select("doc_id", "text"), vocabulary)
    chunks = store(
        _split_into_chunks(tokens, capacity, np.dtype(vocabulary.dtype).itemsize)
    )
    histogram = dict(chunks.groupBy("length").count().collect())
    # Safe to broadcast: at most capacity * log2(chunks) patterns, each with under sqrt(2 * capacity) distinct lengths.
    slots = broadcast(
        create_literal_table(
            docs.sparkSession, _assign_slots(histogram, capacity), _SLOTS_SCHEMA
        )
    )
    ranked = assign_group_row_numbers(
        chunks, "length", ["doc_id", "start", "ids_hash"], "rank"
    )
    assigned = ranked.join(slots, "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    assigned = assigned.selectExpr(
        "doc_id",
        "start",
        "length",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        "doc_tokens",
        "ids",
    )
    return _widen_ids(assigned, vocabulary.dtype)


def assemble_sequences(
    chunks: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate the chunks from :func:`pack_documents` into one row per sequence, ready for a data loader.

    Columns: ``sequence_id``, ``n_tokens`` (excluding padding), the chunks' ``doc_ids`` and ``offsets`` (for building
    an attention mask), and ``ids`` padded to ``capacity``.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id"))).alias("pieces"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad("ids", 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )
