"""Pairwise comparison within groups, with bounded task size regardless of group size.

*Members* are rows with a ``group``, an ``id`` unique within that group, a ``weight`` representing their cost, and any
columns the comparison needs. Large groups are hash-partitioned into blocks by id, and a task compares one *tile*:
a small group, a single block, or a pair of blocks from the same group.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    map_from_entries,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from salesmill.llm.common.arrays import (
    unpack_numbers,
    pack_numbers,
    build_record_array,
    find_runs,
    stable_argsort,
)
from salesmill.llm.common.components import EDGE_SCHEMA, UnionFind, connected_components
from salesmill.llm.common.storage import store, stores_result
from salesmill.llm.common.tasks import Batches, map_batches, rebatch_by_key
from salesmill.operators.joins import join_lookup

# Bit flags for a member's ``kind``. Members that share a flag do not need to be compared.
PASSIVE, CONNECTED = 1, 2
_KINDS = 4

_GATHERED_BYTES = 1 << 24
_MIN_BUCKETS = 1 << 11
_BUCKETS_PER_TASK = 16


def _count_required_blocks(block_weight: int) -> Column:
    return least(ceil(F.sum("weight") / block_weight), count("*")).alias("n_blocks")


def _join_on_group(
    members: DataFrame, facts: DataFrame, how: str = "left"
) -> DataFrame:
    return join_lookup(
        members, facts, "group", spread_by="id", how=how, distinct_keys=True
    )


def assign_block_pairs(
    members: DataFrame, block_weight: int, weights: DataFrame | None = None
) -> DataFrame:
    """Return one row per member and tile (``group``, ``low_block``, ``high_block``), with the member's ``block``.

    Two members of a group whose ``kind`` columns share no bit are paired in exactly one tile. If ``members`` is
    expensive to compute, pass its ``group``, ``kind`` and ``weight`` from a cheaper source as ``weights``.
    """
    block_counts = (
        (weights or members)
        .groupBy("group", "kind")
        .agg(_count_required_blocks(block_weight))
    )
    layouts = block_counts.groupBy("group").agg(
        map_from_entries(collect_list(struct("kind", "n_blocks"))).alias("cuts")
    )
    split_groups = store(layouts.filter("size(cuts) > 1 OR map_values(cuts)[0] > 1"))
    partner_blocks_sql = f"""
        flatten(transform(filter(map_entries(cuts), cut -> (cut.key & kind) = 0),
                          cut -> sequence(bigint(cut.key), {_KINDS} * cut.value - 1, {_KINDS})))
    """
    assignments = (
        _join_on_group(members, split_groups)
        .withColumn("cuts", expr("coalesce(cuts, map(kind, 1L))"))
        .withColumn("block", expr(f"pmod(xxhash64(id), cuts[kind]) * {_KINDS} + kind"))
        .withColumn("partner", explode(expr(partner_blocks_sql)))
    )
    pair_columns = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    return assignments.withColumns(pair_columns).drop("cuts", "partner")


def map_tiles(
    members: DataFrame,
    tile: Column,
    compare: Callable[[pa.Table], Iterable[dict]],
    schema: str,
    block_weight: int,
    n_tasks: int | None = None,
) -> DataFrame:
    """Apply ``compare`` to the members of each ``tile``. Several small tiles may be batched into one call."""
    tiled = members.withColumn("tile", tile).drop(
        "group", "n_blocks", "deal", "block", "low_block", "high_block"
    )

    def compare_partition(batches: Batches) -> Iterator[dict]:
        return (
            result
            for rows in rebatch_by_key(batches, "tile", block_weight)
            for result in compare(rows)
        )

    n_tasks = n_tasks or int(
        members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return map_batches(
        tiled.repartition(n_tasks, "tile").sortWithinPartitions("tile"),
        compare_partition,
        schema,
    )


def _batch_records(
    arrays: Iterable[np.ndarray], record_dtype: np.dtype
) -> Iterator[np.ndarray]:
    """Yield the records in ``arrays`` in batches of roughly :data:`_GATHERED_BYTES` bytes."""
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array.view(np.uint8))
        if (buffered_bytes := buffered_bytes + array.nbytes) >= _GATHERED_BYTES:
            yield np.concatenate(buffer).view(record_dtype)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield np.concatenate(buffer).view(record_dtype)


def map_packed_tiles(
    df: DataFrame,
    build_records: Callable[[Batches], Iterable[np.ndarray]],
    record_dtype: np.dtype,
    compare: Callable[[np.ndarray], Iterable[dict]],
    schema: str,
    block_weight: int,
) -> DataFrame:
    """Variant of :func:`map_tiles` for members so small that per-row overhead would dominate the shuffle.

    ``build_records`` yields arrays of ``record_dtype``, whose ``tile`` field is a hash. The records are packed into one
    row per bucket of tiles for the shuffle. ``compare`` receives complete, unsorted buckets, as many as fit in
    ``block_weight`` records.
    """
    n_buckets = max(
        _MIN_BUCKETS,
        _BUCKETS_PER_TASK
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def pack_buckets(batches: Batches) -> Iterator[dict]:
        for records in _batch_records(build_records(batches), record_dtype):
            buckets = (records["tile"] % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order = stable_argsort(buckets)
            starts, sizes = find_runs(buckets.take(order))
            packed_records = pack_numbers(records.take(order), sizes)
            yield {
                "tile": buckets[order[starts]].astype(np.int64),
                "weight": sizes,
                "records": packed_records,
            }

    def unpack_and_compare(packed_rows: pa.Table) -> Iterable[dict]:
        return compare(unpack_numbers(packed_rows["records"], record_dtype)[0])

    packed_buckets = map_batches(
        df, pack_buckets, "tile bigint, weight bigint, records binary"
    )
    return map_tiles(
        packed_buckets, col("tile"), unpack_and_compare, schema, block_weight
    )


def _link_tiles(
    members: DataFrame,
    tile: Column,
    link: Callable[[pa.Table], UnionFind],
    block_weight: int,
    fields: np.dtype | None,
) -> DataFrame:
    def find_edges(rows: pa.Table) -> list[dict]:
        return [link(rows).edges(rows["id"].to_numpy())]

    if fields is None:
        return map_tiles(members, tile, find_edges, EDGE_SCHEMA, block_weight)
    record_dtype = np.dtype([("tile", "<i8"), *fields.descr])

    def to_records(batches: Batches) -> Iterator[np.ndarray]:
        return (
            build_record_array(
                record_dtype,
                {name: batch[name].to_numpy() for name in record_dtype.names},
            )
            for batch in batches
        )

    def find_record_edges(records: np.ndarray) -> list[dict]:
        tile_codes = (
            pa.array(records["tile"].copy()).dictionary_encode().indices.to_numpy()
        )
        records = records.take(
            stable_argsort(tile_codes.astype(np.min_scalar_type(tile_codes.max())))
        )
        return find_edges(
            pa.table({name: records[name].copy() for name in record_dtype.names})
        )

    tiled = members.select(tile.alias("tile"), *fields.names)
    return map_packed_tiles(
        tiled, to_records, record_dtype, find_record_edges, EDGE_SCHEMA, block_weight
    )


@stores_result
def link_groups(
    members: DataFrame,
    link: Callable[[pa.Table], UnionFind],
    block_weight: int,
    fields: np.dtype | None = None,
    blocks_per_step: int = 1,
) -> DataFrame:
    """Compute the :func:`connected_components` of all links within groups, without materializing every link.

    ``link`` connects its input rows, which are sorted by a ``tile`` column. Small tiles are batched up to the weight
    of ``blocks_per_step`` blocks. Two members of ``kind`` ``PASSIVE`` are known not to link; all others have
    ``kind`` 0. If members have weight 1 and ``link`` reads only a few numeric columns, pass those columns (including
    ``id``) as ``fields`` to reduce shuffle cost.

    Each large group is first hash-partitioned into blocks twice, independently. Because the two sets of blocks
    overlap, a cluster of similar members merges into one component at linear cost. Only members outside the group's
    largest component are then compared with all the others, so no link that would change a component is missed.
    """
    large_groups = store(
        members.groupBy("group")
        .agg(_count_required_blocks(block_weight))
        .filter("n_blocks > 1")
    )
    replicated = _join_on_group(members, large_groups).withColumn(
        "deal", explode(expr("nvl2(n_blocks, array(0, 1), array(0))"))
    )
    tile = xxhash64("group", "deal", pmod(xxhash64("group", "deal", "id"), "n_blocks"))
    step_weight = blocks_per_step * block_weight
    labels = connected_components(
        _link_tiles(replicated, tile, link, step_weight, fields)
    )
    if large_groups.isEmpty():
        return labels

    large_group_members = _join_on_group(members, large_groups, "left_semi").join(
        labels, "id", "left"
    )
    large_group_members = store(
        large_group_members.withColumn("component", coalesce("component", "id"))
    )
    component_sizes = large_group_members.groupBy("group", "component").count()
    largest_components = component_sizes.groupBy("group").agg(
        max_by("component", "count").alias("largest")
    )
    kind = col("kind") + when(col("component") == col("largest"), CONNECTED).otherwise(
        0
    )
    large_group_members = (
        _join_on_group(large_group_members, store(largest_components))
        .withColumn("kind", kind)
        .drop("component", "largest")
    )
    tile = xxhash64("group", "low_block", "high_block")
    remaining_edges = _link_tiles(
        assign_block_pairs(large_group_members, block_weight),
        tile,
        link,
        step_weight,
        fields,
    )
    return connected_components(remaining_edges.union(labels))
