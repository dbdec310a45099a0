"""Test connected components, tiling and row numbering against brute force. Low limits force every distributed path."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from salesmill.llm.common.columns import assign_group_row_numbers
from salesmill.llm.common.components import EDGE_SCHEMA, UnionFind, connected_components
from salesmill.llm.common.tasks import rebatch_by_key
from salesmill.llm.common.tiles import assign_block_pairs
from tests.llm.corpus import find_connected_components, table
from tests.support import collect_rows


@pytest.mark.parametrize("edges_per_task", [60, 10**6])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(0)
    edges = [(node, node + 1) for node in range(300)] + [
        (-5, node) for node in range(1000, 1300)
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2400)) for _ in range(200)
    ] + [(1, 0), (7, 7)]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(
        collect_rows(
            connected_components(table(spark, edges, EDGE_SCHEMA), edges_per_task)
        )
    ) == sorted(expected.items())


def test_union_find_merges_matching_bucket_with_linear_comparisons():
    comparison_counts = []

    def match_all(left, right):
        comparison_counts.append(len(left))
        return np.ones(len(left), bool)

    union_find = UnionFind(5000)
    union_find.join_within(np.zeros(5000, int), np.arange(5000), match_all)
    assert (sum(comparison_counts), union_find.root.max()) == (4999, 0)


def test_each_candidate_pair_is_assigned_to_exactly_one_bounded_tile(spark):
    members = [
        (0 if member < 150 else member % 7, member, 1, member % 5 % 4)
        for member in range(200)
    ]
    tiles = defaultdict(list)
    tiled_df = assign_block_pairs(
        table(spark, members, "group bigint, id bigint, weight int, kind int"),
        block_weight=10,
    )
    for row in tiled_df.collect():
        tiles[row.group, row.low_block, row.high_block].append(row)
    pair_counts = Counter(
        frozenset([left.id, right.id])
        for (_, low, high), rows in tiles.items()
        for left, right in combinations(rows, 2)
        if {left.block, right.block} == {low, high}
    )
    expected_pairs = (
        frozenset([a[1], b[1]])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and not a[3] & b[3]
    )
    assert pair_counts == Counter(expected_pairs)
    assert max(map(len, tiles.values())) <= 35


def test_row_numbers_are_contiguous_in_skewed_groups(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 > 0, 0, id % 50) AS size", "id DIV 2 AS item"
    )
    numbers_by_group = defaultdict(list)
    for size, _, number in collect_rows(
        assign_group_row_numbers(df, "size", ["item"], "number")
    ):
        numbers_by_group[size].append(number)
    assert all(
        sorted(numbers) == list(range(len(numbers)))
        for numbers in numbers_by_group.values()
    )


@pytest.mark.parametrize(
    ("split_heavy", "expected"),
    [
        (False, [[1, 1, 2], [3, 3, 3, 3, 3], [4, 5]]),
        (True, [[1, 1, 2], [3, 3, 3], [3, 3], [4, 5]]),
    ],
)
def test_rebatch_splits_at_key_boundaries(split_heavy, expected):
    arrow_table = pa.table({"key": [1, 1, 2, 3, 3, 3, 3, 3, 4, 5], "weight": [1] * 10})
    batches = rebatch_by_key(iter(arrow_table.to_batches(5)), "key", 3, split_heavy)
    assert [batch["key"].to_pylist() for batch in batches] == expected
