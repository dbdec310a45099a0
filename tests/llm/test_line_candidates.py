"""Tests for shuffle size and pair comparisons in the similar-line candidate search."""

import numpy as np
import pytest

from salesmill.llm import line_candidates
from salesmill.llm.common.components import UnionFind
from salesmill.llm.common.tiles import map_tiles
from tests.llm.corpus import generate_text, find_connected_components, table
from tests.support import assert_rows_equal


def test_shuffles_at_most_3100_bytes_per_line(spark, monkeypatch):
    shuffle_bytes = []

    def map_tiles_spy(packed_df, *args):
        shuffle_bytes.append(packed_df.selectExpr("sum(length(entries))").first()[0])
        return map_tiles(packed_df, *args)

    monkeypatch.setattr(line_candidates, "map_tiles", map_tiles_spy)
    lines_df = table(
        spark,
        enumerate([*(generate_text(n, 40) for n in range(99)), generate_text(7, 37)]),
        "id bigint, line string",
    )
    assert_rows_equal(
        line_candidates.candidate_groups(lines_df, 0.85), [(7, 7), (7, 99)]
    )
    assert sum(shuffle_bytes) <= 100 * 3100


@pytest.mark.parametrize("n_keys", [1, 3, 100])
def test_join_in_windows_matches_brute_force_for_any_window_size(n_keys):
    rng, size = np.random.default_rng(0), 400
    keys = rng.integers(0, n_keys, size, np.uint16)
    window_starts = rng.integers(0, np.arange(size) + 1)
    in_clique = rng.random(size) < 0.5
    adjacency = (rng.random((size, size)) < 0.003 * n_keys) | np.outer(
        in_clique, in_clique
    )
    union_find = UnionFind(size)
    union_find.join_in_windows(
        keys,
        np.argsort(keys, kind="stable"),
        window_starts,
        lambda left, right: adjacency[left, right],
    )
    edges = [
        (a, b)
        for a in range(size)
        for b in range(window_starts[a], a)
        if keys[a] == keys[b] and adjacency[a, b]
    ]
    assert dict(enumerate(union_find.root)) == find_connected_components(
        range(size), edges
    )


def test_clique_with_outlier_needs_few_comparisons_per_node():
    size, comparison_counts = 20_000, []

    def is_match(left, right):
        comparison_counts.append(len(left))
        return (left != 5000) & (right != 5000)

    union_find = UnionFind(size)
    union_find.join_in_windows(
        np.zeros(size, np.uint16), np.arange(size), np.zeros(size, np.int64), is_match
    )
    assert set(union_find.root) == {0, 5000}
    assert sum(comparison_counts) < 12 * size


@pytest.mark.parametrize("size", [400, 1 << 16, 70_000])
def test_join_in_bands_matches_brute_force(size):
    rng = np.random.default_rng(0)
    nodes = np.arange(size)
    bands = rng.choice(np.array([0, 1, 2, 40_000, 65_535], np.uint16), (3, size))
    window_starts = np.maximum(nodes - rng.integers(0, 60, size), 0)
    labels = rng.integers(0, 30, size)
    actual = UnionFind(size)
    expected = UnionFind(size)
    actual.join_in_bands(
        bands, window_starts, lambda left, right: labels[left] == labels[right]
    )
    for offset in range(1, 60):
        left = nodes[nodes - offset >= window_starts]
        left = left[
            (bands[:, left] == bands[:, left - offset]).any(axis=0)
            & (labels[left] == labels[left - offset])
        ]
        expected.join(left, left - offset)
    assert np.array_equal(actual.root, expected.root)


def test_packed_count_distance_is_a_lower_bound():
    left, right = np.random.default_rng(0).integers(0, 40, (2, 5000, 2))
    lower_bounds = line_candidates._count_distance_lower_bound(
        *map(line_candidates._pack_counts, (left, right))
    )
    abs_diff = np.abs(left - right)
    assert (lower_bounds <= abs_diff.sum(axis=1)).all()
    assert (lower_bounds == abs_diff.sum(axis=1))[abs_diff.max(axis=1) <= 8].all()


def test_comparisons_are_batched_across_bands():
    rng = np.random.default_rng(0)
    size = 2000
    batch_sizes = []

    def is_match(left, right):
        batch_sizes.append(right.size)
        return left == right

    UnionFind(size).join_in_bands(
        rng.integers(0, size, (24, size), np.uint16), np.zeros(size, np.int64), is_match
    )
    assert 0 < len(batch_sizes) < 8


def test_clique_needs_few_comparisons_per_node_across_all_bands():
    size, comparison_counts = 50_000, []

    def is_match(left, right):
        comparison_counts.append(right.size)
        return left != right

    union_find = UnionFind(size)
    union_find.join_in_bands(
        np.zeros((24, size), np.uint16), np.zeros(size, np.int64), is_match
    )
    assert not union_find.root.any()
    assert sum(comparison_counts) < 2 * size
