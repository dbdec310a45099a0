"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

from collections import Counter

import numpy as np
import pytest

from salesmill.llm.embedding_dedup import CollisionSearch, deduplicate_embeddings
from tests.llm.corpus import find_connected_components, table, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@pytest.mark.parametrize("cell_rows", [20, 1024], ids=["cells_and_tiles", "one_cell"])
def test_link_counts_and_components_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(0)
    clusters = np.where(np.arange(450) % 3 == 0, 0, rng.integers(0, 90, 450))
    matrix = l2_normalize(rng.normal(size=(90, 32)))[clusters] + rng.normal(
        0, 0.05, (450, 32)
    )
    matrix[400:440] = matrix[3]
    labels = np.arange(450) % 7 // 6
    adjacency = (
        (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(450, dtype=bool)
    )
    components = find_connected_components(range(450), zip(*np.nonzero(adjacency)))

    embeddings_df = table(
        spark, zip(range(450), matrix.tolist(), labels.tolist()), EMBEDDING_SCHEMA
    )
    result_df = deduplicate_embeddings(
        embeddings_df, CollisionSearch(recall=1 - 1e-6, cell_rows=cell_rows)
    )
    assert_rows_equal(
        result_df,
        [
            (i, adjacency[i].sum(), components[i], components[i] == i)
            for i in range(450)
        ],
    )


def test_calibration_recalls_threshold_pairs_with_few_false_positives():
    rng = np.random.default_rng(1)
    search = CollisionSearch(recall=0.98)
    left = l2_normalize(rng.normal(size=(2000, 64)))
    noise = rng.normal(size=(2000, 64))
    right = 0.93 * left + (1 - 0.93**2) ** 0.5 * l2_normalize(
        noise - (noise * left).sum(axis=1, keepdims=True) * left
    )
    rows, columns = map(np.concatenate, zip(*search.candidates(left, right)))
    shares_cell = (search.cells(left, 12) == search.cells(right, 12)).any(axis=1)
    assert shares_cell[rows[rows == columns]].sum() >= 0.97 * 2000
    assert (rows != columns).sum() < 100


def test_invalid_and_incompatible_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    singletons = [
        *((n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, start=10)),
        (30, [1.0, 2.0, 0.0], 1),
    ]
    singletons += [(31, [1.0, 2.0], None), (32, [1.0, 2.0], None), (33, [1.0, 2.0], 2)]
    duplicates = [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e300, 2e300], 1),
        (3, [1e-300, 2e-300], 1),
    ]
    result_df = deduplicate_embeddings(
        with_conflicting_columns(
            table(
                spark,
                [*singletons, *duplicates, (None, [1.0, 2.0], 1)],
                EMBEDDING_SCHEMA,
            )
        )
    )
    expected = [(n, 0, n, True) for n, _, _ in singletons] + [
        (n, 3, 1, n == 1) for n, _, _ in duplicates
    ]
    assert Counter(collect_rows(result_df)) == Counter(
        [*expected, (None, 0, None, True)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_rows(deduplicate_embeddings(table(spark, [], EMBEDDING_SCHEMA))) == []
    )
