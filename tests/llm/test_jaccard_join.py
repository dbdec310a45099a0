"""Tests for the Jaccard similarity join against brute-force pairwise set comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmill.llm import jaccard_join
from salesmill.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    jaccard_components,
)
from salesmill.llm.size_aware import SizeAwareJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    find_connected_components,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, collect_rows


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_clusters(rows, threshold=Fraction(3, 4)):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    sets_with_id = [row for row in shingle_sets if row[0] is not None]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(sets_with_id, 2)
        if meets_jaccard_threshold(left, right, threshold)
    ]
    components = find_connected_components(dict(sets_with_id), edges)
    return [
        (doc_id, len(doc_shingles), components.get(doc_id))
        for doc_id, doc_shingles in shingle_sets
    ]


def build_size_aware_join(sets, threshold):
    sizes = np.array([len(elements) for elements in sets])
    return SizeAwareJoin(
        sizes,
        np.array([element for elements in sets for element in sorted(elements)]),
        sizes,
        threshold,
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=12),
    st.sampled_from([Fraction(1, 3), Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
)
def test_pairs_are_independent_of_size_boundary(sets, threshold):
    sets.sort(key=len)
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if meets_jaccard_threshold(sets[a], sets[b], threshold)
    ]
    for boundary in range(len(sets) + 1):
        join = build_size_aware_join(sets, threshold)
        join.boundary = boundary
        actual = sorted(pair for pairs in join.pairs() for pair in zip(*pairs))
        assert actual == [(a, b, len(sets[a] & sets[b])) for a, b in edges]
        assert dict(enumerate(join.connect().root)) == find_connected_components(
            range(len(sets)), edges
        )


def test_lowest_cost_boundary_separates_small_and_large_sets():
    rng = random.Random(0)
    sets = [set(rng.sample(range(50_000), size)) for size in [8] * 70 + [2000] * 30]
    assert build_size_aware_join(sets, Fraction(3, 4)).boundary == 70


@pytest.mark.parametrize(
    ("threshold", "block"), [(0.5, jaccard_join.SHINGLES_PER_BLOCK), (0.75, 3000)]
)
def test_chains_dense_clusters_and_templates_match_brute_force(
    spark, monkeypatch, threshold, block
):
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_BLOCK", block)
    rng = random.Random(1)
    texts = [words(n, 120 - 4 * n) for n in range(29)]
    for i in range(270):
        edited = list(texts[0] if i % 3 == 0 else rng.choice(texts))
        for _ in range(rng.randrange(5)):
            edited[rng.randrange(len(edited))] = rng.choice(["one", "other", f"own{i}"])
        texts.append(edited)
    texts += [words("template", 84) + words(("tail", n), n) for n in range(10, 34)]
    rows = list(zip(rng.sample(range(-400, 400), len(texts)), map(" ".join, texts)))
    join = JaccardJoin(table(spark, rows), threshold)
    assert_rows_equal(
        join.components(), brute_force_clusters(rows, Fraction(threshold))
    )
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    expected = {
        doc_id: sum(
            meets_jaccard_threshold(left, right, threshold)
            for right in shingle_sets.values()
        )
        for doc_id, left in shingle_sets.items()
    }
    assert_rows_equal(
        join.link_counts(),
        [(doc_id, count_with_self - 1) for doc_id, count_with_self in expected.items()],
    )


def test_edge_case_rows_match_brute_force(spark):
    long_text = generate_text("long", 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, "A b\tC"),
        (21, "a B c"),
        (22, "a b"),
        (23, "É"),
        (24, "é"),
        (None, "a b"),
    ]
    rows += [(30, "a b c d e f g"), (31, "a b c d e f g h"), (32, "a b c d e f g x y")]
    rows += [(40, long_text), (41, f"{long_text} more")]
    rows += [(50, "twice"), (50, "twice"), (50, "a b")]
    docs_df = with_conflicting_columns(table(spark, rows))
    expected = brute_force_clusters(rows)
    assert {(31, 4, 30), (32, 5, 32), (50, 1, 22)} <= set(expected)
    assert_rows_equal(jaccard_components(docs_df), expected)
    retained_rows = [
        (doc_id, "extra") for doc_id, _, component in expected if doc_id == component
    ]
    assert_rows_equal(
        drop_near_duplicates(docs_df).select("doc_id", "component_id"), retained_rows
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no_rows", "no_words"]
)
def test_handles_input_without_shingles(spark, rows):
    assert sorted(
        collect_rows(jaccard_components(table(spark, rows)))
    ) == brute_force_clusters(rows)
