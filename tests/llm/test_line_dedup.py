"""Tests for fuzzy line deduplication against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmill.llm import line_candidates, line_dedup, simhash
from salesmill.llm.common import tiles as tiling
from salesmill.llm.common.arrays import mix64
from salesmill.llm.common.columns import select_keyed_texts
from salesmill.llm.line_dedup import remove_repeated_lines
from salesmill.llm.simhash import (
    ALL_BITS,
    normalise,
    pigeonhole_masks,
    simhashes,
    within_edits,
)
from tests.llm.corpus import (
    generate_text,
    find_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows


def edit_distance(left, right):
    positions = np.arange(len(right) + 1)
    code_points = np.array(list(map(ord, right)))
    row = positions
    for char in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row[-1]


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abé", max_size=90), st.text("abé", max_size=90))
def test_bit_parallel_edit_distance_matches_reference(left, right):
    distance = edit_distance(left, right)
    assert within_edits(left, right, distance) and not within_edits(
        left, right, distance - 1
    )


def test_very_long_lines_are_compared_in_linear_time():
    left, right = (generate_text(seed, 150_000, "ab") for seed in ("one", "other"))
    original = generate_text("long", 150_000)
    edited = "new start " + "x".join(
        original[start : start + 8999] for start in range(0, len(original), 9000)
    )
    assert within_edits(original, edited, 10 + len(original) // 9000)
    assert not within_edits(left, right, len(left) // 10)


def test_distance_is_exact_when_shift_exceeds_section_size():
    shared = generate_text("shared", 15_000)
    left = "1" * 5000 + shared
    right = shared + "2" * 6000
    assert within_edits(left, right, 11_000) and not within_edits(left, right, 10_999)


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("abé", max_size=90), st.text("abé", max_size=90), st.integers(1, 9))
def test_result_is_independent_of_section_and_strip_size(left, right, size):
    distance = edit_distance(left, right)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "_SECTION_CHARS", size)
        patch.setattr(simhash, "_STRIP_CHARS", size)
        assert within_edits(left, right, distance) and not within_edits(
            left, right, distance - 1
        )


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 63), max_size=6), st.integers(1, 3))
def test_signatures_within_hamming_distance_match_under_some_mask(
    flipped_bits, matching_blocks
):
    difference = sum(1 << bit for bit in flipped_bits)
    assert any(
        not difference & mask for mask in pigeonhole_masks(ALL_BITS, 6, matching_blocks)
    )


def test_normalise_ignores_case_punctuation_and_whitespace():
    lines = pa.array(["  Hello,  WÖRLD!\r", "", "-- * --", "a-1"])
    assert normalise(lines).to_pylist() == ["hello wörld ".encode(), b"", b"", b"a 1 "]


def test_similar_lines_have_close_signatures_regardless_of_position():
    lines = [generate_text(n, 60) for n in range(200)]
    signatures = simhashes(
        normalise(pa.array([*lines, *(f"{line} x" for line in lines), lines[0]]))
    ).view(np.uint64)
    assert signatures[0] == signatures[-1]
    assert np.bitwise_count(signatures[:200] ^ signatures[200:400]).mean() < 4
    assert 30 < np.bitwise_count(signatures[:199] ^ signatures[1:200]).mean() < 34


@pytest.mark.parametrize("crowded", [False, True])
def test_keeps_one_line_per_connected_component(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(line_dedup, "SIGNATURES_PER_BLOCK", 8)
        monkeypatch.setattr(line_dedup, "LINE_BYTES_PER_BLOCK", 8000)
        monkeypatch.setattr(line_candidates, "ENTRIES_PER_BLOCK", 64)
        monkeypatch.setattr(line_candidates, "_ENTRIES_PER_PASS", 10_000)
    rng = random.Random(0)
    lines = [generate_text(n, 45) for n in range(40)]
    for i in range(260):
        line = lines[0] if i % 3 == 0 else rng.choice(lines)
        position = rng.randrange(250)
        lines.append(
            line[:position]
            + rng.choice(["", "", "q", "QZ", "z" * 9])
            + line[position + rng.randrange(2) :]
        )
    rng.shuffle(lines)

    normalised = [
        encoded.decode().strip() for encoded in normalise(pa.array(lines)).to_pylist()
    ]
    edit_limits = {
        pair: int(0.02 * max(len(normalised[index]) for index in pair))
        for pair in combinations(range(300), 2)
    }
    edges = [
        (a, b)
        for (a, b), limit in edit_limits.items()
        if within_edits(normalised[a], normalised[b], limit)
    ]
    components = find_connected_components(range(300), edges)
    assert 40 < len(set(components.values())) < len(set(normalised))

    docs_df = table(
        spark,
        ((start, "\n".join(lines[start : start + 5])) for start in range(0, 300, 5)),
    )
    expected = [
        (start, [lines[n] for n in range(start, start + 5) if components[n] == n])
        for start in range(0, 300, 5)
    ]
    result_df = remove_repeated_lines(docs_df, min_similarity=0.98).select(
        "doc_id", "text"
    )
    assert_rows_equal(
        result_df, [(doc_id, "\n".join(doc_lines)) for doc_id, doc_lines in expected]
    )


def test_removes_near_duplicates_at_default_similarity(spark):
    rng, rows = random.Random(0), []
    for n in range(600):
        line = generate_text(n, rng.choice([4, 10, 30, 100]))
        edited = list(line)
        n_edits = int(0.15 * len(line))
        if n % 3 == 0:
            for position in rng.sample(range(len(line)), n_edits):
                edited[position] = rng.choice(["é", "7", f"{edited[position]}7"])
        elif n % 3 == 1:
            for position in rng.sample(range(len(line) - 3), n_edits // 3):
                edited[position : position + 3] = "123"
        else:
            edited.insert(0, "7" * n_edits)
        assert edit_distance(line, "".join(edited)) <= n_edits
        rows += [
            (n, line),
            (1000 + n, "".join(edited)),
            (2000 + n, line[: -2 * n_edits] + "0" * 2 * n_edits),
        ]
    emptied_docs = collect_rows(
        remove_repeated_lines(table(spark, rows)).filter("text = ''").select("doc_id")
    )
    assert all(1000 <= doc_id < 2000 for (doc_id,) in emptied_docs)
    assert len(emptied_docs) >= 0.99 * 600


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 60_000)
    cases = [
        (
            1,
            "Home | About\n\n---\nfirst\nFirst!\n",
            "Home | About\n\n---\nfirst\n",
            [4],
        ),
        (2, "home about\r\n\n---\nsecond", "\n---\nsecond", [0]),
        (3, "first", "", [0]),
        (4, None, None, []),
        (5, "", "", []),
        (None, "first", "first", []),
        (6, "twice\nsecond", "twice", [1]),
        (6, "twice\nsecond", "twice", [1]),
        (7, long_text, long_text, []),
        (8, f"{long_text[:999]}typo{long_text[999:]}\nown", "own", [0]),
    ]
    result_df = remove_repeated_lines(
        with_conflicting_columns(table(spark, (case[:2] for case in cases)))
    )
    expected = [
        (doc_id, text, removed_lines, "extra")
        for doc_id, _, text, removed_lines in cases
    ]
    assert_rows_equal(
        result_df.select("doc_id", "text", "removed_lines", "_findings"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_lines(table(spark, []))) == []


def test_twenty_million_signatures_are_shuffled_seven_times(spark, monkeypatch):
    signatures_df = spark.range(10)
    monkeypatch.setattr(signatures_df, "count", lambda: 20_000_000)
    monkeypatch.setattr(line_dedup, "link_groups", lambda members_df, *_: members_df)
    assert line_dedup._cluster_signatures(signatures_df, 6).count() == 7 * 10


def test_tile_with_skewed_keys_connects_all_close_signatures():
    rng = np.random.default_rng(0)
    outer_mask = pigeonhole_masks(ALL_BITS, 6, 1)[0]
    sparse_bits = np.bitwise_and.reduce(rng.integers(0, ALL_BITS, (3, 1500), np.uint64))
    signatures = np.unique(sparse_bits & np.uint64(ALL_BITS ^ outer_mask))
    zeros = np.zeros(len(signatures), np.int64)
    members = pa.table({"id": signatures.view(np.int64), "table": zeros, "tile": zeros})
    union_find = line_dedup._link_signatures(
        members, np.array([pigeonhole_masks(ALL_BITS ^ outer_mask, 6, 2)], np.uint64), 6
    )
    edges = np.argwhere(
        np.bitwise_count(signatures[:, None] ^ signatures) <= 6
    ).tolist()
    assert dict(enumerate(union_find.root)) == find_connected_components(
        range(len(signatures)), edges
    )


def test_lines_with_shared_substring_are_verified_in_batches(monkeypatch):
    lines = [
        f"{generate_text(n, 2 + n % 9)} {generate_text('shared', 25)}"
        for n in range(120)
    ]
    normalised = [
        encoded.decode().strip() for encoded in normalise(pa.array(lines)).to_pylist()
    ]
    tiles = np.arange(120) // 70
    pairs = [(a, b) for a, b in combinations(range(120), 2) if tiles[a] == tiles[b]]
    edges = [
        (a, b)
        for a, b in pairs
        if within_edits(
            normalised[a],
            normalised[b],
            3 * max(len(normalised[a]), len(normalised[b])) // 20,
        )
    ]
    expected = find_connected_components(range(120), edges)
    assert 2 < len(set(expected.values())) < 110

    monkeypatch.setattr(
        simhash,
        "edit_distance",
        lambda *_: pytest.fail("a pair was compared on its own"),
    )
    members = pa.table(
        {"line": lines, "signature": np.zeros(120, np.int64), "tile": tiles}
    )
    assert dict(enumerate(line_dedup._verify_lines(members, 6, 0.85).root)) == expected


def test_fetches_only_lines_with_candidate_matches(spark, monkeypatch):
    original_fetch = line_dedup._fetch_lines
    fetched_doc_ids = []

    def fetch_lines_spy(texts_df, candidates_df):
        fetched_doc_ids.extend(
            doc_id for (doc_id,) in collect_rows(candidates_df.select("first.doc_id"))
        )
        return original_fetch(texts_df, candidates_df)

    monkeypatch.setattr(line_dedup, "_fetch_lines", fetch_lines_spy)
    docs_df = table(
        spark,
        enumerate(
            [
                *(generate_text(n, 40) for n in range(98)),
                generate_text(7, 38),
                generate_text(8, 40).upper(),
            ]
        ),
    )
    assert_rows_equal(
        remove_repeated_lines(docs_df).filter("text = ''").select("doc_id"),
        [(98,), (99,)],
    )
    assert sorted(fetched_doc_ids) == [7, 98]


def test_distinct_lines_are_packed_into_few_rows_with_first_occurrences(spark):
    docs_df = table(
        spark,
        (
            (n, f"{generate_text(n, 9)}\nA common line" + "!" * (n % 2))
            for n in reversed(range(2000))
        ),
    )
    distinct_df = line_dedup._distinct_lines(
        select_keyed_texts(docs_df.union(docs_df)).repartition(5)
    )
    assert distinct_df.count() < 50
    first_seen_df, duplicates_df = (
        distinct_df.selectExpr(f"inline({column})").select("doc_id", "line_no")
        for column in ("forms", "copies")
    )
    assert_rows_equal(first_seen_df, [(0, 1), *((n, 0) for n in range(2000))])
    assert_rows_equal(duplicates_df.distinct(), [(n, 1) for n in range(1, 2000)])


def test_merges_overlapping_groups_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MEMBERS_PER_MERGE", 6)
    groups = {
        1: [1, 2],
        2: [2, 3],
        3: [1, 4],
        5: [5, 6],
        7: [7, 8, 9],
        8: [8, 9, 10, 11],
    }
    members = [
        (digest, group) for group, digests in groups.items() for digest in digests
    ]
    merged_df = line_dedup._merge_overlapping(
        table(spark, members, "digest bigint, group bigint")
    )
    assert_rows_equal(
        merged_df.select("digest", "group"),
        [(digest, 1 if group < 5 else group) for digest, group in members],
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("abé ", min_size=1, max_size=30), max_size=4))
def test_simhash_is_majority_vote_of_distinct_ngrams(texts):
    def compute_reference_simhash(line):
        ngrams = sorted(
            {
                int.from_bytes(line[start : start + 5], "little")
                for start in range(len(line))
            }
        )
        bits = np.unpackbits(
            mix64(np.array(ngrams)).view(np.uint8), bitorder="little"
        ).reshape(-1, 8, 8)
        return np.packbits((2 * bits.sum(axis=0) + bits[0] > len(ngrams)).T).view(
            np.int64
        )[0]

    lines = [text.encode() for text in [*texts, generate_text("long", 200), *texts]]
    assert list(simhashes(pa.array(lines))) == list(
        map(compute_reference_simhash, lines)
    )


@pytest.fixture
def shuffled_rows(monkeypatch):
    """Record the number of rows shuffled by each map_tiles call."""
    original_map_tiles = tiling.map_tiles
    row_counts = []

    def map_tiles_spy(members_df, *args):
        row_counts.append(members_df.count())
        return original_map_tiles(members_df, *args)

    monkeypatch.setattr(tiling, "map_tiles", map_tiles_spy)
    return row_counts


def test_signatures_are_packed_into_few_shuffle_rows(spark, shuffled_rows):
    signatures_df = spark.range(0, 30_000, 1, 1).selectExpr(
        "if(id < 2, 63 * id, xxhash64(id)) AS id"
    )
    assert_rows_equal(
        line_dedup._cluster_signatures(signatures_df, 6), [(0, 0), (63, 0)]
    )
    assert 0 < sum(shuffled_rows) < 3000


def test_lines_are_packed_into_few_shuffle_rows(spark, shuffled_rows):
    docs_df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id AS doc_id", "concat('line ', id % 20000) AS text"
    )
    distinct_df = line_dedup._distinct_lines(select_keyed_texts(docs_df))
    first_seen_df, duplicates_df = (
        distinct_df.selectExpr(f"inline({column})").select("doc_id")
        for column in ("forms", "copies")
    )
    assert sorted(collect_rows(first_seen_df)) == [(n,) for n in range(20_000)]
    assert sorted(collect_rows(duplicates_df)) == [(n,) for n in range(20_000, 30_000)]
    assert 0 < sum(shuffled_rows) < 3000


@settings(max_examples=500, deadline=None, database=None)
@given(st.permutations(range(64)), st.integers(0, 9), st.integers(1, 2))
def test_signatures_within_hamming_distance_match_under_some_outer_and_inner_mask(
    bits, distance, matching_blocks
):
    difference = sum(1 << bit for bit in bits[:distance])
    outer_masks = pigeonhole_masks(ALL_BITS, distance, matching_blocks)
    tables = zip(outer_masks, simhash.inner_masks(outer_masks, distance))
    assert any(
        not difference & (outer_mask | inner_mask)
        for outer_mask, inner_masks in tables
        for inner_mask in inner_masks
    )


def test_each_signature_table_uses_ten_inner_masks():
    assert (
        list(map(len, simhash.inner_masks(pigeonhole_masks(ALL_BITS, 6, 1), 6)))
        == [10] * 7
    )
