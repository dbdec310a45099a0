"""Test suffix arrays against plain sorting and passage deduplication against a brute-force window index."""

import random
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmill.llm import passage_dedup
from salesmill.llm.passage_dedup import SHARD_BYTES, remove_repeated_passages
from salesmill.llm.suffix_arrays import SortedRun, lcp_array, merge_runs, suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows

BYTE_FRAGMENTS = [b"\0", b"\xff", b"a", b"ab" * 9, b"a" * 30]


def brute_force_deduplicate(rows, width):
    """Yield the document ID, removed spans (as a string) and kept bytes for each row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_doc_ids.setdefault(data[start : start + width], doc_id)
    for doc_id, data in encoded:
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1 if doc_id is not None else 0):
            removed[start : start + width] |= (
                min_doc_ids[data[start : start + width]] < doc_id
            )
        spans = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        spans_text = ", ".join(f"{{{span[0]}, {span[-1] + 1}}}" for span in spans)
        yield doc_id, f"[{spans_text}]", np.frombuffer(data, np.uint8)[
            ~removed
        ].tobytes()


def assert_equals_brute_force(docs, rows, width, shard_bytes=SHARD_BYTES):
    actual = remove_repeated_passages(docs, width, shard_bytes)
    assert_rows_equal(
        actual.selectExpr("doc_id", "string(removed_spans)", "kept_bytes"),
        brute_force_deduplicate(rows, width),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), min_size=1), st.sampled_from([9, 50, 999])
)
def test_suffix_and_lcp_arrays_match_naive_sort(fragments, depth):
    text = b"".join(fragments)
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    assert order.tolist() == sorted(
        range(len(text)), key=lambda start: text[start : start + depth]
    )
    expected = [
        min(depth, len(commonprefix([text[a:], text[b:]]))) for a, b in pairwise(order)
    ]
    assert lcp_array(data, order, depth).tolist() == [0, *expected]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.dictionaries(
            st.sampled_from([b"\0\0", b"a\0", b"ab", b"\xffa"]),
            st.integers(0, 3),
            min_size=1,
        )
    )
)
def test_merge_runs_reports_windows_shared_with_lower_doc_id(shards):
    entries = [
        (window, shard[window], shard_id)
        for shard_id, shard in enumerate(shards)
        for window in sorted(shard)
    ]
    windows, doc_ids, shard_ids = (
        np.array([entry[column] for entry in entries]) for column in range(3)
    )
    runs = (
        SortedRun(windows[idx], doc_ids[idx], idx)
        for idx in (np.flatnonzero(shard_ids == n) for n in range(len(shards)))
    )
    duplicates = [
        n
        for n, (window, doc_id, _) in enumerate(entries)
        if any(s.get(window, 9) < doc_id for s in shards)
    ]
    assert (
        sorted(label for labels in merge_runs(runs) for label in labels) == duplicates
    )


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(50, SHARD_BYTES), (50, 700), (9, 300)]
)
def test_nested_duplicates_match_brute_force(spark, width, shard_bytes):
    rng = random.Random(width)
    texts = [generate_text(n, 80, "abcé漢") for n in range(10)]
    for i in range(150):
        excerpts = [
            text[rng.randrange(200) :][: rng.randrange(150)]
            for text in rng.sample(texts, 4)
        ]
        texts.append(texts[0] if i % 3 == 0 else generate_text(i, 3).join(excerpts))
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_equals_brute_force(table(spark, rows), rows, width, shard_bytes)


def test_edge_cases_match_brute_force(spark):
    line = generate_text("line", 30)
    repeated = generate_text("own", 30)
    long = generate_text("long", 30_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (20, line[:40]),
        (21, line[40:80]),
        (22, line[:80]),
        (23, line[:49]),
    ]
    rows += [
        (24, line[:50]),
        (30, repeated * 3),
        (30, repeated * 3),
        (30, repeated),
        (None, line),
        (31, line),
    ]
    rows += [
        (40, long),
        (41, f"start {long} end"),
        (50, "a" * 100_000),
        (51, "a" * 300_000),
        (52, "\0" * 60),
    ]
    assert_equals_brute_force(with_conflicting_columns(table(spark, rows)), rows, 50)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_passages(table(spark, []))) == []


def test_cross_shard_duplicates_emit_spans_instead_of_individual_windows(
    spark, monkeypatch
):
    join_spans, counts = passage_dedup._join_spans, []

    def join_spans_spy(spans):
        counts.append(spans.count())
        return join_spans(spans)

    monkeypatch.setattr(passage_dedup, "_join_spans", join_spans_spy)
    text = generate_text("copied", 300)
    actual = remove_repeated_passages(
        table(spark, [(n, text) for n in range(40)]), shard_bytes=8192
    )
    assert_rows_equal(
        actual.selectExpr("doc_id", "length(kept_bytes)"),
        [(n, 0 if n else len(text)) for n in range(40)],
    )
    assert counts[0] < len(text)
