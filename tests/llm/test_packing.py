"""Tests for sequence packing: subset sums match brute force and packed documents can be reconstructed."""

from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmill.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    plan_sequences,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    unpack_ids,
    with_conflicting_columns,
)
from tests.support import collect_rows


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 90),
)
def test_subset_sum_solution_is_optimal(histogram, capacity):
    sums = (
        np.dot(counts, list(histogram))
        for counts in product(*(range(count + 1) for count in histogram.values()))
    )
    solution = solve_subset_sum(histogram, capacity)
    assert solution <= Counter(histogram)
    assert sum(solution.elements()) == max(total for total in sums if total <= capacity)


def test_finds_perfect_packing_that_first_fit_misses():
    assert list(plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == [
        (Counter([5, 3, 2]), 1),
        (Counter([4, 3, 3]), 1),
    ]


def test_plan_for_a_trillion_chunks_is_small_with_little_padding():
    histogram = {
        length: int(1e10 * np.exp(-length / 120)) + 1 for length in range(1, 513)
    }
    plan = list(plan_sequences(histogram, 512))
    packed_counts = Counter()
    for pattern, repeats in plan:
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) < 4 * 512
    assert sum(
        length * count for length, count in histogram.items()
    ) > 0.999 * 512 * sum(n for _, n in plan)


def test_packs_every_token_exactly_once_without_gaps(spark, vocabulary, plain_ids):
    rows = [
        (i, "same length" if i % 3 == 0 else generate_text(i, i % 40))
        for i in range(300)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, start=400),
        (500, generate_text("long", 20_000)),
        (501, "a " * 127),
        (None, "no id"),
    ]
    chunks_df = pack_documents(
        with_conflicting_columns(table(spark, [*rows, rows[0]])),
        vocabulary,
        capacity=128,
    )

    tokens_by_doc = defaultdict(list)
    chunks_by_sequence = defaultdict(list)
    for chunk in chunks_df.sort("start").collect():
        tokens_by_doc[chunk.doc_id] += unpack_ids(chunk.ids)
        chunks_by_sequence[chunk.sequence_id].append(chunk)
        assert (chunk.start % 128, chunk.length) == (
            0,
            min(128, chunk.doc_tokens - chunk.start),
        )
    assert tokens_by_doc == {
        doc_id: plain_ids(text) * (2 if doc_id == 0 else 1) for doc_id, text in rows
    }
    assert sorted(chunks_by_sequence) == list(range(len(chunks_by_sequence)))
    assert len(chunks_by_sequence) <= sum(map(len, tokens_by_doc.values())) / 128 + 2

    for sequence in assemble_sequences(chunks_df, capacity=128, pad_id=7).collect():
        chunks = sorted(
            chunks_by_sequence.pop(sequence.sequence_id), key=lambda chunk: chunk.offset
        )
        token_ids = [token for chunk in chunks for token in unpack_ids(chunk.ids)]
        assert [*sequence.offsets, sequence.n_tokens] == list(
            accumulate((chunk.length for chunk in chunks), initial=0)
        )
        assert sequence.doc_ids == [chunk.doc_id for chunk in chunks]
        assert unpack_ids(sequence.ids) == token_ids + [7] * (128 - len(token_ids))
    assert not chunks_by_sequence


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert collect_rows(pack_documents(table(spark, []), vocabulary)) == []
