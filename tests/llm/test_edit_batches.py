"""Tests for batched edit distance checks against a per-pair dynamic programming reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmill.llm import edit_batches
from salesmill.llm.edit_batches import LineBatch
from tests.llm.corpus import generate_text
from tests.llm.test_line_dedup import edit_distance


def assert_exact_edit_distances(lines, pairs):
    left, right = np.array(pairs).T
    batch = LineBatch(lines)
    distances = np.array([edit_distance(lines[a], lines[b]) for a, b in pairs])
    for margin in (0, 1, 20):
        assert batch.within_edits(left, right, distances + margin).all()
        assert not batch.within_edits(left, right, distances - margin - 1).any()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab\0é語😀", max_size=70), min_size=2, max_size=6),
    st.integers(1, 50),
)
def test_result_is_independent_of_other_pairs_and_strip_size(lines, strip_chars):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(edit_batches, "_STRIP_CHARS", strip_chars)
        assert_exact_edit_distances(lines, list(combinations(range(len(lines)), 2)))


def test_distances_are_exact_at_band_width_boundaries():
    # The edited copies are synthetic test data.
    rng, lines = random.Random(0), []
    for n in (1, 6, 7, 8, 14, 15, 16, 30, 31, 32, 63, 64, 127, 128, 255, 511, 512):
        line = generate_text(n, 10 + n // 2)
        edited = list(line)
        for position in rng.sample(range(len(line)), n):
            edited[position] = rng.choice(["", "7", f"{edited[position]}7"])
        lines += [
            line,
            "".join(edited),
            "1" * n + line,
            line + "2" * n,
            line + "2" * n,
            "1" * n + line,
        ]
        lines += [line, "1" * n + line + "2" * n]
    assert_exact_edit_distances(lines, [(i, i + 1) for i in range(0, len(lines), 2)])
