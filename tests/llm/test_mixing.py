"""Tests for temperature mixing: the exponent meets its targets and sampling meets the token budgets."""

from collections import Counter

import numpy as np
import pytest

from salesmill.llm.mixing import MixTarget, mix_sources
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
SIZES = np.array([9000, 900, 100])
ONE_EACH = np.ones(3, int)


def compute_expected_weights(target, sizes=SIZES):
    raw_weights = sizes ** target.exponent(sizes, ONE_EACH)
    return raw_weights / raw_weights.sum()


def test_exponent_achieves_target_entropy():
    weights = compute_expected_weights(MixTarget(entropy=0.8, max_epochs=100))
    assert -(weights @ np.log(weights)) / np.log(3) == pytest.approx(0.8)


def test_max_epochs_takes_precedence_over_entropy():
    weights = compute_expected_weights(MixTarget(entropy=1, max_epochs=3, budget=0.5))
    assert (0.5 * SIZES.sum() * weights / SIZES).max() == pytest.approx(3)


def test_keeps_source_proportions_when_entropy_target_is_already_met():
    assert MixTarget(entropy=0.2).exponent(SIZES, ONE_EACH) == 1
    assert MixTarget(entropy=1).exponent(np.array([70]), np.array([5])) == 1


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError, match="at most max_epochs"):
        MixTarget(max_epochs=2, budget=3)


def test_sampling_meets_budgets_evenly_regardless_of_partitioning(spark, vocabulary):
    source_names = ["web"] * 900 + ["books"] * 90 + ["code"] * 20
    rows = [(n, "a " * (n % 30), name) for n, name in enumerate(source_names)]
    target = MixTarget(entropy=0.9, max_epochs=4.5)
    mixed_df = mix_sources(
        table(spark, rows, SOURCE_DOCUMENT_SCHEMA), vocabulary, target
    )
    mixed_pdf = mixed_df.toPandas()

    token_counts = {
        name: sum(n % 30 + 1 for n, _, source in rows if source == name)
        for name in dict.fromkeys(source_names)
    }
    for name, weight in zip(
        token_counts,
        compute_expected_weights(target, np.array(list(token_counts.values()))),
    ):
        source_pdf = mixed_pdf[mixed_pdf.source == name]
        sample_counts = Counter(source_pdf.doc_id)
        assert source_pdf.weight.iloc[0] == pytest.approx(weight)
        assert (
            abs(source_pdf.n_tokens.sum() - weight * sum(token_counts.values())) <= 16
        )
        assert (
            np.ptp([sample_counts[n] for n, _, source in rows if source == name]) <= 1
        )
        assert source_pdf[source_pdf.position < 0.5].n_tokens.sum() == pytest.approx(
            source_pdf.n_tokens.sum() / 2, abs=25
        )
    assert (
        mixed_pdf.epoch.max() == 4
        and not mixed_pdf.duplicated(["doc_id", "epoch"]).any()
    )
    first_epoch_ids, second_epoch_ids = (
        mixed_pdf.query(f"source == 'code' and epoch == {n}")
        .sort_values("position")
        .doc_id
        for n in (0, 1)
    )
    assert set(first_epoch_ids) == set(second_epoch_ids) and list(
        first_epoch_ids
    ) != list(second_epoch_ids)
    assert_rows_equal(
        mix_sources(
            table(spark, rows[::-1], SOURCE_DOCUMENT_SCHEMA).repartition(5),
            vocabulary,
            target,
        ),
        mixed_df,
    )


def test_proportional_mix_samples_each_edge_case_row_once(spark, vocabulary):
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id", "a"),
        (None, None, None),
    ]
    rows += [
        (9, "twice", "a"),
        (9, "twice", "a"),
        (9, "twice", "b"),
        (10, "long " * 100_000, "b"),
    ]
    mixed_df = mix_sources(
        with_conflicting_columns(table(spark, rows, SOURCE_DOCUMENT_SCHEMA)),
        vocabulary,
        MixTarget(entropy=0),
    )
    assert_rows_equal(
        mixed_df.select("doc_id", "text", "source", "key"),
        [(*row, "extra") for row in rows],
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        collect_rows(mix_sources(table(spark, [], SOURCE_DOCUMENT_SCHEMA), vocabulary))
        == []
    )
