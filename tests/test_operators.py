"""Test the generic operators against brute-force references and under data skew."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count, desc, spark_partition_id

from salesmill.operators import joins, matrix, quantiles
from salesmill.operators.boxplots import boxplot
from salesmill.operators.histograms import density_curve, histogram
from salesmill.operators.joins import equi_join, join_lookup
from salesmill.operators.matrix import fill_matrix, write_wide_matrix
from salesmill.operators.quantiles import (
    describe,
    exact_quantiles,
    frequency_table,
    rows_below_quantile,
)
from salesmill.operators.ranking import rank_rows
from salesmill.operators.sizes import fits_broadcast
from salesmill.operators.sketches import frequent_values, bloom_prefilter
from salesmill.session import temporary_settings
from salesmill.sources.scratch import create_literal_table, materialize
from tests.support import assert_rows_equal, get_physical_plan, collect_rows


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing so small test data is shuffled into many partitions, like large data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with temporary_settings(spark, settings):
        yield


def numbers(spark, values):
    return create_literal_table(
        spark, [(float(value),) for value in values], {"x": "double"}
    )


def build_frequency_table(spark, values):
    return frequency_table(numbers(spark, values), "x")


@pytest.mark.parametrize("hot_key", ["'k0'", "NULL"])
def test_join_balances_partitions_with_skewed_input(
    spark, no_broadcasts, many_partitions, hot_key
):
    df = spark.range(300_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, 'k' || id % 5000) AS key"
    )
    lookup_df = spark.range(5001).selectExpr(
        "if(id < 5000, 'k' || id, NULL) AS key", "id AS detail"
    )
    joined_df = join_lookup(
        df, lookup_df, "key", spread_by="id", how="inner", match_nulls=True
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 2 * 300_000 / 24


def test_join_balances_partitions_with_skewed_lookup(
    spark, no_broadcasts, many_partitions
):
    lookup_df = spark.range(300_000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "'same' AS detail"
    )
    joined_df = join_lookup(
        spark.range(300_000).selectExpr("id AS key", "id"),
        lookup_df,
        "key",
        spread_by="id",
    )
    partition_sizes = [
        size
        for _, size in joined_df.groupBy(spark_partition_id())
        .agg(count("detail"))
        .collect()
    ]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 2 * 300_000 / 24


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_two_sided_salted_join_matches_unsalted_join(
    spark, no_broadcasts, monkeypatch, how, match_nulls
):
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE_FRACTION", 1.0)
    df = spark.range(200).selectExpr(
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id END AS key", "id"
    )
    key_expr = "CASE id % 5 WHEN 0 THEN 1 WHEN 1 THEN 2 WHEN 2 THEN NULL ELSE id END"
    lookup_df = spark.range(100, numPartitions=3).selectExpr(
        f"{key_expr} AS key", "nullif(id % 3, 0) AS detail"
    )
    joined_df = join_lookup(
        df, lookup_df, "key", spread_by="id", how=how, match_nulls=match_nulls
    )
    assert "_salt" in get_physical_plan(joined_df) and "_part" in get_physical_plan(
        joined_df
    )
    assert_rows_equal(joined_df, equi_join(df, lookup_df, ["key"], how, match_nulls))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcasts, how):
    df = spark.range(6000).selectExpr(
        "CASE id % 4 WHEN 0 THEN 1 WHEN 1 THEN NULL ELSE id % 90 END AS key", "id"
    )
    lookup_df = spark.range(100).selectExpr(
        "nullif(id % 60, 59) AS key", "id AS detail"
    )
    joined_df = join_lookup(df, lookup_df, "key", spread_by="id", how=how)
    assert "_salt" in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [("10MB", True), ("10485760b", True), ("100k", False), ("-1", False)],
)
def test_fits_broadcast_respects_session_threshold(spark, threshold, fits):
    df = materialize(spark.range(100_000).selectExpr("xxhash64(id) AS noise"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert fits_broadcast(df) is fits
        assert fits_broadcast(spark.range(1)) is (threshold != "-1")


def test_large_highly_compressed_lookup_is_not_broadcast(spark):
    lookup_df = materialize(
        spark.range(20_000_000).selectExpr("id DIV 100000 AS key", "'same' AS detail")
    )
    assert (
        sum(Path(urlparse(file).path).stat().st_size for file in lookup_df.inputFiles())
        < 1_000_000
    )
    df = spark.range(9).selectExpr("id AS key", "id")
    assert "Broadcast" not in get_physical_plan(
        join_lookup(df, lookup_df, "key", spread_by="id")
    )


def test_bloom_prefilter_keeps_all_matches_without_shuffling_unmatched_rows(
    spark, no_broadcasts
):
    history_df = spark.range(500_000).selectExpr("nullif(string(id), '7') AS key")
    incoming_df = spark.range(0, 600_000, 7).selectExpr(
        "nullif(string(id), '7') AS key"
    )
    filtered_df = bloom_prefilter(history_df, incoming_df, "key")
    assert get_physical_plan(filtered_df).count("Exchange hashpartitioning") == 1
    assert_rows_equal(filtered_df, history_df.intersect(incoming_df))


@pytest.mark.parametrize("limit", [0, 10**6], ids=["by_range", "in_one_task"])
def test_grouped_quantiles_match_numpy(spark, many_partitions, monkeypatch, limit):
    monkeypatch.setattr(quantiles, "MAX_BYTES_IN_ONE_TASK", limit)
    rng = np.random.default_rng(1)
    groups = {
        "long tail": rng.lognormal(3, 2, 5000),
        "hot value": np.concatenate([np.full(3000, 9.99), rng.normal(10, 30, 2000)]),
        "narrow": 1e9 + rng.random(1000) * 1e-3,
        "single": np.array([4.0]),
        None: np.array([-1.0, 3.0]),
    }
    probabilities = {
        f"p{i}": p for i, p in enumerate((0.0, 0.01, 0.25, 0.5, 0.95, 0.999, 1.0))
    }
    df = create_literal_table(
        spark,
        ((name, x) for name in groups for x in groups[name]),
        {"g": "string", "x": "double"},
    )
    expected = [
        (name, *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    ]
    assert_rows_equal(
        exact_quantiles(frequency_table(df, "x", ["g"]), probabilities),
        expected,
        tolerance=0,
    )

    boundary_df = build_frequency_table(
        spark, [0.7, 1.6, 1.9, 2.1, 2.4, 5.4]
    ).selectExpr("*", "'all' AS g")
    assert collect_rows(
        boxplot(boundary_df, "g").select("whisker_lo", "n_outliers")
    ) == [(0.7, 1)]


def test_stddev_is_numerically_stable_with_large_offset(spark):
    summary = describe(
        build_frequency_table(spark, [1e12 + 1, 1e12 + 2, 1e12 + 3])
    ).first()
    assert (summary.n, summary.std, summary.p50) == (3, 1.0, 1e12 + 2)


def test_stddev_is_null_for_single_value_and_zero_for_constant_values(spark):
    assert describe(build_frequency_table(spark, [0.1])).first().std is None
    assert describe(build_frequency_table(spark, [0.1] * 3)).first().std == 0


def test_trimming_constant_column_returns_no_rows(spark):
    assert rows_below_quantile(numbers(spark, [0.1] * 7), "x", 0.95).isEmpty()


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 3, 4, 100], (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)),
        ([1, 2, 3, 4, 7], (5, 2.0, 3.0, 4.0, 1.0, 7.0, 0)),
        ([0, 0, 0, 100], (4, 0.0, 0.0, 25.0, 0.0, 25.0, 1)),
        ([5], (1, 5.0, 5.0, 5.0, 5.0, 5.0, 0)),
    ],
    ids=["outlier", "on_the_fence", "whisker_on_the_box", "single"],
)
def test_boxplot(spark, values, expected):
    assert_rows_equal(
        boxplot(
            build_frequency_table(spark, values).selectExpr("*", "'all' AS g"), "g"
        ).drop("g"),
        [expected],
    )


def test_histogram_includes_maximum_in_last_bin_and_keeps_empty_bins(spark):
    expected = [(0, -2.0, 0.0, 2), (1, 0.0, 2.0, 1), (2, 2.0, 4.0, 0), (3, 4.0, 6.0, 1)]
    assert_rows_equal(
        histogram(build_frequency_table(spark, [-2, -2, 0, 6]), 4), expected
    )


def test_constant_values_produce_histogram_but_no_density_curve(spark):
    constant_df = build_frequency_table(spark, [3, 3])
    assert_rows_equal(histogram(constant_df, 2), [(0, 2.5, 3.0, 0), (1, 3.0, 3.5, 2)])
    assert density_curve(constant_df, 2).isEmpty()


@pytest.mark.parametrize(
    "values",
    [
        np.random.default_rng(2).lognormal(3, 1, 3000).round(1),
        np.append(np.random.default_rng(3).normal(0, 1, 20_000), [-700, 900]),
        np.array([1.0, 2.0]),
    ],
    ids=["long_tail", "narrower_than_the_grid", "two_values"],
)
def test_density_curve_matches_brute_force_kde(spark, values):
    grid = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    expected = np.ptp(values) / 50 * kernels.sum(axis=1)

    frequency_df = build_frequency_table(spark, values)
    _, x, exact = np.array(sorted(collect_rows(density_curve(frequency_df, 50)))).T
    _, _, estimate = np.array(
        sorted(collect_rows(density_curve(frequency_df, 50, exact=False)))
    ).T
    np.testing.assert_allclose(x, grid, rtol=1e-12)
    np.testing.assert_allclose(exact, expected, rtol=1e-9, atol=1e-290)
    assert estimate.min() >= 0
    assert np.abs(estimate - expected).max() <= 0.01 * expected.max()


def test_large_tables_are_ranked_across_partitions(
    spark, no_broadcasts, many_partitions
):
    df = spark.range(5000).selectExpr("if(id % 3 = 0, 0, hash(id)) AS score", "id")
    ranked_df = rank_rows(df, [desc("score"), "id"])
    assert (
        len(ranked_df.inputFiles()) == 24 + 1
    ), "one file per sorted range, and one of their offsets"
    sorted_rows = sorted(collect_rows(df), key=lambda row: (-row[0], row[1]))
    assert_rows_equal(
        ranked_df,
        [(*row, position) for position, row in enumerate(sorted_rows, start=1)],
    )


def test_matrices_fill_missing_cells_and_keep_case_sensitive_labels(
    spark, tmp_path, monkeypatch
):
    cells_df = create_literal_table(
        spark,
        [("r1", "ads", 1), ("r2", "Ads", 2), ("r2", "a.b", 3)],
        {"r": "string", "c": "string", "n": "bigint"},
    )
    first_row_df = fill_matrix(cells_df, "r", "c", "n").where("r = 'r1'").drop("r")
    assert_rows_equal(first_row_df, [("Ads", 0, 1), ("a.b", 0, 2), ("ads", 1, 3)])

    def write_and_read_blocks() -> list[dict]:
        write_wide_matrix(cells_df, "r", "c", "n", str(tmp_path))
        return [
            pd.read_parquet(block).sort_values("r").to_dict("list")
            for block in sorted(tmp_path.glob("block=*"))
        ]

    with monkeypatch.context() as patch:
        patch.setattr(matrix, "COLUMNS_PER_BLOCK", 2)
        first, second = write_and_read_blocks()
        assert first == {"r": ["r1", "r2"], "Ads": [0, 2], "a.b": [0, 3]}
        assert second == {"r": ["r1", "r2"], "ads": [1, 0]}
    with temporary_settings(spark, {"spark.sql.pivotMaxValues": "1"}):
        (block,) = write_and_read_blocks()
    assert list(block.items()) == [
        ("r", ["r1", "r2"]),
        ("Ads", [0, 2]),
        ("a.b", [0, 3]),
        ("ads (2)", [1, 0]),
    ]


def test_frequent_values_includes_value_at_threshold_in_high_cardinality_column(spark):
    key_expr = "CASE WHEN id % 200 = 0 THEN 'enough' WHEN id % 201 = 1 THEN 'too few' WHEN id % 7 > 0 THEN string(id) END"
    df = spark.range(100_000, numPartitions=7).selectExpr(f"{key_expr} AS key")
    assert_rows_equal(
        frequent_values(df, ["key"], 0.005), [("key", "enough", 500, 100_000)]
    )
