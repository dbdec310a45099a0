"""Tests that approximate queries match exact results within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from salesmill.plans import distributions, profile, reports
from salesmill.plans.facts import REPORT_ROWS_SQL
from salesmill.plans.staging import STAGE_JOB_SQL
from tests.support import collect_rows, query_duckdb


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_within_rank_error(
    values: pd.Series, estimate: float, probability: float, relative_error: float
) -> None:
    assert (values < estimate).sum() <= (probability + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - relative_error) * len(
        values
    ) - 1


def test_amount_quantiles(spark, folder):
    staged_pdf = query_duckdb(STAGE_JOB_SQL, folder)
    estimates = collect_rows(profile.approx_amount_quantiles(spark, folder))
    assert len(estimates) == 14
    for measure, permille, n, value in estimates:
        assert n == len(staged_pdf)
        assert_within_rank_error(staged_pdf[measure], value, permille / 1000, 0.0002)


def test_amount_quantiles_with_empty_input(spark, empty_dir):
    assert [
        row[2:]
        for row in collect_rows(profile.approx_amount_quantiles(spark, empty_dir))
    ] == [(0, None)] * 14


def test_boxplot_stats(spark, folder):
    amounts_by_category = dict(
        list(query_duckdb(REPORT_ROWS_SQL, folder).groupby("category").amount_usd)
    )
    boxplot_stats = collect_rows(distributions.approx_boxplot_stats(spark, folder))
    assert len(boxplot_stats) == len(amounts_by_category)
    for category, n, q1, median, q3, *whiskers, n_outliers in boxplot_stats:
        values = amounts_by_category[category]
        for estimate, probability in ((q1, 0.25), (median, 0.5), (q3, 0.75)):
            assert_within_rank_error(values, estimate, probability, 0.001)
        inliers = values[values.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        assert whiskers == [min(inliers.min(), q1), max(inliers.max(), q3)]
        assert (n, n_outliers) == (len(values), len(values) - len(inliers))


def test_kde_curve(spark, folder):
    exact_pdf = query_duckdb(distributions.KDE_CURVE_SQL, folder).sort_values("point")
    _, x, y = np.array(
        sorted(collect_rows(distributions.approx_kde_curve(spark, folder)))
    ).T
    np.testing.assert_allclose(x, exact_pdf.x, rtol=1e-12)
    assert np.abs(y - exact_pdf.y).max() <= 0.01 * exact_pdf.y.max()


def test_distinct_buyers(spark, folder):
    exact_pdf = query_duckdb(
        f"""
        SELECT region, period, count(*) AS n_rows, count(DISTINCT customer_id) AS exact
        FROM (SELECT *, unnest([date::VARCHAR, strftime(date, '%Y-%m'), 'all']) AS period FROM ({REPORT_ROWS_SQL}))
        GROUP BY region, period
        """,
        folder,
    )
    joined_pdf = (
        reports.approx_distinct_buyers(spark, folder)
        .toPandas()
        .merge(exact_pdf, "outer", validate="1:1")
    )
    assert (
        joined_pdf.grain
        == joined_pdf.period.str.len().map({10: "day", 7: "month", 3: "all"})
    ).all()
    assert (joined_pdf.n_transactions == joined_pdf.n_rows).all()
    assert (
        (joined_pdf.n_buyers - joined_pdf.exact).abs()
        <= np.maximum(0.05 * joined_pdf.exact, 2)
    ).all()
