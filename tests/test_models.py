"""Tests that validate the models against brute-force reference implementations or holdout data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from salesmill.models import tickets
from salesmill.models.countries import impute_country
from salesmill.models.forecast import backtest_daily_transactions
from salesmill.models.mixture import amount_scale_mixture
from salesmill.models.recommendations import backtest_recommendations
from salesmill.models.segments import MEASURES, customer_segments
from salesmill.plans import models
from salesmill.plans.facts import AGG_DAILY_SQL, REPORT_ROWS_SQL
from salesmill.plans.staging import STAGE_JOB_SQL
from salesmill.sources.scratch import create_literal_table
from tests.support import assert_rows_equal, line, collect_rows, query_duckdb

SALE_AMOUNTS_SCHEMA = {
    "category": "string",
    "amount_usd": "double",
    "price_list": "double",
}
DAILY_COUNTS_SCHEMA = {"category": "string", "date": "date", "n_transactions": "bigint"}
PURCHASES_SCHEMA = {"customer_id": "string", "category": "string", "date": "date"}


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def fit_mixture_with_numpy(x: np.ndarray) -> list[tuple]:
    weights, means, std = np.array([0.5, 0.5]), np.array([0.0, 2.0]), 0.5
    for _ in range(20):
        log_densities = np.log(weights) - (x[:, None] - means) ** 2 / (2 * std**2)
        responsibilities = np.exp(
            log_densities - np.logaddexp.reduce(log_densities, axis=1, keepdims=True)
        )
        weights, means = responsibilities.mean(
            axis=0
        ), x @ responsibilities / responsibilities.sum(axis=0)
        std = max(
            np.sqrt((responsibilities * (x[:, None] - means) ** 2).sum() / len(x)), 0.01
        )
    return [
        (name, weights[k], means[k], std, len(x))
        for k, name in enumerate(("ordinary", "inflated"))
    ]


@pytest.mark.parametrize("feeds", ["data_dir", "awkward_dir"])
def test_scale_mixture_matches_numpy_reference(spark, request, feeds):
    input_dir = request.getfixturevalue(feeds)
    sales_pdf = query_duckdb(REPORT_ROWS_SQL, input_dir).query(
        "amount_usd > 0 and price_list > 0"
    )
    expected = fit_mixture_with_numpy(
        np.log10(sales_pdf.amount_usd / sales_pdf.price_list).to_numpy()
    )
    assert_rows_equal(models.amount_scale_mixture(spark, input_dir), expected)


def test_scale_mixture_enforces_minimum_stddev(spark):
    sales_df = create_literal_table(
        spark,
        [("a", 5.0, 5.0)] * 3 + [("a", 500.0, 5.0), ("a", -1.0, 5.0), ("a", 1.0, 0.0)],
        SALE_AMOUNTS_SCHEMA,
    )
    expected = [("ordinary", 0.75, 0.0, 0.01, 4), ("inflated", 0.25, 2.0, 0.01, 4)]
    assert_rows_equal(amount_scale_mixture(sales_df), expected)


def test_outlier_clipping_iterates_until_convergence(spark):
    amounts = [9.0, 11.0] * 20 + [1e3, 1e12, 1e60, 0.0]
    edge_case_rows = [("equal", 0.1, None)] * 3 + [
        ("single", 2.0, None),
        ("refunds", -5.0, None),
    ]
    sales_df = create_literal_table(
        spark,
        [("peeled", amount, None) for amount in amounts] + edge_case_rows,
        SALE_AMOUNTS_SCHEMA,
    )
    assert_rows_equal(
        tickets.clipped_ticket_stats(sales_df),
        [
            ("peeled", 43, 40, 3, 10.0, 9.0, 11.0),
            ("equal", 3, 3, 0, 0.1, 0.1, 0.1),
            ("single", 1, 1, 0, 2.0, 2.0, 2.0),
        ],
    )


def test_price_regression_requires_three_rows_and_two_distinct_prices(spark):
    doubled_rows = [("doubled", 2.0 * price, price) for price in (1.0, 3.0, 9.0)]
    degenerate_rows = [
        ("few", 1.0, 1.0),
        ("few", 2.0, 2.0),
        *(("flat", amount, 0.3) for amount in (1.0, 2.0, 3.0)),
    ]
    expected = [
        ("doubled", 3, np.log(2), 1.0, 0.0),
        ("few", 2, None, None, None),
        ("flat", 3, None, None, None),
    ]
    assert_rows_equal(
        tickets.ticket_price_model(
            create_literal_table(
                spark, doubled_rows + degenerate_rows, SALE_AMOUNTS_SCHEMA
            )
        ),
        expected,
        tolerance=1e-7,
    )


def test_forecast_outperforms_baseline_on_holdout(spark, data_dir):
    result_pdf = models.forecast_daily_transactions(spark, data_dir).toPandas()
    daily_pdf = query_duckdb(AGG_DAILY_SQL, data_dir)
    counts = (
        daily_pdf.pivot_table("n_transactions", "date", "category", "sum")
        .asfreq("D")
        .fillna(0)
    )
    expected = [
        (category, ts.date(), int(actual), counts[category].iloc[:-28].mean())
        for (ts, category), actual in counts.iloc[-28:].stack().items()
    ]
    assert_rows_equal(
        result_pdf.drop(columns="forecast").itertuples(index=False), expected
    )
    assert (result_pdf.forecast >= 0).all()
    assert (result_pdf.forecast - result_pdf.actual).abs().sum() <= 0.9 * (
        result_pdf.baseline - result_pdf.actual
    ).abs().sum()


def test_forecast_fits_trend_and_weekly_seasonality_without_holdout_leakage(spark):
    history = [
        ("a", day(n), round((500 + 2 * n) * (1.6 if n % 7 == 5 else 0.9)))
        for n in range(200)
    ]
    perturbed_history = [
        *history[:-28],
        ("a", day(199), 10**6),
        ("newcomer", day(190), 7),
    ]
    forecast_df, perturbed_forecast_df = (
        backtest_daily_transactions(
            create_literal_table(spark, rows, DAILY_COUNTS_SCHEMA)
        )
        for rows in (history, perturbed_history)
    )
    assert forecast_df.selectExpr("max(abs(forecast / actual - 1))").first()[0] < 0.05
    assert_rows_equal(
        perturbed_forecast_df.where("category = 'a'").drop("actual"),
        forecast_df.drop("actual"),
    )
    assert_rows_equal(
        perturbed_forecast_df.where("category = 'newcomer'").select(
            "baseline", "forecast"
        ),
        [(0.0, 0.0)] * 28,
    )


@pytest.mark.parametrize(("last_day", "expected"), [(27, []), (28, [(4.0, 4.0)] * 28)])
def test_forecast_requires_at_least_one_training_day(spark, last_day, expected):
    counts_df = create_literal_table(
        spark, [("a", day(0), 4), ("a", day(last_day), 9)], DAILY_COUNTS_SCHEMA
    )
    assert_rows_equal(
        backtest_daily_transactions(counts_df).select("baseline", "forecast"), expected
    )


def test_country_imputation_outperforms_majority_class_baseline(spark, data_dir):
    result_pdf = models.impute_customer_country(spark, data_dir).toPandas()
    train = result_pdf[result_pdf.split == "train"]
    test = result_pdf[result_pdf.split == "test"]
    assert result_pdf.customer_id.is_unique
    assert result_pdf.predicted_country.isin(train.country).all()
    assert (test.predicted_country == test.country).mean() >= (
        test.country == train.country.mode()[0]
    ).mean() + 0.2


def test_country_imputation_fits_on_training_split_only(make_feeds):
    train_ts = "2025-01-24 23:59:59"
    test_ts = "2025-01-25 00:00:00"
    customers = [
        ("us", "US", train_ts),
        ("es", "ES", None),
        ("held", "FR", test_ts),
        ("blank", "NA", test_ts),
    ]
    excluded_customers = [
        ("twice", "US", train_ts),
        ("twice", "US", train_ts),
        ("idle", "JP", train_ts),
        (None, "US", train_ts),
    ]
    currencies = {
        "us": "USD",
        "es": "EUR",
        "held": "EUR",
        "blank": "usd",
        "twice": None,
        "unlisted": "USD",
    }
    feeds = make_feeds(
        raw_customers=[
            (*customer, None) for customer in customers + excluded_customers
        ],
        raw_transactions=[
            line(seq, customer_id, customer_id=customer_id, currency=code)
            for seq, (customer_id, code) in enumerate(currencies.items())
        ],
    )
    assert_rows_equal(
        impute_country(feeds.cleaned, feeds.customers).drop("country"),
        [
            ("us", "train", "US"),
            ("es", "train", "ES"),
            ("held", "test", "ES"),
            ("blank", "unknown", "US"),
        ],
    )
    untrained_result_df = impute_country(
        feeds.cleaned, feeds.customers.where("customer_id = 'held'")
    )
    assert_rows_equal(untrained_result_df, [("held", "FR", "test", None)])


def test_segments_are_compact_and_converged(spark, data_dir):
    result_pdf = models.customer_segments(spark, data_dir).toPandas()
    rfm_sql = f"""
        SELECT customer_id, max(max(date)) OVER () - max(date), count(*), sum(amount_usd)
        FROM ({STAGE_JOB_SQL}) GROUP BY customer_id
    """
    expected = query_duckdb(rfm_sql, data_dir).itertuples(index=False)
    assert_rows_equal(
        result_pdf.drop(columns="segment").itertuples(index=False), expected
    )

    features = np.log1p(result_pdf[list(MEASURES)].clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert centroids.total_usd.is_monotonic_decreasing
    assert (squared_distances.argmin(axis=1) == result_pdf.segment).mean() >= 0.98
    assert (
        squared_distances[result_pdf.index, result_pdf.segment].sum()
        <= 0.5 * (features**2).sum().sum()
    )


@pytest.mark.parametrize(
    ("amounts", "segments"), [(["5", "5"], [0, 0]), (["-5", "0", "900"], [1, 1, 0])]
)
def test_customers_with_identical_features_share_a_segment(
    make_feeds, amounts, segments
):
    transactions = [
        line(n, f"t{n}", customer_id=f"c{n}", amount=amount)
        for n, amount in enumerate(amounts)
    ]
    result_df = customer_segments(make_feeds(raw_transactions=transactions).staged)
    assert [row[-1] for row in sorted(collect_rows(result_df))] == segments


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    sales_pdf = query_duckdb(REPORT_ROWS_SQL, data_dir)
    is_train = sales_pdf.date <= sales_pdf.date.max() - pd.Timedelta(days=60)
    train_baskets, holdout_baskets = (
        split.groupby("customer_id").category.agg(set)
        for split in (sales_pdf[is_train], sales_pdf[~is_train])
    )
    buyer_counts = sales_pdf[is_train].groupby("category").customer_id.nunique()
    popularity_ranking = sorted(
        buyer_counts.index, key=lambda category: (-buyer_counts[category], category)
    )

    recommendations = {customer: [] for customer in train_baskets.index}
    for customer, rank, category, hit in sorted(
        collect_rows(models.recommend_categories(spark, data_dir))
    ):
        recommendations[customer].append(category)
        assert (rank, hit) == (
            len(recommendations[customer]),
            category in holdout_baskets.get(customer, ()),
        )

    hit_deltas = []
    for customer, basket in train_baskets.items():
        candidates = [
            category for category in popularity_ranking if category not in basket
        ]
        assert (
            len(set(recommendations[customer]) & set(candidates))
            == len(recommendations[customer])
            == min(3, len(candidates))
        )
        if relevant := holdout_baskets.get(customer, set()) & set(candidates):
            hit_deltas.append(
                bool(relevant & set(recommendations[customer]))
                - bool(relevant & set(candidates[:3]))
            )
    assert np.mean(hit_deltas) >= 0.02


def test_recommendations_use_training_data_only(spark):
    train_rows = [("all", "a", day(0)), ("all", "b", day(40)), ("some", "a", day(0))]
    holdout_rows = [
        ("some", "b", day(41)),
        ("some", "late category", day(100)),
        ("late buyer", "a", day(99)),
    ]
    result_df = backtest_recommendations(
        create_literal_table(spark, train_rows + holdout_rows, PURCHASES_SCHEMA)
    )
    assert_rows_equal(result_df, [("some", 1, "b", True)])
