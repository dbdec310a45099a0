"""Queries that fit a model and return its parameters or predictions."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.models import (
    countries,
    forecast,
    mixture,
    recommendations,
    segments,
    tickets,
)
from salesmill.plans.facts import REPORT_ROWS_SQL
from salesmill.plans.feeds import Feeds


def clipped_ticket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust mean transaction value per category by sigma clipping until no outliers remain."""
    return tickets.clipped_ticket_stats(Feeds(spark, data_dir).report_rows)


CLIPPED_TICKET_STATS_SQL = f"""
    WITH RECURSIVE passes AS (
        SELECT category, count(*) AS n_start, 0::BIGINT AS n_rounds, list(amount_usd) AS kept
        FROM ({REPORT_ROWS_SQL}) WHERE amount_usd > 0 GROUP BY category
        UNION ALL
        SELECT category, n_start, n_rounds + 1, [x FOR x IN kept IF abs(ln(x) - mean) <= 3 * std] AS remaining
        FROM (
            SELECT *, list_avg([ln(x) FOR x IN kept]) AS mean, list_stddev_samp([ln(x) FOR x IN kept]) AS std
            FROM passes WHERE list_min(kept) < list_max(kept)
        )
        WHERE len(remaining) < len(kept)
    )
    SELECT category, n_start, len(kept) AS n_kept, n_rounds, list_avg(kept) AS mean_usd, list_min(kept) AS min_usd,
           list_max(kept) AS max_usd
    FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY category)
"""


def amount_scale_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of amounts that are about 100x too large for their product, using only the fact table."""
    return mixture.amount_scale_mixture(Feeds(spark, data_dir).report_rows)


def ticket_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log regression of transaction value on list price for each category."""
    return tickets.ticket_price_model(Feeds(spark, data_dir).report_rows)


_FITTED_SQL = f"""
    SELECT *, ln(amount_usd) - intercept - slope * ln(price_list) AS residual
    FROM (
        SELECT *, count(*) OVER fit AS n, n >= 3 AND min(price_list) OVER fit < max(price_list) OVER fit AS fitted,
               if(fitted, regr_intercept(ln(amount_usd), ln(price_list)) OVER fit, NULL) AS intercept,
               if(fitted, regr_slope(ln(amount_usd), ln(price_list)) OVER fit, NULL) AS slope
        FROM ({REPORT_ROWS_SQL}) WHERE amount_usd > 0 AND price_list > 0
        WINDOW fit AS (PARTITION BY category)
    )
"""
TICKET_PRICE_MODEL_SQL = f"""
    SELECT category, n, intercept, slope, sqrt(sum(residual * residual) / (n - 2)) AS residual_std
    FROM ({_FITTED_SQL}) GROUP BY category, n, intercept, slope
"""


def implausible_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions more than four residual standard deviations from the list price prediction, for review."""
    return tickets.implausible_tickets(Feeds(spark, data_dir).report_rows)


IMPLAUSIBLE_TICKETS_SQL = f"""
    SELECT txn_id, date, product_id, category, currency, price_list, amount_usd,
           exp(intercept + slope * ln(price_list)) AS expected_usd, residual / residual_std AS score
    FROM ({_FITTED_SQL}) JOIN (SELECT category, residual_std FROM ({TICKET_PRICE_MODEL_SQL})) USING (category)
    WHERE residual_std > 1e-6 AND abs(score) > 4
"""


def forecast_daily_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the daily transaction forecast per category against a flat baseline, holding out the last four weeks."""
    return forecast.backtest_daily_transactions(Feeds(spark, data_dir).agg_daily)


def impute_customer_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each buyer's country to impute ``Unknown`` values, with holdout validation."""
    feeds = Feeds(spark, data_dir)
    return countries.impute_country(feeds.cleaned, feeds.customers)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(Feeds(spark, data_dir).staged)


def recommend_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three new categories per customer and backtest against the last 60 days of purchases."""
    return recommendations.backtest_recommendations(Feeds(spark, data_dir).report_rows)
