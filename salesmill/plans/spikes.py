"""Queries that detect and explain daily revenue anomalies."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.analytics import spikes
from salesmill.analytics.reports import aggregate_sales_by_day
from salesmill.plans.facts import FACT_TRANSACTIONS_SQL
from salesmill.plans.feeds import Feeds
from salesmill.plans.reports import DAILY_SALES_SERIES_SQL


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each calendar day as peak, slump or normal relative to the median revenue of the preceding 28 days."""
    return spikes.flag_spikes(aggregate_sales_by_day(Feeds(spark, data_dir).facts))


DAILY_SPIKES_SQL = f"""
    WITH series AS ({DAILY_SALES_SERIES_SQL}),
    days AS (
        SELECT date, coalesce(total_usd, 0) AS total_usd
        FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM series)
        LEFT JOIN series USING (date)
    )
    SELECT *, CASE WHEN baseline_usd > 0 THEN total_usd / baseline_usd END AS ratio,
           CASE WHEN ratio >= 2 THEN 'peak' WHEN ratio <= 0.5 THEN 'slump' WHEN ratio > 0 THEN 'normal' END AS flag
    FROM (
        SELECT *, CASE WHEN count(*) OVER earlier = 28 THEN median(total_usd) OVER earlier END AS baseline_usd
        FROM days WINDOW earlier AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    )
"""


def peak_day_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 transactions, customers, products, countries and currencies by revenue on the peak day."""
    return spikes.get_peak_day_contributors(Feeds(spark, data_dir).facts)


PEAK_DAY_BREAKDOWN_SQL = f"""
    SELECT dimension,
           row_number() OVER (PARTITION BY dimension ORDER BY round(sum(amount_usd), 8) DESC, member NULLS LAST)
               AS position,
           date, member, count(*) AS n_rows, sum(amount_usd) AS total_usd, sum(amount_usd) / nullif(day_usd, 0) AS share
    FROM (
        SELECT unnest(['txn_id', 'customer_id', 'product_id', 'country', 'currency']) AS dimension,
               unnest([txn_id, customer_id, product_id, country, currency]) AS member, date, day_usd, amount_usd
        FROM ({FACT_TRANSACTIONS_SQL})
        JOIN (SELECT date, total_usd AS day_usd FROM ({DAILY_SALES_SERIES_SQL}) ORDER BY 2 DESC, 1 LIMIT 1) USING (date)
        WHERE country IS NOT NULL AND category IS NOT NULL
    )
    GROUP BY dimension, member, date, day_usd QUALIFY position <= 10
"""


def explain_sales_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each peak day as a real sales event, a bulk load or a data error, with supporting evidence."""
    feeds = Feeds(spark, data_dir)
    return spikes.classify_spikes(
        spikes.decompose_daily_revenue(feeds.raw, feeds.rates, feeds.lookups)
    )
