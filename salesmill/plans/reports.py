"""Queries for the standard reports, key insights and additional revenue breakdowns."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.analytics import reports, revenue
from salesmill.jobs.report import write_matrix
from salesmill.plans.facts import AGG_DAILY_SQL, FACT_TRANSACTIONS_SQL, REPORT_ROWS_SQL
from salesmill.plans.feeds import Feeds
from salesmill.sources.scratch import create_scratch_folder, materialize_summary


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean transaction value, revenue and transaction count per category, ranked by revenue."""
    return reports.category_stats(Feeds(spark, data_dir).cube("category"))


CATEGORY_STATS_SQL = f"""
    SELECT category, avg(amount_usd) AS mean_usd, sum(amount_usd) AS total_usd, count(*) AS n_transactions,
           row_number() OVER (ORDER BY sum(amount_usd) DESC, category) AS position
    FROM ({REPORT_ROWS_SQL}) GROUP BY category
"""


def _dense_matrix_sql(row_dim: str, column_dim: str, measure: str) -> str:
    return f"""
        WITH report AS ({REPORT_ROWS_SQL})
        SELECT {row_dim}, {column_dim}, {measure}
        FROM (
            SELECT {row_dim}, unnest((SELECT list(DISTINCT {column_dim}) FROM report)) AS {column_dim}
            FROM (SELECT DISTINCT {row_dim} FROM report)
        )
        LEFT JOIN report USING ({row_dim}, {column_dim})
        GROUP BY {row_dim}, {column_dim}
    """


def region_marketing_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by region and marketing source in long format, and write the wide matrix as a report table."""
    cube_df = materialize_summary(
        Feeds(spark, data_dir).cube("region", "marketing_source")
    )
    write_matrix(
        "region_marketing_matrix", cube_df, create_scratch_folder(spark, "output")
    )
    return reports.region_marketing_pivot(cube_df)


REGION_MARKETING_PIVOT_SQL = f"""
    SELECT *, sum(total_usd) OVER (PARTITION BY region) AS region_total_usd
    FROM ({_dense_matrix_sql("region", "marketing_source", "coalesce(sum(amount_usd), 0) AS total_usd")})
"""


def marketing_stacked_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stacked bar segments for revenue by marketing source within each region, in millions of USD."""
    cube_df = materialize_summary(
        Feeds(spark, data_dir).cube("region", "marketing_source")
    )
    return reports.marketing_stacked_bars(reports.region_marketing_pivot(cube_df))


MARKETING_STACKED_BARS_SQL = f"""
    WITH cells AS (SELECT region, marketing_source, total_usd / 1e6 AS millions FROM ({REGION_MARKETING_PIVOT_SQL}))
    SELECT c.*, coalesce(sum(e.millions), 0) AS base, base + c.millions AS top
    FROM cells c LEFT JOIN cells e
      ON c.region = e.region AND e.marketing_source < c.marketing_source AND (e.millions > 0) = (c.millions > 0)
    GROUP BY c.region, c.marketing_source, c.millions
"""


def daily_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily aggregate to one revenue total per day for the line chart."""
    return reports.daily_sales_series(
        reports.aggregate_sales_by_day(Feeds(spark, data_dir).facts)
    )


DAILY_SALES_SERIES_SQL = f"""
    SELECT date, sum(total_usd) AS total_usd, row_number() OVER (ORDER BY date) AS position
    FROM ({AGG_DAILY_SQL}) GROUP BY date
"""


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per weekday, Monday to Sunday, in USD and in millions."""
    return reports.weekday_sales(Feeds(spark, data_dir).cube("weekday"))


WEEKDAY_SALES_SQL = f"""
    SELECT position, dayname(DATE '2023-12-31' + position::INT) AS weekday, sum(amount_usd) AS total_usd,
           sum(amount_usd) / 1e6 AS total_millions
    FROM range(1, 8) days(position) LEFT JOIN ({REPORT_ROWS_SQL}) ON isodow(ts) = position
    GROUP BY position
"""


def country_category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts by country and category in long format, and write the wide matrix as a report table."""
    cube_df = materialize_summary(Feeds(spark, data_dir).cube("country", "category"))
    write_matrix(
        "country_category_matrix", cube_df, create_scratch_folder(spark, "output")
    )
    return reports.country_category_crosstab(cube_df)


COUNTRY_CATEGORY_CROSSTAB_SQL = _dense_matrix_sql(
    "country", "category", "count(amount_usd) AS n_transactions"
)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries by transaction count."""
    return reports.get_top_countries(Feeds(spark, data_dir).cube("country"))


TOP_COUNTRIES_SQL = f"""
    SELECT country, count(*) AS n_transactions, row_number() OVER (ORDER BY count(*) DESC, country) AS position
    FROM ({REPORT_ROWS_SQL}) GROUP BY country QUALIFY position <= 20
"""


def country_category_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heatmap data: transactions per category for the top 20 countries by transaction count."""
    return reports.country_category_heatmap(
        materialize_summary(Feeds(spark, data_dir).cube("country", "category"))
    )


COUNTRY_CATEGORY_HEATMAP_SQL = f"""
    SELECT *, dense_rank() OVER (ORDER BY country) AS row_position,
           dense_rank() OVER (ORDER BY category) AS column_position
    FROM ({COUNTRY_CATEGORY_CROSSTAB_SQL}) WHERE country IN (SELECT country FROM ({TOP_COUNTRIES_SQL}))
"""


def country_category_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country-category count with its expected value under independence and flag anomalies."""
    crosstab_df = reports.country_category_crosstab(
        materialize_summary(Feeds(spark, data_dir).cube("country", "category"))
    )
    return reports.flag_country_category_anomalies(crosstab_df)


COUNTRY_CATEGORY_ANOMALIES_SQL = f"""
    SELECT *, n_transactions / expected AS lift, (n_transactions - expected) / sqrt(expected) AS residual,
           CASE WHEN residual > 3 THEN 'high' WHEN residual < -3 THEN 'low' ELSE 'normal' END AS flag
    FROM (
        SELECT *, sum(n_transactions) OVER (PARTITION BY country) * sum(n_transactions) OVER (PARTITION BY category)
                  / sum(n_transactions) OVER () AS expected
        FROM ({COUNTRY_CATEGORY_CROSSTAB_SQL})
    )
"""


def insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top category, top region, peak day, peak weekday and distinct country and category counts."""
    return reports.compute_insights_from_facts(Feeds(spark, data_dir).facts)


INSIGHTS_SQL = f"""
    WITH report AS ({REPORT_ROWS_SQL})
    (SELECT 'top_category' AS insight, category AS subject, sum(amount_usd) AS value
     FROM report GROUP BY category ORDER BY 3 DESC, category LIMIT 1)
    UNION ALL (SELECT 'top_region', region, sum(amount_usd) FROM report GROUP BY region ORDER BY 3 DESC, region LIMIT 1)
    UNION ALL (SELECT 'peak_day', date::VARCHAR, total_usd FROM ({DAILY_SALES_SERIES_SQL}) ORDER BY 3 DESC, 2 LIMIT 1)
    UNION ALL (SELECT 'peak_weekday', weekday, sum(amount_usd)
               FROM report GROUP BY weekday ORDER BY 3 DESC, min(isodow(ts)) LIMIT 1)
    UNION ALL SELECT 'n_countries', NULL, count(DISTINCT country) FROM report
    UNION ALL SELECT 'n_categories', NULL, count(DISTINCT category) FROM report
"""


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly revenue per region into paid, refunded, cancelled and unknown; other reports combine them."""
    return revenue.aggregate_revenue_by_status(Feeds(spark, data_dir).report_rows)


REVENUE_BY_STATUS_SQL = f"""
    SELECT strftime(date, '%Y-%m') AS month, region, count(*) AS n_transactions, sum(amount_usd) AS total_usd,
           coalesce(sum(amount_usd) FILTER (status = 'paid'), 0) AS paid_usd,
           coalesce(sum(amount_usd) FILTER (status = 'refunded'), 0) AS refunded_usd,
           coalesce(sum(amount_usd) FILTER (status = 'cancelled'), 0) AS cancelled_usd,
           coalesce(sum(amount_usd) FILTER (status = 'unknown'), 0) AS unknown_usd,
           avg((status = 'refunded')::INT) AS refund_rate
    FROM ({REPORT_ROWS_SQL}) GROUP BY 1, 2
"""


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly revenue, transactions and distinct buyers with subtotals by region, country and category."""
    return revenue.build_sales_rollup(Feeds(spark, data_dir).facts)


SALES_ROLLUP_SQL = f"""
    SELECT list_count([month, region, country, category]) AS level, month, region, country, category,
           count(txn_id) AS n_transactions, sum(amount_usd) AS total_usd, count(DISTINCT customer_id) AS n_buyers
    FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM ({FACT_TRANSACTIONS_SQL}))
    WHERE country IS NOT NULL AND category IS NOT NULL
    GROUP BY ROLLUP (month, region, country, category) HAVING count(*) > 0
"""


def top_products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest revenue in each region and category."""
    return revenue.get_top_products_by_region(Feeds(spark, data_dir).report_rows)


TOP_PRODUCTS_BY_REGION_SQL = f"""
    SELECT region, category,
           row_number() OVER (PARTITION BY region, category ORDER BY round(sum(amount_usd), 8) DESC, product_id)
               AS position,
           product_id, count(*) AS n_transactions, sum(amount_usd) AS total_usd
    FROM ({REPORT_ROWS_SQL}) GROUP BY region, category, product_id QUALIFY position <= 10
"""


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per region by day, month and overall.

    Distinct counts are not additive, so they cannot be rolled up from the daily aggregate.
    """
    return revenue.estimate_distinct_buyers(Feeds(spark, data_dir).report_rows)
