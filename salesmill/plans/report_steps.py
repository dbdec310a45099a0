"""Intermediate steps of the reports and insights, exposed as standalone queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesmill.analytics import reports
from salesmill.analytics.charts import OUTLIER_QUANTILE, TRIM_QUANTILE
from salesmill.analytics.customers import signup_cohorts
from salesmill.functions.numbers import to_millions
from salesmill.operators import ranking
from salesmill.operators.quantiles import exact_quantiles, frequency_table
from salesmill.plans.customers import SIGNUP_COHORTS_SQL
from salesmill.plans.facts import AGG_DAILY_SQL, REPORT_ROWS_SQL
from salesmill.plans.feeds import Feeds
from salesmill.plans.reports import (
    CATEGORY_STATS_SQL,
    DAILY_SALES_SERIES_SQL,
    TOP_COUNTRIES_SQL,
    WEEKDAY_SALES_SQL,
)
from salesmill.sources.scratch import materialize


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count report rows for every country, ranked by descending count."""
    return ranking.value_counts(Feeds(spark, data_dir).report_rows, "country")


VALUE_COUNTS_SQL = f"""
    SELECT country, count(*) AS n_rows, row_number() OVER (ORDER BY count(*) DESC, country) AS position
    FROM ({REPORT_ROWS_SQL}) GROUP BY country
"""


def exact_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 0.95 and 0.999 quantiles of reported USD amounts: the long-tail and outlier thresholds."""
    frequency_df = frequency_table(Feeds(spark, data_dir).report_rows, "amount_usd")
    return exact_quantiles(
        frequency_df, {"p95": TRIM_QUANTILE, "p999": OUTLIER_QUANTILE}
    )


EXACT_QUANTILE_SQL = f"""
    SELECT quantile_cont(amount_usd, 0.95) AS p95, quantile_cont(amount_usd, 0.999) AS p999 FROM ({REPORT_ROWS_SQL})
"""


def daily_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily aggregate to one transaction count and revenue total per day."""
    return reports.roll_up(Feeds(spark, data_dir).agg_daily, "date")


DAILY_SALES_ROLLUP_SQL = f"""
    SELECT date, sum(n_transactions)::BIGINT AS n_transactions, sum(total_usd) AS total_usd
    FROM ({AGG_DAILY_SQL}) GROUP BY date
"""


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction count and revenue by region."""
    return Feeds(spark, data_dir).cube("region")


REGION_TOTALS_SQL = f"""
    SELECT region, count(*) AS n_transactions, sum(amount_usd) AS total_usd FROM ({REPORT_ROWS_SQL}) GROUP BY region
"""


def scale_to_millions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per region and marketing source in millions of USD."""
    cube_df = Feeds(spark, data_dir).cube("region", "marketing_source")
    return cube_df.select(
        "region", "marketing_source", to_millions(col("total_usd")).alias("millions")
    )


SCALE_TO_MILLIONS_SQL = f"""
    SELECT region, marketing_source, sum(amount_usd) / 1e6 AS millions FROM ({REPORT_ROWS_SQL}) GROUP BY ALL
"""


def crosstab_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct countries and categories in the reports."""
    return reports.get_crosstab_shape(
        Feeds(spark, data_dir).cube("country", "category")
    )


CROSSTAB_SHAPE_SQL = f"""
    SELECT count(DISTINCT country) AS n_countries, count(DISTINCT category) AS n_categories FROM ({REPORT_ROWS_SQL})
"""


def categories_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by descending revenue."""
    stats_df = reports.category_stats(Feeds(spark, data_dir).cube("category"))
    return stats_df.select("position", "category", "total_usd").orderBy("position")


CATEGORIES_BY_REVENUE_SQL = (
    f"SELECT position, category, total_usd FROM ({CATEGORY_STATS_SQL})"
)


def latest_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new customer counts for the five latest signup months, oldest first."""
    cohorts_df = signup_cohorts(Feeds(spark, data_dir).customers).filter("is_latest")
    return cohorts_df.select("signup_month", "n_customers").orderBy("signup_month")


LATEST_COHORTS_SQL = (
    f"SELECT signup_month, n_customers FROM ({SIGNUP_COHORTS_SQL}) WHERE is_latest"
)


def top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category with the highest revenue."""
    return reports.get_top_by_revenue(
        Feeds(spark, data_dir).cube("category"), "category"
    )


TOP_CATEGORY_SQL = (
    f"SELECT category, total_usd FROM ({CATEGORY_STATS_SQL}) WHERE position = 1"
)


def top_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region with the highest revenue; ``Unknown`` can win."""
    return reports.get_top_by_revenue(Feeds(spark, data_dir).cube("region"), "region")


TOP_REGION_SQL = f"SELECT region, total_usd FROM ({REGION_TOTALS_SQL}) ORDER BY total_usd DESC, region LIMIT 1"


def peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day with the highest revenue in the daily aggregate."""
    return reports.get_top_by_revenue(
        reports.aggregate_sales_by_day(Feeds(spark, data_dir).facts), "date"
    )


PEAK_DAY_SQL = f"SELECT date, total_usd FROM ({DAILY_SALES_SERIES_SQL}) ORDER BY total_usd DESC, date LIMIT 1"


def peak_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday with the highest revenue."""
    return reports.peak_weekday(Feeds(spark, data_dir).cube("weekday"))


PEAK_WEEKDAY_SQL = f"""
    SELECT weekday, total_usd FROM ({WEEKDAY_SALES_SQL})
    WHERE total_usd IS NOT NULL ORDER BY total_usd DESC, position LIMIT 1
"""


def weekday_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count and revenue for all seven weekdays, with nulls for those without sales."""
    return reports.aggregate_by_weekday(Feeds(spark, data_dir).cube("weekday"))


WEEKDAY_SPINE_SQL = f"""
    SELECT position, weekday, n_transactions, total_usd
    FROM ({WEEKDAY_SALES_SQL})
    LEFT JOIN (SELECT weekday, count(*) AS n_transactions FROM ({REPORT_ROWS_SQL}) GROUP BY weekday) USING (weekday)
"""


def weekday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per weekday in millions of USD for the bar chart."""
    return reports.weekday_sales(Feeds(spark, data_dir).cube("weekday")).drop(
        "total_usd"
    )


WEEKDAY_BARS_SQL = (
    f"SELECT position, weekday, total_millions FROM ({WEEKDAY_SALES_SQL})"
)


def semi_join_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter report rows to the top 20 countries by transaction count, as used in the heatmap."""
    df = materialize(
        Feeds(spark, data_dir).report_rows.select(
            "txn_id", "country", "category", "amount_usd"
        )
    )
    return reports.filter_top_countries(df, reports.sales_cube(df, "country"))


SEMI_JOIN_TOP_COUNTRIES_SQL = f"""
    SELECT country, txn_id, category, amount_usd
    FROM ({REPORT_ROWS_SQL}) WHERE country IN (SELECT country FROM ({TOP_COUNTRIES_SQL}))
"""
