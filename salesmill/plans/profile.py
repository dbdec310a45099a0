"""Queries that profile the staged tables: amounts, outliers, daily totals and frequent keys."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.analytics.charts import (
    AMOUNT_QUANTILES,
    OUTLIER_QUANTILE,
    estimate_amount_quantiles,
)
from salesmill.analytics.reports import daily_sales, sales_cube
from salesmill.functions.missing import nullify_markers
from salesmill.operators.boxplots import filter_above_threshold, group_thresholds
from salesmill.operators.quantiles import (
    count_above_quantile,
    describe,
    frequency_table,
)
from salesmill.operators.sketches import frequent_values
from salesmill.plans import fragments as sql
from salesmill.plans.feeds import Feeds
from salesmill.plans.staging import LINES_SQL, STAGE_JOB_SQL
from salesmill.sources.scratch import materialize


def describe_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for cleaned local-currency amounts, pooled across currencies."""
    return describe(
        frequency_table(Feeds(spark, data_dir).cleaned, "amount"), AMOUNT_QUANTILES
    )


DESCRIBE_AMOUNT_SQL = sql.summary(STAGE_JOB_SQL, "amount", (1, 25, 50, 75, 99))


def describe_amount_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for transaction amounts in USD."""
    return describe(frequency_table(Feeds(spark, data_dir).staged, "amount_usd"))


DESCRIBE_AMOUNT_USD_SQL = sql.summary(STAGE_JOB_SQL, "amount_usd")


def outlier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 0.999 quantile of local-currency amounts and count the transactions above it."""
    return count_above_quantile(
        frequency_table(Feeds(spark, data_dir).cleaned, "amount"), OUTLIER_QUANTILE
    )


OUTLIER_COUNT_SQL = f"""
    SELECT count(*) AS n, max(cut) AS threshold, count(*) FILTER (amount > cut) AS n_outliers
    FROM (SELECT amount, quantile_cont(amount, 0.999) OVER () AS cut FROM ({STAGE_JOB_SQL}))
"""


def outliers_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions above the 0.999 quantile for their currency, so that weak currencies do not dominate."""
    df = materialize(
        Feeds(spark, data_dir).staged.select(
            "seq", "txn_id", "currency", "amount", "amount_usd"
        )
    )
    return filter_above_threshold(
        df,
        group_thresholds(df, "currency", "amount", OUTLIER_QUANTILE),
        "currency",
        "amount",
    )


OUTLIERS_BY_CURRENCY_SQL = f"""
    SELECT seq, txn_id, currency, amount, amount_usd,
           quantile_cont(amount, 0.999) OVER (PARTITION BY currency) AS threshold
    FROM ({STAGE_JOB_SQL}) QUALIFY amount > threshold
"""


def daily_sales_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily USD revenue over all staged transactions, before lookup joins can drop or duplicate rows."""
    return daily_sales(sales_cube(Feeds(spark, data_dir).staged, "date"))


DAILY_SALES_STAGED_SQL = (
    f"SELECT date, sum(amount_usd) AS total_usd FROM ({STAGE_JOB_SQL}) GROUP BY date"
)


def describe_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for daily revenue on days with sales, to gauge the size of spikes and dips."""
    return describe(frequency_table(daily_sales_staged(spark, data_dir), "total_usd"))


DESCRIBE_DAILY_SALES_SQL = sql.summary(DAILY_SALES_STAGED_SQL, "total_usd")


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the profiling quantiles of local and USD amounts using sketches, within a rank error of 0.0002."""
    return estimate_amount_quantiles(Feeds(spark, data_dir).staged)


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction, customer and product IDs in at least 0.5% of raw rows, to spot bulk loads or shared accounts."""
    key_cols = ["txn_id", "customer_id", "product_id"]
    return frequent_values(
        nullify_markers(Feeds(spark, data_dir).raw.select(*key_cols)),
        key_cols,
        min_share=0.005,
    )


APPROX_FREQUENT_KEYS_SQL = f"""
    SELECT column_name, key_value, count(*) AS n_rows, (SELECT count(*) FROM raw_transactions) AS n_total
    FROM (SELECT txn_id, customer_id, product_id FROM ({LINES_SQL})) UNPIVOT (key_value FOR column_name IN (*))
    GROUP BY column_name, key_value HAVING count(*) * 200 >= (SELECT count(*) FROM raw_transactions)
"""
