"""Queries for the transform and publish phases: the fact table, the daily aggregate and the report rows."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.core import facts
from salesmill.core.transactions import MIXED_FORMAT_RULES, stage_transactions
from salesmill.jobs import layout
from salesmill.jobs.publish import publish_facts, publish_table, read_published
from salesmill.jobs.transform import write_model_table
from salesmill.plans import fragments as sql
from salesmill.plans.feeds import Feeds
from salesmill.plans.staging import (
    REGION_LOOKUP_SQL,
    STAGE_CUSTOMERS_SQL,
    STAGE_JOB_SQL,
    STAGE_PRODUCTS_SQL,
    staging_sql,
)
from salesmill.sources.files import join_path
from salesmill.sources.scratch import create_scratch_folder


def facts_sql(
    transactions: str = STAGE_JOB_SQL, customers: str = STAGE_CUSTOMERS_SQL
) -> str:
    """Build the DuckDB SQL for the fact table from the staged ``transactions`` and ``customers`` subqueries."""
    return f"""
        SELECT txn_id, ts, date, status, t.customer_id, c.country, coalesce(region, 'Unknown') AS region,
               marketing_source, signup_ts, t.product_id, category, price_list, amount, currency, amount_usd
        FROM ({transactions}) t
        LEFT JOIN ({STAGE_PRODUCTS_SQL}) p ON t.product_id = p.product_id
        LEFT JOIN ({customers}) c ON t.customer_id = c.customer_id
        LEFT JOIN ({REGION_LOOKUP_SQL}) r ON c.country IS NOT DISTINCT FROM r.country
    """


def daily_aggregate_sql(facts_query: str) -> str:
    """Build the DuckDB SQL for the daily aggregate of ``facts_query``."""
    return f"""
        SELECT date, region, country, category, count(txn_id) AS n_transactions, sum(amount_usd) AS total_usd
        FROM ({facts_query}) WHERE country IS NOT NULL AND category IS NOT NULL GROUP BY ALL
    """


def _store_model_table(table_name: str, df: DataFrame) -> DataFrame:
    """Write a model table to a scratch folder, log its row count and read it back."""
    staging_dir = create_scratch_folder(df.sparkSession, "staging")
    write_model_table(table_name, df, staging_dir)
    return df.sparkSession.read.schema(df.schema).parquet(
        join_path(staging_dir, layout.MODEL, table_name)
    )


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table by left joining staged transactions to products, customers and regions."""
    return _store_model_table(layout.FACTS, Feeds(spark, data_dir).facts)


FACT_TRANSACTIONS_SQL = facts_sql()


def agg_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction counts and USD revenue by date, region, country and category from the raw feeds."""
    return _store_model_table(layout.AGG_DAILY, Feeds(spark, data_dir).agg_daily)


AGG_DAILY_SQL = daily_aggregate_sql(FACT_TRANSACTIONS_SQL)


def agg_daily_mixed_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily aggregate, accepting all known timestamp formats and treating commas as decimal separators."""
    feeds = Feeds(spark, data_dir)
    staged = stage_transactions(feeds.raw, feeds.rates, MIXED_FORMAT_RULES)
    return facts.aggregate_daily(
        facts.build_facts(staged, feeds.lookups, key_source=feeds.raw)
    )


AGG_DAILY_MIXED_FORMATS_SQL = daily_aggregate_sql(
    facts_sql(staging_sql(ts=sql.any_timestamp("ts"), amount=sql.amount("amount", ".")))
)


def publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact table and the daily aggregate as CSV, then read the fact table back."""
    return publish_facts(
        Feeds(spark, data_dir).facts,
        create_scratch_folder(spark, "output"),
        compress=True,
    )


PUBLISH_JOB_SQL = FACT_TRANSACTIONS_SQL


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete fact rows with their weekday, as the report phase reads them from the published CSV."""
    output_dir = create_scratch_folder(spark, "output")
    publish_table(layout.FACTS, Feeds(spark, data_dir).facts, output_dir, compress=True)
    return facts.report_rows(read_published(spark, output_dir, layout.FACTS))


REPORT_ROWS_SQL = f"""
    SELECT *, dayname(ts) AS weekday
    FROM ({FACT_TRANSACTIONS_SQL})
    WHERE category IS NOT NULL AND marketing_source IS NOT NULL AND country IS NOT NULL
      AND region NOT IN ({sql.NULL_MARKERS})
"""
