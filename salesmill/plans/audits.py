"""Audit queries that trace missing, double-counted and incorrectly converted revenue to the lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.analytics import currencies, keys, quality
from salesmill.core.facts import build_facts, join_products
from salesmill.plans.facts import AGG_DAILY_SQL, FACT_TRANSACTIONS_SQL, REPORT_ROWS_SQL
from salesmill.plans.feeds import Feeds
from salesmill.plans.staging import (
    RATES_SQL,
    STAGE_CUSTOMERS_SQL,
    STAGE_JOB_SQL,
    STAGE_PRODUCTS_SQL,
)
from salesmill.sources.scratch import materialize


def _lookup_keys(feeds: Feeds) -> DataFrame:
    return keys.count_lookup_keys(feeds.customers, feeds.products, feeds.rates)


_KEYS_CTE = f"""
    staged AS ({STAGE_JOB_SQL}),
    used AS (
        SELECT lookup, key_value, count(*) AS n_transactions, sum(amount_usd) AS total_usd,
               min(date) AS first_date, max(date) AS last_date
        FROM (
            SELECT unnest(['customer', 'product', 'currency']) AS lookup,
                   unnest([customer_id, product_id, currency]) AS key_value, amount_usd, date
            FROM staged
        )
        GROUP BY lookup, key_value
    ),
    listed AS (
        SELECT 'customer' AS lookup, customer_id AS key_value FROM ({STAGE_CUSTOMERS_SQL})
        UNION ALL SELECT 'product', product_id FROM ({STAGE_PRODUCTS_SQL})
        UNION ALL SELECT 'currency', currency FROM ({RATES_SQL}) WHERE rate IS NOT NULL
    ),
    orphans AS (SELECT * FROM used ANTI JOIN listed USING (lookup, key_value))
"""


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer, product and currency keys in transactions that have no lookup match, with their revenue."""
    feeds = Feeds(spark, data_dir)
    return keys.find_orphan_keys(feeds.staged, _lookup_keys(feeds))


ORPHAN_KEYS_SQL = f"WITH {_KEYS_CTE} SELECT * FROM orphans"


def repairable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan keys that match one lookup key after trimming and lowercasing, with the recoverable revenue."""
    feeds = Feeds(spark, data_dir)
    return keys.find_repairable_keys(feeds.staged, _lookup_keys(feeds))


REPAIRABLE_KEYS_SQL = f"""
    WITH {_KEYS_CTE}
    SELECT o.lookup, o.key_value, min(l.key_value) AS listed_key, n_transactions, total_usd
    FROM orphans o JOIN listed l
      ON o.lookup = l.lookup AND lower(trim(o.key_value, ' ')) = lower(trim(l.key_value, ' '))
    GROUP BY ALL HAVING count(DISTINCT l.key_value) = 1
"""


def lookup_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer and product lookup keys, with the extra fact rows and revenue from the join fan-out."""
    feeds = Feeds(spark, data_dir)
    return keys.compute_lookup_fanout(feeds.staged, _lookup_keys(feeds))


LOOKUP_FANOUT_SQL = f"""
    WITH {_KEYS_CTE}
    SELECT lookup, key_value, count(*) AS n_listings, n_transactions,
           n_transactions * (count(*) - 1) AS n_surplus_rows, total_usd * (count(*) - 1) AS surplus_usd
    FROM used JOIN listed USING (lookup, key_value)
    GROUP BY lookup, key_value, n_transactions, total_usd HAVING count(*) > 1
"""


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily counts and revenue across staging, the fact table, the daily aggregate and the report rows."""
    feeds = Feeds(spark, data_dir)
    staged_df = materialize(
        feeds.staged.select("txn_id", "customer_id", "product_id", "date", "amount_usd")
    )
    return quality.reconcile_revenue(staged_df, build_facts(staged_df, feeds.lookups))


REVENUE_RECONCILIATION_SQL = f"""
    SELECT date, n_staged, staged_usd, n_fact, fact_usd, coalesce(n_agg, 0)::BIGINT AS n_agg,
           coalesce(agg_usd, 0) AS agg_usd, coalesce(n_report, 0) AS n_report, coalesce(report_usd, 0) AS report_usd
    FROM (SELECT date, count(*) AS n_staged, sum(amount_usd) AS staged_usd FROM ({STAGE_JOB_SQL}) GROUP BY date)
    JOIN (SELECT date, count(*) AS n_fact, sum(amount_usd) AS fact_usd FROM ({FACT_TRANSACTIONS_SQL}) GROUP BY date)
        USING (date)
    LEFT JOIN (
        SELECT date, sum(n_transactions) AS n_agg, sum(total_usd) AS agg_usd FROM ({AGG_DAILY_SQL}) GROUP BY date
    ) USING (date)
    LEFT JOIN (SELECT date, count(*) AS n_report, sum(amount_usd) AS report_usd FROM ({REPORT_ROWS_SQL}) GROUP BY date)
        USING (date)
"""


def implied_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each currency's applied rate with the rate implied by list prices to find missing or incorrect rates."""
    feeds = Feeds(spark, data_dir)
    return currencies.compute_implied_rates(
        join_products(feeds.cleaned, feeds.products, key_source=feeds.raw), feeds.rates
    )


IMPLIED_EXCHANGE_RATES_SQL = f"""
    WITH sales AS (
        SELECT currency, rate_to_usd, rate IS NULL AS rate_assumed, amount / price_list AS ticket
        FROM ({STAGE_JOB_SQL}) JOIN ({STAGE_PRODUCTS_SQL}) USING (product_id) LEFT JOIN ({RATES_SQL}) USING (currency)
        WHERE amount > 0 AND price_list > 0
    )
    SELECT *, CASE WHEN rate_to_usd / implied_rate > 1.25 THEN 'too_high'
                   WHEN rate_to_usd / implied_rate < 0.8 THEN 'too_low'
                   WHEN implied_rate IS NOT NULL THEN 'plausible' END AS verdict
    FROM (
        SELECT currency, count(*) AS n_sales, rate_to_usd, rate_assumed,
               (SELECT median(ticket * rate_to_usd) FROM sales WHERE NOT rate_assumed) / median(ticket) AS implied_rate
        FROM sales GROUP BY currency, rate_to_usd, rate_assumed
    )
"""
