"""Customer analytics queries: cohorts, marketing sources, revenue concentration and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.analytics import baskets, customers
from salesmill.plans.facts import REPORT_ROWS_SQL
from salesmill.plans.feeds import Feeds
from salesmill.plans.staging import STAGE_CUSTOMERS_SQL, STAGE_JOB_SQL


def signup_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new customers per signup month and flag the latest five cohorts."""
    return customers.signup_cohorts(Feeds(spark, data_dir).customers)


SIGNUP_COHORTS_SQL = f"""
    SELECT signup_month, count(*) AS n_customers, row_number() OVER (ORDER BY signup_month) AS position,
           row_number() OVER (ORDER BY signup_month DESC) <= 5 AS is_latest
    FROM ({STAGE_CUSTOMERS_SQL}) WHERE signup_month IS NOT NULL GROUP BY signup_month
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyer counts, retention and revenue for each signup cohort."""
    feeds = Feeds(spark, data_dir)
    return customers.compute_cohort_retention(feeds.staged, feeds.customers)


COHORT_RETENTION_SQL = f"""
    SELECT signup_month, date_diff('month', (signup_month || '-01')::DATE, date_trunc('month', date)) AS month_offset,
           cohort_size, count(DISTINCT customer_id) AS n_buyers, n_buyers / cohort_size AS retention,
           sum(amount_usd) AS total_usd
    FROM ({STAGE_JOB_SQL}) JOIN (
        SELECT customer_id, min(c.signup_month) AS signup_month,
               count(*) OVER (PARTITION BY min(c.signup_month)) AS cohort_size
        FROM ({STAGE_CUSTOMERS_SQL}) c WHERE customer_id IS NOT NULL GROUP BY customer_id
    ) USING (customer_id)
    WHERE month_offset >= 0 GROUP BY 1, 2, 3
"""


def marketing_source_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize conversions, time to first purchase and revenue per customer by marketing source."""
    feeds = Feeds(spark, data_dir)
    return customers.summarize_marketing_sources(feeds.staged, feeds.customers)


MARKETING_SOURCE_VALUE_SQL = f"""
    SELECT marketing_source, count(*) AS n_customers, count(*) FILTER (n > 0) AS n_buyers,
           count(*) FILTER (n > 1) AS n_repeat_buyers, sum(usd) AS paid_usd, avg(usd) AS usd_per_customer,
           median(days::DOUBLE) FILTER (days >= 0) AS median_days_to_buy
    FROM (
        SELECT marketing_source, count(seq) AS n, coalesce(sum(amount_usd), 0) AS usd,
               min(date) - signup_ts::DATE AS days
        FROM (
            SELECT * FROM ({STAGE_CUSTOMERS_SQL}) WHERE customer_id IS NOT NULL
            QUALIFY row_number() OVER (
                PARTITION BY customer_id ORDER BY signup_ts NULLS LAST, marketing_source NULLS LAST
            ) = 1
        )
        LEFT JOIN (SELECT * FROM ({STAGE_JOB_SQL}) WHERE status = 'paid') USING (customer_id)
        GROUP BY customer_id, marketing_source, signup_ts
    )
    GROUP BY marketing_source
"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue share by customer percentile, highest spenders first."""
    return customers.revenue_concentration(Feeds(spark, data_dir).staged)


REVENUE_CONCENTRATION_SQL = f"""
    SELECT percentile, count(*) AS n_customers, sum(usd) AS total_usd,
           sum(sum(usd)) OVER (ORDER BY percentile) / nullif(sum(sum(usd)) OVER (), 0) AS cumulative_share
    FROM (
        SELECT sum(amount_usd) AS usd,
               (row_number() OVER (ORDER BY sum(amount_usd) DESC) - 1) * 100 // count(*) OVER () + 1 AS percentile
        FROM ({STAGE_JOB_SQL}) GROUP BY customer_id
    )
    GROUP BY percentile
"""

_CUSTOMER_CATEGORIES_CTE = f"""
    owned AS (SELECT DISTINCT customer_id, category FROM ({REPORT_ROWS_SQL})),
    everyone AS (SELECT count(DISTINCT customer_id) AS n FROM owned)
"""


def category_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence, lift and cross-sell prospect counts for category pairs bought by the same customers."""
    return baskets.category_cross_sell(Feeds(spark, data_dir).report_rows)


CATEGORY_CROSS_SELL_SQL = f"""
    WITH {_CUSTOMER_CATEGORIES_CTE}, sized AS (SELECT *, count(*) OVER (PARTITION BY category) AS n FROM owned)
    SELECT a.category, b.category AS other_category, count(*) AS n_both, count(*) / a.n AS confidence,
           count(*) / a.n / (b.n / (FROM everyone)) AS lift, a.n - count(*) AS n_prospects
    FROM sized a JOIN sized b ON a.customer_id = b.customer_id AND a.category <> b.category
    GROUP BY a.category, b.category, a.n, b.n
"""


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates: frequent category itemsets with at least 2% support and at least five buyers."""
    return baskets.find_frequent_category_sets(Feeds(spark, data_dir).report_rows)


FREQUENT_CATEGORY_SETS_SQL = f"""
    WITH RECURSIVE {_CUSTOMER_CATEGORIES_CTE},
    holders AS (
        SELECT DISTINCT customer_id, []::VARCHAR[] AS categories FROM owned
        UNION ALL
        SELECT customer_id, list_append(h.categories, category) AS grown
        FROM holders h JOIN owned USING (customer_id)
        WHERE len(h.categories) = 0 OR category > h.categories[-1]
        QUALIFY count(*) OVER (PARTITION BY grown) * 50 >= greatest((FROM everyone), 250)
    )
    SELECT categories, len(categories) AS set_size, count(*) AS n_buyers, count(*) / (FROM everyone) AS support
    FROM holders WHERE len(categories) > 0 GROUP BY categories
"""
