"""Data quality queries that count duplicates, nulls, invalid values and late-arriving rows in the feeds."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.analytics import lateness, quality
from salesmill.functions.missing import nullify_markers
from salesmill.operators.dedup import count_duplicates
from salesmill.operators.profiling import count_nulls, stack
from salesmill.plans import fragments as sql
from salesmill.plans.feeds import Feeds
from salesmill.plans.staging import (
    DEFECT_SQL,
    FIRST_LINES_SQL,
    LINES_SQL,
    OUTCOMES_SQL,
    REGION_LOOKUP_SQL,
    STAGE_CUSTOMERS_SQL,
    STAGE_JOB_SQL,
    STAGE_PRODUCTS_SQL,
    null_counts_sql,
)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates by key in the transactions and in each lookup table, where they cause join fan-out."""
    feeds = Feeds(spark, data_dir)
    counts = {
        "raw_transactions": count_duplicates(nullify_markers(feeds.raw), "txn_id"),
        "raw_customers": count_duplicates(feeds.customers, "customer_id"),
        "raw_products": count_duplicates(feeds.products, "product_id"),
        "country_region": count_duplicates(feeds.regions, "country"),
    }
    return stack(counts, "table_name")


DUPLICATE_COUNT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table_name}' AS table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(*) AS n_keys,
           n_rows - n_keys AS n_surplus, count(*) FILTER (n > 1) AS n_repeated_keys
    FROM (SELECT count(*) AS n FROM ({source_sql}) GROUP BY {key})
    """
    for table_name, source_sql, key in (
        ("raw_transactions", LINES_SQL, "txn_id"),
        ("raw_customers", STAGE_CUSTOMERS_SQL, "customer_id"),
        ("raw_products", STAGE_PRODUCTS_SQL, "product_id"),
        ("country_region", REGION_LOOKUP_SQL, "country"),
    )
)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the critical columns of deduplicated transactions and in the customer country column."""
    feeds = Feeds(spark, data_dir)
    counts = {
        "raw_transactions": quality.count_critical_nulls(feeds.raw),
        "raw_customers": count_nulls(
            nullify_markers(feeds.read("raw_customers")), ["country"]
        ),
    }
    return stack(counts, "table_name")


NULL_PROFILE_SQL = " UNION ALL ".join(
    (
        null_counts_sql(
            "raw_transactions",
            f"SELECT customer_id, product_id, ts, amount FROM ({FIRST_LINES_SQL})",
        ),
        null_counts_sql(
            "raw_customers", f"SELECT {sql.present('country')} FROM raw_customers"
        ),
    )
)


def row_count_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transaction rows retained and dropped at each cleaning step."""
    return quality.row_count_funnel(Feeds(spark, data_dir).raw)


ROW_COUNT_FUNNEL_SQL = f"""
    SELECT position::BIGINT AS position, stage,
           ((SELECT count(*) FROM raw_transactions) - sum(count(seq)) OVER (ORDER BY position))::BIGINT AS n_rows,
           count(seq) AS n_dropped
    FROM (
        VALUES (1, 'raw', NULL), (2, 'deduplicated', 'duplicate'), (3, 'critical_filled', 'critical_null'),
               (4, 'timestamp_valid', 'bad_timestamp'), (5, 'amount_valid', 'bad_amount')
    ) steps(position, stage, outcome)
    LEFT JOIN ({OUTCOMES_SQL}) USING (outcome)
    GROUP BY steps.position, stage
"""


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per normalised status, before rows with invalid timestamps or amounts are dropped."""
    return quality.count_statuses(Feeds(spark, data_dir).first)


STATUS_COUNTS_SQL = f"""
    SELECT status, count(*) AS n_transactions, row_number() OVER (ORDER BY count(*) DESC, status) AS position
    FROM (SELECT {sql.STATUS} AS status FROM ({OUTCOMES_SQL}) WHERE outcome NOT IN ('duplicate', 'critical_null'))
    GROUP BY status
"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each duplicated transaction ID, report whether its rows conflict and keeping the first loses a valid row."""
    return quality.duplicate_conflicts(Feeds(spark, data_dir).raw)


DUPLICATE_CONFLICTS_SQL = f"""
    SELECT txn_id, count(*) AS n_copies,
           count(DISTINCT [customer_id, product_id, ts, amount, currency, status]) AS n_versions,
           min(seq) AS first_seq, min(seq) FILTER ({DEFECT_SQL} IS NULL) AS first_valid_seq,
           coalesce(first_valid_seq > first_seq, false) AS valid_copy_lost
    FROM ({LINES_SQL}) WHERE txn_id IS NOT NULL GROUP BY txn_id HAVING count(*) > 1
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transaction arrival delays in days, to size the lookback window for incremental loads."""
    return lateness.summarize_late_arrivals(Feeds(spark, data_dir).staged)


LATE_ARRIVALS_SQL = f"""
    SELECT days_late, count(*) AS n_transactions, sum(amount_usd) AS total_usd,
           sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS cumulative_share
    FROM (SELECT (max(date) OVER (ORDER BY seq) - date)::BIGINT AS days_late, amount_usd FROM ({STAGE_JOB_SQL}))
    GROUP BY days_late
"""
