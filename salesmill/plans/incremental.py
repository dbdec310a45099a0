"""Queries that run an initial load into a temporary warehouse, apply incremental feeds and return a stored table."""

from pyspark.sql import DataFrame, SparkSession

from salesmill import schemas
from salesmill.core.facts import build_facts
from salesmill.incremental import customers, transactions
from salesmill.incremental.changes import with_change_type
from salesmill.incremental.warehouse import Warehouse
from salesmill.plans import fragments as sql
from salesmill.plans.facts import AGG_DAILY_SQL, daily_aggregate_sql, facts_sql
from salesmill.plans.feeds import Feeds
from salesmill.plans.staging import FIELDS, STAGE_CUSTOMERS_SQL, staging_sql
from salesmill.sources.scratch import create_scratch_folder

_TRANSACTION_FEEDS = {"raw": "raw_transactions", "new": "new_transactions"}


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse scoped to the lifetime of the Spark application."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def merge_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new transactions into the staged table and return it with each row's source feed."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    for feed, table in _TRANSACTION_FEEDS.items():
        transactions.merge_lines(warehouse, feed, feeds.read(table), feeds.rates)
    return warehouse.staged()


MERGE_NEW_TRANSACTIONS_SQL = staging_sql(
    f"""
    SELECT feed, seq, {sql.present(*FIELDS, "note")}
    FROM (SELECT 'raw' AS feed, * FROM raw_transactions UNION ALL SELECT 'new', * FROM new_transactions)
    """,
    order="feed = 'new', seq",
)
NEW_ROWS_SQL = f"SELECT * FROM ({MERGE_NEW_TRANSACTIONS_SQL}) WHERE feed = 'new'"


def upsert_agg_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and late-arriving transactions into the daily aggregate and return it with each row's change type."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    for feed, table in _TRANSACTION_FEEDS.items():
        transactions.merge_lines(warehouse, feed, feeds.read(table), feeds.rates)
        transactions.upsert_agg_daily(
            warehouse, feed, build_facts(warehouse.staged(feed), feeds.lookups)
        )
    return with_change_type(warehouse.agg_daily, "new")


UPSERT_AGG_DAILY_SQL = f"""
    SELECT whole.*,
           CASE WHEN old.date IS NULL THEN 'inserted'
                WHEN new.date IS NULL THEN 'unchanged'
                ELSE 'updated' END AS change
    FROM ({daily_aggregate_sql(facts_sql(MERGE_NEW_TRANSACTIONS_SQL))}) whole
    LEFT JOIN ({AGG_DAILY_SQL}) old USING (date, region, country, category)
    LEFT JOIN ({daily_aggregate_sql(facts_sql(NEW_ROWS_SQL))}) new USING (date, region, country, category)
"""


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected records into the customer table and return it with each row's change type."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    customers.load_customers(warehouse, feeds.read("raw_customers"))
    customers.upsert_customers(
        warehouse,
        "updates",
        customers.get_latest_updates(feeds.read("customer_updates")),
    )
    return with_change_type(warehouse.customers, "updates")


UPSERT_CUSTOMERS_SQL = f"""
    WITH stored AS ({STAGE_CUSTOMERS_SQL}),
    latest_records AS (
        SELECT * FROM customer_updates WHERE customer_id NOT IN ({sql.NULL_MARKERS})
        QUALIFY seq = max(seq) OVER (PARTITION BY customer_id)
    ),
    latest AS ({STAGE_CUSTOMERS_SQL.replace("raw_customers", "latest_records")})
    SELECT *, 'unchanged' AS change FROM stored ANTI JOIN latest USING (customer_id)
    UNION ALL SELECT *, 'updated' FROM latest SEMI JOIN stored USING (customer_id)
    UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN stored USING (customer_id)
"""


def restate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the fact table and daily aggregate for the customer updates, and return the fact table."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    transactions.append_facts(warehouse, "raw", feeds.facts)
    transactions.upsert_agg_daily(warehouse, "raw", warehouse.facts.read())
    latest_updates_df = customers.get_latest_updates(feeds.read("customer_updates"))
    customers.restate_facts(warehouse, "updates", latest_updates_df, feeds.lookups)
    return warehouse.facts.read().select(*schemas.FACTS)


RESTATE_FACTS_SQL = facts_sql(customers=UPSERT_CUSTOMERS_SQL)
