"""Queries that replay a feed through a streaming job, restart the job partway, and return its output table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from salesmill import schemas
from salesmill.core.facts import build_facts
from salesmill.core.lookups import Lookups
from salesmill.incremental.customers import correct_customers, load_customers
from salesmill.incremental.outputs import publish_warehouse
from salesmill.incremental.transactions import append_facts, load_feed, merge_lines
from salesmill.jobs.publish import reconcile_published
from salesmill.plans.delivered import CSV_SCAN_SQL
from salesmill.plans.facts import AGG_DAILY_SQL, facts_sql
from salesmill.plans.feeds import Feeds
from salesmill.plans.incremental import (
    MERGE_NEW_TRANSACTIONS_SQL,
    NEW_ROWS_SQL,
    UPSERT_CUSTOMERS_SQL,
    create_temp_warehouse,
)
from salesmill.plans.staging import OUTCOMES_SQL, STAGE_JOB_SQL
from salesmill.sources.scratch import create_scratch_folder
from salesmill.streaming import delivered, monitors, transactions
from salesmill.streaming.batches import estimate_state_partitions
from salesmill.streaming.replay import (
    StartJob,
    assign_delivery_by_hash,
    assign_delivery_by_seq,
    replay,
)

# The feed arrives in three deliveries, and the job is stopped and resumed after the first.
DELIVERIES = 3
RUNS = ([0], range(1, DELIVERIES))


def _replay_in_order(feeds: Feeds, name: str, start_job: StartJob) -> None:
    """Replay a transaction feed in ``seq`` order. State partitions are sized for the IDs in the larger, raw feed."""
    feed_df = feeds.read(name)
    replay(
        feed_df,
        assign_delivery_by_seq(feed_df, DELIVERIES),
        RUNS,
        start_job,
        estimate_state_partitions(feeds.raw),
    )


def stream_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files, parsing each with its own header, and return the landing table."""
    landing_zone = delivered.LandingZone(spark, create_scratch_folder(spark, "landing"))
    replay(
        Feeds(spark, data_dir).read("csv_lines"),
        assign_delivery_by_hash("file_name", DELIVERIES),
        RUNS,
        lambda stream, options: delivered.stream_file_lines(
            stream, landing_zone, options
        ),
    )
    return landing_zone.records.read().select(*delivered.RECORD_SCHEMA)


STREAM_CSV_FILES_SQL = CSV_SCAN_SQL


def stream_stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the transaction stream and return the staged table."""
    feeds = Feeds(spark, data_dir)
    table = transactions.staged_table(spark, create_scratch_folder(spark, "staged"))
    _replay_in_order(
        feeds,
        "raw_transactions",
        lambda stream, options: transactions.stream_staging(
            stream, feeds.rates, table, options
        ),
    )
    return table.read().select(*schemas.STAGED_TRANSACTIONS)


STREAM_STAGE_TRANSACTIONS_SQL = STAGE_JOB_SQL


def stream_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stream of new transactions, append them to the fact table, and return that table."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    merge_lines(warehouse, "raw", feeds.raw, feeds.rates)
    append_facts(warehouse, "raw", build_facts(warehouse.staged(), feeds.lookups))
    _replay_in_order(
        feeds,
        "new_transactions",
        lambda stream, options: transactions.stream_facts(
            stream, feeds.rates, feeds.lookups, warehouse, options
        ),
    )
    return warehouse.facts.read().select(*schemas.FACTS)


STREAM_FACT_TRANSACTIONS_SQL = facts_sql(MERGE_NEW_TRANSACTIONS_SQL)


def stream_agg_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all transactions, including late-arriving ones, and return the daily aggregate table."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    _replay_in_order(
        feeds,
        "raw_transactions",
        lambda stream, options: transactions.stream_agg_daily(
            stream, feeds.rates, feeds.lookups, warehouse, options
        ),
    )
    return warehouse.agg_daily.read().select(*schemas.AGG_DAILY)


STREAM_AGG_DAILY_SQL = AGG_DAILY_SQL


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final running counts of valid, duplicate and invalid records per currency."""
    feeds = Feeds(spark, data_dir)
    table = monitors.quality_table(spark, create_scratch_folder(spark, "quality"))
    _replay_in_order(
        feeds,
        "raw_transactions",
        lambda stream, options: monitors.stream_quality_counts(stream, table, options),
    )
    return table.read().select(*monitors.QUALITY_COUNTS_SCHEMA)


STREAM_QUALITY_COUNTS_SQL = (
    f"SELECT currency, outcome, count(*) AS n_lines FROM ({OUTCOMES_SQL}) GROUP BY ALL"
)


def stream_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue from the transaction stream in 24-hour windows that slide every six hours."""
    feeds = Feeds(spark, data_dir)
    table = monitors.rolling_sales_table(spark, create_scratch_folder(spark, "rolling"))
    _replay_in_order(
        feeds,
        "raw_transactions",
        lambda stream, options: monitors.stream_rolling_sales(
            stream, feeds.rates, table, options
        ),
    )
    return table.read().select(*monitors.ROLLING_SALES_SCHEMA)


STREAM_ROLLING_SALES_SQL = f"""
    SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS n_transactions,
           sum(amount_usd) AS total_usd, max(amount_usd) AS max_usd
    FROM (
        SELECT date + to_hours((hour(ts) // 6 - unnest(range(4))) * 6) AS window_start, amount_usd
        FROM ({STAGE_JOB_SQL})
    )
    GROUP BY window_start
"""


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for streamed transactions whose amount exceeds their currency's historical 95th percentile."""
    feeds = Feeds(spark, data_dir)
    history = create_temp_warehouse(spark)
    table = monitors.alerts_table(spark, create_scratch_folder(spark, "alerts"))
    merge_lines(history, "raw", feeds.raw, feeds.rates)
    _replay_in_order(
        feeds,
        "new_transactions",
        lambda stream, options: monitors.stream_outlier_alerts(
            stream, feeds.rates, history, table, options
        ),
    )
    return table.read().select(*monitors.ALERTS_SCHEMA)


STREAM_OUTLIER_ALERTS_SQL = f"""
    SELECT seq, txn_id, ts, new.currency, amount, amount_usd, threshold
    FROM ({NEW_ROWS_SQL}) new
    JOIN (SELECT currency, quantile_cont(amount, 0.95) AS threshold FROM ({STAGE_JOB_SQL}) GROUP BY currency) history
      ON new.currency IS NOT DISTINCT FROM history.currency
    WHERE amount > threshold
"""


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile published facts and daily totals after a streaming load, customer corrections and a redelivery."""
    feeds = Feeds(spark, data_dir)
    warehouse = create_temp_warehouse(spark)
    output_dir = create_scratch_folder(spark, "output")

    def get_lookups() -> Lookups:
        return replace(feeds.lookups, customers=warehouse.customers.read())

    load_customers(warehouse, feeds.read("raw_customers"))
    load_feed(warehouse, "raw", feeds.raw, feeds.rates, get_lookups())
    _replay_in_order(
        feeds,
        "new_transactions",
        lambda stream, options: transactions.stream_warehouse(
            stream, feeds.rates, get_lookups(), warehouse, options
        ),
    )
    correct_customers(
        warehouse, "updates", feeds.read("customer_updates"), get_lookups()
    )
    load_feed(
        warehouse,
        "sent again",
        feeds.read("new_transactions"),
        feeds.rates,
        get_lookups(),
    )
    publish_warehouse(warehouse, output_dir, compress=True)
    return reconcile_published(spark, output_dir)


INCREMENTAL_REFRESH_SQL = f"""
    SELECT date, region, country, category, count(*) AS n_facts, sum(amount_usd) AS fact_usd,
           CASE WHEN country IS NOT NULL AND category IS NOT NULL THEN count(txn_id) END AS n_transactions,
           CASE WHEN country IS NOT NULL AND category IS NOT NULL THEN sum(amount_usd) END AS total_usd
    FROM ({facts_sql(MERGE_NEW_TRANSACTIONS_SQL, UPSERT_CUSTOMERS_SQL)}) GROUP BY date, region, country, category
"""
