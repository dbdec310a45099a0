"""Staging-phase queries for the cleaned feeds and quarantined records."""

from pyspark.sql import DataFrame, SparkSession

from salesmill import schemas
from salesmill.analytics.currencies import compare_rate_sets
from salesmill.jobs import layout, raw_folder, stage
from salesmill.jobs.extract import extract, profile_tables
from salesmill.plans import fragments as sql
from salesmill.plans.feeds import EXPORT_RULES, Feeds
from salesmill.sources import files
from salesmill.sources.parquet_tables import read_parquet
from salesmill.sources.scratch import create_scratch_folder, scratch_scope

_STAGED_FEEDS = ("raw_transactions", "raw_customers", "raw_products", "exchange_rates")

FIELDS = ("txn_id", "customer_id", "product_id", "ts", "amount", "currency", "status")
LINES_SQL = f"SELECT seq, {sql.present(*FIELDS, 'note')} FROM raw_transactions"
RATES_SQL = f"SELECT currency, {sql.number('rate_to_usd')} AS rate FROM exchange_rates"
FIRST_LINES_SQL = f"SELECT * FROM ({LINES_SQL}) QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY seq) = 1"
DEFECT_SQL = f"""
    CASE WHEN customer_id IS NULL OR product_id IS NULL OR ts IS NULL OR amount IS NULL THEN 'critical_null'
         WHEN {sql.timestamp("ts")} IS NULL THEN 'bad_timestamp'
         WHEN {sql.amount("amount")} IS NULL THEN 'bad_amount' END
"""
OUTCOMES_SQL = f"""
    SELECT *, if(seq > min(seq) OVER (PARTITION BY txn_id), 'duplicate', coalesce({DEFECT_SQL}, 'kept')) AS outcome
    FROM ({LINES_SQL})
"""


def staging_sql(
    source_sql: str = LINES_SQL,
    order: str = "seq",
    ts: str = sql.timestamp("ts"),
    amount: str = sql.amount("amount"),
) -> str:
    """Build DuckDB SQL that stages ``source_sql``. Missing-value markers must already be converted to null."""
    return f"""
        SELECT typed.*, coalesce(rate, 1) AS rate_to_usd, amount * coalesce(rate, 1) AS amount_usd, ts::DATE AS date
        FROM (
            SELECT * REPLACE ({ts} AS ts, {amount} AS amount, {sql.STATUS} AS status)
            FROM ({source_sql})
            QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY {order}) = 1
        ) typed
        LEFT JOIN ({RATES_SQL}) rates ON typed.currency = rates.currency
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND ts IS NOT NULL AND amount IS NOT NULL
    """


def stage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging phase on CSV exports of the feeds and return the staged transactions."""
    staging_dir = create_scratch_folder(spark, "staging")
    with scratch_scope():
        stage.run_stage(
            spark,
            Feeds(spark, data_dir).as_raw_folder(*_STAGED_FEEDS),
            staging_dir,
            EXPORT_RULES,
        )
    return read_parquet(spark, files.join_path(staging_dir, layout.STAGED_TRANSACTIONS))


STAGE_JOB_SQL = staging_sql()


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return customers with null countries filled, signup timestamps parsed and the signup month added."""
    staging_dir = create_scratch_folder(spark, "staging")
    stage.write_staged_customers(
        Feeds(spark, data_dir).read("raw_customers"), staging_dir
    )
    return read_parquet(spark, files.join_path(staging_dir, layout.STAGED_CUSTOMERS))


STAGE_CUSTOMERS_SQL = f"""
    SELECT *, strftime(signup_ts, '%Y-%m') AS signup_month
    FROM (
        SELECT * REPLACE (coalesce(country, 'Unknown') AS country, {sql.timestamp("signup_ts")} AS signup_ts)
        FROM (SELECT {sql.present(*schemas.CUSTOMER_FIELDS)} FROM raw_customers)
    )
"""


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return products with the list price parsed as a number."""
    staging_dir = create_scratch_folder(spark, "staging")
    stage.write_staged_products(
        Feeds(spark, data_dir).read("raw_products"), staging_dir
    )
    return read_parquet(spark, files.join_path(staging_dir, layout.STAGED_PRODUCTS))


STAGE_PRODUCTS_SQL = f"""
    SELECT {sql.present("product_id", "category")}, {sql.number("price_list")} AS price_list FROM raw_products
"""


def region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the country-to-region lookup from CSV, treating the region ``NA`` as North America rather than null."""
    return raw_folder.read_region_lookup(
        spark, Feeds(spark, data_dir).as_raw_folder("country_region")
    )


LOOKUP_NULL_MARKERS = "'', 'NULL', 'N/A', 'n/a', 'NaN'"
REGION_LOOKUP_SQL = f"""
    SELECT country, CASE region WHEN 'NA' THEN 'NORTHAMERICA' ELSE coalesce(region, 'Unknown') END AS region
    FROM (SELECT {sql.present("country", "region", markers=LOOKUP_NULL_MARKERS)} FROM country_region)
"""


def extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feeds, run the extract phase, and return row and null counts for each extracted column."""
    feeds = Feeds(spark, data_dir)
    staging_dir = create_scratch_folder(spark, "staging")
    stage.write_staging(
        feeds.raw,
        feeds.read("raw_customers"),
        feeds.read("raw_products"),
        feeds.rates,
        staging_dir,
    )
    return profile_tables(
        extract(spark, staging_dir, feeds.as_raw_folder("country_region"))
    )


def null_counts_sql(table_name: str, source_sql: str) -> str:
    """Build DuckDB SQL that counts rows and nulls for each column of ``source_sql``."""
    return f"""
        SELECT '{table_name}' AS table_name, column_name, n_rows, n_rows - n_values AS n_null
        FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM ({source_sql}))
        UNPIVOT (n_values FOR column_name IN (* EXCLUDE (n_rows)))
    """


EXTRACT_JOB_SQL = f"""
    {null_counts_sql("transactions", STAGE_JOB_SQL)} UNION ALL {null_counts_sql("customers", STAGE_CUSTOMERS_SQL)}
    UNION ALL {null_counts_sql("products", STAGE_PRODUCTS_SQL)}
    UNION ALL {null_counts_sql("country_region", REGION_LOOKUP_SQL)}
"""


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every record that staging rejects, with the first rule it failed."""
    return stage.write_quarantine(
        Feeds(spark, data_dir).raw, create_scratch_folder(spark, "staging")
    )


REJECTED_TRANSACTIONS_SQL = f"""
    SELECT raw_transactions.* EXCLUDE (note), outcome AS reason
    FROM raw_transactions JOIN ({OUTCOMES_SQL}) outcomes ON raw_transactions.seq = outcomes.seq
    WHERE outcome <> 'kept'
"""


def fx_rates_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue per currency under the delivered FX rates and the defaults used when there is no rates file."""
    feeds = Feeds(spark, data_dir)
    default_rates_df = raw_folder.read_rates(spark, create_scratch_folder(spark, "raw"))
    return compare_rate_sets(
        feeds.cleaned, {"file": feeds.rates, "default": default_rates_df}
    )


FX_RATES_OR_DEFAULT_SQL = f"""
    WITH rates AS (
        SELECT 'file' AS rate_source, * FROM ({RATES_SQL})
        UNION ALL SELECT 'default', * FROM (VALUES ('USD', 1.0), ('EUR', 1.08), ('MXN', 0.058), ('BRL', 0.18))
    )
    SELECT rate_source, currency, coalesce(rate, 1) AS rate_to_usd, rate IS NULL AS rate_assumed,
           count(*) AS n_transactions, sum(amount) AS total_amount, sum(amount * coalesce(rate, 1)) AS total_usd
    FROM (SELECT unnest(['file', 'default']) AS rate_source, currency, amount FROM ({STAGE_JOB_SQL}))
    LEFT JOIN rates USING (rate_source, currency)
    GROUP BY rate_source, currency, rate
"""
