"""Staging phase: clean the raw feeds, write them as Parquet and profile the result."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmill.analytics.charts import AMOUNT_QUANTILES, OUTLIER_QUANTILE
from salesmill.analytics.customers import signup_cohorts
from salesmill.analytics.reports import daily_sales, sales_cube
from salesmill.core.extras import ExtraColumns
from salesmill.core.lookups import stage_customers, stage_products
from salesmill.core.transactions import (
    CRITICAL_FIELDS,
    DEFECTS,
    STANDARD_RULES,
    CleaningRules,
    convert_to_usd,
    deduplicate_lines,
    get_rejected_lines,
    filter_valid_lines,
)
from salesmill.functions.missing import nullify_marker
from salesmill.functions.quoting import quote_string_literals
from salesmill.functions.status import UNKNOWN_STATUS
from salesmill.jobs import layout, raw_folder
from salesmill.jobs.counting import Counts, write_with_metrics
from salesmill.operators.quantiles import (
    count_above_quantile,
    describe,
    frequency_table,
)
from salesmill.schemas import CUSTOMER_FIELDS, RAW_PRODUCTS, TRANSACTION_FIELDS
from salesmill.session import run_concurrently
from salesmill.sources import files
from salesmill.sources.parquet_tables import read_parquet, write_parquet
from salesmill.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


def write_staged_transactions(
    raw_df: DataFrame,
    rates: DataFrame,
    staging_dir: str,
    rules: CleaningRules = STANDARD_RULES,
) -> Counts:
    """Clean the raw transactions and overwrite their staging table.

    Returns counts taken after deduplication: rows rejected per defect, rows staged, nulls per critical field and
    rows per status.
    """
    path = files.join_path(staging_dir, layout.STAGED_TRANSACTIONS)
    # Flag missing values before parsing, which also turns malformed values into nulls.
    null_flags = {
        f"_null_{name}": nullify_marker(name).isNull() for name in CRITICAL_FIELDS
    }
    extras = ExtraColumns(raw_df, [*TRANSACTION_FIELDS, "seq"])
    lines = convert_to_usd(
        deduplicate_lines(
            extras.hidden(rules.type_extras).withColumns(null_flags), rules
        ),
        rates,
        rules,
    )
    conditions = {
        **{defect: f"defect = '{defect}'" for defect in DEFECTS},
        "transactions_staged": "defect IS NULL",
        **{flag.removeprefix("_"): flag for flag in null_flags},
        **{
            f"status_{status}": f"status = {quote_string_literals([status])} AND defect IS DISTINCT FROM 'critical_null'"
            for status in (*rules.status_spellings, UNKNOWN_STATUS)
        },
    }

    def write_valid_lines(df: DataFrame) -> None:
        write_parquet(extras.restore(filter_valid_lines(df).drop(*null_flags)), path)

    counts = write_with_metrics(lines, conditions, write_valid_lines)
    log.info("Staged transactions: %s", counts)
    if counts["bad_timestamp"] > counts["transactions_staged"]:
        log.warning(
            "Most sale times do not have the layout %s",
            " or ".join(rules.timestamp_layouts),
        )
    return counts


def write_staged_customers(
    raw_df: DataFrame, staging_dir: str, rules: CleaningRules = STANDARD_RULES
) -> Counts:
    """Overwrite the customers staging table and return the counts of rows read and missing countries filled."""
    path = files.join_path(staging_dir, layout.STAGED_CUSTOMERS)
    extras = ExtraColumns(raw_df, CUSTOMER_FIELDS)
    flagged_df = extras.hidden(rules.type_extras).withColumn(
        "_no_country", nullify_marker("country").isNull()
    )
    conditions = {"customers_read": "true", "countries_filled": "_no_country"}
    staged_df = stage_customers(flagged_df, rules.signup_layouts)
    counts = write_with_metrics(
        staged_df,
        conditions,
        lambda df: write_parquet(extras.restore(df.drop("_no_country")), path),
    )
    log.info("Staged customers: %s", counts)
    return counts


def write_staged_products(
    raw_df: DataFrame, staging_dir: str, rules: CleaningRules = STANDARD_RULES
) -> Counts:
    """Overwrite the products staging table and return the counts of rows read and rows with a null price."""
    path = files.join_path(staging_dir, layout.STAGED_PRODUCTS)
    conditions = {
        "products_read": "true",
        "products_without_price": "price_list IS NULL",
    }
    extras = ExtraColumns(raw_df, list(RAW_PRODUCTS))
    staged_df = stage_products(extras.hidden(rules.type_extras))
    counts = write_with_metrics(
        staged_df, conditions, lambda df: write_parquet(extras.restore(df), path)
    )
    log.info("Staged products: %s", counts)
    return counts


def write_staging(
    transactions: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    rates: DataFrame,
    staging_dir: str,
    rules: CleaningRules = STANDARD_RULES,
) -> Counts:
    """Overwrite all three staging tables concurrently from the raw feeds and return their combined counts."""
    writers = {
        "transactions": lambda: write_staged_transactions(
            transactions, rates, staging_dir, rules
        ),
        "customers": lambda: write_staged_customers(customers, staging_dir, rules),
        "products": lambda: write_staged_products(products, staging_dir, rules),
    }
    counts_by_table = run_concurrently(transactions.sparkSession, writers)
    return {
        name: count
        for counts in counts_by_table.values()
        for name, count in counts.items()
    }


def write_quarantine(
    raw_df: DataFrame, staging_dir: str, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Overwrite the quarantine table with the transaction lines that staging rejects, and return it."""
    return write_parquet(
        get_rejected_lines(raw_df, rules),
        files.join_path(staging_dir, layout.REJECTED_TRANSACTIONS),
    )


def write_profile(spark: SparkSession, staging_dir: str) -> None:
    """Overwrite the tables under ``profile``: amount summaries, outliers, daily totals and signup cohorts."""
    transactions = read_parquet(
        spark, files.join_path(staging_dir, layout.STAGED_TRANSACTIONS)
    )
    customers = read_parquet(
        spark, files.join_path(staging_dir, layout.STAGED_CUSTOMERS)
    )

    def write_table(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return write_parquet(
            build(), files.join_path(staging_dir, layout.PROFILE, name)
        )

    local_amount_freqs, usd_amount_freqs, daily_sales_df = run_concurrently(
        spark,
        {
            "local": lambda: frequency_table(transactions, "amount"),
            "usd": lambda: frequency_table(transactions, "amount_usd"),
            "daily": lambda: write_table(
                "daily_sales", lambda: daily_sales(sales_cube(transactions, "date"))
            ),
        },
    ).values()
    builders = {
        "describe_amount": lambda: describe(local_amount_freqs, AMOUNT_QUANTILES),
        "outlier_count": lambda: count_above_quantile(
            local_amount_freqs, OUTLIER_QUANTILE
        ),
        "describe_amount_usd": lambda: describe(usd_amount_freqs),
        "describe_daily_sales": lambda: describe(
            frequency_table(daily_sales_df, "total_usd")
        ),
        "signup_cohorts": lambda: signup_cohorts(customers),
    }
    run_concurrently(
        spark,
        {name: partial(write_table, name, build) for name, build in builders.items()},
    )
    log.info("Profile written to %s", files.join_path(staging_dir, layout.PROFILE))


def run_stage(
    spark: SparkSession,
    raw_dir: str,
    staging_dir: str,
    rules: CleaningRules = STANDARD_RULES,
) -> Counts:
    """Stage the CSV feeds from ``raw_dir`` into ``staging_dir`` and return the row counts.

    Raises:
        FileNotFoundError: If the transactions, customers or products feed is missing. Raised before any write.
            Missing exchange rates fall back to the default rates.
    """
    readers = {
        "transactions": lambda: raw_folder.open_transactions(spark, raw_dir),
        "customers": lambda: raw_folder.read_customers(spark, raw_dir),
        "products": lambda: raw_folder.read_products(spark, raw_dir),
        "rates": lambda: raw_folder.read_rates(spark, raw_dir),
    }
    required_feeds = (
        layout.RAW_TRANSACTIONS,
        layout.RAW_CUSTOMERS,
        layout.RAW_PRODUCTS,
    )
    files.require_paths(
        spark, *(files.join_path(raw_dir, name) for name in required_feeds)
    )
    with scratch_scope():
        transaction_feed, *lookups = run_concurrently(spark, readers).values()
        counts = write_staging(
            transaction_feed.rows_in_order(rules.order_column),
            *lookups,
            staging_dir,
            rules,
        )
        write_profile(spark, staging_dir)
    n_duplicates = (
        transaction_feed.n_rows
        - counts["transactions_staged"]
        - sum(counts[defect] for defect in DEFECTS)
    )
    log.info(
        "Read %d transaction lines, %d of them duplicates",
        transaction_feed.n_rows,
        n_duplicates,
    )
    return {
        "transactions_read": transaction_feed.n_rows,
        "duplicate": n_duplicates,
        **counts,
    }
