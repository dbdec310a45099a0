"""Readers for the raw CSV feeds. Each feed is a file or a directory of files; only the exchange rates are optional."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from salesmill.analytics.layouts import infer_timestamp_format
from salesmill.core.lookups import build_region_lookup, stage_rates
from salesmill.core.transactions import CleaningRules
from salesmill.jobs import layout
from salesmill.schemas import TRANSACTION_FIELDS
from salesmill.sources import files
from salesmill.sources.csv_tables import CsvTable, read_csv
from salesmill.sources.rates import read_rates_or_default

log = logging.getLogger(__name__)


def open_transactions(spark: SparkSession, raw_dir: str) -> CsvTable:
    """Open the transaction feed, validating it and counting its rows."""
    return CsvTable(
        spark, files.join_path(raw_dir, layout.RAW_TRANSACTIONS), TRANSACTION_FIELDS
    )


def read_transactions(
    spark: SparkSession, raw_dir: str, order_column: str | None = None
) -> DataFrame:
    """Read the transaction lines as strings, with ``seq`` taken from ``order_column`` if given, else file order."""
    return open_transactions(spark, raw_dir).rows_in_order(order_column)


def read_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the customer rows as strings."""
    return read_csv(
        spark,
        files.join_path(raw_dir, layout.RAW_CUSTOMERS),
        ["customer_id", "country", "signup_ts"],
    )


def read_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the product rows as strings."""
    return read_csv(
        spark,
        files.join_path(raw_dir, layout.RAW_PRODUCTS),
        ["product_id", "price_list"],
    )


def read_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the exchange rates as numbers, falling back to the defaults if ``raw_dir`` has none."""
    return stage_rates(
        read_rates_or_default(spark, files.join_path(raw_dir, layout.RAW_RATES))
    )


def read_region_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the country-to-region lookup, reading plain strings so that the code ``NA`` is not treated as null."""
    return build_region_lookup(
        read_csv(
            spark, files.join_path(raw_dir, layout.RAW_REGIONS), ["country", "region"]
        )
    )


def with_inferred_formats(
    spark: SparkSession, raw_dir: str, rules: CleaningRules
) -> CleaningRules:
    """Return a copy of ``rules`` with the best-matching timestamp format for sales and for signups."""
    sales_format = infer_timestamp_format(
        read_csv(spark, files.join_path(raw_dir, layout.RAW_TRANSACTIONS), ["ts"]), "ts"
    )
    signup_format = infer_timestamp_format(read_customers(spark, raw_dir), "signup_ts")
    log.info(
        "Guessed the layout %s for sales and %s for signups",
        sales_format,
        signup_format,
    )
    return replace(
        rules,
        timestamp_layouts=(sales_format,) if sales_format else rules.timestamp_layouts,
        signup_layouts=(signup_format,) if signup_format else rules.signup_layouts,
    )
