"""Lazy access to the source feeds in a data directory and the tables derived from them."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from salesmill import schemas
from salesmill.analytics.reports import sales_cube
from salesmill.core.facts import aggregate_daily, build_facts_from_lines, report_rows
from salesmill.core.lookups import (
    Lookups,
    build_region_lookup,
    stage_customers,
    stage_products,
    stage_rates,
)
from salesmill.core.transactions import (
    CleaningRules,
    convert_to_usd,
    deduplicate_lines,
    filter_valid_lines,
)
from salesmill.jobs import layout
from salesmill.session import run_concurrently
from salesmill.sources import files
from salesmill.sources.csv_tables import read_csv, read_csv_in_order, write_csv
from salesmill.sources.rates import default_rates
from salesmill.sources.scratch import create_scratch_folder

FEED_SCHEMAS = {
    "raw_transactions": schemas.RAW_TRANSACTIONS,
    "raw_customers": schemas.RAW_CUSTOMERS,
    "raw_products": schemas.RAW_PRODUCTS,
    "exchange_rates": schemas.RAW_RATES,
    "country_region": schemas.RAW_REGIONS,
    "new_transactions": schemas.RAW_TRANSACTIONS,
    "customer_updates": schemas.CUSTOMER_UPDATES,
    "csv_lines": schemas.FILE_LINES,
    "partner_transactions": schemas.PARTNER_TRANSACTIONS,
}

RAW_FILES = {
    "raw_transactions": layout.RAW_TRANSACTIONS,
    "raw_customers": layout.RAW_CUSTOMERS,
    "raw_products": layout.RAW_PRODUCTS,
    "exchange_rates": layout.RAW_RATES,
    "country_region": layout.RAW_REGIONS,
}
_OPTIONAL_COLUMNS = ("seq", "note", "marketing_source", "category")

# Cleaning rules for files exported by :meth:`Feeds.as_raw_folder`, which store the line order in a column.
EXPORT_RULES = CleaningRules(order_column="seq")


class Feeds:
    """Reader for the feeds in ``data_dir``, stored as ``<name>.parquet`` or as CSV files in a raw folder.

    Feeds are read on demand, and all derived tables are built lazily.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        """Read a feed listed in :data:`FEED_SCHEMAS` without cleaning it."""
        if name in RAW_FILES and self._is_raw_folder:
            return self._read_csv(name)
        path = files.join_path(self.data_dir, f"{name}.parquet")
        return self.spark.read.schema(schemas.to_ddl(FEED_SCHEMAS[name])).parquet(path)

    @cached_property
    def _is_raw_folder(self) -> bool:
        return files.exists(
            self.spark, files.join_path(self.data_dir, layout.RAW_TRANSACTIONS)
        )

    def _read_csv(self, name: str) -> DataFrame:
        """Read a CSV feed and select its schema's columns, filling missing optional columns with null."""
        path = files.join_path(self.data_dir, RAW_FILES[name])
        columns = FEED_SCHEMAS[name]
        if name == "exchange_rates" and not files.exists(self.spark, path):
            return default_rates(self.spark)
        reader = read_csv_in_order if "seq" in columns else read_csv
        df = reader(
            self.spark,
            path,
            required=[column for column in columns if column not in _OPTIONAL_COLUMNS],
        )
        missing_columns = {
            column: lit(None).cast("string")
            for column in columns
            if column not in df.columns
        }
        return df.withColumns(missing_columns).select(*columns)

    def as_raw_folder(self, *names: str) -> str:
        """Export the named feeds (default: all five) as compressed CSV to a scratch raw folder and return its path."""
        raw_dir = create_scratch_folder(self.spark, "raw")
        write_tasks = {
            name: partial(
                write_csv,
                self.read(name),
                files.join_path(raw_dir, RAW_FILES[name]),
                compress=True,
            )
            for name in names or RAW_FILES
        }
        run_concurrently(self.spark, write_tasks)
        return raw_dir

    @cached_property
    def raw(self) -> DataFrame:
        """The raw transaction lines."""
        return self.read("raw_transactions")

    @cached_property
    def rates(self) -> DataFrame:
        """The numeric exchange rates."""
        return stage_rates(self.read("exchange_rates"))

    @cached_property
    def customers(self) -> DataFrame:
        """The staged customers."""
        return stage_customers(self.read("raw_customers"))

    @cached_property
    def products(self) -> DataFrame:
        """The staged products."""
        return stage_products(self.read("raw_products"))

    @cached_property
    def regions(self) -> DataFrame:
        """The cleaned country-to-region lookup table."""
        return build_region_lookup(self.read("country_region"))

    @cached_property
    def lookups(self) -> Lookups:
        """The product, customer and region lookup tables."""
        return Lookups(self.products, self.customers, self.regions)

    @cached_property
    def first(self) -> DataFrame:
        """The deduplicated lines (first occurrence per transaction ID), before validation."""
        return deduplicate_lines(self.raw)

    @cached_property
    def cleaned(self) -> DataFrame:
        """The staged transactions before conversion to USD."""
        return filter_valid_lines(self.first)

    @cached_property
    def staged(self) -> DataFrame:
        """The staged transactions."""
        return convert_to_usd(self.cleaned, self.rates)

    @cached_property
    def facts(self) -> DataFrame:
        """The fact table. Lookup tables are read and profiled concurrently with building the staging query plan."""
        run_concurrently(
            self.spark,
            {"cleaned": lambda: self.cleaned, "lookups": lambda: self.lookups.details},
        )
        return build_facts_from_lines(
            self.cleaned, self.rates, self.lookups, key_source=self.raw
        )

    @cached_property
    def agg_daily(self) -> DataFrame:
        """The daily aggregate."""
        return aggregate_daily(self.facts)

    @cached_property
    def report_rows(self) -> DataFrame:
        """The complete fact rows used by reports and charts."""
        return report_rows(self.facts)

    def cube(self, *dimensions: str) -> DataFrame:
        """Aggregate the report rows by ``dimensions``."""
        return sales_cube(self.report_rows, *dimensions)
