"""The extract phase: read the inputs of the fact table."""

from pyspark.sql import DataFrame, SparkSession

from salesmill.jobs import layout
from salesmill.jobs.raw_folder import read_region_lookup
from salesmill.operators.profiling import count_nulls, stack
from salesmill.sources import files
from salesmill.sources.parquet_tables import read_parquet

_STAGED_TABLES = {
    "transactions": layout.STAGED_TRANSACTIONS,
    "customers": layout.STAGED_CUSTOMERS,
    "products": layout.STAGED_PRODUCTS,
}


def extract(
    spark: SparkSession, staging_dir: str, raw_dir: str
) -> dict[str, DataFrame]:
    """Read the ``transactions``, ``customers``, ``products`` and ``country_region`` tables.

    Raises:
        FileNotFoundError: if any of the tables is missing.
    """
    staged = {
        name: read_parquet(spark, files.join_path(staging_dir, table))
        for name, table in _STAGED_TABLES.items()
    }
    return {**staged, "country_region": read_region_lookup(spark, raw_dir)}


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Return row and null counts for every column of every table, to check the data passed downstream."""
    return stack(
        {name: count_nulls(table) for name, table in tables.items()}, "table_name"
    )
