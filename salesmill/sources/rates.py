"""Exchange rates source with a built-in fallback."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from salesmill.schemas import RAW_RATES
from salesmill.sources import files
from salesmill.sources.csv_tables import read_csv
from salesmill.sources.scratch import create_literal_table

log = logging.getLogger(__name__)

# USD per unit of each currency, used when no rates file has been delivered.
DEFAULT_RATES = (("USD", "1.0"), ("EUR", "1.08"), ("MXN", "0.058"), ("BRL", "0.18"))


def default_rates(spark: SparkSession) -> DataFrame:
    """Return the default rates as a DataFrame with the raw rates schema."""
    return create_literal_table(spark, DEFAULT_RATES, RAW_RATES)


def read_rates_or_default(spark: SparkSession, path: str) -> DataFrame:
    """Read raw rates from the CSV at ``path``. If it is missing, return the defaults and save them for later runs.

    An existing file is never overwritten, and an unwritable directory does not fail the run.
    """
    if files.exists(spark, path):
        return read_csv(spark, path, required=list(RAW_RATES))
    log.warning("No exchange rates at %s; using the default rates", path)
    csv_text = "".join(",".join(row) + "\n" for row in (RAW_RATES, *DEFAULT_RATES))
    try:
        files.write_text(spark, path, csv_text, overwrite=False)
    except Py4JJavaError as error:
        log.warning(
            "The default rates were not saved: %s", error.java_exception.getMessage()
        )
    return default_rates(spark)
