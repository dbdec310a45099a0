"""The publish phase: write the fact table and the daily aggregate as CSV, and read them back."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmill import schemas
from salesmill.core.facts import DAILY_GROUP_KEYS, aggregate_daily
from salesmill.jobs import layout
from salesmill.jobs.counting import Counts, write_and_count
from salesmill.sources import files
from salesmill.sources.csv_tables import read_typed_csv, write_csv

log = logging.getLogger(__name__)

OUTPUT_SCHEMAS = {layout.FACTS: schemas.FACTS, layout.AGG_DAILY: schemas.AGG_DAILY}


def publish_table(
    name: str, df: DataFrame, output_dir: str, compress: bool = False
) -> int:
    """Overwrite the output ``name``, gzipped if ``compress`` is set, and return the number of rows written."""
    n_rows = write_and_count(
        df, partial(write_csv, compress=compress), files.join_path(output_dir, name)
    )
    log.info("Published %d rows of %s", n_rows, name)
    return n_rows


def publish(
    tables: Mapping[str, DataFrame | None], output_dir: str, compress: bool = False
) -> Counts:
    """Overwrite both outputs and return their row counts. A missing table is skipped with a warning."""
    counts = {}
    for name in OUTPUT_SCHEMAS:
        if tables.get(name) is None:
            log.warning("No %s to publish; any earlier output stays", name)
        else:
            counts[name] = publish_table(name, tables[name], output_dir, compress)
    return counts


def publish_facts(
    facts: DataFrame, output_dir: str, compress: bool = False
) -> DataFrame:
    """Overwrite both outputs from unmaterialized facts, evaluating them once, and return the facts as read back."""
    publish_table(layout.FACTS, facts, output_dir, compress)
    published = read_published(facts.sparkSession, output_dir, layout.FACTS)
    publish_table(layout.AGG_DAILY, aggregate_daily(published), output_dir, compress)
    return published


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read the output ``name`` with its schema applied; raise ``FileNotFoundError`` if it is missing."""
    return read_typed_csv(
        spark, files.join_path(output_dir, name), OUTPUT_SCHEMAS[name]
    )


def reconcile_published(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return ``n_facts`` and ``fact_usd`` alongside the published aggregates for each daily group in either output."""
    facts = read_published(spark, output_dir, layout.FACTS).selectExpr(
        *DAILY_GROUP_KEYS, "1L n_facts", "amount_usd fact_usd"
    )
    combined = facts.unionByName(
        read_published(spark, output_dir, layout.AGG_DAILY), allowMissingColumns=True
    )
    return combined.groupBy(*DAILY_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in combined.drop(*DAILY_GROUP_KEYS).columns)
    )
