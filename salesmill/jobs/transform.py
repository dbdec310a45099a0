"""Transform phase: build the fact table and the daily aggregate from the extracted tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from salesmill.core.facts import aggregate_daily, build_facts_from_staging
from salesmill.core.lookups import Lookups
from salesmill.jobs import layout
from salesmill.jobs.counting import Counts, write_and_count
from salesmill.sources import files
from salesmill.sources.parquet_tables import read_parquet, write_parquet
from salesmill.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


def transform(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build ``fact_transactions`` and ``agg_daily`` as lazy DataFrames from the four extracted tables."""
    lookups = Lookups(tables["products"], tables["customers"], tables["country_region"])
    facts = build_facts_from_staging(tables["transactions"], lookups)
    return {layout.FACTS: facts, layout.AGG_DAILY: aggregate_daily(facts)}


def write_model_table(name: str, df: DataFrame, staging_dir: str) -> int:
    """Overwrite one :func:`transform` output as Parquet under ``model``, then log and return its row count."""
    n_rows = write_and_count(
        df, write_parquet, files.join_path(staging_dir, layout.MODEL, name)
    )
    log.info("Built %s with %d rows", name, n_rows)
    return n_rows


def read_model_table(spark: SparkSession, staging_dir: str, name: str) -> DataFrame:
    """Read a table written by :func:`write_model_table`."""
    return read_parquet(spark, files.join_path(staging_dir, layout.MODEL, name))


def run_transform(tables: Mapping[str, DataFrame], staging_dir: str) -> Counts:
    """Write the fact table and the daily aggregate and return their row counts.

    The facts are materialised so the joins run only once: neither the aggregation nor a failed publish recomputes them.
    """
    with scratch_scope():
        n_facts = write_model_table(
            layout.FACTS, transform(tables)[layout.FACTS], staging_dir
        )
    facts = read_model_table(
        tables["transactions"].sparkSession, staging_dir, layout.FACTS
    )
    n_groups = write_model_table(layout.AGG_DAILY, aggregate_daily(facts), staging_dir)
    return {layout.FACTS: n_facts, layout.AGG_DAILY: n_groups}
