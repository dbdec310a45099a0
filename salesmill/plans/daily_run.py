"""Queries that run the report phase or the full daily pipeline in scratch folders and return the stored output."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from salesmill.jobs import layout
from salesmill.jobs.counting import Counts
from salesmill.jobs.publish import publish_facts, publish_table, read_published
from salesmill.jobs.refresh import DailyRun
from salesmill.jobs.report import unpivot_core_reports, run_report
from salesmill.jobs.transform import read_model_table
from salesmill.plans.facts import AGG_DAILY_SQL, FACT_TRANSACTIONS_SQL
from salesmill.plans.feeds import EXPORT_RULES, Feeds
from salesmill.plans.reports import (
    CATEGORY_STATS_SQL,
    COUNTRY_CATEGORY_CROSSTAB_SQL,
    DAILY_SALES_SERIES_SQL,
    REGION_MARKETING_PIVOT_SQL,
    WEEKDAY_SALES_SQL,
)
from salesmill.plans.staging import (
    STAGE_CUSTOMERS_SQL,
    STAGE_JOB_SQL,
    STAGE_PRODUCTS_SQL,
)
from salesmill.sources.scratch import create_scratch_folder, scratch_scope


def report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outputs, generate all reports and return the five core reports unpivoted to one row per cell."""
    output_dir = create_scratch_folder(spark, "output")
    publish_facts(Feeds(spark, data_dir).facts, output_dir, compress=True)
    return unpivot_core_reports(run_report(spark, output_dir))


REPORT_JOB_SQL = f"""
    SELECT 'category_stats' AS report, category AS row_label,
           unnest(['mean_usd', 'total_usd', 'n_transactions']) AS column_label,
           unnest([mean_usd, total_usd, n_transactions]) AS value
    FROM ({CATEGORY_STATS_SQL})
    UNION ALL SELECT 'region_marketing_pivot', region, marketing_source, total_usd FROM ({REGION_MARKETING_PIVOT_SQL})
    UNION ALL SELECT 'daily_sales_series', date::VARCHAR, 'total_usd', total_usd FROM ({DAILY_SALES_SERIES_SQL})
    UNION ALL SELECT 'weekday_sales', weekday, 'total_usd', total_usd FROM ({WEEKDAY_SALES_SQL})
    UNION ALL SELECT 'country_category_crosstab', * FROM ({COUNTRY_CATEGORY_CROSSTAB_SQL})
"""


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all phases on a CSV export of the feeds and return the row count and revenue of each stored table."""
    staging_dir = create_scratch_folder(spark, "staging")
    output_dir = create_scratch_folder(spark, "output")
    with scratch_scope():
        raw_dir = Feeds(spark, data_dir).as_raw_folder()
        daily_run = DailyRun(
            spark,
            raw_dir,
            staging_dir,
            output_dir,
            EXPORT_RULES,
            retry_delay=0,
            compress=True,
        )
        daily_run.run()
    return daily_run.stored_totals()


FULL_REFRESH_SQL = f"""
    SELECT 'txns_cleaned' AS table_name, 'staging' AS zone, count(*) AS n_rows,
           coalesce(sum(amount_usd), 0) AS total_usd
    FROM ({STAGE_JOB_SQL})
    UNION ALL SELECT 'customers_cleaned', 'staging', count(*), NULL FROM ({STAGE_CUSTOMERS_SQL})
    UNION ALL SELECT 'products_cleaned', 'staging', count(*), NULL FROM ({STAGE_PRODUCTS_SQL})
    UNION ALL SELECT 'fact_transactions', 'output', count(*), coalesce(sum(amount_usd), 0)
              FROM ({FACT_TRANSACTIONS_SQL})
    UNION ALL SELECT 'agg_daily', 'output', count(*), coalesce(sum(total_usd), 0) FROM ({AGG_DAILY_SQL})
"""


class _SimulatedFailure(Exception):
    """Raised to abort the first run in :func:`refresh_resume`."""


class _RunFailingDuringPublish(DailyRun):
    def publish(self) -> Counts:
        facts = read_model_table(self.spark, self.staging_dir, layout.FACTS)
        publish_table(layout.FACTS, facts, self.output_dir, self.compress)
        raise _SimulatedFailure


def refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between the daily run's two output writes, resume it and return the published aggregate."""
    output_dir = create_scratch_folder(spark, "output")
    with scratch_scope():
        run_dirs = (
            Feeds(spark, data_dir).as_raw_folder(),
            create_scratch_folder(spark, "staging"),
            output_dir,
        )
        with suppress(_SimulatedFailure):
            _RunFailingDuringPublish(
                spark, *run_dirs, EXPORT_RULES, retries=0, compress=True
            ).run()
        DailyRun(spark, *run_dirs, EXPORT_RULES, retry_delay=0, compress=True).run(
            resume=True
        )
    return read_published(spark, output_dir, layout.AGG_DAILY)


REFRESH_RESUME_SQL = AGG_DAILY_SQL
