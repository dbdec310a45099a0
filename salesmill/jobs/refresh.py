"""The daily run: rebuild the staging tables, outputs and reports from the raw directory."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from salesmill.core.transactions import STANDARD_RULES, CleaningRules
from salesmill.jobs import layout
from salesmill.jobs.counting import Counts
from salesmill.jobs.extract import extract
from salesmill.jobs.publish import OUTPUT_SCHEMAS, publish, read_published
from salesmill.jobs.report import run_report
from salesmill.jobs.stage import run_stage
from salesmill.jobs.transform import read_model_table, run_transform
from salesmill.operators.profiling import stack
from salesmill.session import run_concurrently
from salesmill.sources import files
from salesmill.sources.parquet_tables import read_parquet

log = logging.getLogger(__name__)

PHASES = ("stage", "extract", "transform", "publish", "report")
PROGRESS_FILE = "_progress.json"


@dataclass
class DailyRun:
    """The five-phase daily pipeline for one set of directories.

    Phases exchange data only through storage and fully overwrite their own output, so any phase can be
    rerun after a failure.

    Attributes:
        retries: the number of times a failed phase is retried before the run fails.
        retry_delay: the delay before each retry, in seconds.
        compress: whether to gzip the CSV outputs.
    """

    spark: SparkSession
    raw_dir: str
    staging_dir: str
    output_dir: str
    rules: CleaningRules = STANDARD_RULES
    retries: int = 1
    retry_delay: float = 60.0
    compress: bool = False

    def run(self, resume: bool = False) -> dict[str, Counts]:
        """Run the phases in order, stopping if one fails, and return the row counts of each.

        With ``resume``, an interrupted run with the same directories and rules continues after its last completed
        phase. If there is no such run, a new one starts.
        """
        progress_path = files.join_path(self.output_dir, PROGRESS_FILE)
        settings = {
            "raw_dir": str(self.raw_dir),
            "staging_dir": str(self.staging_dir),
            "rules": repr(self.rules),
        }
        progress = files.read_progress(self.spark, progress_path) if resume else {}
        if progress.get("settings") != settings or PHASES[-1] in progress["finished"]:
            progress = {"settings": settings, "finished": {}}
            files.write_progress(self.spark, progress_path, progress)
        for phase in PHASES:
            if phase in progress["finished"]:
                log.info("Phase %s was finished earlier", phase)
                continue
            progress["finished"][phase] = self._attempt(phase)
            files.write_progress(self.spark, progress_path, progress)
            log.info("Phase %s finished: %s", phase, progress["finished"][phase])
        return progress["finished"]

    def run_phase(self, phase: str) -> Counts:
        """Run one of :data:`PHASES` once, for schedulers that handle retries and resumption themselves."""
        return getattr(self, phase)()

    def stage(self) -> Counts:
        """Clean and profile the raw feeds."""
        return run_stage(self.spark, self.raw_dir, self.staging_dir, self.rules)

    def extract(self) -> Counts:
        """Check that the four inputs of the fact table can be read."""
        return self._count(extract(self.spark, self.staging_dir, self.raw_dir))

    def transform(self) -> Counts:
        """Build the fact table and the daily aggregate."""
        return run_transform(
            extract(self.spark, self.staging_dir, self.raw_dir), self.staging_dir
        )

    def publish(self) -> Counts:
        """Write the fact table and the daily aggregate as CSV."""
        tables = {
            name: read_model_table(self.spark, self.staging_dir, name)
            for name in OUTPUT_SCHEMAS
        }
        return publish(tables, self.output_dir, self.compress)

    def report(self) -> Counts:
        """Write the insights, report tables and chart data."""
        return self._count(run_report(self.spark, self.output_dir))

    def stored_totals(self) -> DataFrame:
        """Return the ``zone``, ``n_rows`` and ``total_usd`` of each staged table and output, read from storage."""
        totals = {
            name: _compute_control_totals(
                read_parquet(self.spark, files.join_path(self.staging_dir, name)),
                "staging",
            )
            for name in (
                layout.STAGED_TRANSACTIONS,
                layout.STAGED_CUSTOMERS,
                layout.STAGED_PRODUCTS,
            )
        }
        for name in OUTPUT_SCHEMAS:
            totals[name] = _compute_control_totals(
                read_published(self.spark, self.output_dir, name), "output"
            )
        return stack(totals, "table_name")

    def _count(self, tables: dict[str, DataFrame]) -> Counts:
        return run_concurrently(
            self.spark, {name: table.count for name, table in tables.items()}
        )

    def _attempt(self, phase: str) -> Counts:
        for _ in range(self.retries):
            try:
                return self.run_phase(phase)
            except Exception as error:
                log.warning(
                    "Phase %s failed and is retried in %g s: %s",
                    phase,
                    self.retry_delay,
                    error,
                )
                time.sleep(self.retry_delay)
        return self.run_phase(phase)


def _compute_control_totals(df: DataFrame, zone: str) -> DataFrame:
    revenue_column = next(
        (name for name in ("amount_usd", "total_usd") if name in df.columns), None
    )
    total = (
        coalesce(F.sum(revenue_column), lit(0.0))
        if revenue_column
        else lit(None).cast("double")
    )
    return df.select(
        lit(zone).alias("zone"), count("*").alias("n_rows"), total.alias("total_usd")
    )


def full_refresh(
    spark: SparkSession, raw_dir: str, staging_dir: str, output_dir: str
) -> dict[str, Counts]:
    """Run all phases of :class:`DailyRun` with the standard rules, overwriting the results of any previous run."""
    return DailyRun(spark, raw_dir, staging_dir, output_dir).run()
