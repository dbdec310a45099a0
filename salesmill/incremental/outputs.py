"""Publish the warehouse tables as the daily run's outputs."""

from salesmill.incremental.warehouse import Warehouse
from salesmill.jobs import layout
from salesmill.jobs.counting import Counts
from salesmill.jobs.publish import OUTPUT_SCHEMAS, publish
from salesmill.jobs.report import run_report


def publish_warehouse(
    warehouse: Warehouse, output_dir: str, compress: bool = False
) -> Counts:
    """Overwrite both CSV outputs, the report tables and the insights from the current state of the warehouse.

    Cleaning and joins are not rerun. The CSVs are gzipped if ``compress`` is set. Returns the row count per output.
    """
    warehouse.require_in_step()
    tables = {layout.FACTS: warehouse.facts, layout.AGG_DAILY: warehouse.agg_daily}
    for table in tables.values():
        table.finish_pending()
    outputs = {
        name: table.read().select(*OUTPUT_SCHEMAS[name])
        for name, table in tables.items()
    }
    counts = publish(outputs, output_dir, compress)
    run_report(warehouse.facts.spark, output_dir)
    return counts
