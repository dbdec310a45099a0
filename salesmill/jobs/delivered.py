"""Validate, read and stage the transaction files delivered by external shops."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from salesmill.core.transactions import (
    STANDARD_RULES,
    CleaningRules,
    stage_transactions,
)
from salesmill.functions.quoting import quote_name
from salesmill.jobs import layout
from salesmill.jobs.counting import write_and_count
from salesmill.operators.joins import join_lookup
from salesmill.session import run_concurrently
from salesmill.sources import files
from salesmill.sources.delivered_files import DeliveredFiles, ExtraColumn
from salesmill.sources.parquet_tables import write_parquet

log = logging.getLogger(__name__)

_VALUE_COLUMNS = {
    "string": "text_value",
    "bigint": "bigint_value",
    "double": "double_value",
}


def _write_rejects(rejects: DataFrame, output_dir: str, name: str) -> None:
    path = files.join_path(output_dir, name)
    if n_rows := write_and_count(rejects, write_parquet, path):
        log.warning("%d %s, listed in %s", n_rows, name.replace("_", " "), path)


def scan_delivery(delivered: DeliveredFiles, report_dir: str) -> DataFrame:
    """Return the well-formed records of all files and overwrite the malformed lines table in ``report_dir``."""
    _write_rejects(delivered.malformed_lines(), report_dir, layout.MALFORMED_LINES)
    return delivered.records()


def scan_folder(spark: SparkSession, input_dir: str, report_dir: str) -> DataFrame:
    """Run :func:`scan_delivery` on the CSV files in ``input_dir``; raise ``FileNotFoundError`` if it does not exist."""
    return scan_delivery(DeliveredFiles.from_folder(spark, input_dir), report_dir)


def check_delivery(delivered: DeliveredFiles, report_dir: str) -> DataFrame:
    """Overwrite the file validation and column type tables in ``report_dir``, and return the validation table."""
    write_parquet(
        delivered.column_types(), files.join_path(report_dir, layout.COLUMN_TYPES)
    )
    return write_parquet(
        delivered.validation(), files.join_path(report_dir, layout.FILE_VALIDATION)
    )


def stage_delivered_files(
    delivered: DeliveredFiles,
    rates: DataFrame,
    staging_dir: str,
    rules: CleaningRules = STANDARD_RULES,
    extras: Sequence[ExtraColumn] = (),
) -> DataFrame:
    """Stage the loadable files as one feed, ordered by file name and line number, and return the staged table.

    Files missing a required column are rejected entirely. Rejected files and malformed lines are listed in separate
    tables in ``staging_dir``. Pass the files' ``extras`` to retain those columns too.
    """
    records = delivered.records(loadable_only=True, extras=extras)
    staged = stage_transactions(
        records,
        rates,
        replace(rules, type_extras=False),
        order=("file_name", "line_no"),
    )
    results = run_concurrently(
        rates.sparkSession,
        {
            "staged": lambda: write_parquet(
                staged, files.join_path(staging_dir, layout.DELIVERED_TRANSACTIONS)
            ),
            "malformed": lambda: _write_rejects(
                delivered.malformed_lines(), staging_dir, layout.MALFORMED_LINES
            ),
            "refused": lambda: _write_rejects(
                delivered.refused_files(), staging_dir, layout.REJECTED_FILES
            ),
        },
    )
    return results["staged"]


def unpivot_extra_columns(
    staged: DataFrame, delivered: DeliveredFiles, extras: Sequence[ExtraColumn]
) -> DataFrame:
    """Unpivot to one row per staged record and extra column of its source file, with one value column per data type."""
    stored_types = dict(staged.dtypes)

    def build_cell(header: str | None, stored_type: str, value: Column) -> Column:
        fields = {
            "column_name": lit(header).cast("string"),
            "stored_type": lit(stored_type),
        }
        fields |= {
            name: lit(None).cast(dtype) for dtype, name in _VALUE_COLUMNS.items()
        }
        fields[_VALUE_COLUMNS[stored_type]] = value.cast(stored_type)
        return struct(*(field.alias(name) for name, field in fields.items()))

    cells = [
        build_cell(extra.header, stored_types[extra.name], col(quote_name(extra.name)))
        for extra in extras
    ]
    cells = array(cells or [build_cell(None, "string", lit(None))])
    records = staged.select(
        "file_name", "line_no", "txn_id", "amount_usd", cells.alias("cells")
    )
    headers = delivered.headers.select("file_name", "names")
    records = join_lookup(
        records, headers, "file_name", spread_by="line_no", distinct_keys=True
    )
    unpivoted = records.select("*", inline("cells")).filter(
        "array_contains(names, column_name)"
    )
    return unpivoted.select(
        "file_name",
        "line_no",
        "column_name",
        "txn_id",
        "amount_usd",
        "stored_type",
        *_VALUE_COLUMNS.values(),
    )
