"""Upserts of running totals, and row-level change tracking."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from salesmill.sources.scratch import materialize, scratch_scope
from salesmill.sources.stored_table import Rewrite, StoredTable

Aggregate = Callable[[str], Column]

# Audit columns: the ID of the last change to a row, and its type (``inserted`` or ``updated``).
CHANGE_COLUMNS = {"changed_by": "string", "change": "string"}


def build_change_columns(change_id: str, existed: Column) -> dict[str, Column]:
    """Build :data:`CHANGE_COLUMNS` for rows written by ``change_id``; ``existed`` separates updates from inserts."""
    return {
        "changed_by": lit(change_id),
        "change": when(existed, "updated").otherwise("inserted"),
    }


def with_change_type(table: StoredTable, change_id: str) -> DataFrame:
    """Read the full table, setting ``change`` to ``unchanged`` for rows last written by a different change."""
    change_type = when(col("changed_by") == change_id, col("change")).otherwise(
        "unchanged"
    )
    return (
        table.read()
        .withColumn("change", change_type)
        .drop("changed_by", *table.partition_by)
    )


def merge_totals(
    table: StoredTable,
    change_id: str,
    build_totals: Callable[[], DataFrame],
    measures: Mapping[str, Aggregate],
) -> None:
    """Merge new totals into the stored totals exactly once, rewriting only the affected partitions.

    Args:
        build_totals: returns one row per group, with all of the table's columns except :data:`CHANGE_COLUMNS`.
        measures: maps each measure column to its aggregate function, such as ``F.sum`` or ``F.max``. All
            other columns are grouping keys.
    """
    group_keys = [
        name
        for name in table.schema
        if name not in measures and name not in CHANGE_COLUMNS
    ]

    def build_rewrite() -> Rewrite:
        totals = materialize(build_totals())
        affected_partitions = table.partitions_of(totals)
        combined = table.read_partitions(affected_partitions).unionByName(
            totals, allowMissingColumns=True
        )
        n_stored = count("changed_by")
        has_new_rows = count("*") > n_stored
        audit_columns = build_change_columns(change_id, existed=n_stored > 0)
        merged = combined.groupBy(*group_keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in measures.items()),
            *(
                when(has_new_rows, value).otherwise(F.max(name)).alias(name)
                for name, value in audit_columns.items()
            ),
        )
        return Rewrite(
            affected_partitions, merged.hint("rebalance", *table.partition_by)
        )

    with scratch_scope():
        table.rewrite(change_id, build_rewrite)
