"""Streaming jobs that maintain the staging table, the fact table and the daily aggregate.

Late data is never dropped, and no id is counted twice. If lines arrive in ``seq`` order, each result matches the
batch job, regardless of batch sizes and restarts. If a duplicate with a lower ``seq`` arrives in a later batch,
:func:`stream_staging` replaces the stored row; the other jobs keep the record that arrived first.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from salesmill import schemas
from salesmill.core.facts import build_facts
from salesmill.core.lookups import Lookups
from salesmill.core.transactions import (
    CleaningRules,
    convert_to_usd,
    filter_valid_lines,
)
from salesmill.incremental.transactions import append_facts, load_feed, upsert_agg_daily
from salesmill.incremental.warehouse import Warehouse
from salesmill.operators.joins import equi_join
from salesmill.sources.scratch import materialize_summary
from salesmill.sources.stored_table import Rewrite, StoredTable
from salesmill.streaming.batches import (
    StreamOptions,
    start_foreach_batch,
    start_flagged_batches,
)


def stage_flagged_batch(
    flagged_df: DataFrame, rates: DataFrame, rules: CleaningRules
) -> DataFrame:
    """Stage a flagged batch by dropping duplicate and invalid lines and converting amounts to USD."""
    return convert_to_usd(
        filter_valid_lines(
            flagged_df.filter("NOT is_repeat").drop("is_repeat", "overtakes")
        ),
        rates,
        rules,
    )


def staged_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the sink table for :func:`stream_staging`."""
    return StoredTable(
        spark, path, {**schemas.STAGED_TRANSACTIONS, "batch": "string"}, ["batch"]
    )


def _retract_superseded_rows(
    table: StoredTable, flagged_df: DataFrame
) -> Rewrite | None:
    """Build a rewrite that removes stored rows superseded by a duplicate with a lower ``seq``, even an invalid one.

    If lines arrive in order, nothing is superseded and this returns None without reading the table.
    """
    superseded_ids_df = materialize_summary(
        flagged_df.filter("overtakes").select("txn_id")
    )
    if superseded_ids_df.isEmpty():
        return None
    affected_files = table.files_of(
        equi_join(table.read_placed(), superseded_ids_df, ["txn_id"], "left_semi")
    )
    return Rewrite(
        [],
        equi_join(
            table.read_files(affected_files), superseded_ids_df, ["txn_id"], "left_anti"
        ),
        affected_files,
    )


def stream_staging(
    lines: DataFrame, rates: DataFrame, table: StoredTable, options: StreamOptions
) -> StreamingQuery:
    """Stage lines into ``table`` (see :func:`staged_table`), matching the batch result regardless of arrival order."""

    def stage_batch(flagged_df: DataFrame, batch_name: str) -> None:
        table.rewrite(
            f"{batch_name} withdrawals",
            lambda: _retract_superseded_rows(table, flagged_df),
        )
        reflagged_df = flagged_df.withColumn(
            "is_repeat", col("is_repeat") & ~col("overtakes")
        )
        staged_df = stage_flagged_batch(reflagged_df, rates, options.rules)
        table.add(batch_name, lambda: staged_df.withColumn("batch", lit(batch_name)))

    return start_flagged_batches(
        lines, stage_batch, options, list(schemas.RAW_TRANSACTIONS)
    )


def stream_facts(
    lines: DataFrame,
    rates: DataFrame,
    lookups: Lookups,
    warehouse: Warehouse,
    options: StreamOptions,
) -> StreamingQuery:
    """Claim the warehouse exclusively and append each batch's facts. Previously merged ids count as duplicates."""
    warehouse.claim_for_stream(options.checkpoint_dir)

    def append_batch(flagged_df: DataFrame, batch_name: str) -> None:
        append_facts(
            warehouse,
            batch_name,
            build_facts(stage_flagged_batch(flagged_df, rates, options.rules), lookups),
        )

    return start_flagged_batches(
        lines,
        append_batch,
        options,
        schemas.TRANSACTION_FIELDS,
        warehouse.lines.read_stream(),
    )


def stream_agg_daily(
    lines: DataFrame,
    rates: DataFrame,
    lookups: Lookups,
    warehouse: Warehouse,
    options: StreamOptions,
) -> StreamingQuery:
    """Claim the warehouse exclusively and upsert each batch into its daily aggregate, skipping already merged ids."""
    warehouse.claim_for_stream(options.checkpoint_dir)

    def upsert_batch(flagged_df: DataFrame, batch_name: str) -> None:
        upsert_agg_daily(
            warehouse,
            batch_name,
            build_facts(stage_flagged_batch(flagged_df, rates, options.rules), lookups),
        )

    return start_flagged_batches(
        lines,
        upsert_batch,
        options,
        schemas.TRANSACTION_FIELDS,
        warehouse.lines.read_stream(),
    )


def stream_warehouse(
    lines: DataFrame,
    rates: DataFrame,
    lookups: Lookups,
    warehouse: Warehouse,
    options: StreamOptions,
) -> StreamingQuery:
    """Load each batch as a separate feed, keeping the warehouse's lines, facts and daily aggregate consistent.

    :func:`stream_facts` and :func:`stream_agg_daily` each maintain one table and track ids in their own state store,
    so they need exclusive access. This job tracks ids in the warehouse, so batch loads and customer corrections can
    run between its runs. The trade-off is that each batch scans the id column of the full history.
    """
    return start_foreach_batch(
        lines,
        lambda batch_df, batch_name: load_feed(
            warehouse, batch_name, batch_df, rates, lookups, options.rules
        ),
        options,
    )
