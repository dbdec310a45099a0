"""Streaming jobs that monitor transactions. Deduplication keeps the first record to arrive for each id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, window
from pyspark.sql.streaming import StreamingQuery

from salesmill import schemas
from salesmill.core.transactions import OUTCOME_SQL
from salesmill.functions.times import format_month
from salesmill.incremental.changes import CHANGE_COLUMNS, merge_totals
from salesmill.incremental.warehouse import Warehouse
from salesmill.operators.boxplots import filter_above_threshold, group_thresholds
from salesmill.sources import files
from salesmill.sources.parquet_tables import read_parquet, write_parquet
from salesmill.sources.scratch import scratch_scope
from salesmill.sources.stored_table import StoredTable
from salesmill.streaming.batches import StreamOptions, start_flagged_batches
from salesmill.streaming.transactions import stage_flagged_batch

ALERT_QUANTILE = 0.95

_SALE_FIELDS = ("ts", "amount", "currency")

QUALITY_COUNTS_SCHEMA = {"currency": "string", "outcome": "string", "n_lines": "bigint"}
ROLLING_SALES_SCHEMA = {
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "n_transactions": "bigint",
    "total_usd": "double",
    "max_usd": "double",
}
ALERTS_SCHEMA = {
    **{
        name: schemas.STAGED_TRANSACTIONS[name]
        for name in ("seq", "txn_id", "ts", "currency", "amount", "amount_usd")
    },
    "threshold": "double",
}


def quality_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the sink table for :func:`stream_quality_counts`."""
    return StoredTable(
        spark, path, {**QUALITY_COUNTS_SCHEMA, **CHANGE_COLUMNS}, ["outcome"]
    )


def stream_quality_counts(
    lines: DataFrame, table: StoredTable, options: StreamOptions
) -> StreamingQuery:
    """Maintain running line counts by currency and ``outcome`` (``kept``, ``duplicate`` or the defect type)."""

    def upsert_counts(flagged_df: DataFrame, batch_name: str) -> None:
        counts_df = flagged_df.groupBy(
            "currency", expr(f"{OUTCOME_SQL} AS outcome")
        ).agg(count("*").alias("n_lines"))
        merge_totals(table, batch_name, lambda: counts_df, {"n_lines": F.sum})

    return start_flagged_batches(lines, upsert_counts, options, ["currency"])


def rolling_sales_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the sink table for :func:`stream_rolling_sales`."""
    return StoredTable(
        spark,
        path,
        {**ROLLING_SALES_SCHEMA, **CHANGE_COLUMNS, "month": "string"},
        ["month"],
    )


def rolling_sales(
    staged_df: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Compute transaction count, revenue and maximum amount per sliding event-time window."""
    windowed_df = staged_df.groupBy(window("ts", window_duration, slide_duration)).agg(
        count("*").alias("n_transactions"),
        F.sum("amount_usd").alias("total_usd"),
        F.max("amount_usd").alias("max_usd"),
    )
    return windowed_df.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )


def stream_rolling_sales(
    lines: DataFrame, rates: DataFrame, table: StoredTable, options: StreamOptions
) -> StreamingQuery:
    """Incrementally maintain :func:`rolling_sales`. There is no watermark, so late data still updates its windows."""

    def upsert_windows(flagged_df: DataFrame, batch_name: str) -> None:
        windowed_df = rolling_sales(
            stage_flagged_batch(flagged_df, rates, options.rules)
        )
        measures = {"n_transactions": F.sum, "total_usd": F.sum, "max_usd": F.max}
        merge_totals(
            table,
            batch_name,
            lambda: windowed_df.withColumn("month", format_month("window_start")),
            measures,
        )

    return start_flagged_batches(lines, upsert_windows, options, _SALE_FIELDS)


def alerts_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the sink table for :func:`stream_outlier_alerts`."""
    return StoredTable(spark, path, {**ALERTS_SCHEMA, "batch": "string"}, ["batch"])


def _load_or_compute_thresholds(
    warehouse: Warehouse, options: StreamOptions
) -> DataFrame:
    """Return per-currency alert thresholds, computed on first start and persisted with the checkpoint."""
    spark = warehouse.lines.spark
    path = files.join_path(options.checkpoint_dir, "thresholds")
    marker_path = files.join_path(path, "_complete")
    if not files.exists(spark, marker_path):
        with scratch_scope():
            write_parquet(
                group_thresholds(
                    warehouse.staged(), "currency", "amount", ALERT_QUANTILE
                ),
                path,
            )
        files.write_text(spark, marker_path, "")
    return read_parquet(spark, path)


def stream_outlier_alerts(
    lines: DataFrame,
    rates: DataFrame,
    warehouse: Warehouse,
    table: StoredTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Append an alert for each new transaction above the 0.95 quantile of its currency's amounts in ``warehouse``."""
    thresholds_df = _load_or_compute_thresholds(warehouse, options)

    def append_alerts(flagged_df: DataFrame, batch_name: str) -> None:
        alerts_df = filter_above_threshold(
            stage_flagged_batch(flagged_df, rates, options.rules),
            thresholds_df,
            "currency",
            "amount",
        )
        table.add(batch_name, lambda: alerts_df.withColumn("batch", lit(batch_name)))

    return start_flagged_batches(
        lines, append_alerts, options, _SALE_FIELDS, warehouse.lines.read_stream()
    )
