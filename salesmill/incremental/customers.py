"""Customer corrections and restatement of the affected facts. Every step is idempotent and restartable."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, lit

from salesmill import schemas
from salesmill.core.facts import aggregate_daily, enrich
from salesmill.core.lookups import Lookups, stage_customers
from salesmill.core.transactions import STANDARD_RULES, CleaningRules
from salesmill.functions.times import format_month
from salesmill.incremental.changes import build_change_columns
from salesmill.incremental.warehouse import Warehouse
from salesmill.operators.dedup import keep_first
from salesmill.operators.joins import join_lookup
from salesmill.sources import files
from salesmill.sources.scratch import materialize, scratch_scope
from salesmill.sources.stored_table import Rewrite

MIN_CUSTOMER_BUCKETS = 16
CUSTOMERS_PER_BUCKET = 250_000
FIRST_LOAD = "first load"

_TRANSACTION_COLUMNS = [
    name for name in schemas.FACTS if name in schemas.STAGED_TRANSACTIONS
]


def _with_bucket(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Add each customer's hash ``bucket``. The bucket count is fixed by the first batch written to the table."""
    spark = customers.sparkSession
    path = files.join_path(warehouse.customers.path, "_buckets.json")
    if not (metadata := files.read_progress(spark, path)):
        metadata = {
            "n_buckets": max(
                MIN_CUSTOMER_BUCKETS, customers.count() // CUSTOMERS_PER_BUCKET
            )
        }
        files.write_progress(spark, path, metadata)
    return customers.withColumn(
        "bucket", expr(f"int(pmod(xxhash64(customer_id), {metadata['n_buckets']}))")
    )


def _join_updated_ids(stored: DataFrame, latest: DataFrame, how: str) -> DataFrame:
    return join_lookup(
        stored, latest.select("customer_id"), "customer_id", spread_by="_place", how=how
    )


def load_customers(
    warehouse: Warehouse, raw: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> None:
    """Stage the full customer feed into the warehouse, unless it has already been loaded."""
    staged = stage_customers(raw, rules.signup_layouts).withColumns(
        build_change_columns(FIRST_LOAD, existed=lit(False))
    )
    warehouse.customers.add(
        FIRST_LOAD, lambda: _with_bucket(warehouse, staged).hint("rebalance", "bucket")
    )


def get_latest_updates(
    updates: DataFrame, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Materialize the cleaned update with the highest ``seq`` per customer, ignoring updates without an ID."""
    cleaned = stage_customers(updates, rules.signup_layouts).filter(
        "customer_id IS NOT NULL"
    )
    return materialize(
        keep_first(cleaned, "customer_id", [desc("seq")]).select(
            *schemas.STAGED_CUSTOMERS
        )
    )


def upsert_customers(warehouse: Warehouse, change: str, latest: DataFrame) -> None:
    """Upsert the rows from :func:`get_latest_updates`, replacing all stored rows of each matching customer.

    Reads only the affected buckets and rewrites only the files that contain an updated customer.
    """
    warehouse.require_in_step()
    table = warehouse.customers

    def build_rewrite() -> Rewrite:
        updates = _with_bucket(warehouse, latest)
        stored = table.read_placed().filter(
            col("bucket").isin(table.partitions_of(updates))
        )
        outdated = materialize(
            _join_updated_ids(stored, latest, "left_semi")
            .select("customer_id", "_file")
            .distinct()
        )
        affected_files = table.files_of(outdated)
        existing_ids = outdated.select(
            "customer_id", lit(True).alias("listed")
        ).distinct()
        upserts = updates.join(existing_ids, "customer_id", "left").withColumns(
            build_change_columns(change, col("listed"))
        )
        unchanged = _join_updated_ids(
            table.read_files(affected_files), latest, "left_anti"
        ).select(*table.schema)
        return Rewrite(
            [],
            unchanged.unionByName(upserts.drop("listed")).hint("rebalance", "bucket"),
            affected_files,
        )

    with scratch_scope():
        table.rewrite(change, build_rewrite)


def restate_facts(
    warehouse: Warehouse, change: str, latest: DataFrame, lookups: Lookups
) -> None:
    """Rebuild the stored facts of the customers from :func:`get_latest_updates`, then the affected daily totals.

    Rewrites only the fact files that contain an updated customer. Only products and regions are taken from
    ``lookups``; the new customer attributes come from ``latest``.
    """
    warehouse.require_in_step()
    facts = warehouse.facts

    def build_facts_rewrite(outdated: DataFrame) -> Rewrite:
        affected_files = facts.files_of(outdated)
        # Staged IDs are unique, so distinct() collapses fan-out from duplicate lookup rows to one row per transaction.
        transactions = outdated.select(
            *_TRANSACTION_COLUMNS, "month", "feed"
        ).distinct()
        rebuilt = enrich(
            transactions, replace(lookups, customers=latest), key_source=outdated
        )
        unchanged = _join_updated_ids(
            facts.read_files(affected_files), latest, "left_anti"
        ).select(*facts.schema)
        return Rewrite(
            [],
            unchanged.unionByName(rebuilt.hint("rebalance", "month")),
            affected_files,
        )

    def build_totals_rewrite(outdated: DataFrame) -> Rewrite:
        months = facts.partitions_of(outdated)
        dates = broadcast(outdated.select("date").distinct())
        totals = aggregate_daily(
            facts.read_partitions(months).join(dates, "date", "left_semi")
        )
        updated = totals.withColumns(
            {
                "month": format_month("date"),
                **build_change_columns(change, existed=lit(True)),
            }
        )
        unchanged = warehouse.agg_daily.read_partitions(months).join(
            dates, "date", "left_anti"
        )
        return Rewrite(
            months, unchanged.unionByName(updated).hint("rebalance", "month")
        )

    with scratch_scope():
        facts.finish_pending()
        # Restatement never changes a transaction's date, so a restart finds the same affected dates.
        affected = materialize(
            _join_updated_ids(facts.read_placed(), latest, "left_semi")
        )
        facts.rewrite(change, lambda: build_facts_rewrite(affected))
        warehouse.agg_daily.rewrite(change, lambda: build_totals_rewrite(affected))


def correct_customers(
    warehouse: Warehouse,
    change: str,
    updates: DataFrame,
    lookups: Lookups,
    rules: CleaningRules = STANDARD_RULES,
) -> None:
    """Apply raw customer updates to the customer table, the facts and the daily aggregate."""
    with scratch_scope():
        latest = get_latest_updates(updates, rules)
        upsert_customers(warehouse, change, latest)
        restate_facts(warehouse, f"customers {change}", latest, lookups)
