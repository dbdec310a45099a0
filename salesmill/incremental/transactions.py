"""Incremental loading of transaction feeds into the warehouse. Every step is idempotent and restartable.

The feed name is the idempotency key: once a step has completed for a name, rerunning it with that name is a no-op.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from salesmill.core.facts import aggregate_daily, build_facts
from salesmill.core.lookups import Lookups
from salesmill.core.transactions import (
    STANDARD_RULES,
    CleaningRules,
    convert_to_usd,
    deduplicate_lines,
)
from salesmill.functions.missing import nullify_marker
from salesmill.functions.times import format_month
from salesmill.incremental.changes import merge_totals
from salesmill.incremental.warehouse import Warehouse
from salesmill.operators.joins import equi_join
from salesmill.operators.sketches import bloom_prefilter


def merge_lines(
    warehouse: Warehouse,
    feed: str,
    raw: DataFrame,
    rates: DataFrame,
    rules: CleaningRules = STANDARD_RULES,
) -> None:
    """Stage lines whose ID is not in any earlier feed, however late they arrive. Stored rows are never updated.

    Only the ID column of the history is read. A Bloom filter on the feed's IDs drops most of it before the shuffle.
    """
    warehouse.require_in_step()

    def build_new_lines() -> DataFrame:
        existing_ids = (
            warehouse.lines.read().filter(col("feed") != feed).select("txn_id")
        )
        incoming_ids = raw.select(nullify_marker("txn_id").alias("txn_id"))
        existing_ids = bloom_prefilter(existing_ids, incoming_ids, "txn_id").hint(
            "merge"
        )
        new_lines = equi_join(
            deduplicate_lines(raw, rules), existing_ids, ["txn_id"], "left_anti"
        )
        note = col("note") if "note" in raw.columns else expr("string(NULL)")
        return convert_to_usd(new_lines, rates, rules).withColumns(
            {"feed": lit(feed), "note": note}
        )

    warehouse.lines.add(feed, build_new_lines)


def append_facts(warehouse: Warehouse, feed: str, facts: DataFrame) -> None:
    """Append a feed's facts to the fact table without a shuffle. Each task writes one file per month."""
    warehouse.facts.add(
        feed,
        lambda: facts.withColumns({"month": format_month("date"), "feed": lit(feed)}),
    )


def upsert_agg_daily(warehouse: Warehouse, feed: str, facts: DataFrame) -> None:
    """Merge a feed's facts into the stored daily aggregate, rewriting only the affected month partitions."""
    merge_totals(
        warehouse.agg_daily,
        feed,
        lambda: aggregate_daily(facts).withColumn("month", format_month("date")),
        {"n_transactions": F.sum, "total_usd": F.sum},
    )


def load_feed(
    warehouse: Warehouse,
    feed: str,
    raw: DataFrame,
    rates: DataFrame,
    lookups: Lookups,
    rules: CleaningRules = STANDARD_RULES,
) -> None:
    """Merge a feed and propagate its new rows to the facts and the daily aggregate, matching a full recompute."""
    merge_lines(warehouse, feed, raw, rates, rules)
    append_facts(warehouse, feed, build_facts(warehouse.staged(feed), lookups))
    upsert_agg_daily(
        warehouse, feed, warehouse.facts.read().filter(col("feed") == feed)
    )
