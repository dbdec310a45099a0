"""Tests that incremental loads and corrections match a full recompute, including after reruns and interruptions."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from salesmill.incremental import customers
from salesmill.incremental.customers import correct_customers, load_customers
from salesmill.incremental.transactions import load_feed
from salesmill.plans.facts import facts_sql
from salesmill.plans.incremental import (
    MERGE_NEW_TRANSACTIONS_SQL,
    RESTATE_FACTS_SQL,
    UPSERT_CUSTOMERS_SQL,
)
from salesmill.schemas import AGG_DAILY, STAGED_CUSTOMERS
from salesmill.session import temporary_settings
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    assert_warehouse_matches_sql,
    get_compression_codecs,
    line,
    fail_before_commit_marker,
)


@pytest.mark.parametrize("stopped_table", ["lines", "fact_transactions", "agg_daily"])
def test_interrupted_load_is_restartable_and_idempotent(
    awkward, warehouse, stopped_table
):
    def load(feed_name: str) -> None:
        load_feed(
            warehouse,
            feed_name,
            awkward.read(f"{feed_name}_transactions"),
            awkward.rates,
            awkward.lookups,
        )

    load("raw")
    with fail_before_commit_marker(stopped_table), pytest.raises(InterruptedError):
        load("new")
    load("new")
    load("new")
    assert_matches_sql(warehouse.staged(), MERGE_NEW_TRANSACTIONS_SQL, awkward.data_dir)
    assert_warehouse_matches_sql(
        warehouse, facts_sql(MERGE_NEW_TRANSACTIONS_SQL), awkward.data_dir
    )


def test_skips_existing_ids_and_aggregates_late_rows_by_event_date(
    shop, warehouse, make_feeds
):
    next_batch = [
        line(1, "t1"),
        line(2, "t5"),
        line(3, None),
        line(4, "late", ts="1999-12-31 23:00:00"),
        line(5, "late"),
    ]
    load_feed(warehouse, "2025/03 first", shop.raw, shop.rates, shop.lookups)
    load_feed(warehouse, "sent again", shop.raw, shop.rates, shop.lookups)
    load_feed(
        warehouse,
        "007",
        make_feeds(raw_transactions=next_batch).raw,
        shop.rates,
        shop.lookups,
    )
    assert_rows_equal(
        warehouse.staged().groupBy("feed").count(), [("2025/03 first", 7), ("007", 1)]
    )
    late_group = (date(1999, 12, 31), "NORTHAMERICA", "US", "books", 1, 10.0)
    assert_rows_equal(
        warehouse.agg_daily.read().select(*AGG_DAILY),
        [*shop.agg_daily.collect(), late_group],
    )


@pytest.mark.parametrize(
    "stopped_table", ["customers", "fact_transactions", "agg_daily"]
)
def test_interrupted_corrections_are_restartable(awkward, warehouse, stopped_table):
    def apply_corrections() -> None:
        correct_customers(
            warehouse, "march", awkward.read("customer_updates"), awkward.lookups
        )

    load_customers(warehouse, awkward.read("raw_customers"))
    load_feed(warehouse, "march", awkward.raw, awkward.rates, awkward.lookups)
    with fail_before_commit_marker(stopped_table), pytest.raises(InterruptedError):
        apply_corrections()
    apply_corrections()
    corrected_df = warehouse.customers.read().select(*STAGED_CUSTOMERS)
    assert_matches_sql(
        corrected_df,
        f"SELECT * EXCLUDE (change) FROM ({UPSERT_CUSTOMERS_SQL})",
        awkward.data_dir,
    )
    assert_warehouse_matches_sql(warehouse, RESTATE_FACTS_SQL, awkward.data_dir)


def test_corrections_remove_and_create_aggregate_groups_idempotently(
    shop, warehouse, make_feeds
):
    updates = [
        (1, "c2", "FR", None, None),
        (2, "c2", "US", None, None),
        (3, "c9", "ES", None, "ads"),
    ]
    load_feed(warehouse, "first", shop.raw, shop.rates, shop.lookups)
    for batch_name in ("once", "twice"):
        correct_customers(
            warehouse,
            batch_name,
            make_feeds(customer_updates=updates).read("customer_updates"),
            shop.lookups,
        )
    assert_rows_equal(
        warehouse.agg_daily.read()
        .filter("region <> 'Unknown'")
        .select("date", "country", "total_usd"),
        [
            (date(2025, 3, 3), "US", 17.0),
            (date(2025, 3, 4), "US", 1350.0),
            (date(2025, 3, 5), "ES", 5.8),
        ],
    )


def test_customer_correction_rewrites_only_affected_files(shop, warehouse, make_feeds):
    load_customers(warehouse, shop.read("raw_customers"))
    for customer_id in ("c1", "c2"):
        feed_df = make_feeds(
            raw_transactions=[
                line(1, f"sale of {customer_id}", customer_id=customer_id)
            ]
        ).raw
        load_feed(warehouse, customer_id, feed_df, shop.rates, shop.lookups)
    tables = (warehouse.facts, warehouse.customers)
    snapshots = [
        (set(table.read().inputFiles()), table.read().count()) for table in tables
    ]
    updates_df = make_feeds(customer_updates=[(1, "c2", "US", None, None)]).read(
        "customer_updates"
    )
    correct_customers(warehouse, "moved", updates_df, shop.lookups)
    for table, (old_files, n_rows) in zip(tables, snapshots):
        assert len(old_files) > len(old_files - set(table.read().inputFiles())) == 1
        assert table.read().count() == n_rows
    assert_rows_equal(
        warehouse.agg_daily.read().select("country", "n_transactions"), [("US", 2)]
    )


def test_duplicate_customer_ids_do_not_skew_join_and_bucket_count_scales(
    spark, warehouse, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(customers, "CUSTOMERS_PER_BUCKET", 7500)
    attribute_exprs = (
        "'US' AS country",
        "'2025-01-01 00:00:00' AS signup_ts",
        "'ads' AS marketing_source",
    )
    load_customers(
        warehouse,
        spark.range(150_000).selectExpr(
            "string(if(id % 3 = 0, 0, id)) AS customer_id", *attribute_exprs
        ),
    )
    assert warehouse.customers.read().select("bucket").distinct().count() == 20

    updated_ids_df = spark.range(1, 2).selectExpr("string(id) AS customer_id")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        unchanged_df = customers._join_updated_ids(
            warehouse.customers.read_placed(), updated_ids_df, "left_anti"
        )
        partition_sizes = [
            size
            for _, size in unchanged_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 149_999 and max(partition_sizes) < 2 * sum(
        partition_sizes
    ) / len(partition_sizes)


def test_appended_and_rewritten_files_use_zstd_compression(shop, warehouse):
    load_feed(warehouse, "raw", shop.raw, shop.rates, shop.lookups)
    assert (
        get_compression_codecs(warehouse.facts.read())
        == get_compression_codecs(warehouse.agg_daily.read())
        == {"ZSTD"}
    )
