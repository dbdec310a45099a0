"""Test the cleaning rules and the fact, aggregate and report datasets on data small enough to verify by hand."""

from dataclasses import replace
from datetime import date

from salesmill.analytics import quality, reports
from salesmill.core.facts import build_facts
from salesmill.core.transactions import (
    CleaningRules,
    get_rejected_lines,
    stage_transactions,
)
from salesmill.functions.numbers import CommaMode
from salesmill.schemas import FACTS
from tests.support import assert_rows_equal, get_physical_plan


def test_rejection_reason_is_first_failed_check(shop):
    reasons = [
        (2, "duplicate"),
        (3, "critical_null"),
        (4, "duplicate"),
        (6, "bad_timestamp"),
        (7, "bad_amount"),
    ]
    assert_rows_equal(
        get_rejected_lines(shop.raw).select("seq", "reason"),
        [*reasons, (13, "duplicate")],
    )


def test_row_count_funnel_accounts_for_all_rows(shop):
    funnel = quality.row_count_funnel(shop.raw).drop("stage")
    assert_rows_equal(funnel, [(1, 13, 0), (2, 10, 3), (3, 9, 1), (4, 8, 1), (5, 7, 1)])


def test_staged_values(shop):
    assert_rows_equal(
        shop.staged.select("seq", "status", "amount_usd"),
        [
            (1, "paid", 10.0),
            (5, "refunded", 1350.0),
            (8, "unknown", 20.0),
            (9, "paid", 5.8),
            (10, "paid", 18.0),
            (11, "unknown", -4.0),
            (12, "cancelled", 7.0),
        ],
    )


def test_cleaning_rules_are_configurable(shop):
    spellings = {"back": ["Refunded", "REFUNDED"]}
    rules = CleaningRules(
        commas=CommaMode.DECIMAL, status_spellings=spellings, fallback_rate=2.0
    )
    staged = stage_transactions(shop.raw, shop.rates, rules).filter("status = 'back'")
    assert_rows_equal(staged.select("seq", "amount_usd"), [(5, 13.5), (8, 40.0)])


def test_daily_aggregate_excludes_orphans_and_counts_only_non_null_ids(shop):
    assert_rows_equal(
        shop.agg_daily,
        [
            (date(2025, 3, 3), "NORTHAMERICA", "US", "books", 1, 17.0),
            (date(2025, 3, 4), "EU", "ES", "toys", 1, 1350.0),
            (date(2025, 3, 5), "Unknown", "Unknown", "books", 1, 20.0),
            (date(2025, 3, 6), "Unknown", "JP", "toys", 1, -4.0),
        ],
    )


def test_fact_aggregate_and_report_totals_differ(shop):
    totals = (
        quality.reconcile_revenue(shop.staged, shop.facts)
        .groupBy()
        .sum("fact_usd", "agg_usd", "report_usd")
    )
    assert_rows_equal(totals, [(1406.8, 1383.0, 1387.0)])


def test_computes_insights_from_facts(shop):
    assert_rows_equal(
        reports.compute_insights_from_facts(shop.facts),
        [
            ("top_category", "toys", 1350.0),
            ("top_region", "EU", 1350.0),
            ("peak_day", "2025-03-04", 1350.0),
            ("peak_weekday", "Tuesday", 1350.0),
            ("n_countries", None, 3.0),
            ("n_categories", None, 2.0),
        ],
    )


def test_valid_duplicate_of_invalid_first_row_is_reported_as_lost(shop):
    assert_rows_equal(
        quality.duplicate_conflicts(shop.raw),
        [("t1", 2, 2, 1, 1, False), ("t2", 2, 2, 3, 4, True)],
    )


def test_duplicate_lookup_keys_fan_out_facts(shop):
    products = shop.products.union(shop.products)
    regions = shop.regions.union(shop.regions)
    lookups = replace(shop.lookups, products=products, regions=regions)
    assert build_facts(shop.staged, lookups).filter("txn_id = 't1'").count() == 4


def test_missing_optional_columns_are_skipped(shop):
    lookups = replace(
        shop.lookups,
        products=shop.products.drop("price_list"),
        customers=shop.customers.drop("marketing_source"),
    )
    facts = build_facts(shop.staged.drop("status"), lookups)
    assert facts.columns == [
        name
        for name in FACTS
        if name not in ("price_list", "marketing_source", "status")
    ]
    assert facts.count() == 7


def test_amount_usd_and_date_are_derived_after_lookup_joins(shop):
    _, join_subplan = get_physical_plan(shop.facts).split("Join [customer_id", 1)
    assert "amount_usd#" not in join_subplan and "date#" not in join_subplan
    assert_rows_equal(shop.facts, build_facts(shop.staged, shop.lookups))
