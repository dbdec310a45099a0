"""Test queries against hand-computed results for seven synthetic sales.

The lookup tables have duplicate keys, missing keys and null fields.
"""

from datetime import date
from math import sqrt

import pytest

from salesmill.plans import audits, cleaning_steps, customers, reports, spikes
from tests.support import assert_rows_equal, line, collect_rows, write_feeds

JANUARY = date(2025, 1, 20)
MARCH = date(2025, 3, 2)


def sale(seq, txn_id, customer_id, product_id, day, amount, **fields):
    fields |= {
        "customer_id": customer_id,
        "product_id": product_id,
        "ts": f"{day} 10:00:00",
        "amount": amount,
    }
    return line(seq, txn_id, **fields)


# Customer "ann" has two lookup rows, so each of their sales fans out to two fact rows.
# Customer "cy" has a null marketing source and is therefore excluded from the reports.
FEEDS = {
    "raw_transactions": [
        sale(1, "t1", "ann", "p1", JANUARY, "10"),
        sale(2, "t2", "ann", "p3", MARCH, "5", status="Refunded"),
        sale(3, None, "bo", "p2", JANUARY, "20", currency=None),
        sale(4, "t4", "bo", "p2", MARCH, "0"),
        sale(5, "t5", "cy", "p3", MARCH, "8"),
        sale(6, "t6", "di", "p3", MARCH, "-2", status="lost", currency="XXX"),
        sale(7, "t7", "ANN", "p9", MARCH, "9"),
    ],
    "raw_customers": [
        ("ann", "US", "2025-01-10 00:00:00", "mail"),
        ("ann", "US", "2025-01-10 00:00:00", "ads"),
        ("bo", "US", "2025-01-17 00:00:00", "ads"),
        ("cy", "ES", None, None),
        ("di", "ES", "2025-04-01 00:00:00", "mail"),
        ("ed", "FR", "2025-01-31 00:00:00", "ads"),
        ("flo", "JP", None, None),
    ],
    "raw_products": [("p1", "books", "9"), ("p2", "books", "9"), ("p3", "toys", "9")],
    "exchange_rates": [("USD", "1"), ("XXX", None)],
    "country_region": [
        ("US", "NA"),
        ("ES", "EU"),
        ("FR", "EU"),
        ("FR", "n/a"),
        ("N/A", "null"),
    ],
}

EXPECTED = {
    customers.cohort_retention: [
        ("2025-01", 0, 3, 2, 2 / 3, 30.0),
        ("2025-01", 2, 3, 2, 2 / 3, 5.0),
    ],
    customers.marketing_source_value: [
        ("ads", 3, 2, 1, 30.0, 10.0, (10 + 3) / 2),
        ("mail", 1, 0, 0, 0.0, 0.0, None),
        (None, 2, 1, 0, 8.0, 4.0, None),
    ],
    customers.category_cross_sell: [
        ("books", "toys", 1, 0.5, 0.75, 1),
        ("toys", "books", 1, 0.5, 0.75, 1),
    ],
    customers.revenue_concentration: [
        (1, 1, 20.0, 20 / 50),
        (21, 1, 15.0, 35 / 50),
        (41, 1, 9.0, 44 / 50),
        (61, 1, 8.0, 52 / 50),
        (81, 1, -2.0, 1.0),
    ],
    reports.sales_rollup: [
        (0, None, None, None, None, 7, 56.0, 4),
        (1, "2025-01", None, None, None, 2, 40.0, 2),
        (2, "2025-01", "NORTHAMERICA", None, None, 2, 40.0, 2),
        (3, "2025-01", "NORTHAMERICA", "US", None, 2, 40.0, 2),
        (4, "2025-01", "NORTHAMERICA", "US", "books", 2, 40.0, 2),
        (1, "2025-03", None, None, None, 5, 16.0, 4),
        (2, "2025-03", "NORTHAMERICA", None, None, 3, 10.0, 2),
        (3, "2025-03", "NORTHAMERICA", "US", None, 3, 10.0, 2),
        (4, "2025-03", "NORTHAMERICA", "US", "books", 1, 0.0, 1),
        (4, "2025-03", "NORTHAMERICA", "US", "toys", 2, 10.0, 1),
        (2, "2025-03", "EU", None, None, 2, 6.0, 2),
        (3, "2025-03", "EU", "ES", None, 2, 6.0, 2),
        (4, "2025-03", "EU", "ES", "toys", 2, 6.0, 2),
    ],
    reports.revenue_by_status: [
        ("2025-01", "NORTHAMERICA", 3, 40.0, 40.0, 0.0, 0.0, 0.0, 0.0),
        ("2025-03", "NORTHAMERICA", 3, 10.0, 0.0, 10.0, 0.0, 0.0, 2 / 3),
        ("2025-03", "EU", 1, -2.0, 0.0, 0.0, 0.0, -2.0, 0.0),
    ],
    reports.top_products_by_region: [
        ("NORTHAMERICA", "books", 1, "p1", 2, 20.0),
        ("NORTHAMERICA", "books", 2, "p2", 2, 20.0),
        ("NORTHAMERICA", "toys", 1, "p3", 2, 10.0),
        ("EU", "toys", 1, "p3", 1, -2.0),
    ],
    reports.country_category_anomalies: [
        ("US", "books", 4, 24 / 7, 7 / 6, (4 / 7) / sqrt(24 / 7), "normal"),
        ("US", "toys", 2, 18 / 7, 7 / 9, (-4 / 7) / sqrt(18 / 7), "normal"),
        ("ES", "books", 0, 4 / 7, 0.0, (-4 / 7) / sqrt(4 / 7), "normal"),
        ("ES", "toys", 1, 3 / 7, 7 / 3, (4 / 7) / sqrt(3 / 7), "normal"),
    ],
    spikes.peak_day_breakdown: [
        ("txn_id", 1, JANUARY, "t1", 2, 20.0, 0.5),
        ("txn_id", 2, JANUARY, None, 1, 20.0, 0.5),
        ("customer_id", 1, JANUARY, "ann", 2, 20.0, 0.5),
        ("customer_id", 2, JANUARY, "bo", 1, 20.0, 0.5),
        ("product_id", 1, JANUARY, "p1", 2, 20.0, 0.5),
        ("product_id", 2, JANUARY, "p2", 1, 20.0, 0.5),
        ("country", 1, JANUARY, "US", 3, 40.0, 1.0),
        ("currency", 1, JANUARY, "USD", 2, 20.0, 0.5),
        ("currency", 2, JANUARY, None, 1, 20.0, 0.5),
    ],
    audits.orphan_keys: [
        ("customer", "ANN", 1, 9.0, MARCH, MARCH),
        ("product", "p9", 1, 9.0, MARCH, MARCH),
        ("currency", "XXX", 1, -2.0, MARCH, MARCH),
        ("currency", None, 1, 20.0, JANUARY, JANUARY),
    ],
    cleaning_steps.recode_region: [
        *[(name, "US", "NA", "NORTHAMERICA") for name in ("ann", "ann", "bo")],
        ("cy", "ES", "EU", "EU"),
        ("di", "ES", "EU", "EU"),
        ("ed", "FR", "EU", "EU"),
        ("ed", "FR", "n/a", "n/a"),
        ("flo", "JP", None, None),
    ],
    cleaning_steps.nullify_tokens: [
        ("US", "NA", "US", "NA", 3),
        ("ES", "EU", "ES", "EU", 2),
        ("FR", "EU", "FR", "EU", 1),
        ("FR", "n/a", "FR", None, 1),
        ("N/A", "null", None, "null", 0),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("worked"), FEEDS)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, folder, query):
    assert_rows_equal(query(spark, folder), EXPECTED[query])


def test_csv_sink_preserves_full_precision_of_total(spark, tmp_path):
    sales = [
        sale(1, "t1", "bo", "p1", MARCH, "0.1"),
        sale(2, "t2", "bo", "p1", MARCH, "0.2"),
    ]
    published_df = cleaning_steps.csv_sink(
        spark, write_feeds(tmp_path, FEEDS | {"raw_transactions": sales})
    )
    assert collect_rows(published_df) == [
        ("2025-03-02", "NORTHAMERICA", "US", "books", "2", 0.30000000000000004)
    ]
