"""Sample shop feeds, small enough to verify by hand. All data, including the dirty records, is synthetic."""

from tests.support import line

TUESDAY = "2025-03-04 09:00:00"
WEDNESDAY = "2025-03-05 10:00:00"
THURSDAY = "2025-03-06 10:00:00"

SHOP_FEEDS = {
    "raw_transactions": [
        line(1, "t1", amount="$10.00", status="PAID"),
        line(2, "t1", amount="99.00"),
        line(3, "t2", customer_id="N/A"),
        line(4, "t2"),
        line(
            5,
            "t3",
            customer_id="c2",
            product_id="p2",
            ts=TUESDAY,
            amount="€12,50",
            currency="EUR",
            status="Refunded",
        ),
        line(6, "t4", ts="2025-02-30 09:00:00", amount="abc"),
        line(7, "t5", amount="abc"),
        line(
            8,
            "t6",
            customer_id="c3",
            ts=WEDNESDAY,
            amount="20",
            currency="GBP",
            status="REFUNDED",
        ),
        line(9, "t7", customer_id="c9", ts=WEDNESDAY, amount="100", currency="MXN"),
        line(10, "t8", product_id="p9", ts=WEDNESDAY, amount="100", currency="BRL"),
        line(
            11,
            "t9",
            customer_id="c4",
            product_id="p2",
            ts=THURSDAY,
            amount="-4",
            currency=None,
            status=None,
        ),
        line(12, None, amount="7", status="cancelled"),
        line(13, "NULL", amount="8"),
    ],
    "raw_customers": [
        ("c1", "US", None, "ads"),
        ("c2", "ES", None, "email"),
        ("c3", "NA", None, "social"),
        ("c4", "JP", None, None),
    ],
    "raw_products": [("p1", "books", "9"), ("p2", "toys", "12")],
    "exchange_rates": [
        ("USD", "1"),
        ("EUR", "1.08"),
        ("MXN", "0.058"),
        ("BRL", "0.18"),
    ],
    "country_region": [("US", "NA"), ("ES", "EU")],
}
