"""Schemas for the input feeds and the tables derived from them."""

from collections.abc import Mapping

Schema = Mapping[str, str]

TRANSACTION_FIELDS = (
    "txn_id",
    "customer_id",
    "product_id",
    "ts",
    "amount",
    "currency",
    "status",
)
CUSTOMER_FIELDS = ("customer_id", "country", "signup_ts", "marketing_source")

RAW_TRANSACTIONS = {
    "seq": "bigint",
    **dict.fromkeys(TRANSACTION_FIELDS, "string"),
    "note": "string",
}
RAW_CUSTOMERS = dict.fromkeys(CUSTOMER_FIELDS, "string")
RAW_PRODUCTS = {"product_id": "string", "category": "string", "price_list": "string"}
RAW_RATES = {"currency": "string", "rate_to_usd": "string"}
RAW_REGIONS = {"country": "string", "region": "string"}
CUSTOMER_UPDATES = {"seq": "bigint", **RAW_CUSTOMERS}
PARTNER_TRANSACTIONS = {"seq": "bigint", "partner": "string", **RAW_TRANSACTIONS}
FILE_LINES = {"file_name": "string", "line_no": "bigint", "line": "string"}

STAGED_TRANSACTIONS = {
    **RAW_TRANSACTIONS,
    "ts": "timestamp_ntz",
    "amount": "double",
    "rate_to_usd": "double",
    "amount_usd": "double",
    "date": "date",
}
STAGED_CUSTOMERS = {
    **RAW_CUSTOMERS,
    "signup_ts": "timestamp_ntz",
    "signup_month": "string",
}

FACTS = {
    "txn_id": "string",
    "ts": "timestamp_ntz",
    "date": "date",
    "status": "string",
    "customer_id": "string",
    "country": "string",
    "region": "string",
    "marketing_source": "string",
    "signup_ts": "timestamp_ntz",
    "product_id": "string",
    "category": "string",
    "price_list": "double",
    "amount": "double",
    "currency": "string",
    "amount_usd": "double",
}
AGG_DAILY = {
    "date": "date",
    "region": "string",
    "country": "string",
    "category": "string",
    "n_transactions": "bigint",
    "total_usd": "double",
}


def to_ddl(schema: Schema) -> str:
    """Convert ``schema`` to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
