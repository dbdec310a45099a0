"""Table names in the raw, staging and output directories."""

RAW_TRANSACTIONS = "transactions.csv"
RAW_CUSTOMERS = "customers.csv"
RAW_PRODUCTS = "products.csv"
RAW_RATES = "exchange_rates.csv"
RAW_REGIONS = "country_region.csv"

STAGED_TRANSACTIONS = "txns_cleaned"
STAGED_CUSTOMERS = "customers_cleaned"
STAGED_PRODUCTS = "products_cleaned"
REJECTED_TRANSACTIONS = "txns_rejected"
DELIVERED_TRANSACTIONS = "delivered_txns_cleaned"
PARTNER_TRANSACTIONS = "partner_txns_cleaned"
PARTNER_FEEDS = "partner_feeds"
REJECTED_FILES = "refused_files"
MALFORMED_LINES = "malformed_lines"
FILE_VALIDATION = "file_validation"
COLUMN_TYPES = "column_types"
PROFILE = "profile"
MODEL = "model"

FACTS = "fact_transactions"
AGG_DAILY = "agg_daily"
REPORTS = "reports"
