"""Each step from raw feeds to facts as a standalone query, for tracing where a row was modified or dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, zeroifnull

from salesmill.analytics.quality import count_defects
from salesmill.core import facts
from salesmill.core.lookups import LOOKUP_ATTRIBUTES, expand_north_america_code
from salesmill.core.transactions import join_rates, filter_lines_passing_check
from salesmill.functions import numbers, status, times
from salesmill.functions.missing import LOOKUP_MISSING_MARKERS, nullify_markers
from salesmill.jobs import layout
from salesmill.jobs.publish import publish_table, read_published
from salesmill.operators.dedup import keep_first
from salesmill.operators.joins import join_lookup
from salesmill.plans import fragments as sql
from salesmill.plans.facts import AGG_DAILY_SQL, REPORT_ROWS_SQL
from salesmill.plans.feeds import Feeds
from salesmill.plans.staging import (
    FIRST_LINES_SQL,
    LOOKUP_NULL_MARKERS,
    OUTCOMES_SQL,
    RATES_SQL,
    REGION_LOOKUP_SQL,
    STAGE_CUSTOMERS_SQL,
    STAGE_JOB_SQL,
    STAGE_PRODUCTS_SQL,
)
from salesmill.sources import files
from salesmill.sources.csv_tables import read_csv
from salesmill.sources.parquet_tables import read_parquet, write_parquet
from salesmill.sources.scratch import create_scratch_folder


def csv_scan_verbatim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer feed from CSV without null detection, preserving null markers and empty strings."""
    raw_dir = Feeds(spark, data_dir).as_raw_folder("raw_customers")
    return read_csv(spark, files.join_path(raw_dir, layout.RAW_CUSTOMERS)).fillna("")


CSV_SCAN_VERBATIM_SQL = "SELECT coalesce(COLUMNS(*), '') FROM raw_customers"


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transaction feed using the schema stored in the Parquet file."""
    return read_parquet(spark, files.join_path(data_dir, "raw_transactions.parquet"))


PARQUET_SCAN_SQL = "SELECT * FROM raw_transactions"


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the unparsed lines by transaction ID, keeping the first occurrence."""
    return keep_first(nullify_markers(Feeds(spark, data_dir).raw), "txn_id", ["seq"])


DEDUP_KEEP_FIRST_SQL = FIRST_LINES_SQL


def _parsed_lines_sql(*outcomes: str) -> str:
    return f"""
        SELECT * EXCLUDE (outcome)
                 REPLACE ({sql.timestamp("ts")} AS ts, {sql.amount("amount")} AS amount, {sql.STATUS} AS status)
        FROM ({OUTCOMES_SQL}) WHERE outcome IN {list(outcomes)}
    """


def drop_critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop deduplicated lines missing a customer, product, timestamp or amount; unparseable values become null."""
    return filter_lines_passing_check(Feeds(spark, data_dir).first, "critical_null")


DROP_CRITICAL_NULLS_SQL = _parsed_lines_sql("bad_timestamp", "bad_amount", "kept")


def drop_invalid_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines from :func:`drop_critical_nulls` that have a parseable timestamp."""
    return filter_lines_passing_check(Feeds(spark, data_dir).first, "bad_timestamp")


DROP_INVALID_TIMESTAMPS_SQL = _parsed_lines_sql("bad_amount", "kept")


def drop_invalid_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines from :func:`drop_invalid_timestamps` that also have a parseable amount."""
    return filter_lines_passing_check(Feeds(spark, data_dir).first, "bad_amount")


DROP_INVALID_AMOUNTS_SQL = _parsed_lines_sql("kept")


def parse_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deduplicated lines by first failed check: missing field, invalid timestamp or invalid amount."""
    return count_defects(Feeds(spark, data_dir).first)


PARSE_FAILURE_COUNTS_SQL = f"""
    SELECT count(*) AS n_lines, count(*) FILTER (outcome = 'critical_null') AS n_critical_null,
           count(*) FILTER (outcome = 'bad_timestamp') AS n_bad_timestamp,
           count(*) FILTER (outcome = 'bad_amount') AS n_bad_amount
    FROM ({OUTCOMES_SQL}) WHERE outcome <> 'duplicate'
"""


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized status of each line."""
    lines = Feeds(spark, data_dir).raw.selectExpr("seq", "status AS status_text")
    return lines.withColumn("status", status.normalize_status(col("status_text")))


NORMALIZE_STATUS_SQL = (
    f"SELECT seq, status AS status_text, {sql.STATUS} AS status FROM raw_transactions"
)


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw amount and its value as parsed by staging."""
    lines = Feeds(spark, data_dir).raw.selectExpr("seq", "amount AS amount_text")
    return lines.withColumn("amount", numbers.parse_amount("amount_text"))


PARSE_AMOUNT_SQL = f"SELECT seq, amount AS amount_text, {sql.amount('amount')} AS amount FROM raw_transactions"


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's raw timestamp and its value as parsed by staging."""
    lines = Feeds(spark, data_dir).raw.selectExpr("seq", "ts AS ts_text")
    return lines.withColumn("ts", times.parse_timestamp("ts_text"))


PARSE_TIMESTAMP_SQL = (
    f"SELECT seq, ts AS ts_text, {sql.timestamp('ts')} AS ts FROM raw_transactions"
)


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's raw list price and its value as parsed by staging."""
    products = (
        Feeds(spark, data_dir)
        .read("raw_products")
        .selectExpr("product_id", "price_list AS price_text")
    )
    return products.withColumn("price_list", numbers.parse_number("price_text"))


COERCE_NUMERIC_SQL = f"""
    SELECT product_id, price_list AS price_text, {sql.number("price_list")} AS price_list FROM raw_products
"""


def derive_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar date of each staged transaction."""
    return Feeds(spark, data_dir).staged.select("seq", "ts", "date")


DERIVE_DATE_SQL = f"SELECT seq, ts, date FROM ({STAGE_JOB_SQL})"


def derive_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday of each staged transaction."""
    return Feeds(spark, data_dir).cleaned.select(
        "seq", "ts", times.format_weekday("ts").alias("weekday")
    )


DERIVE_WEEKDAY_SQL = f"SELECT seq, ts, dayname(ts) AS weekday FROM ({STAGE_JOB_SQL})"


def derive_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signup month of each customer row."""
    return Feeds(spark, data_dir).customers.select(
        "customer_id", "signup_ts", "signup_month"
    )


DERIVE_MONTH_SQL = (
    f"SELECT customer_id, signup_ts, signup_month FROM ({STAGE_CUSTOMERS_SQL})"
)


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country of each customer row, defaulting to ``Unknown`` when missing."""
    return Feeds(spark, data_dir).customers.select("customer_id", "country")


FILL_UNKNOWN_SQL = f"SELECT customer_id, country FROM ({STAGE_CUSTOMERS_SQL})"


def _with_lookup_rows(feeds: Feeds, regions: DataFrame) -> DataFrame:
    customers = feeds.customers.select("customer_id", "country")
    return join_lookup(customers, regions, "country", spread_by="customer_id")


def recode_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join customers to regions, returning the raw region code and the code with ``NA`` expanded."""
    feeds = Feeds(spark, data_dir)
    regions = feeds.read("country_region").selectExpr(
        "country", "region AS region_text", "region"
    )
    return _with_lookup_rows(feeds, expand_north_america_code(regions))


RECODE_REGION_SQL = f"""
    SELECT customer_id, country, region AS region_text, if(region = 'NA', 'NORTHAMERICA', region) AS region
    FROM ({STAGE_CUSTOMERS_SQL}) LEFT JOIN country_region USING (country)
"""


def nullify_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region lookup row before and after replacing the five null markers, with its customer count."""
    feeds = Feeds(spark, data_dir)
    raw_columns = ["country_text", "region_text"]
    regions = feeds.read("country_region").selectExpr(
        "country AS country_text", "region AS region_text", "*"
    )
    customer_counts = feeds.customers.groupBy("country").agg(
        count("*").alias("n_customers")
    )
    joined = nullify_markers(regions, LOOKUP_MISSING_MARKERS, keep=raw_columns).join(
        customer_counts, "country", "left"
    )
    return joined.select(
        *regions.columns, zeroifnull("n_customers").alias("n_customers")
    )


NULLIFY_TOKENS_SQL = f"""
    SELECT *, (SELECT count(*) FROM ({STAGE_CUSTOMERS_SQL}) c WHERE c.country = r.country) AS n_customers
    FROM (
        SELECT country AS country_text, region AS region_text,
               {sql.present("country", "region", markers=LOOKUP_NULL_MARKERS)}
        FROM country_region
    ) r
"""


def join_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged transaction's exchange rate, flagging defaults used when no rate is listed."""
    feeds = Feeds(spark, data_dir)
    return join_rates(feeds.cleaned, feeds.rates).select(
        "seq", "currency", "rate_to_usd", "rate_assumed"
    )


JOIN_FX_RATES_SQL = f"""
    SELECT seq, currency, rate_to_usd, rate IS NULL AS rate_assumed
    FROM ({STAGE_JOB_SQL}) LEFT JOIN ({RATES_SQL}) USING (currency)
"""


def convert_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged amount with its exchange rate and USD value."""
    return Feeds(spark, data_dir).staged.select(
        "seq", "amount", "currency", "rate_to_usd", "amount_usd"
    )


CONVERT_TO_USD_SQL = (
    f"SELECT seq, amount, currency, rate_to_usd, amount_usd FROM ({STAGE_JOB_SQL})"
)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged transactions to Parquet and read them back."""
    path = files.join_path(
        create_scratch_folder(spark, "staging"), layout.STAGED_TRANSACTIONS
    )
    return write_parquet(Feeds(spark, data_dir).staged, path)


PARQUET_SINK_SQL = STAGE_JOB_SQL


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join staged transactions to products to add the category and list price."""
    feeds = Feeds(spark, data_dir)
    joined = facts.join_products(feeds.cleaned, feeds.products, key_source=feeds.raw)
    return joined.select("seq", "product_id", *LOOKUP_ATTRIBUTES["product_id"])


JOIN_PRODUCTS_SQL = f"""
    SELECT seq, product_id, category, price_list
    FROM ({STAGE_JOB_SQL}) LEFT JOIN ({STAGE_PRODUCTS_SQL}) USING (product_id)
"""


def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join staged transactions to customers to add the country, marketing source and signup timestamp."""
    feeds = Feeds(spark, data_dir)
    joined = facts.join_customers(feeds.cleaned, feeds.customers, key_source=feeds.raw)
    return joined.select("seq", "customer_id", *LOOKUP_ATTRIBUTES["customer_id"])


JOIN_CUSTOMERS_SQL = f"""
    SELECT seq, customer_id, country, marketing_source, signup_ts
    FROM ({STAGE_JOB_SQL}) LEFT JOIN ({STAGE_CUSTOMERS_SQL}) USING (customer_id)
"""


def join_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join staged transactions to regions on the customer's country."""
    feeds = Feeds(spark, data_dir)
    with_country = facts.join_customers(
        feeds.cleaned, feeds.customers, key_source=feeds.raw
    )
    return facts.join_regions(with_country, feeds.regions).select(
        "seq", "country", "region"
    )


JOIN_REGIONS_SQL = f"""
    SELECT seq, t.country, coalesce(region, 'Unknown') AS region
    FROM ({JOIN_CUSTOMERS_SQL}) t LEFT JOIN ({REGION_LOOKUP_SQL}) r ON t.country IS NOT DISTINCT FROM r.country
"""


def project_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fact columns from staged transactions in published order, skipping any that are missing."""
    return facts.select_fact_columns(Feeds(spark, data_dir).staged)


PROJECT_FACT_COLUMNS_SQL = f"""
    SELECT txn_id, ts, date, status, customer_id, product_id, amount, currency, amount_usd FROM ({STAGE_JOB_SQL})
"""


def _publish_aggregate(spark: SparkSession, data_dir: str) -> str:
    output_dir = create_scratch_folder(spark, "output")
    publish_table(layout.AGG_DAILY, Feeds(spark, data_dir).agg_daily, output_dir)
    return output_dir


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily aggregate as CSV and read it back as strings, casting the unrounded total to double."""
    published = read_csv(
        spark, files.join_path(_publish_aggregate(spark, data_dir), layout.AGG_DAILY)
    )
    return published.withColumn("total_usd", col("total_usd").cast("double"))


CSV_SINK_SQL = (
    f"SELECT COLUMNS(* EXCLUDE (total_usd))::VARCHAR, total_usd FROM ({AGG_DAILY_SQL})"
)


def csv_rescan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily aggregate as CSV and read it back with its schema."""
    return read_published(spark, _publish_aggregate(spark, data_dir), layout.AGG_DAILY)


CSV_RESCAN_TYPED_SQL = AGG_DAILY_SQL


def report_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that have all fields required for reporting."""
    return facts.filter_complete_facts(Feeds(spark, data_dir).facts)


REPORT_COMPLETE_CASES_SQL = f"SELECT * EXCLUDE (weekday) FROM ({REPORT_ROWS_SQL})"
