"""Queries for parsing amount and timestamp formats and comparing the impact of alternative parsing rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from salesmill.analytics import layouts, quality
from salesmill.core.transactions import (
    LENIENT_RULES,
    MIXED_FORMAT_RULES,
    STANDARD_RULES,
)
from salesmill.functions.numbers import CommaMode, parse_amount
from salesmill.functions.times import match_layout
from salesmill.jobs import partners
from salesmill.operators.profiling import stack
from salesmill.plans import fragments as sql
from salesmill.plans.feeds import Feeds
from salesmill.plans.staging import (
    DEFECT_SQL,
    FIRST_LINES_SQL,
    RATES_SQL,
    STAGE_JOB_SQL,
)
from salesmill.sources.scratch import create_scratch_folder


def parse_amount_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each amount both with the staging rules and with the comma as the decimal separator."""
    return Feeds(spark, data_dir).raw.select(
        "seq",
        col("amount").alias("amount_text"),
        parse_amount("amount").alias("amount_staged"),
        parse_amount("amount", CommaMode.DECIMAL).alias("amount_decimal_comma"),
    )


PARSE_AMOUNT_DECIMAL_COMMA_SQL = f"""
    SELECT seq, amount AS amount_text, {sql.amount("amount")} AS amount_staged,
           {sql.amount("amount", ".")} AS amount_decimal_comma
    FROM raw_transactions
"""


def decimal_comma_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue impact of parsing decimal commas as thousands separators, per day and currency."""
    feeds = Feeds(spark, data_dir)
    return quality.compute_decimal_comma_impact(feeds.raw, feeds.rates)


DECIMAL_COMMA_IMPACT_SQL = f"""
    SELECT date, currency, count(*) AS n_transactions, count(*) FILTER (misread) AS n_misread,
           sum(amount_usd) AS staged_usd,
           sum(if(misread, amount_decimal_comma * rate_to_usd, amount_usd)) AS corrected_usd
    FROM (
        SELECT *, contains(amount_text, ',') AND amount_decimal_comma IS NOT NULL AS misread
        FROM ({STAGE_JOB_SQL}) JOIN ({PARSE_AMOUNT_DECIMAL_COMMA_SQL}) USING (seq)
    )
    GROUP BY date, currency
"""


def parse_timestamp_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each transaction timestamp against the known formats and include the matching format's number."""
    matched_df = Feeds(spark, data_dir).raw.withColumn("matched", match_layout("ts"))
    return matched_df.selectExpr("seq", "ts AS ts_text", "matched.*")


PARSE_TIMESTAMP_MIXED_SQL = f"""
    SELECT seq, ts_text, list_max(readings) AS ts, list_position([r IS NULL FOR r IN readings], false)::BIGINT AS layout
    FROM (SELECT seq, ts AS ts_text, [{", ".join(sql.mixed_timestamps("ts"))}] AS readings FROM raw_transactions)
"""


def cleaning_rules_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staged row counts and revenue under the standard, mixed-format and lenient cleaning rules."""
    feeds = Feeds(spark, data_dir)
    rule_sets = {
        "standard": STANDARD_RULES,
        "mixed_format": MIXED_FORMAT_RULES,
        "lenient": LENIENT_RULES,
    }
    return quality.compare_rules(feeds.raw, feeds.rates, rule_sets)


CLEANING_RULES_COMPARED_SQL = " UNION ALL ".join(
    f"""
    SELECT '{rule_set}' AS rules, count(*) FILTER (ts IS NOT NULL AND amount IS NOT NULL) AS n_staged,
           count(*) FILTER (ts IS NULL) AS n_bad_timestamp, count(*) - n_staged - n_bad_timestamp AS n_bad_amount,
           coalesce(sum(amount * coalesce(rate, 1)) FILTER (ts IS NOT NULL), 0) AS total_usd
    FROM (
        SELECT {ts_expr} AS ts, {amount_expr} AS amount, currency
        FROM ({FIRST_LINES_SQL}) WHERE {DEFECT_SQL} IS DISTINCT FROM 'critical_null'
    )
    LEFT JOIN ({RATES_SQL}) USING (currency)
    """
    for rule_set, ts_expr, amount_expr in (
        ("standard", sql.timestamp("ts"), sql.amount("amount")),
        ("mixed_format", sql.any_timestamp("ts"), sql.amount("amount", ".")),
        ("lenient", sql.any_timestamp("ts"), sql.decimal_comma_amount("amount")),
    )
)


def _time_columns(feeds: Feeds) -> dict[str, DataFrame]:
    return {
        "raw_transactions": feeds.raw.selectExpr(
            "'ts' AS column_name", "txn_id AS row_id", "ts AS ts_text"
        ),
        "raw_customers": feeds.read("raw_customers").selectExpr(
            "'signup_ts' AS column_name",
            "customer_id AS row_id",
            "signup_ts AS ts_text",
        ),
    }


def guess_timestamp_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse transaction and signup timestamps with the format that matches the most values in each column."""
    timestamp_dfs = _time_columns(Feeds(spark, data_dir))
    parsed_dfs = {
        table: layouts.parse_with_inferred_format(df, "ts_text")
        for table, df in timestamp_dfs.items()
    }
    return stack(parsed_dfs, "table_name")


def timestamp_layout_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transaction and signup timestamps matching each candidate format, to choose formats for staging."""
    timestamp_dfs = _time_columns(Feeds(spark, data_dir))
    return stack(
        {
            table: layouts.count_format_matches(df, "ts_text")
            for table, df in timestamp_dfs.items()
        },
        "table_name",
    )


def stage_partner_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each partner feed using its inferred timestamp format and return the stored table."""
    feeds = Feeds(spark, data_dir)
    staging_dir = create_scratch_folder(spark, "staging")
    return partners.stage_partner_feeds(
        feeds.read("partner_transactions"), feeds.rates, staging_dir
    )
