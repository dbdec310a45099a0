"""Data-quality audits of transaction cleaning and the errors it introduces."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    contains,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from salesmill.core.facts import AGGREGATE_FILTER, REPORT_FILTER
from salesmill.core.transactions import (
    CRITICAL_FIELDS,
    DEFECTS,
    CleaningRules,
    convert_to_usd,
    deduplicate_lines,
    filter_lines_passing_check,
    parse_lines,
    find_duplicate_ids,
    stage_transactions,
)
from salesmill.functions.missing import nullify_markers
from salesmill.functions.numbers import CommaMode, parse_amount
from salesmill.operators.dedup import keep_first
from salesmill.operators.joins import join_lookup
from salesmill.operators.profiling import count_nulls, stack
from salesmill.operators.ranking import value_counts
from salesmill.schemas import TRANSACTION_FIELDS
from salesmill.sources.scratch import materialize


def count_critical_nulls(raw: DataFrame) -> DataFrame:
    """Count nulls per critical field after keeping the first line per ID. A line can count under several fields."""
    presence_exprs = (
        f"if({name} IS NULL, NULL, true) AS {name}" for name in CRITICAL_FIELDS
    )
    lines = nullify_markers(raw).selectExpr("txn_id", "seq", *presence_exprs)
    return count_nulls(keep_first(lines, "txn_id", ["seq"]), CRITICAL_FIELDS)


def count_defects(deduplicated: DataFrame) -> DataFrame:
    """Return one row with the deduplicated line count (``n_lines``) and the counts by first failed check."""
    return deduplicated.selectExpr(
        "count(*) AS n_lines",
        *(f"count_if(defect = '{name}') AS n_{name}" for name in DEFECTS),
    )


def row_count_funnel(raw: DataFrame) -> DataFrame:
    """Count the lines retained and dropped at each cleaning step."""
    counts = count_defects(deduplicate_lines(raw)).withColumn(
        "n_raw", raw.selectExpr("count(*)").scalar()
    )
    return counts.selectExpr("""
        stack(5,
            1L, 'raw', n_raw, 0L,
            2L, 'deduplicated', n_lines, n_raw - n_lines,
            3L, 'critical_filled', n_lines - n_critical_null, n_critical_null,
            4L, 'timestamp_valid', n_lines - n_critical_null - n_bad_timestamp, n_bad_timestamp,
            5L, 'amount_valid', n_lines - n_critical_null - n_bad_timestamp - n_bad_amount, n_bad_amount
        ) AS (position, stage, n_rows, n_dropped)
    """)


def count_statuses(deduplicated: DataFrame) -> DataFrame:
    """Count deduplicated lines with no null critical fields by status, including lines that fail to parse."""
    return value_counts(
        filter_lines_passing_check(deduplicated, "critical_null"),
        "status",
        "n_transactions",
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Count distinct versions per duplicate ID and flag IDs whose first copy is invalid but a later one is valid."""
    lines = nullify_markers(raw.select("seq", *TRANSACTION_FIELDS))
    duplicate_ids = materialize(find_duplicate_ids(raw).select("txn_id"))
    duplicates = join_lookup(
        lines, duplicate_ids, "txn_id", spread_by="seq", how="left_semi"
    )
    versions = duplicates.groupBy(*TRANSACTION_FIELDS).agg(
        count("*").alias("n_copies"), F.min("seq").alias("seq")
    )
    stats_by_id = (
        parse_lines(versions)
        .groupBy("txn_id")
        .agg(
            F.sum("n_copies").alias("n_copies"),
            count("*").alias("n_versions"),
            F.min("seq").alias("first_seq"),
            expr("min(seq) FILTER (WHERE defect IS NULL) AS first_valid_seq"),
        )
    )
    return stats_by_id.withColumn(
        "valid_copy_lost", expr("coalesce(first_valid_seq > first_seq, false)")
    )


def stage_with_comma_correction(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Stage transactions, adding ``misread`` (true where a comma may be the decimal separator) and ``corrected_usd``."""
    decimal_comma_amount = when(
        contains("amount", lit(",")), parse_amount("amount", CommaMode.DECIMAL)
    )
    staged = stage_transactions(
        raw.withColumn("_other_reading", decimal_comma_amount), rates
    )
    corrections = {
        "misread": isnotnull("_other_reading"),
        "corrected_usd": expr("coalesce(_other_reading * rate_to_usd, amount_usd)"),
    }
    return staged.withColumns(corrections).drop("_other_reading")


def compute_decimal_comma_impact(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Compare staged revenue with revenue corrected for decimal commas, per day and currency."""
    return (
        stage_with_comma_correction(raw, rates)
        .groupBy("date", "currency")
        .agg(
            count("*").alias("n_transactions"),
            count_if("misread").alias("n_misread"),
            F.sum("amount_usd").alias("staged_usd"),
            F.sum("corrected_usd").alias("corrected_usd"),
        )
    )


def compare_rules(
    raw: DataFrame, rates: DataFrame, rule_sets: Mapping[str, CleaningRules]
) -> DataFrame:
    """Compare staged line counts, parse failures and revenue across named sets of cleaning rules.

    Deduplication does not depend on the rules, so it runs only once.
    """
    deduplicated = materialize(
        keep_first(
            nullify_markers(raw.select("seq", *TRANSACTION_FIELDS)), "txn_id", ["seq"]
        )
    )
    defect = col("defect")

    def compute_metrics(rules: CleaningRules) -> DataFrame:
        return convert_to_usd(parse_lines(deduplicated, rules), rates, rules).select(
            count_if(defect.isNull()).alias("n_staged"),
            count_if(defect == "bad_timestamp").alias("n_bad_timestamp"),
            count_if(defect == "bad_amount").alias("n_bad_amount"),
            zeroifnull(F.sum(when(defect.isNull(), col("amount_usd")))).alias(
                "total_usd"
            ),
        )

    return stack(
        {name: compute_metrics(rules) for name, rules in rule_sets.items()}, "rules"
    )


def reconcile_revenue(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile daily row counts and revenue across staging, the facts, the daily aggregate and the report rows."""
    staged_totals = staged.groupBy("date").agg(
        count("*").alias("n_staged"), F.sum("amount_usd").alias("staged_usd")
    )
    downstream_totals = facts.groupBy("date").agg(
        count("*").alias("n_fact"),
        F.sum("amount_usd").alias("fact_usd"),
        expr(f"count_if({AGGREGATE_FILTER} AND txn_id IS NOT NULL) AS n_agg"),
        expr(f"sum(amount_usd) FILTER (WHERE {AGGREGATE_FILTER}) AS agg_usd"),
        expr(f"count_if({REPORT_FILTER}) AS n_report"),
        expr(f"sum(amount_usd) FILTER (WHERE {REPORT_FILTER}) AS report_usd"),
    )
    return staged_totals.join(downstream_totals, "date", "left").fillna(0)
